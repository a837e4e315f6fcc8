"""Byte-level BPE encoding and decoding with a given vocabulary and no shuffle."""

import base64
import hashlib
import heapq
from array import array
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stackwarden.llm.batches import (
    lengths_to_offsets,
    broadcast,
    map_slices,
    to_python_list,
    split_bytes,
)
from stackwarden.llm.documents import doc_id, sanitize_text
from stackwarden.llm.pretokenize import PreTokenizer

MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 64

_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, token_ids array<int>, token_offsets array<int>"
)
_CHECKSUM_SCHEMA = "ids_sha256 string, decoded_sha256 string"


class Tokenizer:
    """Byte-level BPE tokenizer. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        self._splitter = PreTokenizer()
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line. Executors do not need the file."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE only once per distinct piece."""
        data = b"".join(to_python_list(texts.cast(pa.binary())))
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        text_starts = np.searchsorted(byte_offsets, np.unique(text_offsets)[:-1])
        piece_starts = byte_offsets[
            self._splitter.piece_starts(code_points, text_starts)
        ]

        pieces = split_bytes(
            data, np.append(piece_starts, len(data))
        ).dictionary_encode()
        merged = self._merge_all(to_python_list(pieces.dictionary)).take(pieces.indices)
        list_offsets = merged.offsets.to_numpy()[
            np.searchsorted(piece_starts, text_offsets)
        ]
        return pa.ListArray.from_arrays(list_offsets, merged.values)

    def offsets(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Return each token's starting byte offset in its text, so any span can be decoded."""
        token_counts = token_ids.value_lengths().to_numpy()
        list_offsets = lengths_to_offsets(token_counts)
        positions = lengths_to_offsets(self._lengths[token_ids.flatten().to_numpy()])
        byte_offsets = positions[:-1] - np.repeat(
            positions[list_offsets[:-1]], token_counts
        )
        return pa.ListArray.from_arrays(list_offsets, byte_offsets.astype(np.int32))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Raise `IndexError` for an unknown id."""
        tokens = self._tokens.take(token_ids.flatten())
        if tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary.")
        list_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return pc.binary_join(pa.ListArray.from_arrays(list_offsets, tokens), b"")

    def _merge_all(self, pieces: list[bytes]) -> pa.ListArray:
        if len(self._cache) > MAX_CACHED_PIECES:
            self._cache.clear()
        packed = [
            self._cache.get(piece) or self._merge_and_cache(piece) for piece in pieces
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        return pa.ListArray.from_arrays(lengths_to_offsets(sizes // ids.itemsize), ids)

    def _merge_and_cache(self, piece: bytes) -> bytes:
        packed = array("i", merge_pairs(piece, self._ranks)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self._cache[piece] = packed
        return packed


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-rank adjacent pair, leftmost on ties, until no pair is in the vocabulary.

    A heap of pairs over a linked list of parts keeps this O(n log n) in the piece length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in zip(range(size), ends) if end]


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, *, checksums: bool = False
) -> DataFrame:
    """Return `doc_id, n_tokens, token_ids, token_offsets` for every row, with no special tokens.

    Null or empty text produces no tokens. Null and duplicate document ids pass through unchanged.
    `checksums` adds two columns for verifying the output: `ids_sha256`, the hash of the token ids
    as little-endian 32-bit integers, and `decoded_sha256`, the hash of the decoded bytes.

    Texts are never truncated. Other columns are ignored, and empty input produces an empty
    DataFrame.
    """
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(batch["text"])
        columns = [
            batch["doc_id"],
            ids.value_lengths(),
            ids,
            tokenizer_bc.value.offsets(ids),
        ]
        if checksums:
            columns += [
                _sha256(_to_little_endian_bytes(ids)),
                _sha256(tokenizer_bc.value.decode(ids)),
            ]
        return columns

    schema = f"{_ENCODED_SCHEMA}, {_CHECKSUM_SCHEMA}" if checksums else _ENCODED_SCHEMA
    return map_slices(
        docs.select(doc_id(), sanitize_text()), "text", encode_batch, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode every row of `doc_id, token_ids` to `doc_id, text`.

    A null list decodes to an empty string, and a truncated UTF-8 sequence to U+FFFD. A null or
    out-of-vocabulary token id fails the job.
    """
    tokenizer_bc = broadcast(encoded_df.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [batch["doc_id"], tokenizer_bc.value.decode(batch["token_ids"])]

    tokens_df = encoded_df.select(doc_id(), "token_ids")
    decoded_df = map_slices(
        tokens_df, "token_ids", decode_batch, "doc_id bigint, text binary"
    )
    return decoded_df.select("doc_id", sanitize_text())


def _to_little_endian_bytes(token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.values.to_numpy().astype("<u4")
    return split_bytes(ids.tobytes(), token_ids.offsets.to_numpy() * ids.itemsize)


def _sha256(values: pa.Array) -> pa.Array:
    digests = [hashlib.sha256(value).hexdigest() for value in to_python_list(values)]
    return pa.array(digests, pa.string())
