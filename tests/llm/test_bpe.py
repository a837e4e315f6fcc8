"""Tests for byte-level BPE, checked against a regex engine, tiktoken and a lossless round trip."""

import base64
import hashlib
import os
import struct
import sys
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stackwarden.llm.bpe import Tokenizer, decode_documents, encode_documents
from stackwarden.llm.jobs import RANK_FILE, load_tokenizer
from stackwarden.llm.pretokenize import PreTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, edge_case_documents
from tests.support import assert_same_rows, make_dataframe, collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_tokenizer()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for n in range(1, 6)
        for chars in product("'srelx1! \n", repeat=n)
    ]
    text_starts = np.cumsum([0, *map(len, texts)])[:-1]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    actual = np.flatnonzero(PreTokenizer().piece_starts(code_points, text_starts))
    find_pieces = regex.compile(PATTERN).finditer
    expected = [
        offset + match.start()
        for offset, text in zip(text_starts, texts)
        for match in find_pieces(text)
    ]
    assert np.array_equal(actual, expected)


def test_encoding_matches_tiktoken_across_unicode_planes(tokenizer, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 997),
    ]
    text = "".join(f"{chr(code)}'s {chr(code)}" for code in code_points)
    assert tokenizer.encode(pa.array([text])).to_pylist() == [
        library.encode_ordinary(text)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("'stmdrvel \n 　é中7²!<|>"), max_size=6))
def test_arbitrary_texts_match_tiktoken_and_round_trip(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]
    for token_ids, offsets in zip(ids.to_pylist(), tokenizer.offsets(ids).to_pylist()):
        assert offsets == [
            len(library.decode_bytes(token_ids[:n])) for n in range(len(token_ids))
        ]


def test_very_long_pieces_are_merged_without_splitting(tokenizer, library):
    texts = ["ab" * 4_000, " " * 9_001, "<|endoftext|>", "then" * 100_000]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist()[:3] == [library.encode_ordinary(text) for text in texts[:3]]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_with_checksums(spark, tokenizer, library):
    def compute_checksums(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    texts = [(row[0], row[1] or "") for row in EDGE_CASE_ROWS]
    encoded_df = encode_documents(edge_case_documents(spark), tokenizer, checksums=True)
    assert_same_rows(
        collect_sorted_rows(
            encoded_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
        ),
        [(doc_id, *compute_checksums(text)) for doc_id, text in texts],
    )
    assert_same_rows(
        collect_sorted_rows(decode_documents(encoded_df, tokenizer)), texts
    )


def test_decodes_null_token_lists_and_partial_utf8(spark, tokenizer, library):
    rows = [(1, None), (2, [library.encode_single_token("é".encode()[:1])])]
    encoded_df = make_dataframe(spark, "doc_id bigint, token_ids array<int>", rows)
    assert collect_sorted_rows(decode_documents(encoded_df, tokenizer)) == [
        (1, ""),
        (2, "�"),
    ]


def test_rejects_unknown_ids_and_incomplete_vocabularies(tokenizer):
    for unknown_id in (10**6, -1, None):
        with pytest.raises(IndexError):
            tokenizer.decode(pa.array([[1, unknown_id]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
