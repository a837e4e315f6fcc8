"""Vectorized word tokenization and n-gram hashing for batches of texts, using flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stackwarden.llm.batches import lengths_to_offsets, to_python_list

# 2^64 divided by the golden ratio, the standard multiplier for hash mixing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words up to this many bytes use vectorized hashing. Longer ones are few relative to text size.
_SHORT_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: word `i` is `spellings[codes[i]]`, from text `owners[i]`."""

    spellings: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


class TokenSets(NamedTuple):
    """Flattened token sets: set `i` is `tokens[bounds[i]:bounds[i + 1]]`, in ascending order."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> "TokenSets":
        """Return the same sets, filtered to the tokens selected by `mask`."""
        indices = np.flatnonzero(mask)
        return TokenSets(self.tokens[indices], np.searchsorted(indices, self.bounds))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = codes != encoded.dictionary.index("").as_py()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary, codes[is_nonempty], text_indices, word_counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, to_python_list(strings.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(strings))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix bits bijectively, so that `mix_hashes(a) + b` is a hash of the sequence `a, b`."""
    return (hashes ^ (hashes >> np.uint64(29))) * _MULTIPLIER


def shingle_sets(texts: pa.Array, ngram_size: int) -> TokenSets:
    """Return the 64-bit hashes of each text's distinct word n-grams, after ASCII lowercasing.

    A text with fewer than `ngram_size` words yields one shingle of all its words. A text with no
    words yields none.
    """
    hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    sizes = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    offsets = lengths_to_offsets(sizes)

    # `ngrams[i]` is the hash of `length` words starting at word `i`, ignoring text boundaries.
    shingles = np.empty(offsets[-1], np.uint64)
    ngrams = hashes
    for length in range(1, ngram_size):
        short_text_indices = np.flatnonzero(word_counts == length)
        shingles[offsets[short_text_indices]] = ngrams[word_offsets[short_text_indices]]
        ngrams = mix_hashes(ngrams[:-1]) + hashes[length:]

    shingles = shingles.view(np.int64)
    ngrams = ngrams.view(np.int64)
    spans = np.column_stack([word_offsets[:-1], offsets[:-1], sizes])[
        word_counts >= ngram_size
    ]
    for word_start, shingle_start, size in spans.tolist():
        text_shingles = shingles[shingle_start : shingle_start + size]
        text_shingles[:] = ngrams[word_start : word_start + size]
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return TokenSets(shingles, offsets).where(is_first_occurrence)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the texts' offsets into those hashes.

    Word boundaries match `split_words`. Words are hashed directly from the buffer, eight bytes at
    a time, to avoid copying substrings.
    """
    encoded = to_python_list(
        pc.ascii_lower(texts).cast(pa.large_binary()).fill_null(b"")
    )
    buffer = b" ".join([b"", *encoded, b" " * 8])
    codes = np.frombuffer(buffer, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    hashes = lengths.view(np.uint64) * _MULTIPLIER
    pending = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        bits_past_end = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        chunk = uint64_windows[starts[pending] + offset] << bits_past_end
        hashes[pending] = mix_hashes(mix_hashes(hashes[pending] ^ chunk))
        pending = np.flatnonzero(lengths > offset + 8)
    long_words = zip(starts[pending].tolist(), lengths[pending].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(buffer[pos : pos + length])
        for pos, length in long_words
    )
    hashes[pending] = np.fromiter(digests, np.uint64, len(pending))

    padded_text_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    return hashes, np.searchsorted(starts, lengths_to_offsets(padded_text_lengths))
