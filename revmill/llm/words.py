"""Vectorized word splitting and shingling for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from revmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
    mix_hash64,
    to_bytes_list,
)

# Word separator sets: ASCII whitespace, and all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded texts, where ``codes`` index into a vocabulary of distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        """Dictionary-encode a flat array of words, with ``offsets`` delimiting each text."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def distinct(self) -> list[bytes]:
        """Return the vocabulary as a list."""
        return to_bytes_list(self.vocabulary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order. Hashes are stable across tasks."""
        return hash_strings(self.distinct())[self.codes]


def hash_strings(strings: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def split_words(texts: pa.Array, separators: bytes) -> EncodedWords:
    """Lowercase A-Z and split texts on separator bytes. A null text yields no words."""
    data, offsets = to_ragged_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return split_runs(lowercased, offsets, ~is_any_of(lowercased, separators))


def split_runs(
    data: np.ndarray, offsets: np.ndarray, byte_classes: np.ndarray
) -> EncodedWords:
    """Split each text into words, one per run of same-class bytes, dropping runs of class 0."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    in_word = byte_classes.astype(bool, copy=False)
    is_word = in_word[run_offsets[:-1]]
    words = to_binary_array(data, run_offsets).filter(pa.array(is_word))
    return EncodedWords.of(words, np.searchsorted(run_offsets[:-1][is_word], offsets))


def hash_sequences(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``size`` consecutive values at each start index."""
    hashes = np.full(len(starts), size, np.uint64)
    for offset in range(size):
        hashes = mix_hash64(hashes + values[starts + offset])
    return hashes


def ngram_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``size``-word n-gram in a text, and the count per text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def build_shingle_sets(words: EncodedWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a ragged array of ascending 64-bit hashes.

    A text with fewer than ``size`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = words.hashes()
    lengths = np.diff(words.bounds)
    starts, counts = ngram_starts(words.bounds, size)
    hashes = hash_sequences(word_hashes, starts, size)
    for length in range(1, size):
        short_rows = np.flatnonzero(lengths == length)
        text_hashes = hash_sequences(word_hashes, words.bounds[short_rows], length)
        hashes = np.insert(hashes, lengths_to_offsets(counts)[short_rows], text_hashes)
        counts[short_rows] = 1
    offsets = lengths_to_offsets(counts)
    for row in np.split(hashes, offsets[1:-1]):
        row.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
