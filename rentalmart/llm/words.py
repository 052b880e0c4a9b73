"""Tokenize batches of texts on ASCII whitespace and hash their word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from rentalmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    mix_bits,
    span_indices,
)


class WordSpans:
    """Word boundaries for a batch of texts.

    Word `i` is `data[starts[i]:stops[i]]`, and text `t` contains the words in the range `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.text_offsets = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._in_word[1:] != self._in_word[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.stops = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the two 64-bit halves of each word's 128-bit hash."""
        words = binary_array(
            self.data[self._in_word], lengths_to_offsets(self.stops - self.starts)
        ).dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, words.dictionary.to_numpy(zero_copy_only=False))
        )
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        indices = words.indices.to_numpy()
        return high[indices], low[indices]


def window_starts(word_counts: np.ndarray, window_size: int) -> np.ndarray:
    """Return the starting word index of every window of `window_size` words that fits within a single text."""
    return span_indices(
        lengths_to_offsets(word_counts)[:-1],
        np.maximum(word_counts - window_size + 1, 0),
    )


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` words by repeatedly combining the hashes of two shorter windows."""
    hashes, current_size = word_hashes, 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[step:]
        hashes = mix_bits(combined)
        current_size = current_size + step
    return hashes
