"""Compute 64-bit hashes of the words and word n-grams in a batch of texts.

Words are delimited by the ASCII whitespace characters ``[\\x20\\x09-\\x0D]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rackgauge.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, span_hashes


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch. ``offsets`` holds the word count before each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, fold_case: bool = False) -> Ragged:
        """Hash each word, lowercasing ASCII letters first if ``fold_case`` is set."""
        data = self.data
        if fold_case:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        return Ragged(
            span_hashes(data, self.starts, self.ends - self.starts), self.offsets
        )


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def find_words(texts: pa.Array | pa.ChunkedArray) -> WordSpans:
    batch = Ragged.from_binary(texts)
    in_word = ~is_white_space(batch.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[batch.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(batch.values, starts, ends, np.searchsorted(starts, batch.offsets))


def hash_ngrams(words: Ragged, size: int) -> Ragged:
    """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
    combined = words.values.copy()
    shifted = words.values
    last_word_indices = words.offsets[1:][words.lengths > 0] - 1
    for _ in range(size - 1):
        shifted = np.roll(shifted, -1)
        shifted[last_word_indices] = 0
        combined *= GOLDEN_GAMMA
        combined += shifted
    return Ragged(mix64(combined), words.offsets)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Ragged:
    """Return the distinct hashes of each text's ``size``-word shingles, ignoring ASCII case.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    words = find_words(texts).hashes(fold_case=True)
    n_shingles = np.minimum(words.lengths, np.maximum(words.lengths - size + 1, 1))
    return hash_ngrams(words, size).cut(words.offsets[:-1], n_shingles).tally()[0]
