"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from duskline.llm import ragged

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored in order in a flat buffer.

    ``data`` holds the bytes of each word followed by one space. Word i begins at byte offset ``starts[i]``, and text t
    contains the words in ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return ragged.offsets_to_parent_indices(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the word count from each word to the end of its text, i.e. the longest n-gram starting there."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))

    def spelled(self) -> pa.BinaryArray:
        """Return the bytes of each word, including its trailing space."""
        return ragged.to_binary(self.data, self.starts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each word index range ``[starts[i], ends[i])``."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(
                self.starts[starts].tolist(),
                (self.starts[ends] - 1).tolist(),
                strict=True,
            )
        ]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word that depends only on its bytes."""
        lengths = np.diff(self.starts)
        weights = mix64(np.arange(1, lengths.max(initial=0) + 1))
        weighted = (
            weights[ragged.concat_ranges(np.zeros_like(lengths), lengths)] * self.data
        )
        return mix64(np.add.reduceat(weighted, self.starts[:-1]))


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> TokenizedTexts:
    """Split texts on runs of ASCII ``separators``, which must include the space. ``lower`` lowercases A-Z only."""
    table = bytes.maketrans(separators, b" " * len(separators))
    raw, offsets = ragged.from_binary(texts)
    delimited = np.insert(raw, offsets[1:], SPACE).tobytes()
    normalized = np.frombuffer(
        delimited.translate(table.lower() if lower else table), np.uint8
    )
    in_word = normalized != SPACE
    prev_in_word = np.roll(in_word, 1)
    data = normalized[in_word | prev_in_word]
    bounds = np.searchsorted(
        np.flatnonzero(in_word & ~prev_in_word), offsets + np.arange(len(offsets))
    )
    return TokenizedTexts(data, np.append(0, np.flatnonzero(data == SPACE) + 1), bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixing function."""
    state = values.astype(np.uint64)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute the rolling n-gram hash at each position. It is invalid where fewer than n words remain in the text."""
    rolling = word_hashes
    for shift in range(1, n):
        rolling = rolling * np.uint64(HASH_BASE) + np.roll(word_hashes, -shift)
    return mix64(rolling)
