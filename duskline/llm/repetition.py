"""Repetition quality filters based on the fraction of a text covered by duplicate lines and word n-grams.

N-grams are compared by rolling hash. An n-gram can repeat only if its (n - 1)-word prefix does, so each pass extends
only the positions that repeated in the previous pass. In typical prose, few candidates remain beyond trigrams.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from duskline.llm import ragged
from duskline.llm.batches import map_texts
from duskline.llm.words import HASH_BASE, TokenizedTexts, mix64, split_words

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
TOP_LENGTHS = range(2, 5)
DUPLICATE_LENGTHS = range(5, 11)

# Maximum allowed ratio for each repetition metric (Rae et al., 2021, table A1).
LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_chars": 0.20,
    "top_2gram_chars": 0.20,
    "top_3gram_chars": 0.18,
    "top_4gram_chars": 0.16,
    "dup_5gram_chars": 0.15,
    "dup_6gram_chars": 0.14,
    "dup_7gram_chars": 0.13,
    "dup_8gram_chars": 0.12,
    "dup_9gram_chars": 0.11,
    "dup_10gram_chars": 0.10,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def evaluate_repetition(
    documents: DataFrame,
    limits: Mapping[str, float] = LIMITS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, the ``COUNTS``, the ratios named in ``LIMITS`` and the filter results.

    Words are split on ASCII whitespace, and character counts are the code points within words. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words in all occurrences of repeated
    8-grams. The ``dup`` ratios exclude first occurrences. Each ``top`` ratio covers the most frequent repeated n-gram,
    with ties broken by highest coverage. Characters in overlapping n-grams are counted once.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or more than 30% repeated
    words. ``exceeded`` lists the ratios strictly above their limit. ``kept`` is true if both checks pass. Rows are
    processed independently.
    """
    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNTS), *(f"{name} double" for name in LIMITS)]
    )
    violations = (when(col(name) > limit, name) for name, limit in limits.items())
    check_columns = {
        "base_failed": expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
        "exceeded": array_compact(array(*violations).cast("array<string>")),
    }
    metrics_df = map_texts(documents, measure_texts, schema, keep).withColumns(
        check_columns
    )
    return metrics_df.withColumn("kept", expr("NOT base_failed AND size(exceeded) = 0"))


def measure_texts(texts: pa.Array) -> list[np.ndarray]:
    """Compute per-text metrics, returning one array for each name in ``COUNTS`` followed by ``LIMITS``."""
    lines = pc.split_pattern(texts, "\n")
    line_offsets = ragged.counts_to_offsets(lines.value_lengths().to_numpy())
    line_words = split_words(lines.flatten())
    words = TokenizedTexts(
        line_words.data, line_words.starts, line_words.bounds[line_offsets]
    )
    char_offsets = (
        words.starts
        - np.arange(len(words) + 1)
        - _counts_before(words.data & 0xC0 == 0x80, words.starts)
    )
    word_chars = np.diff(char_offsets[words.bounds])

    line_chars = np.diff(char_offsets[line_words.bounds])
    line_keys = (
        ragged.offsets_to_parent_indices(line_offsets) << 32
        | lines.flatten().dictionary_encode().indices.to_numpy()
    )
    is_duplicate = line_chars > 0
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    is_symbol = np.isin(range(256), list(SYMBOLS))[words.data]
    metrics = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": np.diff(_counts_before(is_symbol, words.starts[words.bounds])),
        "n_dup_lines": ragged.segment_sums(is_duplicate, line_offsets),
    }
    metrics["dup_line_share"] = metrics["n_dup_lines"] / np.maximum(
        ragged.segment_sums(line_chars > 0, line_offsets), 1
    )

    text_indices = words.owners()
    coverage = {
        "dup_line_chars": ragged.segment_sums(line_chars * is_duplicate, line_offsets)
    }
    for n, starts, is_first in _find_repeated_ngrams(words, text_indices):
        if n in TOP_LENGTHS:
            coverage[f"top_{n}gram_chars"] = _top_ngram_coverage(
                starts, is_first, n, char_offsets, text_indices, len(texts)
            )
        if n in DUPLICATE_LENGTHS:
            coverage[f"dup_{n}gram_chars"] = _ngram_coverage(
                starts[~is_first], n, char_offsets, words.bounds
            )
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = _ngram_coverage(
                starts, n, np.arange(len(words) + 1), words.bounds
            )
    metrics |= {
        name: chars / np.maximum(word_chars, 1) for name, chars in coverage.items()
    }
    return [metrics[name] for name in (*COUNTS, *LIMITS)]


def _counts_before(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.flatnonzero(mask), positions)


def _find_repeated_ngrams(
    words: TokenizedTexts, text_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start positions of n-grams repeated within their text and a first-occurrence mask.

    Start positions are grouped by n-gram and sorted in ascending order within each group.
    """
    word_hashes = mix64(
        words.spelled().dictionary_encode().indices.to_numpy()
        + (text_indices << 32)
        + 1
    )
    starts = np.arange(len(words))
    ngram_hashes = word_hashes
    remaining = words.remaining()
    for n in (*TOP_LENGTHS, *DUPLICATE_LENGTHS):
        in_bounds = remaining[starts] >= n
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * np.uint64(HASH_BASE) + word_hashes[starts + n - 1]
        )
        order = np.argsort(ngram_hashes, kind="stable")
        starts = starts[order]
        ngram_hashes = ngram_hashes[order]
        is_first = np.ones(len(starts) + 1, bool)
        is_first[1:-1] = ngram_hashes[1:] != ngram_hashes[:-1]
        is_repeated = ~(is_first[:-1] & is_first[1:])
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield n, starts, is_first[:-1][is_repeated]


def _ngram_coverage(
    ngram_starts: np.ndarray, n: int, prefix_sums: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the length covered per text by the n-grams at ``ngram_starts``, counting overlaps once."""
    starts = np.sort(ngram_starts)
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ragged.segment_sums(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, bounds)
    )


def _top_ngram_coverage(
    starts: np.ndarray,
    is_first: np.ndarray,
    n: int,
    char_offsets: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return the number of characters covered by each text's most frequent repeated n-gram."""
    ends = np.where(
        np.roll(is_first, -1), starts + n, np.minimum(starts + n, np.roll(starts, -1))
    )
    group_offsets = np.append(np.flatnonzero(is_first), len(starts))
    packed_keys = np.diff(group_offsets) << 32 | ragged.segment_sums(
        char_offsets[ends] - char_offsets[starts], group_offsets
    )
    max_keys = np.zeros(n_texts, np.int64)
    np.maximum.at(max_keys, text_indices[starts[is_first]], packed_keys)
    return max_keys & 0xFFFFFFFF
