"""Benchmark contamination detection with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of shingles, ordered by corpus frequency. A matching document must contain the
whole set, so the prefix is just the rarest shingle, which serves as the join key. Length and position filters then prune
most candidates, and the rest are verified word for word. This keeps common phrases out of the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from duskline.arrays import to_batch
from duskline.frames import salted_join
from duskline.llm.batches import iter_text_slices
from duskline.llm.joins import row_key, anti_join_keys
from duskline.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    ngram_hashes,
    split_words,
)
from duskline.session import checkpoint

WINDOW_WORDS = 13
SHINGLE_WORDS = 4
MIN_HIT_PERCENT = 5
MIN_SIEVE_CELLS = 1 << 16
MAX_SIEVE_CELLS = 1 << 23
MAX_BROADCAST_BYTES = 32 << 20

# Blocked Bloom filter: a shingle's low hash bits select a 64-bit cell, and the fields at these offsets select four bits.
_BIT_FIELDS = (40, 46, 52, 58)

ShingleFilter = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray]]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's word overlap with the items (``item_id``, ``text``) of a benchmark of any size.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all of a shorter item; an item without words has none. A document
    word counts as a hit if it falls within an occurrence of a window.

    Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit``, the word ranges of the ``occurrences``, the sorted
    ``item_ids``, and ``contaminated``: whether there are hits and they cover at least ``min_hit_percent`` of the words.
    A null or empty text has no words and is clean. Duplicate documents each get a row, and duplicate items count once.
    An item with a null id still produces hits but is omitted from ``item_ids``.
    """
    windows = checkpoint(_build_benchmark_windows(benchmark, window_words))
    prefixes = checkpoint(_select_rarest_shingles(windows, documents))
    scanned = checkpoint(
        _scan_shingles(documents, _build_shingle_filter(prefixes), window_words)
    )

    probes = scanned.filter("shingle IS NOT NULL")
    n_bytes = prefixes.agg(
        expr(
            "sum(octet_length(phrase) + length(string(item_ids)) + 8 * size(item_ids) + 64)"
        )
    )
    if (n_bytes.first()[0] or 0) <= max_broadcast_bytes:
        candidates = probes.join(broadcast(prefixes), "shingle")
    else:
        candidates = salted_join(probes, prefixes, ["shingle"], salt_by="row_key")
    hits = (
        _verify_candidates(candidates)
        .groupBy("row_key")
        .agg(
            expr(
                "sort_array(collect_set(struct(start, start + n_window AS end))) AS occurrences"
            ),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
    )
    overlap = (
        scanned.filter("shingle IS NULL")
        .join(hits, "row_key", "left")
        .select(
            "row_key.doc_id",
            "row_key",
            "n_words",
            coalesce(_count_covered_words(col("occurrences")), lit(0)).alias("n_hit"),
            *(
                coalesce(name, array()).alias(name)
                for name in ("occurrences", "item_ids")
            ),
        )
    )
    return overlap.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return anti_join_keys(
        documents,
        find_contamination(documents, benchmark, **options).filter("contaminated"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window as a ``phrase`` of ``n_window`` words, with its ordered ``shingles`` and ``item_ids``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            words = _tokenize(texts)
            row_indices = words.owners()
            hashes = words.hashes()
            remaining = words.remaining()
            sizes = np.minimum(words.counts(), window_words)[row_indices]
            for size in np.unique(sizes).tolist():
                starts = np.flatnonzero((sizes == size) & (remaining >= size))
                n = min(size, SHINGLE_WORDS)
                shingles = ngram_hashes(hashes, n).view(np.int64)[
                    starts[:, None] + np.arange(size - n + 1)
                ]
                phrases = pa.array(words.phrases(starts, starts + size), pa.string())
                yield to_batch(
                    rows["item_id"].take(row_indices[starts]),
                    phrases,
                    sizes[starts],
                    shingles,
                )

    items = benchmark.select("item_id", "text")
    schema = _schema_with_first_column(
        items, "phrase string, n_window bigint, shingles array<bigint>"
    )
    by_window = items.mapInArrow(extract_windows, schema).groupBy(
        "phrase", "n_window", "shingles"
    )
    return by_window.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _select_rarest_shingles(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Select each window's least frequent ``shingle`` in the corpus, along with its ``offset`` in the window."""
    shingles = windows.select(
        "phrase", "n_window", posexplode("shingles").alias("offset", "shingle")
    )
    shingle_filter = _build_shingle_filter(shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_slices(batches):
            yield to_batch(
                *np.unique(shingle_filter(_tokenize(texts))[1], return_counts=True)
            )

    # Count benchmark windows too, so that a shingle shared by many items does not become the join key for all of them.
    partial_counts = documents.select("text").mapInArrow(
        count_shingles, "shingle bigint, n bigint"
    )
    counts = (
        partial_counts.union(shingles.select("shingle", lit(1)))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    with_counts = salted_join(shingles, counts, ["shingle"], salt_by="phrase")
    rarest = with_counts.groupBy("phrase").agg(
        F.min(struct("n", "shingle", "offset")).alias("rarest")
    )
    return windows.join(rarest, "phrase").select(
        "rarest.shingle", "rarest.offset", "phrase", "n_window", "item_ids"
    )


def _build_shingle_filter(shingles: DataFrame) -> ShingleFilter:
    """Build a function that returns the positions and hashes of possible ``shingles`` matches in tokenized texts.

    It uses a Bloom filter of at most ``MAX_SIEVE_CELLS`` cells. More shingles only raise the false positive rate.
    """
    count, lengths = shingles.agg(
        F.count("*"), collect_set(least("n_window", lit(SHINGLE_WORDS)))
    ).first()
    n_cells = min(max(1 << count.bit_length(), MIN_SIEVE_CELLS), MAX_SIEVE_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
        for shift in _BIT_FIELDS
    )
    cell_masks = (
        shingles.groupBy(expr(f"shingle & {n_cells - 1}"))
        .agg(expr(f"bit_or({mask_sql})"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    broadcast_cells = shingles.sparkSession.sparkContext.broadcast(cells)

    def find_matches(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = words.hashes()
        remaining = words.remaining()
        matches = [np.empty((2, 0), np.int64)]
        for n in lengths:
            hashes = ngram_hashes(word_hashes, n).view(np.int64)
            cell = broadcast_cells.value[hashes & (n_cells - 1)]
            is_match = remaining >= n
            for shift in _BIT_FIELDS:
                is_match &= cell >> (hashes >> shift & 63) & 1 == 1
            matches.append(np.stack([np.flatnonzero(is_match), hashes[is_match]]))
        positions, hashes = np.hstack(matches)
        return positions, hashes

    return find_matches


def _scan_shingles(
    documents: DataFrame, shingle_filter: ShingleFilter, window_words: int
) -> DataFrame:
    """Emit one row per document with a null ``shingle``, plus one per filter match with its ``position`` and ``context``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            words = _tokenize(texts)
            nulls = pa.nulls(len(texts), pa.int64())
            yield to_batch(
                rows["row_key"],
                words.counts(),
                nulls,
                nulls,
                nulls,
                nulls.cast(pa.string()),
            )
            positions, hashes = shingle_filter(words)
            row_indices = np.searchsorted(words.bounds, positions, "right") - 1
            low = words.bounds[row_indices]
            high = words.bounds[row_indices + 1]
            starts = np.maximum(positions - max(window_words - SHINGLE_WORDS, 0), low)
            contexts = pa.array(
                words.phrases(starts, np.minimum(positions + window_words, high)),
                pa.string(),
            )
            yield to_batch(
                rows["row_key"].take(row_indices),
                high - low,
                hashes,
                positions - low,
                starts - low,
                contexts,
            )

    keyed = documents.select(row_key().alias("row_key"), "text")
    columns_ddl = "n_words bigint, shingle bigint, position bigint, context_start bigint, context string"
    return keyed.mapInArrow(scan, _schema_with_first_column(keyed, columns_ddl))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose window fits within the document at ``start`` and matches it word for word."""
    aligned = candidates.filter("n_window <= n_words").withColumn(
        "start", expr("position - offset")
    )
    slice_sql = "slice(split(context, ' '), int(greatest(start - context_start, 0)) + 1, int(n_window))"
    return aligned.filter("start >= 0 AND start + n_window <= n_words").filter(
        f"array_join({slice_sql}, ' ') = phrase"
    )


def _count_covered_words(occurrences: Column) -> Column:
    """Count the words in the union of the ranges, which must be sorted by start."""

    def merge_range(acc: Column, occurrence: Column) -> Column:
        max_end = greatest(acc["reach"], occurrence["end"])
        newly_covered = max_end - greatest(acc["reach"], occurrence["start"])
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    return aggregate(
        occurrences, expr("struct(0L AS total, 0L AS reach)"), merge_range
    )["total"]


def _schema_with_first_column(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([df.schema[0], *StructType.fromDDL(columns_ddl)])
