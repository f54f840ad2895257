"""A quality classifier based on importance resampling (Xie et al., 2023).

Two bags of hashed n-grams model the target text and the whole corpus. A document's weight is its likelihood ratio under
the two models. Taking the top k log weights after adding Gumbel noise samples without replacement in proportion to the
weights (Kool et al., 2019). N-grams cover both words and word shapes, so that even a small target set can distinguish
prose from lists, all-caps text and repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit, log

from duskline.arrays import fold
from duskline.frames import with_running_total
from duskline.functions.statistics import SEED, uniform_draw
from duskline.llm import ragged
from duskline.llm.batches import map_texts, iter_text_slices
from duskline.llm.joins import unique_column_name
from duskline.llm.words import TokenizedTexts, ngram_hashes, mix64, split_words
from duskline.operators.sampling import mark_sample
from duskline.session import checkpoint

BUCKETS = 1 << 15
PRIOR_COUNT = 50
MAX_LABELLED = 200_000

# Fixed-point unit for log ratios, so that a text's sum does not depend on the other rows in its batch.
_LOG_UNIT = 2.0**-20
_NO_NGRAM = 2 * BUCKETS


@dataclass(frozen=True)
class ResampleResult:
    """Per-row resampling ``verdicts`` and the parameters needed to reproduce them in a single scan."""

    verdicts: DataFrame
    log_ratios: np.ndarray
    least_key: float
    seed: int

    def kept(self, documents: DataFrame) -> DataFrame:
        """Return the selected documents with all their columns. Recomputes the weights, which is cheaper than a join."""
        weight_col = unique_column_name(documents, "log_weight")
        weighted = _compute_log_weights(
            documents, self.log_ratios, weight_col, documents.columns
        )
        return weighted.filter(
            col(weight_col) + _gumbel_noise(self.seed) >= self.least_key
        ).drop(weight_col)


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labelled: int = MAX_LABELLED,
    seed: int = SEED,
) -> ResampleResult:
    """Select ``k`` documents that resemble those whose ``quality`` is 1 in ``labels``.

    The target model and the default for ``k`` use at most ``max_labelled`` labels, sampled by hash; the corpus model uses
    all documents. By default ``k`` is the number of documents above the weight threshold that best separates the labels,
    which filters out low-quality text. With no positive labels, all weights are equal and all documents are selected.

    The verdict columns are ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept``. A text without words has a null weight
    and is never kept. Noise is drawn per id, so duplicate rows tie; all rows that tie with the k-th are kept. Labels with
    a null id or quality are ignored, and conflicting labels resolve to the lowest quality.
    """
    labels_by_id = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        expr("bigint(doc_id) AS record_id")
    )
    sample = mark_sample(
        checkpoint(labels_by_id.agg(expr("min(quality) = 1 AS good"))),
        max_labelled,
        seed,
    )
    labelled = broadcast(
        sample.filter("sampled").selectExpr("record_id AS doc_id", "good")
    )
    log_ratios = _fit_log_ratios(
        documents.select("doc_id", "text").join(labelled, "doc_id", "left")
    )

    weighted = _compute_log_weights(documents, log_ratios, "log_weight", ["doc_id"])
    keyed = checkpoint(
        weighted.withColumn("gumbel_key", col("log_weight") + _gumbel_noise(seed))
    )
    eligible = keyed.filter("log_weight IS NOT NULL")
    if k is None:
        threshold = _find_weight_threshold(eligible.join(labelled, "doc_id"))
        k = eligible.filter(col("log_weight") > threshold).count()
    min_key = _kth_largest(eligible.select("gumbel_key"), k)
    verdicts = keyed.withColumn(
        "kept", coalesce(col("gumbel_key") >= min_key, lit(False))
    )
    return ResampleResult(verdicts, log_ratios, min_key, seed)


def _byte_kind(code: int) -> int:
    """Return a byte's class as a bit flag: lowercase or non-ASCII, uppercase, digit, prose punctuation, or other symbol."""
    char = chr(code)
    kinds = (
        code > 127 or char.islower(),
        char.isupper(),
        char.isdigit(),
        char in ".,;:?'\"()-",
        char != " ",
    )
    return 1 << kinds.index(True) if any(kinds) else 0


_BYTE_KINDS = np.array([_byte_kind(code) for code in range(256)], np.uint8)


def _iter_ngram_buckets(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the unigram and bigram starting at each word, first for words and then for word shapes."""
    word_hashes = words.hashes()
    kinds = _BYTE_KINDS[words.data]
    has_next = words.remaining() > 1
    first_pos = words.starts[:-1]
    last_pos = words.starts[1:] - 2
    shapes = np.minimum((last_pos - first_pos) // 4, 4) << 1 | has_next & (
        word_hashes == np.roll(word_hashes, -1)
    )
    for feature in (
        np.bitwise_or.reduceat(kinds, first_pos),
        kinds[first_pos],
        kinds[last_pos],
    ):
        shapes = shapes << 8 | feature
    for first_bucket, hashes in ((0, word_hashes), (BUCKETS, mix64(shapes))):
        yield first_bucket + (hashes.view(np.int64) & (BUCKETS - 1))
        yield np.where(
            has_next,
            first_bucket + (ngram_hashes(hashes, 2).view(np.int64) & (BUCKETS - 1)),
            _NO_NGRAM,
        )


def _fit_log_ratios(documents: DataFrame) -> np.ndarray:
    """Estimate each bucket's log ratio of target to corpus probability. A prior shrinks sparse buckets towards 0."""

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(2 * (_NO_NGRAM + 1), np.int64)
        for rows, texts in iter_text_slices([batch]):
            words = split_words(texts)
            is_positive = np.repeat(
                rows["good"].fill_null(False).to_numpy(zero_copy_only=False),
                words.counts(),
            )
            for buckets in _iter_ngram_buckets(words):
                counts += np.bincount(2 * buckets + is_positive, minlength=len(counts))
        return counts.reshape(-1, 2)[:_NO_NGRAM]

    counts = fold(documents.select("good", "text"), count_ngrams)
    if counts is None:
        return np.zeros(_NO_NGRAM + 1, np.int32)
    target, corpus = counts[:, 1], counts.sum(axis=1)
    expected = corpus * (target.sum() / max(corpus.sum(), 1))
    log_ratios = np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))
    return np.append(np.rint(log_ratios / _LOG_UNIT), 0).astype(np.int32)


def _compute_log_weights(
    documents: DataFrame, log_ratios: np.ndarray, weight_col: str, keep: Sequence[str]
) -> DataFrame:
    def score_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        totals = ragged.segment_sums(
            sum(log_ratios[buckets] for buckets in _iter_ngram_buckets(words)),
            words.bounds,
        )
        return [pa.array(totals * _LOG_UNIT, mask=words.counts() == 0)]

    return map_texts(documents, score_batch, f"{weight_col} double", keep)


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from a hash of the id, so that it is deterministic across reruns and task retries."""
    return -log(-log(expr(uniform_draw(seed, "'gumbel'", "doc_id"))))


def _find_weight_threshold(labelled: DataFrame) -> float:
    """Return the lowest log weight threshold that minimises classification errors on the labelled sample."""
    sample = (
        labelled.groupBy("doc_id", "good")
        .agg(F.min("log_weight").alias("log_weight"))
        .toArrow()
    )
    weights, inverse = np.unique(sample["log_weight"].to_numpy(), return_inverse=True)
    if not (is_positive := sample["good"].to_numpy()).any():
        return -np.inf
    errors = np.append(
        0, np.cumsum(np.bincount(inverse, np.where(is_positive, 1, -1)))
    )[:-1]
    return float(np.append(-np.inf, (weights[:-1] + weights[1:]) / 2)[errors.argmin()])


def _kth_largest(keys: DataFrame, k: int) -> float:
    """Return the smallest of the top ``k`` keys using a distributed sort, or infinity if there are none."""
    ranked = with_running_total(
        keys.groupBy("gumbel_key").count(), "rank", col("count"), [desc("gumbel_key")]
    )
    min_key = (
        ranked.filter(col("rank") - col("count") < k)
        .agg(F.min("gumbel_key"))
        .first()[0]
    )
    return np.inf if min_key is None else min_key
