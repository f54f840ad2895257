"""PII detection using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Regex, gazetteer and context labeling functions vote on candidate spans. Spark aggregates vote patterns across the
corpus, expectation-maximisation (EM) estimates each labeler's accuracy from their agreement, and the resulting soft
labels train a logistic regression classifier that also uses shape and context features. No manual labels are required.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    exp,
    expr,
    from_json,
    inline,
    lit,
    transform,
    xxhash64,
    zip_with,
)

from duskline.arrays import arrow_schema, to_matrix
from duskline.llm.batches import map_texts
from duskline.llm.pii_labelers import (
    CONTEXT_CHARS,
    CANDIDATE_PATTERNS,
    KINDS,
    LABELERS,
    Candidate,
    checksum,
    apply_labelers,
)
from duskline.operators.sampling import mark_sample
from duskline.session import checkpoint

FEATURE_BUCKETS = 1 << 11
MAX_TRAINING_PATTERNS = 100_000
PRIOR_VOTES, PRIOR_SHARE = 20, 1.0
EM_STEPS, TRAINING_STEPS = 100, 400
L2_PENALTY = 1.0

_CANDIDATE = "struct<kind: string, start: int, end: int, certain: boolean, votes: array<tinyint>, features: array<int>>"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier weights for the votes and hashed features."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    feature_weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the predicted probability that a candidate is PII."""
        weights = from_json(lit(str(self.feature_weights)), "array<double>")
        terms = concat(
            zip_with(
                candidate["votes"],
                lit(self.vote_weights),
                lambda vote, weight: vote * weight,
            ),
            transform(candidate["features"], lambda bucket: weights[bucket]),
        )
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit_span_model(
    documents: DataFrame, max_patterns: int = MAX_TRAINING_PATTERNS
) -> SpanModel:
    """Fit a model on the candidate spans of all documents, falling back to a prior-weighted vote if there are none.

    Labeler accuracies are estimated from all votes, which form at most 3 ** len(LABELERS) patterns. The classifier is
    trained on a hash-based sample of at most ``max_patterns`` distinct (votes, features) combinations. Counts are
    log-scaled so that a heavily duplicated span cannot dominate the fit.
    """
    candidates = _extract_candidates(documents, "found", keep=()).select(
        inline("found")
    )
    patterns = checkpoint(
        candidates.groupBy("votes", "features").agg(
            expr("ceil(log2(count(*) + 1)) AS weight")
        )
    )
    vote_counts = (
        patterns.groupBy("votes").agg(F.sum("weight")).orderBy("votes").toArrow()
    )
    accuracy = np.array(list(LABELERS.values()))
    weights = np.append(_logit(accuracy), np.zeros(FEATURE_BUCKETS))
    if vote_counts.num_rows:
        accuracy = estimate_reliabilities(
            to_matrix(vote_counts[0]), vote_counts[1].to_numpy(), accuracy
        )
        flagged = mark_sample(
            patterns.withColumn("record_id", xxhash64("votes", "features")),
            max_patterns,
        )
        sample = flagged.filter("sampled").toArrow().sort_by("record_id")
        weights = _train_classifier(
            to_matrix(sample[0]),
            to_matrix(sample[1]),
            sample[2].to_numpy(),
            _logit(accuracy),
        )
    reliabilities = {
        labeler.__name__: float(value)
        for labeler, value in zip(LABELERS, accuracy, strict=True)
    }
    return SpanModel(
        reliabilities,
        weights[: len(LABELERS)].tolist(),
        weights[len(LABELERS) :].tolist(),
    )


def find_pii(
    documents: DataFrame,
    model: SpanModel,
    threshold: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``pii``, an array of spans sorted by ``KINDS`` order and then start offset.

    Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability`` fields. Well-formed email and IP
    addresses, card numbers and international phone numbers are marked ``certain`` and always returned; other spans need
    a probability above ``threshold``. Spans may overlap. Null or empty text yields no spans. Rows are processed
    independently without a shuffle, so null and duplicate ids are preserved.
    """

    def score_candidate(candidate: Column) -> Column:
        return candidate.withField(
            "probability", model.probability(candidate)
        ).dropFields("votes", "features")

    accepted = F.filter(
        transform("pii", score_candidate),
        lambda span: span["certain"] | (span["probability"] > threshold),
    )
    return _extract_candidates(documents, "pii", keep).withColumn("pii", accepted)


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: np.ndarray,
    prior_share: float = PRIOR_SHARE,
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by running EM over vote patterns and their counts.

    The model assumes independent labelers, which holds only approximately. The weight of ``prior_accuracy`` therefore
    scales with the vote count, so a few correlated labelers cannot inflate each other's accuracy unchecked.
    """
    n_votes = counts @ np.abs(votes)
    prior_strength = PRIOR_VOTES + prior_share * n_votes
    accuracy = prior_accuracy
    for _ in range(EM_STEPS):
        posterior = _sigmoid(votes @ _logit(accuracy))
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        accuracy = (n_correct + prior_strength * prior_accuracy) / (
            n_votes + prior_strength
        )
    return accuracy


def _train_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    vote_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on the soft labels using Nesterov accelerated gradient with per-weight step sizes.

    Each example is duplicated with its votes zeroed, so shape and context features stay predictive when labelers
    abstain. The L2 penalty shrinks the weights towards those of the label model.
    """
    targets = np.tile(_sigmoid(votes @ vote_weights), 2)
    sample_weights = np.tile(counts, 2)
    votes, features = np.vstack([votes, np.zeros_like(votes)]).astype(float), np.vstack(
        [features, features]
    )

    def sum_per_weight(span_values: np.ndarray, vote_matrix: np.ndarray) -> np.ndarray:
        bucket_sums = np.bincount(
            features.ravel(), np.repeat(span_values, features.shape[1]), FEATURE_BUCKETS
        )
        return np.append(span_values @ vote_matrix, bucket_sums)

    curvature = (
        sum_per_weight(
            sample_weights * (np.abs(votes).sum(axis=1) + features.shape[1]) / 4,
            np.abs(votes),
        )
        + L2_PENALTY
    )
    weights = previous = initial = np.append(vote_weights, np.zeros(FEATURE_BUCKETS))
    for step in range(TRAINING_STEPS):
        lookahead = weights + step / (step + 3) * (weights - previous)
        vote_coefs, feature_coefs = np.split(lookahead, [len(vote_weights)])
        errors = sample_weights * (
            _sigmoid(votes @ vote_coefs + feature_coefs[features].sum(axis=1)) - targets
        )
        previous = weights
        weights = (
            lookahead
            - (sum_per_weight(errors, votes) + L2_PENALTY * (lookahead - initial))
            / curvature
        )
    return weights


def _extract_candidates(
    documents: DataFrame, output_col: str, keep: Sequence[str]
) -> DataFrame:
    """Extract candidate spans with their votes and features, prefiltering texts with the vectorised ``hint`` regexes."""

    def process_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_row = [[] for _ in range(len(texts))]
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(
                texts, "|".join(rule.hint for rule in CANDIDATE_PATTERNS)
            )
        )
        prefiltered = texts.take(row_indices)
        for rule in CANDIDATE_PATTERNS:
            matches_hint = pc.match_substring_regex(prefiltered, rule.hint)
            for row in row_indices.filter(matches_hint).to_pylist():
                text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
                for match in regex.finditer(rule.pattern, text):
                    start, end = match.span()
                    before = text[max(start - CONTEXT_CHARS, 0) : start]
                    after = text[end : end + CONTEXT_CHARS]
                    candidate = Candidate(rule.kind, match[0], before, after)
                    certain = rule.certain and checksum(candidate) > 0
                    spans_by_row[row].append(
                        (
                            rule.kind,
                            start,
                            end,
                            certain,
                            apply_labelers(candidate),
                            _extract_features(candidate),
                        )
                    )
        sorted_spans = [
            sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
            for spans in spans_by_row
        ]
        return [pa.array(sorted_spans, column_type)]

    schema = f"{output_col} array<{_CANDIDATE}>"
    column_type = arrow_schema(schema).types[0]
    return map_texts(documents, process_batch, schema, keep)


def _extract_features(candidate: Candidate) -> list[int]:
    """Return hashed feature indices for the kind, alone and crossed with shape, length, and left and right context."""

    def word_shape(text: str) -> str:
        return re.sub(r"\d+", "9", re.sub(r"[^\W\d]+", "a", text))

    kind, value, before, after = candidate
    features = (
        "",
        word_shape(value),
        min(len(value), 40),
        word_shape(before[-2:]),
        word_shape(after[:2]),
    )
    return [
        zlib.crc32(f"{kind} {i} {feature}".encode()) % FEATURE_BUCKETS
        for i, feature in enumerate(features)
    ]


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))
