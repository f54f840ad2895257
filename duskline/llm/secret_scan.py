"""Secret detection using regex patterns and Shannon entropy, implemented in pure Spark SQL without a shuffle."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

from duskline.llm.joins import unique_column_name
from duskline.llm.spans import as_spans, by_start, let, find_matches, redact_spans

PATTERN_KINDS = ("assign", "access", "hex")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"

ALPHABET = string.digits + string.ascii_letters + "+/_-"
WINDOW = 20
CANDIDATE = f"[A-Za-z0-9+/_-]{{{WINDOW},}}"

# Entropy thresholds (bits per character) by character class, narrowest first. About 95% of random windows reach them.
CLASS_THRESHOLDS = {
    "[0-9a-f]+|[0-9A-F]+": 3.0,
    "[0-9a-z]+|[0-9A-Z]+": 3.5,
    "[A-Za-z0-9+/_-]+": 3.75,
}

# Known high-entropy false positives. Patterns match anywhere in a candidate unless anchored.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[0-9]++(?![A-Za-z])|[-_/+](?:[a-zA-Z](?![a-zA-Z]))?)++$",  # words, paths
    r"^(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",  # placeholders
    r"(?i)0123456789|1234567890|abcdefghij|qwertyuiop",  # sequences
)

MASK = "[SECRET]"


def find_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Add or replace a ``secrets`` column containing the spans detected in ``text``.

    Null or empty text yields no spans. Rows are processed independently, so null and duplicate ids are preserved.
    """
    return documents.withColumn("secrets", secret_spans(col("text"), allow_list))


def redact_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, mask: str = MASK
) -> DataFrame:
    """Mask secrets in ``text``, keeping all rows and columns. Update ``n_chars``, if present, where the text changed."""
    text = col("text")
    temp_col = unique_column_name(documents, "clean_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in documents.columns:
        updates["n_chars"] = when(col(temp_col) != text, length(temp_col)).otherwise(
            col("n_chars")
        )
    redacted = documents.withColumn(
        temp_col, redact_spans(text, secret_spans(text, allow_list), mask)
    )
    return redacted.withColumns(updates).drop(temp_col)


def secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return secret spans sorted by start offset, with ties ordered by kind: assign, access, hex, entropy.

    The first three kinds are full regex matches and are never suppressed. An ``entropy`` span is a run of token
    characters in which some window reaches the threshold for the run's character class, unless ``allow_list`` matches it.
    """

    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT, 2)) >= MIN_ASSIGNED_CHARS
        )

    def is_high_entropy_secret(match: Column) -> Column:
        value = match["value"]
        is_allowed = reduce(
            lambda acc, pattern: acc | value.rlike(pattern), allow_list, lit(False)
        )
        threshold = coalesce(
            *(
                when(value.rlike(f"^(?:{pattern})$"), bits)
                for pattern, bits in CLASS_THRESHOLDS.items()
            )
        )
        return ~is_allowed & (max_window_entropy(value) >= threshold)

    assignments = find_matches(
        when(text.contains("=") | text.contains(":"), text), ASSIGNMENT
    )
    spans = concat(
        as_spans(F.filter(assignments, meets_min_length), "assign"),
        as_spans(find_matches(when(text.contains("AKIA"), text), ACCESS_KEY), "access"),
        as_spans(find_matches(text, HEX_RUN), "hex"),
        as_spans(
            F.filter(find_matches(text, CANDIDATE), is_high_entropy_secret), "entropy"
        ),
    )
    return array_sort(spans, by_start)


def max_window_entropy(value: Column, window_size: int = WINDOW) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string over ``ALPHABET``.

    The entropy is log2(window_size) - S / window_size, where S is the sum of c * log2(c) over the character counts. Each
    step changes at most two counts, so S is updated incrementally. Strings shorter than the window yield null.
    """

    def sum_delta(count: Column) -> Column:
        """Return the increase in S when a character count goes from ``count`` to ``count + 1``."""
        return lit(
            [
                (c + 1) * math.log2(c + 1) - c * math.log2(max(c, 1))
                for c in range(window_size + 1)
            ]
        )[count]

    def min_window_sum(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            incoming = codes[i]
            outgoing = coalesce(get(codes, i - window_size), lit(-1))
            counts = state["counts"]
            decrement = when(
                outgoing >= 0,
                sum_delta(counts[outgoing] - (outgoing != incoming).cast("int")),
            ).otherwise(0.0)
            total = state["total"] + sum_delta(counts[incoming]) - decrement
            new_counts = transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            min_total = least(state["least"], when(i >= window_size - 1, total))
            return struct(
                new_counts.alias("counts"),
                total.alias("total"),
                min_total.alias("least"),
            )

        initial_state = expr(
            f"struct(array_repeat(0, {len(ALPHABET) + 1}) AS counts, 0D AS total, double(NULL) AS least)"
        )
        return aggregate(transform(codes, lambda _, i: i), initial_state, slide_window)[
            "least"
        ]

    codes = transform(split(value, ""), lambda char: position(char, lit(ALPHABET)))
    return F.round(math.log2(window_size) - let(codes, min_window_sum) / window_size, 9)
