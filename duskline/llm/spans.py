"""Column expressions for arrays of spans (``kind``, ``start``, ``end``), with end-exclusive code point offsets.

Each expression operates on a single row and runs in O(n log n) in the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_sort,
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating it only once even if it is used repeatedly or in nested lambdas."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (Hillis and Steele, 1986). 0 must be the identity element of ``combine``."""

    def step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as ``value``, ``start`` and ``end``.

    The pattern must never produce an empty match.
    """

    def build_match(value: Column, end: Column) -> Column:
        return struct(
            value.alias("value"), (end - length(value)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_match)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def as_spans(matches: Column, kind: str) -> Column:
    """Convert matches to spans of the given kind."""
    return transform(
        matches,
        lambda match: struct(
            lit(kind).alias("kind"),
            *(match[key].alias(key) for key in ("start", "end")),
        ),
    )


def by_start(left: Column, right: Column) -> Column:
    """Compare spans by start offset for ``array_sort``. The sort is stable, so ties keep their input order."""
    return left["start"] - right["start"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent spans with a single ``mask``. A null text stays null."""

    def build_redacted_text(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > prev_end),
                concat(substring(prev_end, span["start"]), lit(mask)),
            )

        return concat(
            array_join(transform(sorted_spans, mask_span), ""),
            substring(array_max(max_ends), size(chars)),
        )

    def redact(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        masked = let(
            split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: build_redacted_text(chars, sorted_spans, ends)
            ),
        )
        return when(size(sorted_spans) > 0, masked).otherwise(text)

    return let(array_sort(spans, by_start), redact)
