"""Exact and approximate quantiles for many columns at once.

Spark's exact ``percentile`` collects every distinct value of a column in one task. This module finds ranks by iterative
histogram refinement instead: each pass counts values into a bounded number of bins, and the next pass subdivides only
the bins that contain a target rank. Integer-valued columns usually take one pass and continuous ones two to four.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx

from duskline.frames import create_local_df
from duskline.functions import sql

# The first pass uses log-scale bins, which need no known range and give each integer up to this value its own bin.
LOG_BINS_PER_UNIT = 2_048
# Later passes split each bracket into equal-width bins, using fewer bins when there are many brackets.
LINEAR_BINS = 8_192
MAX_TOTAL_LINEAR_BINS = 2_000_000


@dataclass(frozen=True)
class Quantiles:
    """The count and quantiles of a column's finite values. Each quantile is None if the count is zero."""

    count: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class _Bracket:
    """An inclusive range from ``low`` to ``high``, with the target value's zero-based ``rank`` within that range."""

    low: float
    high: float
    rank: int


@dataclass(frozen=True)
class _Histogram:
    """The minimum, maximum and count of each bin, in ascending order."""

    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def bracket(self, rank: int) -> _Bracket:
        """Return the bin containing the value at ``rank``."""
        cum_counts = self.counts.cumsum()
        i = np.searchsorted(cum_counts, rank, side="right")
        return _Bracket(
            float(self.lows[i]),
            float(self.highs[i]),
            int(rank - cum_counts[i] + self.counts[i]),
        )


def exact_quantiles(
    df: DataFrame, exprs: Mapping[str, str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles of each named SQL expression's finite values, interpolated at ``p * (n - 1)``."""
    log_bin = f"signum(value) * floor(log1p(abs(value)) * {LOG_BINS_PER_UNIT})"
    histograms = dict(
        zip(exprs, _compute_histograms(df, list(exprs.values()), log_bin), strict=True)
    )
    counts = {
        name: int(histogram.counts.sum()) for name, histogram in histograms.items()
    }
    brackets = {
        (name, rank): histograms[name].bracket(rank)
        for name, count in counts.items()
        if count
        for p in probabilities
        for rank in (math.floor(p * (count - 1)), math.ceil(p * (count - 1)))
    }
    while unresolved := {
        key: bracket for key, bracket in brackets.items() if bracket.low < bracket.high
    }:
        brackets |= _narrow_brackets(df, exprs, unresolved)

    def interpolate(name: str, position: float) -> float:
        lower = brackets[name, math.floor(position)].low
        upper = brackets[name, math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    return {
        name: Quantiles(
            count,
            tuple(
                interpolate(name, p * (count - 1)) if count else None
                for p in probabilities
            ),
        )
        for name, count in counts.items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return ``n_values`` and a ``quantiles`` array for each column's finite values, using single-pass sketches."""
    sketch = percentile_approx("value", list(probabilities), math.ceil(1 / rank_error))
    quantiles_df = (
        unpivot_finite_values(df, [sql.quoted(column) for column in columns])
        .groupBy("series")
        .agg(F.count("*").alias("n_values"), sketch.alias("quantiles"))
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "series int, column_name string"
    )
    return (
        names_df.join(quantiles_df, "series", "left")
        .fillna({"n_values": 0})
        .drop("series")
    )


def unpivot_finite_values(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Unpivot SQL expressions to one row per finite ``value``, with the expression index as ``series``.

    Aggregating in long format keeps the generated code small regardless of the number of columns.
    """
    array_df = df.selectExpr(f"{sql.double_array(exprs)} AS all_values")
    return array_df.selectExpr(
        "posexplode_outer(all_values) AS (series, value)"
    ).filter(sql.is_finite("value"))


def _narrow_brackets(
    df: DataFrame,
    exprs: Mapping[str, str],
    brackets: Mapping[tuple[str, int], _Bracket],
) -> dict[tuple[str, int], _Bracket]:
    """Narrow every bracket to one of its bins in a single scan. Ranks in the same bracket share a histogram."""
    keys_by_range = defaultdict(list)
    for key, bracket in brackets.items():
        keys_by_range[exprs[key[0]], bracket.low, bracket.high].append(key)
    in_range_exprs = [
        f"if({x} BETWEEN {sql.literal(low)} AND {sql.literal(high)}, {x}, NULL)"
        for x, low, high in keys_by_range
    ]
    lows = sql.array(sql.literal(low) for _, low, _ in keys_by_range)
    widths = sql.array(sql.literal(high - low) for _, low, high in keys_by_range)
    n_bins = min(LINEAR_BINS, 2 + MAX_TOTAL_LINEAR_BINS // len(keys_by_range))
    histograms = _compute_histograms(
        df,
        in_range_exprs,
        f"floor((value - {lows}[series]) / {widths}[series] * {n_bins})",
    )
    return {
        key: histogram.bracket(brackets[key].rank)
        for keys, histogram in zip(keys_by_range.values(), histograms, strict=True)
        for key in keys
    }


def _compute_histograms(
    df: DataFrame, exprs: Sequence[str], bin_expr: str
) -> list[_Histogram]:
    """Compute a histogram for each expression. ``bin_expr`` must be non-decreasing in ``value``."""
    if not exprs:
        return []
    bins = (
        unpivot_finite_values(df, exprs)
        .groupBy("series", expr(f"{bin_expr} AS bin"))
        .agg(*sql.to_named_columns(low="min(value)", high="max(value)", n="count(*)"))
        .toArrow()
        .sort_by("low")
    )
    series, lows, highs, counts = (
        bins[name].to_numpy() for name in ("series", "low", "high", "n")
    )
    return [
        _Histogram(lows[mask], highs[mask], counts[mask])
        for mask in (series == i for i in range(len(exprs)))
    ]
