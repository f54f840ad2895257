"""Single-pass mean, standard deviation and skewness of columns, and covariance of vectors."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from duskline.arrays import fold, to_matrix
from duskline.functions import sql
from duskline.functions.statistics import sample_skew
from duskline.operators.quantiles import unpivot_finite_values


@dataclass(frozen=True)
class ColumnMoments:
    """Count, mean, population standard deviation and bias-corrected skewness of a column's finite values, if defined."""

    count: int = 0
    mean: float | None = None
    sd: float | None = None
    skew: float | None = None


@dataclass(frozen=True)
class VectorMoments:
    """Count, mean, scatter matrix, sum of cubed deviations, minimum and maximum of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    cubes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> VectorMoments:
        """Compute the moments of a matrix's rows."""
        low, high = matrix.min(axis=0), matrix.max(axis=0)
        mean = matrix.mean(axis=0).clip(low, high)
        deviations = matrix - mean
        cubes = np.einsum("ni,ni->i", deviations * deviations, deviations)
        return cls(len(matrix), mean, deviations.T @ deviations, cubes, low, high)

    def merge(self, other: VectorMoments) -> VectorMoments:
        """Combine the moments of two sets (Pébay, 2008). Unlike power sums, this is numerically stable at any offset."""
        count = self.count + other.count
        delta = other.mean - self.mean
        self_weight = self.count / count
        other_weight = other.count / count
        scatter_diff = (
            self_weight * other.scatter.diagonal()
            - other_weight * self.scatter.diagonal()
        )
        return VectorMoments(
            count,
            self.mean + other_weight * delta,
            self.scatter
            + other.scatter
            + self.count * other_weight * np.outer(delta, delta),
            self.cubes
            + other.cubes
            + self.count * other_weight * (self_weight - other_weight) * delta**3
            + 3 * delta * scatter_diff,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def take(self, indices: Sequence[int]) -> VectorMoments:
        """Return the moments of the features at ``indices``."""
        scatter = self.scatter[np.ix_(indices, indices)]
        return VectorMoments(
            self.count,
            self.mean[indices],
            scatter,
            self.cubes[indices],
            self.low[indices],
            self.high[indices],
        )

    @property
    def skews(self) -> np.ndarray:
        """Bias-corrected skewness per feature; NaN for a constant feature or fewer than three vectors."""
        n = self.count if self.count > 2 else np.nan
        return (
            self.cubes
            / np.where(self.variances > 0, self.variances, np.nan) ** 1.5
            * np.sqrt(1 - 1 / n)
            / (n - 2)
        )

    @property
    def variances(self) -> np.ndarray:
        """Population variances; exactly 0 for a constant feature."""
        return self.scatter.diagonal() / max(self.count, 1)

    @property
    def correlations(self) -> np.ndarray:
        """Pearson correlations; NaN where either feature is constant."""
        scale = np.sqrt(np.where(self.variances > 0, self.scatter.diagonal(), np.nan))
        return self.scatter / np.outer(scale, scale)


def column_moments(
    df: DataFrame, expressions: Mapping[str, str]
) -> dict[str, ColumnMoments]:
    """Compute the moments of each named SQL expression."""
    aggregates = sql.to_named_columns(
        n="count(*)",
        mean="avg(value)",
        sd="stddev_pop(value)",
        skew=sample_skew("value"),
    )
    rows = (
        unpivot_finite_values(df, list(expressions.values()))
        .groupBy("series")
        .agg(*aggregates)
        .collect()
    )
    moments_by_series = {series: ColumnMoments(*moments) for series, *moments in rows}
    return {
        name: moments_by_series.get(i, ColumnMoments())
        for i, name in enumerate(expressions)
    }


def vector_moments(
    vectors: DataFrame,
    dims: int,
    transform: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> VectorMoments:
    """Compute the moments of ``features`` (``dims`` finite numbers per row) after applying ``transform`` to the matrix."""
    moment_fields = fold(
        vectors.select("features"),
        lambda batch: vars(VectorMoments.of(transform(to_matrix(batch["features"])))),
        lambda left, right: vars(VectorMoments(**left).merge(VectorMoments(**right))),
    )
    return (
        VectorMoments(**moment_fields)
        if moment_fields
        else replace(VectorMoments.of(transform(np.zeros((1, dims)))), count=0)
    )
