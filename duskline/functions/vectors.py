"""SQL expressions over the ``features`` array column, evaluated in the JVM for both batch and streaming queries."""

from __future__ import annotations

from collections.abc import Iterable

from duskline.functions import sql


def is_valid_vector(n_dims: int) -> str:
    """Return true if ``features`` has exactly ``n_dims`` elements, all finite; otherwise false or null."""
    # array_max treats NaN as the largest value, and array_contains returns null if there is a null and no match.
    return (
        f"array_size(features) = {n_dims} AND array_max(features) < double('inf')"
        " AND NOT array_contains(features, double('-inf'))"
    )


def squared_distance(point: Iterable[float]) -> str:
    """Build SQL for the squared Euclidean distance from ``features`` to a fixed point."""
    return " + ".join(
        f"pow(get(features, {i}) - {sql.literal(float(x))}, 2)"
        for i, x in enumerate(point)
    )


def project_onto_axis(origin: Iterable[float], axis: Iterable[float]) -> str:
    """Build SQL for the scalar projection of ``features`` onto a unit ``axis`` through ``origin``."""
    return " + ".join(
        f"(get(features, {i}) - {sql.literal(float(offset))}) * {sql.literal(float(loading))}"
        for i, (offset, loading) in enumerate(zip(origin, axis, strict=True))
    )


def mean_vector(n_dims: int) -> str:
    """Build an aggregate for the mean of ``features``, clamped to [min, max] so it is exact for identical vectors."""
    elements = (f"get(features, {i})" for i in range(n_dims))
    return sql.array(f"greatest(min({x}), least(max({x}), avg({x})))" for x in elements)
