"""Data profiling for the combined incident table: column types, cardinality, missing values and how to handle them.

A value is missing if it is null or NaN. Empty strings and infinities do not count as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, inline, row_number, size

from duskline.functions import sql
from duskline.functions.statistics import most_frequent

IDENTITY_COLUMNS = ("record_id", "file_path")
SOURCE_COLUMN = "source_file"

# Column name substrings that identify coordinates and protected demographic fields.
COORDINATE_MARKERS = ("lat", "lon", "lng")
PROTECTED_MARKERS = ("race", "gender", "age", "ethnicity")

# Missing rates above which a column is treated as empty, is dropped unless protected, or gets a missing indicator.
EMPTY_MISSING_THRESHOLD = 0.80
DROP_MISSING_THRESHOLD = 0.25
FLAG_MISSING_THRESHOLD = 0.05

# A string column with at least this many distinct values is treated as free text.
MIN_TEXT_CARDINALITY = 500

# Allowed overrides for each inferred role.
ALTERNATIVE_ROLES = {"numeric": ("geo",), "geo": ("numeric",), "categorical": ("text",)}


@dataclass(frozen=True)
class MissingValueCounts:
    """Missing value counts per column, in schema order, plus the coordinate and known free-text columns."""

    n_rows: int
    n_missing: dict[str, int]
    coordinates: tuple[str, ...]
    free_text: tuple[str, ...] = ()

    def share(self, column: str) -> float:
        """Return the fraction of rows in which the column is missing."""
        return self.n_missing[column] / max(self.n_rows, 1)

    def action(self, column: str) -> str:
        """Return the missing value strategy. Coordinates are never dropped; demographic fields only if nearly empty."""
        missing_rate = self.share(column)
        if missing_rate <= DROP_MISSING_THRESHOLD:
            return (
                "flag"
                if missing_rate > FLAG_MISSING_THRESHOLD
                else "impute" if missing_rate > 0 else "complete"
            )
        if column in self.coordinates:
            return "exempt"
        if missing_rate > EMPTY_MISSING_THRESHOLD:
            return "drop_empty"
        return "protected" if is_protected(column) else "drop"

    @property
    def dropped(self) -> list[str]:
        return [
            column
            for column in self.n_missing
            if self.action(column) in ("drop", "drop_empty")
        ]

    @property
    def flagged(self) -> list[str]:
        return [column for column in self.n_missing if self.action(column) == "flag"]


def data_columns(incidents: DataFrame) -> list[str]:
    """Return all columns except the record identifiers."""
    return [name for name in incidents.columns if name not in IDENTITY_COLUMNS]


def numeric_columns(incidents: DataFrame) -> list[str]:
    """Return the double columns, both measures and coordinates."""
    return [name for name, dtype in incidents.dtypes if dtype == "double"]


def coordinate_columns(
    incidents: DataFrame, coordinates: Sequence[str] | None = None
) -> list[str]:
    """Return the numeric columns listed in ``coordinates``, defaulting to those named like a latitude or longitude."""
    if coordinates is not None:
        return [name for name in numeric_columns(incidents) if name in coordinates]
    return [
        name
        for name in numeric_columns(incidents)
        if any(marker in name.lower() for marker in COORDINATE_MARKERS)
    ]


def measure_columns(
    incidents: DataFrame, coordinates: Sequence[str] | None = None
) -> list[str]:
    """Return the numeric columns that are not coordinates."""
    coordinate_cols = coordinate_columns(incidents, coordinates)
    return [name for name in numeric_columns(incidents) if name not in coordinate_cols]


def string_columns(incidents: DataFrame) -> list[str]:
    """Return the string columns, excluding provenance columns."""
    provenance_cols = (*IDENTITY_COLUMNS, SOURCE_COLUMN)
    return [
        name
        for name, dtype in incidents.dtypes
        if dtype == "string" and name not in provenance_cols
    ]


def is_protected(column: str) -> bool:
    """Return whether the column name suggests a protected demographic field."""
    return any(marker in column.lower() for marker in PROTECTED_MARKERS)


def missing_conditions(incidents: DataFrame) -> dict[str, str]:
    """Map each data column to a SQL predicate that is true when its value is missing."""
    numeric_cols = set(numeric_columns(incidents))
    return {
        name: (
            "({0} IS NULL OR isnan({0}))" if name in numeric_cols else "({0} IS NULL)"
        ).format(sql.quoted(name))
        for name in data_columns(incidents)
    }


def count_missing_values(
    incidents: DataFrame,
    coordinates: Sequence[str] | None = None,
    text_candidates: Sequence[str] = (),
) -> MissingValueCounts:
    """Count missing values per data column and detect free text among ``text_candidates`` in one pass."""
    conditions = missing_conditions(incidents)
    n_rows, free_text, *counts = _screen_high_cardinality(
        incidents, text_candidates, list(conditions.values())
    )
    n_missing = {
        column: count or 0 for column, count in zip(conditions, counts, strict=True)
    }
    return MissingValueCounts(
        n_rows,
        n_missing,
        tuple(coordinate_columns(incidents, coordinates)),
        tuple(free_text),
    )


def count_missing_by_source(incidents: DataFrame) -> DataFrame:
    """Return ``n_records`` and an array of per-column missing counts for each source file."""
    counts = sql.array(
        f"sum(int({condition}))" for condition in missing_conditions(incidents).values()
    )
    return incidents.groupBy(SOURCE_COLUMN).agg(
        *sql.to_named_columns(n_records="count(*)", n_missing=counts)
    )


def profile_columns(incidents: DataFrame) -> DataFrame:
    """Return one row per data column with its type, missing value statistics and table-level counts."""
    columns = data_columns(incidents)
    numeric_cols = numeric_columns(incidents)
    profile_exprs = (
        f"named_struct('column_name', {sql.literal(column)},"
        f" 'kind', '{'numeric' if column in numeric_cols else 'categorical'}', 'n_missing', nvl(sum(n_missing[{i}]), 0))"
        for i, column in enumerate(columns)
    )
    totals_df = count_missing_by_source(incidents).agg(
        *sql.to_named_columns(
            n_rows="nvl(sum(n_records), 0)",
            n_sources="count(*)",
            described=sql.array(profile_exprs),
        )
    )
    return totals_df.select("*", inline("described")).selectExpr(
        "column_name",
        "kind",
        "n_missing",
        "try_divide(100 * n_missing, n_rows) AS missing_pct",
        "1 + size(filter(described, other -> other.n_missing > n_missing)) AS missing_rank",
        "n_rows",
        f"{len(numeric_cols)} AS n_numeric",
        f"{len(columns) - len(numeric_cols)} AS n_categorical",
        "n_sources",
    )


def rows_per_source(incidents: DataFrame) -> DataFrame:
    """Count the records from each source file."""
    return incidents.groupBy(SOURCE_COLUMN).agg(F.count("*").alias("n_records"))


def profile_missing_patterns(incidents: DataFrame) -> DataFrame:
    """Return each combination of missing columns with its frequency and most common source file."""
    conditions = missing_conditions(incidents)
    missing_mask = F.expr(
        "concat({}) AS marks".format(
            ", ".join(f"if({condition}, '1', '0')" for condition in conditions.values())
        )
    )
    patterns_df = (
        incidents.groupBy(missing_mask, SOURCE_COLUMN)
        .agg(F.count("*").alias("n"))
        .groupBy("marks")
        .agg(
            *sql.to_named_columns(
                n_records="sum(n)",
                n_sources="count(*)",
                top_source=most_frequent(SOURCE_COLUMN, "n"),
            )
        )
    )
    missing_cols = F.expr(
        f"filter({sql.string_array(conditions)}, (name, i) -> substr(marks, i + 1, 1) = '1')"
    )
    return patterns_df.select(
        array_join(missing_cols, ",").alias("pattern"),
        size(missing_cols).alias("n_columns"),
        "n_records",
        (100 * col("n_records") / incidents.agg(F.count("*")).scalar()).alias(
            "share_pct"
        ),
        "n_sources",
        "top_source",
    )


def column_roles(incidents: DataFrame) -> DataFrame:
    """Infer each data column's feature engineering role from its type, name and exact cardinality."""
    numeric_cols = numeric_columns(incidents)
    coordinate_cols = coordinate_columns(incidents)
    string_cols = [
        column for column in data_columns(incidents) if column not in numeric_cols
    ]
    count_exprs = (f"count_if(series = {i})" for i in range(len(string_cols)))
    values_df = unpivot_string_columns(incidents, string_cols).selectExpr(
        "series", f"{compact_key_sql('value')} AS value"
    )
    cardinality_df = values_df.distinct().agg(
        *sql.to_named_columns(counts=sql.array(count_exprs))
    )

    def build_role_struct(column: str) -> str:
        n_distinct = (
            f"counts[{string_cols.index(column)}]"
            if column in string_cols
            else "bigint(NULL)"
        )
        role = f"if({n_distinct} < {MIN_TEXT_CARDINALITY}, 'categorical', 'text')"
        if column in numeric_cols:
            role = "'geo'" if column in coordinate_cols else "'numeric'"
        elif column == SOURCE_COLUMN:
            role = "'source'"
        return (
            f"named_struct('column_name', {sql.literal(column)}, 'role', {role},"
            f" 'n_distinct', {n_distinct}, 'is_protected', {is_protected(column)})"
        )

    return cardinality_df.selectExpr(
        f"inline({sql.array(map(build_role_struct, data_columns(incidents)))})"
    )


def infer_roles(incidents: DataFrame, categorical: Sequence[str]) -> dict[str, str]:
    """Assign roles to double and string columns as ``column_roles`` does, given the ``categorical`` columns."""
    roles = {SOURCE_COLUMN: "source"} | dict.fromkeys(string_columns(incidents), "text")
    roles |= dict.fromkeys(categorical, "categorical")
    roles |= dict.fromkeys(measure_columns(incidents), "numeric") | dict.fromkeys(
        coordinate_columns(incidents), "geo"
    )
    return {
        column: roles[column] for column in data_columns(incidents) if column in roles
    }


def override_roles(
    inferred: Mapping[str, str], overrides: Mapping[str, str]
) -> dict[str, str]:
    """Apply role overrides by case-insensitive column name. Raises ``ValueError`` for an invalid column or role."""
    columns = {column.lower(): column for column in inferred}
    roles = dict(inferred)
    for name, role in overrides.items():
        if (column := columns.get(name.lower())) is None:
            raise ValueError(
                f"There is no double or string column {name} to make {role}."
            )
        if role not in (
            allowed_roles := (
                inferred[column],
                *ALTERNATIVE_ROLES.get(inferred[column], ()),
            )
        ):
            raise ValueError(
                f"{column} can be {' or '.join(allowed_roles)}, but not {role}."
            )
        roles[column] = role
    return roles


def count_levels(
    incidents: DataFrame,
    columns: Sequence[str],
    condition: str = "true",
    free_text: Sequence[str] | None = None,
) -> dict[str, dict[str, int]]:
    """Return value counts for the categorical ``columns`` over rows matching ``condition``, in code point order.

    Cardinality is measured over all rows. Obvious free-text columns are excluded first, so long strings are neither
    shuffled nor collected. This takes an extra pass unless ``free_text`` is provided.
    """
    if not columns:
        return {}
    if free_text is None:
        free_text = _screen_high_cardinality(incidents, columns)[1]
    candidates = [column for column in columns if column not in free_text]
    level_counts_df = (
        unpivot_string_columns(incidents, candidates, f"{condition} AS is_counted")
        .groupBy("series", "value")
        .agg(count_if("is_counted").alias("n"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("series").orderBy("value"))
        )
        .filter(col("place") <= MIN_TEXT_CARDINALITY)
    )
    level_counts: dict[str, dict[str, int]] = {column: {} for column in candidates}
    for series, value, n, _ in sorted(level_counts_df.collect()):
        level_counts[candidates[series]][value] = n
    return {
        column: {level: n for level, n in counts.items() if n}
        for column, counts in level_counts.items()
        if len(counts) < MIN_TEXT_CARDINALITY
    }


def compact_key_sql(expr: str) -> str:
    """Build SQL for a key that is cheap to shuffle: the string itself if short, otherwise its SHA-256 digest."""
    return f"if(octet_length({expr}) < 64, {expr}, sha2({expr}, 256))"


def unpivot_string_columns(
    incidents: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Unpivot string columns to one row per non-null ``value``, with the column index as ``series``."""
    array_expr = f"CAST({sql.array(map(sql.quoted, columns))} AS array<string>)"
    return incidents.selectExpr(
        f"posexplode_outer({array_expr}) AS (series, value)", *extra_exprs
    ).filter("value IS NOT NULL")


def _screen_high_cardinality(
    incidents: DataFrame, columns: Sequence[str], conditions: Sequence[str] = ()
) -> tuple:
    """Return the row count, the columns detected as high-cardinality, and the number of rows matching each condition.

    Detection counts occupied hash buckets, a lower bound on cardinality. Spark evaluates bitmap aggregate arguments
    without codegen, so they are projected first.
    """
    projections = {
        f"test_{i}": f"int({condition})" for i, condition in enumerate(conditions)
    }
    free_text_exprs = []
    count_exprs = [f"sum({name})" for name in projections]
    for i, name in enumerate(columns):
        quoted_col = sql.quoted(name)
        n_occupied = f"bitmap_count(bitmap_construct_agg(bucket_{i}))"
        projections[f"bucket_{i}"] = (
            f"nvl2({quoted_col}, pmod(xxhash64({quoted_col}), {4 * MIN_TEXT_CARDINALITY}), NULL)"
        )
        free_text_exprs.append(
            f"if({n_occupied} >= {MIN_TEXT_CARDINALITY}, {sql.literal(name)}, NULL)"
        )
    free_text = f"array_compact(CAST({sql.array(free_text_exprs)} AS array<string>))"
    return (
        incidents.select(*sql.to_named_columns(**projections))
        .selectExpr("count(*)", free_text, *count_exprs)
        .first()
    )
