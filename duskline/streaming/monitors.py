"""Streaming disparity metrics, missing-value rates and cluster assignments.

There is no watermark, because records arrive up to a year late and none may be dropped. State stays small regardless
of record volume: it holds only a few counters per department and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from duskline.frames import with_columns_evaluated_once
from duskline.functions import sql
from duskline.functions.text import to_local_time
from duskline.operators import disparity, kmeans, twilight
from duskline.operators.file_audit import KEY_FIELDS
from duskline.operators.profile import (
    DROP_MISSING_THRESHOLD,
    EMPTY_MISSING_THRESHOLD,
    FLAG_MISSING_THRESHOLD,
)
from duskline.streaming.tables import LiveTable

MONITORED_FIELDS = tuple(field.lower() for field in KEY_FIELDS)

# Exclusive lower bound on the missing rate for each band, from most to least severe.
MISSING_RATE_THRESHOLDS = {
    "empty": EMPTY_MISSING_THRESHOLD,
    "high": DROP_MISSING_THRESHOLD,
    "flag": FLAG_MISSING_THRESHOLD,
    "low": 0.0,
}


def monthly_disparity(
    stops: DataFrame, population: DataFrame, output_dir: str
) -> LiveTable:
    """Track each race's share of stops and disparity index, by department and event month."""
    month_expr = f"trunc(date({to_local_time('incident_date')}), 'month')"
    dated_stops = with_columns_evaluated_once(
        disparity.filter_known_race(stops), month_start=month_expr
    ).filter("month_start IS NOT NULL")
    shares = disparity.race_shares(
        dated_stops, ["dept_id", "month_start"], population
    ).filter("n_incidents > 0")
    keys = ["dept_id", "month_start", "race"]
    return LiveTable(
        shares.selectExpr(
            *keys, "n_incidents AS n_stops", "share_pct", "disparity_index"
        ),
        output_dir,
        keys,
    )


def missing_monitor(
    reports: DataFrame, output_dir: str, fields: Sequence[str] = MONITORED_FIELDS
) -> LiveTable:
    """Track the null rate of each report field, by department and month received."""
    null_counts = (
        f"named_struct('field', '{field}', 'n_missing', count_if({field} IS NULL))"
        for field in fields
    )
    monthly_counts = reports.groupBy(
        "dept_id", expr("trunc(date(received_at), 'month') AS month_start")
    ).agg(*sql.to_named_columns(n_reports="count(*)", gaps=sql.array(null_counts)))
    band_cases = (
        f"WHEN n_missing / n_reports > {sql.literal(threshold)} THEN '{band}'"
        for band, threshold in MISSING_RATE_THRESHOLDS.items()
    )
    keys = ["dept_id", "month_start", "field"]
    missing_rates = monthly_counts.select("*", inline("gaps")).selectExpr(
        *keys,
        "n_reports",
        "n_missing",
        "100 * n_missing / n_reports AS missing_pct",
        f"CASE {' '.join(band_cases)} ELSE 'complete' END AS band",
    )
    return LiveTable(missing_rates, output_dir, keys)


def twilight_counts(
    stops: DataFrame, departments: DataFrame, output_dir: str
) -> LiveTable:
    """Track each department's 2x2 contingency table of twilight stops, as input to ``twilight.darkness_test``."""
    aggregates = sql.to_named_columns(
        **twilight.TWO_BY_TWO, last_received_at="max(received_at)"
    )
    return LiveTable(
        twilight.twilight_stops(stops, departments).groupBy("dept_id").agg(*aggregates),
        output_dir,
        ["dept_id"],
    )


def cluster_labels(
    vectors: DataFrame, centres: kmeans.Centres, output_dir: str
) -> LiveTable:
    """Label each incoming vector with its nearest stored centre and distance, or nulls if the vector is invalid."""
    return LiveTable(
        kmeans.assign_to_centres(vectors, centres).select(
            "record_id", "cluster", "distance"
        ),
        output_dir,
    )
