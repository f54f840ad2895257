"""Standardise CSV files with inconsistent headers into a data directory that the disparity report can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duskline.frames import materialize_lookup
from duskline.functions.headers import USUAL_HEADERS, HeaderRules
from duskline.plans.load import load_text
from duskline.plans.report import (
    CONTEXT_TABLES,
    RECORDED_FIELDS,
    event_tables,
    with_origin,
)
from duskline.sources.files import read_delivery
from duskline.sources.sinks import write_chunks, write_tables
from duskline.sources.tables import read_table_or_empty


def harmonise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    header_rules: HeaderRules = USUAL_HEADERS,
) -> DataFrame:
    """Map every loaded record to the report schema, keeping values as raw strings, and return the records.

    ``dept_id`` is null unless the file name starts with an ID in the input ``departments`` table.

    Writes the standard tables ``incidents``, ``vehicle_stops``, ``force_reports`` and ``arrests``, plus copies of the
    context tables. ``field_headers`` records each file's header-to-field mapping, and ``file_audit`` records which
    files were skipped as duplicates or as unreadable.
    """
    raw_cells = load_text(read_delivery(spark, data_dir), output_dir)
    context_tables = {
        name: read_table_or_empty(spark, data_dir, name) for name in CONTEXT_TABLES
    }
    dept_ids_df = materialize_lookup(
        context_tables["departments"].selectExpr("dept_id AS known_id").distinct()
    )

    def resolve_department(chunk_df: DataFrame) -> DataFrame:
        joined_df = with_origin(chunk_df).join(
            dept_ids_df, col("dept_id") == col("known_id"), "left"
        )
        return joined_df.withColumn("dept_id", col("known_id")).drop("known_id")

    incidents = write_chunks(
        [*map(resolve_department, raw_cells.by_field(RECORDED_FIELDS, header_rules))],
        f"{output_dir}/incidents.parquet",
    )
    # Event tables require a non-null dept_id, so records without one appear only in the incidents table.
    tables = event_tables(incidents.filter("dept_id IS NOT NULL")) | context_tables
    audit_tables = {
        "field_headers": raw_cells.headers_taken(RECORDED_FIELDS, header_rules)
    }
    write_tables(
        {f"{name}.parquet": table for name, table in tables.items()} | audit_tables,
        output_dir,
    )
    return incidents
