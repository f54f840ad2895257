"""Schemas and readers for the standard Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duskline.frames import create_local_df
from duskline.sources.folders import exists

VECTOR_SIZE = 11
EVENT_TABLES = ("vehicle_stops", "force_reports", "arrests")

# ``incidents`` is omitted because its schema depends on the source files.
SCHEMAS = {
    "csv_files": "file_path string, content binary, received_at timestamp_ntz",
    "vehicle_stops": (
        "stop_id bigint, dept_id string, incident_date string, incident_year string, subject_race string, "
        "subject_gender string, incident_reason string, received_at timestamp_ntz"
    ),
    "force_reports": (
        "case_id bigint, dept_id string, incident_date string, subject_race string, subject_gender string, "
        "subject_age string, incident_reason string, location_latitude string, location_longitude string, "
        "officer_id bigint, officer_race string, reason_for_force string, type_of_force_used string, "
        "narrative string, received_at timestamp_ntz"
    ),
    "arrests": (
        "arrest_id bigint, dept_id string, incident_date string, subject_race string, subject_gender string, "
        "subject_age string, incident_reason string, location_latitude string, location_longitude string, "
        "received_at timestamp_ntz"
    ),
    "incident_vectors": "record_id bigint, features array<double>",
    "start_centres": "centre_id bigint, features array<double>",
    "departments": (
        "dept_id string, city string, latitude double, longitude double, time_zone string, poverty_pct double, "
        "median_income double, unemployment_pct double, college_pct double"
    ),
    "population_shares": "dept_id string, race string, pop_pct double",
    "office_terms": "term_name string, start_year int, end_year int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return exists(spark, f"{data_dir}/{name}.parquet")


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it does not exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_local_df(spark, [], SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing columns and failed casts become null."""
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    source_exprs = dict.fromkeys(types, "NULL") | {name: name for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({source_exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in types.items()
        )
    )
