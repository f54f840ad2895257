"""Data quality and sampling queries for the combined incident table and the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duskline.frames import with_columns_evaluated_once
from duskline.functions.text import to_local_time
from duskline.operators import (
    cleaning,
    departments,
    disparity,
    encoding,
    profile,
    sampling,
)
from duskline.plans.prepare import write_profile
from duskline.queries.inputs import read_events
from duskline.session import new_folder_path
from duskline.sources.tables import EVENT_TABLES, read_table

SAMPLE_SIZE = 5_000


def profile_incidents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each column's type and missing rate, with the table size. Also write row counts per source file."""
    return write_profile(
        read_table(spark, data_dir, "incidents"),
        output_dir or new_folder_path(spark, "profile"),
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of missing columns with its frequency and most common source file."""
    return profile.profile_missing_patterns(read_table(spark, data_dir, "incidents"))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role in feature engineering and whether it is a protected demographic attribute."""
    return profile.column_roles(read_table(spark, data_dir, "incidents"))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's approximate distinct count and the encoder suited to that cardinality."""
    incidents = read_table(spark, data_dir, "incidents")
    return encoding.estimate_encoders(incidents, profile.string_columns(incidents))


def classify_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's incident type, city, record count and rank by record count."""
    sources = departments.source_summaries(read_table(spark, data_dir, "incidents"))
    return departments.rank_sources(sources, read_table(spark, data_dir, "departments"))


def dedupe_rows_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records on all columns except ``record_id``."""
    return cleaning.collapse_copies(
        read_table(spark, data_dir, "incidents"), shown=["source_file"]
    )


def normalise_race_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each record's race and flag values filled from the misspelt ``subject_ract`` column."""
    incidents = read_table(spark, data_dir, "incidents")
    is_repaired = expr("subject_race IS NULL AND subject_ract IS NOT NULL AS repaired")
    return incidents.select(
        "record_id", cleaning.repaired_race(incidents).alias("race"), is_repaired
    )


def parse_incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse department-specific date formats into a local timestamp, year and parse status for each record."""
    incidents = read_table(spark, data_dir, "incidents")
    return with_columns_evaluated_once(
        incidents, incident_at=to_local_time("incident_date")
    ).selectExpr(
        "record_id",
        "incident_at",
        "year(incident_at) AS incident_year",
        "CASE WHEN incident_date IS NULL THEN 'missing' WHEN incident_at IS NULL THEN 'unreadable'"
        " ELSE 'parsed' END AS status",
    )


def union_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stops, force reports and arrests by column name, tagging each row with its source table."""
    events = read_events(spark, data_dir, *EVENT_TABLES)
    return events.select(
        *(
            "source_table",
            "stop_id",
            "case_id",
            "arrest_id",
            "dept_id",
            "incident_date",
            "incident_year",
        ),
        *(
            "subject_race",
            "subject_gender",
            "subject_age",
            "incident_reason",
            "location_latitude",
        ),
        *(
            "location_longitude",
            "officer_id",
            "officer_race",
            "reason_for_force",
            "type_of_force_used",
        ),
        *("narrative", "received_at"),
    )


def race_spelling_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise each race spelling in the event tables under two mappings, to show where they disagree."""
    return disparity.spelling_crosswalk(read_events(spark, data_dir, *EVENT_TABLES))


def sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records, flagging those in a deterministic uniform sample of exactly 5,000."""
    records = read_table(spark, data_dir, "incidents").select(
        "record_id", "source_file"
    )
    return sampling.mark_sample(records, SAMPLE_SIZE)


def sample_bootstrap_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw ten independent, deterministic 80% subsamples of the incident vectors."""
    return sampling.bootstrap_rounds(read_table(spark, data_dir, "incident_vectors"))
