"""Queries that discover, audit and load the raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskline.frames import union_all
from duskline.functions.headers import HeaderRules
from duskline.operators import file_audit
from duskline.plans.harmonise import harmonise
from duskline.plans.load import load_incidents
from duskline.session import new_folder_path
from duskline.sources.csv_records import Sheets, parse_files
from duskline.sources.files import csv_files, discover, mark_copies, read_delivery
from duskline.sources.pieces import with_digest

# Columns and types guaranteed to be available to downstream jobs.
CORE_FIELDS = {
    "INCIDENT_NUMBER": "string",
    "INCIDENT_DATE": "string",
    "SUBJECT_RACE": "string",
    "SUBJECT_GENDER": "string",
    "INCIDENT_REASON": "string",
    "NARRATIVE": "string",
    "SUBJECT_AGE": "double",
    "OFFICER_COUNT": "double",
    "LOCATION_LATITUDE": "double",
    "LOCATION_LONGITUDE": "double",
}

HARMONISED_FIELDS = (
    *(
        "subject_race",
        "subject_gender",
        "officer_race",
        "incident_year",
        "location_latitude",
        "location_longitude",
    ),
    *("incident_date", "incident_reason", "reason_for_force", "type_of_force_used"),
)
# OFFICER_YEARS_ON_FORCE is an officer's length of service, so it must not be mapped to incident_year.
SOURCE_HEADER_RULES = HeaderRules(
    barred={"incident_year": (r"^OFFICER_YEARS_ON_FORCE\z",)}, by_substring=True
)


def discover_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files, flagging those named like police event files and those selected for loading."""
    files = discover(read_delivery(spark, data_dir))
    return files.select(
        "file_path", "source_file", "is_event", "is_selected", "n_bytes"
    )


def dedupe_files_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV files with their MD5 hashes, flagging duplicates and giving the path to keep for each."""
    digests = with_digest(csv_files(read_delivery(spark, data_dir))).select(
        "file_path", "content_md5"
    )
    return mark_copies(digests).select(
        "file_path", "content_md5", "n_copies", "kept_path", "is_duplicate"
    )


def detect_alias_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the first record of each readable CSV file holds column aliases rather than data."""
    return file_audit.alias_rows(parse_files(csv_files(read_delivery(spark, data_dir))))


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each readable CSV file. A column is numeric if at least 80% of its values are numbers."""
    return file_audit.column_types(
        parse_files(csv_files(read_delivery(spark, data_dir)))
    )


def audit_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event file's load status, record count and number of records without a race column."""
    selected_files = discover(read_delivery(spark, data_dir)).filter("is_selected")
    return file_audit.load_audit(parse_files(selected_files)).drop(
        "reason", "header", "content_md5"
    )


def missing_fields_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate of six key fields per source file, showing how it varies by department."""
    return file_audit.missing_fields(_parse_source_files(spark, data_dir))


def race_coverage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of race categories in each source file."""
    return file_audit.race_coverage(_parse_source_files(spark, data_dir))


def load_incident_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event files to a single table and return each record's source metadata and core fields.

    The returned fields are read from the raw CSV values, so their types are fixed regardless of the table's schema.
    """
    load_result = load_incidents(
        read_delivery(spark, data_dir), output_dir or new_folder_path(spark, "load")
    )
    return union_all(load_result.cells.by_header(CORE_FIELDS)).drop("record_id")


def harmonise_event_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    headers: HeaderRules = SOURCE_HEADER_RULES,
) -> DataFrame:
    """Map the event files to a common schema and return each record's source metadata and report fields.

    Each field takes the raw value of the leftmost matching column in its file. The records are also written as
    stop, force and arrest tables, in a directory that any disparity query can use as input.
    """
    records = harmonise(
        spark, data_dir, output_dir or new_folder_path(spark, "events"), headers
    )
    return records.select(
        "file_path", "dept_id", "incident_type", "race_header", *HARMONISED_FIELDS
    )


def _parse_source_files(spark: SparkSession, data_dir: str) -> Sheets:
    return parse_files(
        csv_files(read_delivery(spark, data_dir)).filter(file_audit.is_source_file())
    )
