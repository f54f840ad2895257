"""Queries that run the streaming jobs by replaying stored tables in micro-batches and reading back the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskline.queries.inputs import read_initial_centres
from duskline.session import new_folder_path
from duskline.sources.tables import read_table
from duskline.streaming import monitors
from duskline.streaming.arrivals import replay
from duskline.streaming.ingest import FileIngest
from duskline.streaming.tables import LiveTable, catch_up

STOP_FIELDS = ("dept_id", "incident_date", "subject_race", "received_at")


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event files in arrival order and return the ingestion log, deduplicated by file content."""
    ingest = FileIngest(
        _replay_as_stream(read_table(spark, data_dir, "csv_files")),
        new_folder_path(spark, "ingest"),
    )
    catch_up(ingest)
    return ingest.ledger()


def stream_monthly_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly stop disparity indices, including late-arriving stops."""
    stops = _replay_as_stream(
        read_table(spark, data_dir, "vehicle_stops").select(*STOP_FIELDS)
    )
    population = read_table(spark, data_dir, "population_shares")
    return _catch_up_and_read(
        monitors.monthly_disparity(
            stops, population, new_folder_path(spark, "monthly-disparity")
        )
    )


def stream_missing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor missing values in incoming force reports by department and arrival month."""
    reports = read_table(spark, data_dir, "force_reports").select(
        "dept_id", "received_at", *monitors.MONITORED_FIELDS
    )
    return _catch_up_and_read(
        monitors.missing_monitor(
            _replay_as_stream(reports), new_folder_path(spark, "missing-monitor")
        )
    )


def stream_twilight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count daylight and darkness stops per department."""
    stops = _replay_as_stream(
        read_table(spark, data_dir, "vehicle_stops").select(*STOP_FIELDS)
    )
    departments = read_table(spark, data_dir, "departments")
    return _catch_up_and_read(
        monitors.twilight_counts(
            stops, departments, new_folder_path(spark, "twilight-counts")
        )
    )


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming incident vector to the nearest stored cluster centre."""
    vectors = _replay_as_stream(
        read_table(spark, data_dir, "incident_vectors"), order="record_id"
    )
    centres = read_initial_centres(spark, data_dir)
    return _catch_up_and_read(
        monitors.cluster_labels(
            vectors, centres, new_folder_path(spark, "cluster-labels")
        )
    )


def _replay_as_stream(df: DataFrame, order: str = "received_at") -> DataFrame:
    return replay(df, new_folder_path(df.sparkSession, "landing"), order)


def _catch_up_and_read(table: LiveTable) -> DataFrame:
    catch_up(table)
    return table.read()
