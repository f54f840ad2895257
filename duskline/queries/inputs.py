"""Shared readers that load query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskline.operators.disparity import stack_tables
from duskline.operators.kmeans import Centres, read_centres
from duskline.operators.points import PointCloud
from duskline.sources.tables import VECTOR_SIZE, read_table


def read_events(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    """Read and union the given event tables."""
    return stack_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def read_point_cloud(spark: SparkSession, data_dir: str) -> PointCloud:
    """Read the incident vectors whose features are all present and finite."""
    return PointCloud(read_table(spark, data_dir, "incident_vectors"), VECTOR_SIZE)


def read_initial_centres(spark: SparkSession, data_dir: str) -> Centres:
    """Read the stored initial cluster centres."""
    return read_centres(read_table(spark, data_dir, "start_centres"))
