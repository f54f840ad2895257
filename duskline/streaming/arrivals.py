"""Streaming sources for landing directories, and replay of stored tables as streams."""

from __future__ import annotations

import math
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    regexp_replace,
    substr,
    unix_micros,
)
from pyspark.sql.types import StructType

from duskline.sources.folders import qualify_path

REPLAY_BATCHES = 3


def read_record_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records from the Parquet files in a landing directory, oldest file first."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(landing_dir)


def read_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the metadata of files under a landing directory. Contents are not loaded, so files can be any size.

    Files whose names start with ``_`` or ``.`` are treated as in-progress uploads and skipped until renamed.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = (
        spark.readStream.format("binaryFile")
        .schema(schema)
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    root_uri = qualify_path(spark, landing_dir)
    uri_path = regexp_replace("path", r"^[\w+.-]+:(//[^/]*)?", "")
    return files.select(
        substr(
            uri_path, lit(len(unquote(urlparse(root_uri).path).rstrip("/")) + 2)
        ).alias("file_path"),
        lit(root_uri).alias("root_uri"),
        col("length").alias("n_bytes"),
        expr(
            "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS received_at"
        ),
    )


def replay(
    df: DataFrame, landing_dir: str, order_col: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Backfill a table by streaming its rows unchanged, in roughly equal batches split by a timestamp or ID column."""
    sort_key = _to_numeric(df, order_col)
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    boundaries = (
        df.agg(percentile_approx(sort_key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batch_id = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries or []), lit(0)
    )
    for batch in range(n_batches):
        df.filter(coalesce(batch_id, lit(0)) == batch).write.mode("append").parquet(
            landing_dir
        )
    n_files = df.sparkSession.read.format("binaryFile").load(landing_dir).count()
    return read_record_stream(
        df.sparkSession, landing_dir, df.schema, math.ceil(n_files / n_batches)
    )


def _to_numeric(df: DataFrame, column: str) -> Column:
    is_timestamp = dict(df.dtypes)[column].startswith("timestamp")
    return unix_micros(col(column).cast("timestamp")) if is_timestamp else col(column)
