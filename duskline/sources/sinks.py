"""Output writers. They never overwrite or delete data: writing to an existing path raises an error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duskline.session import run_concurrently

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so downstream steps don't recompute it."""
    (frame.coalesce(1) if frame.isLocal() else frame).write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_chunks(chunks: Sequence[DataFrame], path: str) -> DataFrame:
    """Write chunks to a single Parquet table, one job per chunk, and read the table back."""
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(path, mode="append" if i else "errorifexists")
    return chunks[0].sparkSession.read.schema(chunks[0].schema).parquet(path)


def write_summary_csv(
    summary: DataFrame, path: str, order: Sequence[str] = ()
) -> DataFrame:
    """Write a small DataFrame as a single CSV file with a header, and read it back with the same schema."""
    single_partition = (
        summary.repartition(1).sortWithinPartitions(*order)
        if order
        else summary.coalesce(1)
    )
    single_partition.write.options(**CSV_OPTIONS).csv(path)
    return read_summary_csv(summary.sparkSession, path, summary.schema)


def read_summary_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV file written by ``write_summary_csv``."""
    return spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the tables concurrently to ``<output_dir>/<name>`` and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_jobs = (
        partial(write_parquet, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *write_jobs), strict=True))
