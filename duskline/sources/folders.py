"""Path utilities for any file system that the Spark session reads from."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from duskline.arrays import to_batch
from duskline.frames import create_local_df, union_all
from duskline.session import checkpoint


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staging directory to ``path``, which must not exist, so that readers never see partial output."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"{staging_path} could not be published as {path}.")


def resolve_executor_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI from ``qualify_path`` to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def list_files_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder``, including hidden ones, as relative ``file_path``, ``root_uri`` and ``n_bytes``.

    Spark's built-in listing skips names that start with ``_`` or ``.`` and is held on the driver. This listing runs on
    executors, one directory level at a time, and the result stays distributed.
    """
    root_uri = qualify_path(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_path(root_uri)
        for parent in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            listing = file_system.get_file_info(
                FileSelector(f"{root}/{parent}".rstrip("/"), allow_not_found=True)
            )
            entries = [
                entry
                for entry in listing
                if entry.type in (FileType.File, FileType.Directory)
            ]
            paths = pa.array(
                [f"{parent}/{entry.base_name}".lstrip("/") for entry in entries],
                pa.string(),
            )
            sizes = pa.array([entry.size for entry in entries], pa.int64())
            yield to_batch(paths, pa.repeat(root_uri, len(entries)), sizes)

    levels = []
    parents = create_local_df(spark, [("",)], "file_path string")
    n_parents = 1
    while n_parents:
        repartitioned = parents.repartition(
            min(n_parents, spark.sparkContext.defaultParallelism), "file_path"
        )
        levels.append(
            checkpoint(
                repartitioned.mapInArrow(
                    list_entries, "file_path string, root_uri string, n_bytes bigint"
                )
            )
        )
        parents = levels[-1].filter("n_bytes IS NULL")
        n_parents = parents.count()
    return union_all(levels).filter("n_bytes IS NOT NULL")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
