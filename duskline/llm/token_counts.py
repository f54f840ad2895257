"""Per-document token counts for unindexed flat files in which a separator id follows each document.

File blocks are scanned for separators independently. A prefix sum of the separator counts then assigns document
numbers, and the fragments of documents that span multiple blocks are aggregated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from duskline.arrays import to_batch
from duskline.frames import with_running_total
from duskline.session import checkpoint
from duskline.sources.folders import resolve_executor_path

BLOCK_IDS = 1 << 23
BLOCKS_PER_TASK = 8


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the ``uri`` and ``n_bytes`` of matching files, excluding those Spark treats as hidden."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.selectExpr("_metadata.file_path AS uri", "length AS n_bytes")


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Count the tokens of each document in ``files`` (``uri``, ``n_bytes``), read as one stream in URI order.

    Returns one row per document: its zero-based index ``document``, its ``start`` offset in the stream, ``n_tokens``
    excluding the separator, and ``terminated``, which is false for trailing ids after the last separator. A document
    may be empty or span any number of blocks and files. Files are deduplicated by URI, rows with a null are ignored,
    and empty input produces no rows. A file whose size is not a multiple of the id width raises an error.
    """
    itemsize = np.dtype(dtype).itemsize

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, offset, n_ids, start in zip(
                *batch.to_pydict().values(), strict=True
            ):
                file_system, path = resolve_executor_path(uri)
                with file_system.open_input_file(path) as file:
                    if file.size() % itemsize:
                        raise ValueError(
                            f"{uri} ends within an id of {itemsize} bytes."
                        )
                    ids = np.frombuffer(
                        file.read_at(n_ids * itemsize, offset * itemsize), dtype, n_ids
                    )
                separators = np.flatnonzero(ids == separator).astype(np.int32)
                yield to_batch(np.array([start]), np.array([n_ids]), separators[None])

    blocks = _plan_blocks(files, itemsize, block_ids).mapInArrow(
        find_separators, "start bigint, n_ids bigint, separators array<int>"
    )
    numbered = with_running_total(
        checkpoint(blocks), "n_ended", size("separators"), [col("start")]
    )
    fragments = numbered.selectExpr(
        "*", "posexplode(array_append(separators, int(n_ids))) AS (i, stop)"
    ).selectExpr(
        "n_ended - size(separators) + i AS document",
        "start + coalesce(get(separators, i - 1) + 1, 0) AS start",
        "bigint(stop - coalesce(get(separators, i - 1) + 1, 0)) AS n_tokens",
        "i < size(separators) AS terminated",
        "i IN (0, size(separators)) AS at_edge",
    )
    boundary_fragments = fragments.filter("at_edge").groupBy("document")
    merged = boundary_fragments.agg(
        F.min("start"), F.sum("n_tokens"), F.max("terminated")
    )
    return (
        fragments.filter("NOT at_edge")
        .drop("at_edge")
        .union(merged)
        .filter("terminated OR n_tokens > 0")
    )


def _plan_blocks(files: DataFrame, itemsize: int, block_ids: int) -> DataFrame:
    """Split files into blocks (``uri``, file ``offset``, ``n_ids``, stream ``start``) partitioned across tasks."""
    files_by_uri = files.filter("uri IS NOT NULL AND n_bytes > 0").groupBy("uri")
    file_sizes = checkpoint(
        files_by_uri.agg(
            expr(f"(max(n_bytes) + {itemsize - 1}) div {itemsize} AS size")
        )
    )
    with_offsets = with_running_total(file_sizes, "end", col("size"), [col("uri")])
    blocks = with_offsets.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {block_ids}L)) AS offset"
    ).selectExpr(
        "uri",
        "offset",
        f"least(size - offset, {block_ids}) AS n_ids",
        "end - size + offset AS start",
    )
    n_partitions = max(
        blocks.count() // BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    return blocks.repartition(n_partitions, "start")
