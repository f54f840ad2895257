"""NumPy helpers for Spark tasks: Arrow batch conversion and map-reduce aggregation of DataFrames."""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Summary = TypeVar("Summary")

MAX_FETCHED_SUMMARIES = 64
_SUMMARY_SCHEMA = "part int, summary binary"


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch whose columns Spark resolves by position. A matrix becomes an array column."""

    def to_arrow_array(column: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(column, pa.Array) or column.ndim == 1:
            return pa.array(column)
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1, dtype=np.int32) * column.shape[1], column.ravel()
        )

    return pa.record_batch(
        {f"_{i}": to_arrow_array(column) for i, column in enumerate(columns)}
    )


def to_table(schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> pa.Table:
    """Combine zero or more ``to_batch`` results into the Arrow table that a grouped map function must return."""
    return pa.Table.from_batches(
        [batch.rename_columns(schema.names).cast(schema) for batch in batches], schema
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def squared_distances(
    x: np.ndarray, y: np.ndarray, middle: np.ndarray | None = None
) -> np.ndarray:
    """Compute pairwise squared distances between the rows of ``x`` and ``y`` with one matrix multiplication.

    Rounding error grows with the squared distance from ``middle``, which defaults to an approximate median of ``y``.
    """
    if middle is None:
        sorted_sample = np.sort(y[:: len(y) // 16 + 1], axis=0)
        middle = sorted_sample[len(sorted_sample) // 2]
    x, y = x - middle, y - middle
    left = np.column_stack([x, squared_norms(x), np.ones(len(x), x.dtype)])
    right = np.column_stack([-2 * y, np.ones(len(y), y.dtype), squared_norms(y)])
    products = left @ right.T
    return np.abs(products, out=products)


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute distances between corresponding vectors, summing features in Spark SQL's order to preserve ties."""
    squared_diffs = np.square(left - right)
    return np.sqrt(reduce(np.add, np.moveaxis(squared_diffs, -1, 0)))


def group_rows(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct integer key with its row indices."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts)[1:], strict=True)


def hashed_uniform(keys: np.ndarray, *stream_ids: int) -> np.ndarray:
    """Hash integer keys to uniform values in [0, 1), independent across streams (SplitMix64; Steele et al., 2014)."""
    state = keys.astype(np.uint64)
    for stream_id in stream_ids:
        state = (state + np.uint64(stream_id)) * np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return (state >> 11) * 2.0**-53


def add(left: Any, right: Any) -> Any:
    """Add two numbers, arrays, or identically nested tuples or lists of them, element-wise."""
    if isinstance(left, tuple | list):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


def freeze_worker_gc() -> None:
    """Exclude the Python worker's existing objects from garbage collection. No-op outside a task or if already frozen.

    Spark runs a full GC after every task, and traversing NumPy, pandas and Arrow takes longer than a short task.
    """
    if TaskContext.get() and not gc.get_freeze_count():
        gc.freeze()


def fold(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summary],
    merge: Callable[[Summary, Summary], Summary] = add,
    n_partitions: int | None = None,
) -> Summary | None:
    """Aggregate a DataFrame by summarising each batch and merging the results. Return None for empty input.

    Summaries are first merged within each partition. With many partitions, an extra merge stage ensures that at most
    ``MAX_FETCHED_SUMMARIES`` are collected to the driver. Merging in partition order keeps floating-point sums
    deterministic. Pass ``n_partitions`` if the plan ends in a shuffle, since counting partitions would trigger it.

    Summary size must not depend on the row count. Summaries are pickled, so use only built-in, NumPy and pandas types.
    """

    def merge_and_serialize(summaries: Iterable[Summary]) -> Iterator[pa.RecordBatch]:
        remaining = iter(summaries)
        for first in remaining:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "part": partition_id,
                    "summary": [pickle.dumps(reduce(merge, remaining, first))],
                }
            )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        return merge_and_serialize(
            summarise(batch) for batch in batches if batch.num_rows
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(pickled.as_py())
            for batch in batches
            for pickled in batch["summary"]
        )

    partials_df = df.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    n_partitions = n_partitions or df.rdd.getNumPartitions()
    if n_partitions > MAX_FETCHED_SUMMARIES:
        n_reducers = min(math.isqrt(n_partitions), MAX_FETCHED_SUMMARIES)
        repartitioned_df = partials_df.repartitionById(
            n_reducers, col("part")
        ).sortWithinPartitions("part")
        partials_df = repartitioned_df.mapInArrow(merge_partials, _SUMMARY_SCHEMA)
    summaries = [pickle.loads(row.summary) for row in partials_df.collect()]
    return reduce(merge, summaries) if summaries else None


def map_in_tasks(
    spark: SparkSession, func: Callable[[Any], Summary], items: Sequence
) -> list[Summary]:
    """Apply ``func`` to a few items, such as model restarts, in parallel Spark tasks. Results must be small."""
    n_tasks = min(len(items), spark.sparkContext.defaultParallelism)

    def map_assigned_items(batch: pa.RecordBatch) -> dict[int, Summary]:
        return {
            i: func(items[i])
            for task_id in batch["id"].to_pylist()
            for i in range(task_id, len(items), n_tasks)
        }

    results = fold(
        spark.range(n_tasks, numPartitions=n_tasks),
        map_assigned_items,
        operator.or_,
        n_tasks,
    )
    return [results[i] for i in range(len(items))]
