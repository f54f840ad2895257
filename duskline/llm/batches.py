"""Apply NumPy functions to a DataFrame's text column in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duskline.arrays import freeze_worker_gc, to_batch
from duskline.functions.sql import quoted

Tool = TypeVar("Tool")

SLICE_BYTES = 1 << 20


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices with about ``SLICE_BYTES`` of text, and their texts (null as empty). Texts are never split."""
    freeze_worker_gc()
    for batch in batches:
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(byte_lengths, dtype=np.int64) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, batch_slice["text"].fill_null("")


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to each slice of texts without a shuffle, returning ``keep_cols`` plus the columns in ``schema``.

    A computed column replaces any passthrough column with the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in computed_schema.names
    ]
    input_df = documents.select(
        *map(quoted, dict.fromkeys([*passthrough_cols, "text"]))
    )
    safe_names = [
        name if name == "text" else f"_{i}" for i, name in enumerate(input_df.columns)
    ]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice, texts in iter_text_slices(batches):
            yield to_batch(*batch_slice.columns[: len(passthrough_cols)], *func(texts))

    return input_df.toDF(*safe_names).mapInArrow(
        map_partition,
        StructType(
            input_df.schema.fields[: len(passthrough_cols)] + computed_schema.fields
        ),
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a task-side getter that calls ``factory`` once per Python worker. Its closure must be bounded in size."""
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_resource() -> Tool:
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = cloudpickle.loads(
                broadcast_state.value["build"]
            )()
        return broadcast_state.value["tool"]

    return get_resource
