"""Streaming table sinks that stay consistent across query restarts."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from duskline.frames import create_local_df
from duskline.sources.folders import list_child_names, exists, publish_folder
from duskline.sources.sinks import write_chunks

_SNAPSHOT_NAME = re.compile(r"batch-(\d{12})")


class StreamingSink(Protocol):
    """An output maintained by a streaming query."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process all available input and stop, or keep running at a ``trigger_interval`` such as ``"5 minutes"``."""


@dataclass(frozen=True)
class LiveTable:
    """A streaming output table, stored under ``folder`` together with its checkpoint.

    Without ``keys``, rows are appended by Spark's file sink, which commits each batch exactly once. With ``keys``, each
    batch's changed rows are upserted into the previous snapshot, and the result is published under the batch ID. The
    latest snapshot is plain Parquet with one row per key; older ones are never read again and may be expired.
    """

    changes: DataFrame
    folder: str
    keys: Sequence[str] = ()

    def current_dir(self, before_batch: float = math.inf) -> str | None:
        """Return the directory of the table's current Parquet files, or None before the first batch."""
        spark = self.changes.sparkSession
        if not self.keys:
            return (
                f"{self.folder}/rows" if exists(spark, f"{self.folder}/rows") else None
            )
        matches = filter(
            None,
            map(
                _SNAPSHOT_NAME.fullmatch,
                list_child_names(spark, f"{self.folder}/snapshots"),
            ),
        )
        latest = max(
            (match[0] for match in matches if int(match[1]) < before_batch),
            default=None,
        )
        return latest and f"{self.folder}/snapshots/{latest}"

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the streaming query. See ``StreamingSink.start``."""
        writer = build_stream_writer(self.changes, self.folder, trigger_interval)
        if not self.keys:
            return writer.format("parquet").start(f"{self.folder}/rows")
        return writer.outputMode("update").foreachBatch(self._merge).start()

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read(self.current_dir())

    def _read(self, path: str | None) -> DataFrame:
        spark = self.changes.sparkSession
        schema = self.changes.schema.toNullable().toDDL()
        return (
            spark.read.schema(schema).parquet(path)
            if path
            else create_local_df(spark, [], schema)
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_path = f"{self.folder}/snapshots/batch-{batch_id:012d}"
        if exists(batch_df.sparkSession, snapshot_path):
            # This batch is a retry after a crash. It must still be evaluated for Spark to commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        previous_snapshot = self._read(self.current_dir(batch_id))
        versions = batch_df.selectExpr("*", "1 AS _is_new").union(
            previous_snapshot.selectExpr("*", "0")
        )
        latest = versions.groupBy(*self.keys).agg(
            max_by(struct(*batch_df.columns), "_is_new").alias("latest")
        )
        write_if_absent([latest.select("latest.*")], snapshot_path, self.folder)


def build_stream_writer(
    stream: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints under ``folder`` and uses the trigger described in ``StreamingSink.start``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def write_if_absent(chunks: Sequence[DataFrame], path: str, folder: str) -> None:
    """Write a table to ``path`` atomically via ``<folder>/staging``, unless an earlier attempt already wrote it."""
    spark = chunks[0].sparkSession
    staging_path = f"{folder}/staging/{uuid.uuid4().hex}"
    if not exists(spark, path):
        write_chunks(chunks, staging_path)
        publish_folder(spark, staging_path, path)


def catch_up(*sinks: StreamingSink) -> None:
    """Run the sinks concurrently until all available input has been processed."""
    queries = []
    try:
        for sink in sinks:
            queries.append(sink.start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
