"""Streaming ingestion of event files, deduplicated by content hash regardless of file name.

The query is stateless. Each micro-batch hashes its files, looks the hashes up in the deliveries table, and parses only
new content, using the same parser as the batch load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, length, min_by
from pyspark.sql.streaming import StreamingQuery

from duskline.frames import create_local_df
from duskline.functions import sql
from duskline.functions.text import base_name
from duskline.functions.vocabulary import is_event_file
from duskline.sources.csv_records import cell_at, indexes_of, parse_files
from duskline.sources.files import csv_files
from duskline.sources.folders import exists
from duskline.sources.pieces import PIECE_BYTES
from duskline.streaming.tables import build_stream_writer, write_if_absent

_SCHEMAS = {
    "deliveries": "file_path string, source_file string, content_md5 string, received_at timestamp_ntz, defect string",
    "incidents": "content_md5 string, source_file string, record_no bigint, fields map<string, string>",
}


@dataclass(frozen=True)
class FileIngest:
    """Ingests a file stream into two Parquet tables under ``folder``, both partitioned by ``batch``.

    ``arrivals`` needs ``file_path``, ``received_at``, and either ``content`` or the columns from ``read_file_stream``.
    """

    arrivals: DataFrame
    folder: str
    piece_bytes: int = PIECE_BYTES

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the streaming query. See ``StreamingSink.start``."""
        return (
            build_stream_writer(self.arrivals, self.folder, trigger_interval)
            .foreachBatch(self._take_in)
            .start()
        )

    def deliveries(self) -> DataFrame:
        """Return all received event files. Unreadable content has ``defect`` set in the batch that first saw it."""
        return self._read("deliveries")

    def incidents(self) -> DataFrame:
        """Return the records of the deduplicated files, with values in a ``fields`` map to allow for schema drift."""
        return self._read("incidents")

    def ledger(self) -> DataFrame:
        """Return the delivery count, load status and stored record count for each content hash."""
        aggregates = sql.to_named_columns(
            n_deliveries="count(*)",
            status="if(count(defect) = 0, 'loaded', 'unreadable')",
        )
        delivery_stats = self.deliveries().groupBy("content_md5").agg(*aggregates)
        record_counts = (
            self.incidents().groupBy("content_md5").agg(count("*").alias("n_records"))
        )
        return delivery_stats.join(record_counts, "content_md5", "left").fillna(
            {"n_records": 0}
        )

    def _read(self, table: str) -> DataFrame:
        spark = self.arrivals.sparkSession
        path = f"{self.folder}/{table}"
        schema = f"{_SCHEMAS[table]}, batch bigint"
        return (
            spark.read.schema(schema).parquet(path)
            if exists(spark, path)
            else create_local_df(spark, [], schema)
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new records, then its deliveries. Idempotent, so it is safe to retry after a crash."""
        files = csv_files(batch_df).withColumn(
            "source_file", expr(base_name("file_path"))
        )
        if "content" in files.columns:
            files = files.withColumn("n_bytes", length("content"))
        seen_hashes = (
            self.deliveries()
            .filter(col("batch") < batch_id)
            .select("content_md5")
            .distinct()
        )
        parsed = parse_files(
            files.filter(is_event_file("source_file")),
            self.piece_bytes,
            seen_hashes,
            transient=True,
        )

        source_names = parsed.paths.groupBy("content_md5").agg(
            min_by("source_file", "file_path").alias("source_file")
        )
        valid_files = (
            parsed.contents().filter("defect IS NULL").join(source_names, "content_md5")
        )
        names_expr = "array_distinct(header)"
        file_exprs = [
            "content_md5",
            "source_file",
            f"{names_expr} AS names",
            f"{indexes_of(names_expr)} AS indexes",
        ]
        fields_expr = (
            f"map_from_arrays(names, transform(indexes, i -> {cell_at('i')})) AS fields"
        )
        records = [
            chunk.selectExpr(*file_exprs[:2], "record_no", fields_expr)
            for chunk in parsed.records(valid_files, file_exprs)
        ]
        write_if_absent(
            records, f"{self.folder}/incidents/batch={batch_id}", self.folder
        )

        files_with_status = parsed.paths.join(parsed.contents(), "content_md5", "left")
        deliveries = files_with_status.select(
            "file_path", "source_file", "content_md5", "received_at", "defect"
        )
        write_if_absent(
            [deliveries], f"{self.folder}/deliveries/batch={batch_id}", self.folder
        )
