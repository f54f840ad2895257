"""Read and write a tokenized training corpus as compressed binary shards in document order.

A store is a folder containing ``shards`` in the ``planes`` format and a Parquet ``manifest``. Each task attempt writes
to unique file names and only attempts that Spark accepts are listed in the manifest, so retries cannot corrupt a store.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from duskline.arrays import to_batch
from duskline.frames import with_running_total
from duskline.llm import ragged
from duskline.llm.batches import cache_per_worker, iter_text_slices
from duskline.llm.byte_tokens import ByteLevelEncoder, read_tokenizer_definition
from duskline.llm.planes import BLOCK_IDS, PlaneReader, PlaneWriter
from duskline.session import checkpoint
from duskline.sources.folders import exists, resolve_executor_path, qualify_path
from duskline.sources.sinks import write_parquet

SHARD_IDS = 1 << 27
READ_IDS = 1 << 21

_SHARD_SCHEMA = "shard string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_store(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    eos_id: int,
    plane_bits: int = 8,
    block_ids: int = BLOCK_IDS,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Encode all texts with a byte-level BPE tokenizer into a new store, and return its manifest.

    ``eos_id`` is appended to every document, so a null or empty text encodes to that id alone. Documents are sorted by
    ascending ``doc_id``, nulls first, with ties broken by text hash; duplicate rows are preserved. A text may span any
    number of blocks. The writer rolls over to a new shard at a document boundary after reaching ``shard_ids`` ids.
    """
    spark = documents.sparkSession
    if plane_bits not in (1, 8):
        raise ValueError("A plane is 1 or 8 bits wide.")
    if exists(spark, folder):
        raise FileExistsError(folder)
    definition = read_tokenizer_definition(tokenizer_path)
    shards_uri = qualify_path(spark, f"{folder}/shards")
    get_encoder = cache_per_worker(spark, lambda: ByteLevelEncoder(definition))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        slices = iter_text_slices(batches)
        file_system, root = resolve_executor_path(shards_uri)
        for shard_index, first_slice in enumerate(slices):
            name = f"{task_context.partitionId():08d}-{shard_index:05d}-attempt{task_context.taskAttemptId()}.planes"
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{name}") as file:
                writer = PlaneWriter(file, block_ids, plane_bits)
                for rows, texts in chain([first_slice], slices):
                    ids, offsets = get_encoder().encode(texts)
                    writer.append(
                        rows["doc_id"],
                        np.insert(ids, offsets[1:], eos_id),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()
                manifest_row = [name, writer.n_documents, writer.n_ids, file.tell()]
            yield to_batch(*(pa.array([value]) for value in manifest_row))

    keyed = documents.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("tie"), "text"
    )
    sorted_documents = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shards = checkpoint(sorted_documents.mapInArrow(write_shards, _SHARD_SCHEMA))
    with_offsets = with_running_total(shards, "end", col("n_tokens"), [col("shard")])
    return write_parquet(
        with_offsets.withColumn("start", expr("end - n_tokens")).drop("end"),
        f"{folder}/manifest",
    )


def read_store(
    spark: SparkSession, folder: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Read each stored document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Token ids are packed as little-endian uint32. Only documents that begin in ``[start, end)`` are returned, and only
    their shards and chunks are read.
    """
    shards_uri = qualify_path(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_executor_path(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['shard']}") as file:
                yield from _read_shard_documents(
                    PlaneReader(file), entry["start"], start, end
                )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )
    selected_shards = manifest.filter(
        f"start < {end} AND start + n_tokens > {start}"
    ).select("shard", "start")
    partitioned = selected_shards.repartition(max(selected_shards.count(), 1), "shard")
    return partitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def _read_shard_documents(
    reader: PlaneReader, shard_start: int, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's documents that begin in ``[start, end)``, in batches of about ``READ_IDS`` ids."""
    offsets = ragged.counts_to_offsets(reader.counts)
    start_doc, end_doc = np.searchsorted(offsets[:-1] + shard_start, [start, end])
    batch_starts = start_doc + np.flatnonzero(
        np.diff(offsets[start_doc:end_doc] // READ_IDS, prepend=-1)
    )
    for first, stop in pairwise([*batch_starts.tolist(), end_doc]):
        batch_offsets = offsets[first : stop + 1]
        packed = ragged.to_binary(
            reader.ids(batch_offsets[0], batch_offsets[-1]),
            batch_offsets - batch_offsets[0],
        )
        yield to_batch(
            reader.doc_ids[first:stop],
            shard_start + batch_offsets[:-1],
            np.diff(batch_offsets),
            packed,
        )
