"""Feature vectors packed into checkpointed NumPy blocks for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline import arrays
from duskline.functions.statistics import SEED
from duskline.functions.vectors import is_valid_vector
from duskline.operators.moments import VectorMoments, vector_moments
from duskline.session import checkpoint, memoise

MIN_POINTS_PER_TASK = 2_500
MAX_POINTS_PER_TASK = 1_000_000
CORESET_SIZE = 4_096

_BLOCK_SCHEMA = "ids binary, vectors binary"


class PointBlock(NamedTuple):
    """A block of points: record IDs, a feature matrix with one row per point, and sample weights."""

    ids: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray


class PointCloud:
    """The rows of a ``record_id`` and ``features`` DataFrame that have exactly ``dims`` finite features.

    On first use the points are evenly repartitioned, packed into dense blocks and checkpointed. Later passes give NumPy
    whole matrices without per-row conversion, and losing an executor only reruns its active tasks.
    """

    def __init__(self, vectors: DataFrame, dims: int):
        typed_df = vectors.selectExpr(
            "bigint(record_id) AS record_id",
            "CAST(features AS array<double>) AS features",
        )
        self.points = typed_df.filter(is_valid_vector(dims))
        self.dims = dims
        self.spark = vectors.sparkSession
        self._moments = memoise(lambda: vector_moments(self.points, dims))
        self._packed = memoise(self._deal_and_pack)
        self._is_packed = False

    @property
    def moments(self) -> VectorMoments:
        if self._moments().count == 0:
            raise ValueError(f"No vector has exactly {self.dims} finite features.")
        return self._moments()

    @property
    def size(self) -> int:
        return self.moments.count

    @property
    def partitions(self) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(self.size / MIN_POINTS_PER_TASK),
        )
        return max(parallelism, math.ceil(self.size / MAX_POINTS_PER_TASK))

    def fold(
        self,
        summarise: Callable[[PointBlock], arrays.Summary],
        merge: Callable = arrays.add,
    ) -> arrays.Summary:
        """Aggregate all points in one pass by merging a fixed-size summary of each block."""
        n_partitions = self._packed().rdd.getNumPartitions()
        return arrays.fold(
            self._packed(),
            lambda batch: reduce(merge, map(summarise, _unpack_blocks(batch))),
            merge,
            n_partitions,
        )

    def with_columns(
        self, compute: Callable[[np.ndarray], Sequence[np.ndarray]], schema: str
    ) -> DataFrame:
        """Return the points with the added ``schema`` columns, which ``compute`` derives from the feature matrix.

        A single pass does not justify a shuffle, so points that are not yet packed keep their existing partitioning.
        """
        is_packed = self._is_packed

        def append_columns(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches if is_packed else _pack_blocks(batches):
                for block in _unpack_blocks(batch):
                    yield arrays.to_batch(
                        block.ids, block.vectors, *compute(block.vectors)
                    )

        source_df = self._packed() if is_packed else self.points
        return source_df.mapInArrow(
            append_columns, f"record_id bigint, features array<double>, {schema}"
        )

    def mapped(
        self, convert: Callable[[np.ndarray], np.ndarray], dims: int
    ) -> PointCloud:
        """Return the same records with their feature matrix transformed by ``convert`` into ``dims`` finite features.

        The result is computed once and stored only as blocks. The shuffle is skipped if the existing partitioning
        already gives suitable parallelism.
        """

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _pack_blocks(batches, convert)

        def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                arrays.to_batch(block.ids, block.vectors)
                for batch in batches
                for block in _unpack_blocks(batch)
            )

        def merge_moments(left: dict, right: dict) -> dict:
            return vars(VectorMoments(**left).merge(VectorMoments(**right)))

        n_partitions = self.points.rdd.getNumPartitions()
        n_cores = self.spark.sparkContext.defaultParallelism
        source_df = (
            self.points
            if n_cores / 2 < n_partitions <= self.size / MIN_POINTS_PER_TASK
            else self._dealt()
        )
        blocks_df = checkpoint(source_df.mapInArrow(to_blocks, _BLOCK_SCHEMA))
        cloud = PointCloud(
            blocks_df.mapInArrow(to_rows, "record_id bigint, features array<double>"),
            dims,
        )
        cloud._packed, cloud._is_packed = lambda: blocks_df, True
        cloud._moments = memoise(
            lambda: VectorMoments(
                **cloud.fold(lambda b: vars(VectorMoments.of(b.vectors)), merge_moments)
            )
        )
        return cloud

    def first_record_order(
        self, predict: Callable[[np.ndarray], np.ndarray], n_clusters: int
    ) -> np.ndarray:
        """Return the zero-based cluster labels of ``predict`` sorted by minimum ``record_id``, empty clusters last."""

        def min_id_per_cluster(block: PointBlock) -> np.ndarray:
            min_ids = np.full(n_clusters, np.iinfo(np.int64).max)
            np.minimum.at(min_ids, predict(block.vectors), block.ids)
            return min_ids

        return np.argsort(self.fold(min_id_per_cluster, np.minimum), kind="stable")

    def coreset(
        self, size: int = CORESET_SIZE, min_distinct: int = 1, seed: int = SEED
    ) -> PointBlock:
        """Sample a coreset of about ``size`` weighted points to initialise models (Bachem, Lucic and Krause, 2018).

        Half of the sampling distribution is proportional to squared distance from the mean, so small outlying clusters
        are represented. The result has at least ``min_distinct`` distinct vectors if the cloud has that many.
        """
        n = self.size
        mean = self.moments.mean
        scatter = self.moments.scatter.trace() or 1.0

        def sample_block(block: PointBlock) -> list[np.ndarray]:
            importance = (
                1 / n + arrays.squared_norms(block.vectors - mean) / scatter
            ) / 2
            probability = np.minimum(size * importance + (n <= size), 1)
            is_sampled = arrays.hashed_uniform(block.ids, seed) < probability
            return [
                block.ids[is_sampled],
                block.vectors[is_sampled],
                1 / probability[is_sampled],
            ]

        sample = self.fold(sample_block, _concatenate)
        if len(sample[0]) < n and len(np.unique(sample[1], axis=0)) < min_distinct:
            distinct_df = self.points.groupBy("features").agg(
                F.min("record_id").alias("record_id")
            )
            fallback = distinct_df.orderBy("record_id").limit(min_distinct).toArrow()
            extra = [
                fallback["record_id"].to_numpy(),
                arrays.to_matrix(fallback["features"]),
                np.ones(fallback.num_rows),
            ]
            sample = _concatenate(sample, extra)
        unique_indices = np.unique(sample[0], return_index=True)[1]
        return PointBlock(*(field[unique_indices] for field in sample))

    def _dealt(self) -> DataFrame:
        return self.points.repartition(
            self.partitions, "record_id"
        ).sortWithinPartitions("record_id")

    def _deal_and_pack(self) -> DataFrame:
        self._is_packed = True
        return checkpoint(self._dealt().mapInArrow(_pack_blocks, _BLOCK_SCHEMA))


def with_derived_columns(
    points: DataFrame,
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Replace ``features`` with the ``schema`` columns, which ``compute`` derives from the feature matrix.

    Unlike ``PointCloud.with_columns``, this passes the other input columns through, which avoids a join.
    """

    def derive_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            derived = compute(arrays.to_matrix(batch["features"]))
            yield arrays.to_batch(*batch.drop_columns("features").columns, *derived)

    return points.mapInArrow(
        derive_columns,
        f"{points.drop('features').schema.toNullable().toDDL()}, {schema}",
    )


def _concatenate(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [np.concatenate(pair) for pair in zip(left, right, strict=True)]


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], convert: Callable = np.asarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["record_id"].to_numpy()
        vectors = convert(arrays.to_matrix(batch["features"]))
        yield pa.record_batch({"ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})


def _unpack_blocks(batch: pa.RecordBatch) -> Iterator[PointBlock]:
    for packed_ids, packed_vectors in zip(batch["ids"], batch["vectors"], strict=True):
        ids = np.frombuffer(packed_ids.as_buffer(), np.int64)
        yield PointBlock(
            ids,
            np.frombuffer(packed_vectors.as_buffer()).reshape(len(ids), -1),
            np.ones(len(ids)),
        )
