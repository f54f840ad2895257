"""Spatial partitioning into cells of bounded size, to colocate nearby points in one task without a cross join.

Each point is assigned to one cell. To search beyond it, the point is replicated as a query to the other cells whose
bounding box is within its search radius. A task holds one cell's points in memory and streams its queries and results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, expr, lit
from pyspark.sql.types import ArrayType, IntegerType

from duskline.arrays import (
    arrow_schema,
    fold,
    group_rows,
    squared_norms,
    to_batch,
    to_matrix,
    to_table,
)
from duskline.frames import materialize_lookup
from duskline.functions.statistics import SEED, uniform_draw
from duskline.operators.box_tree import TOLERANCE, BoxTree, projection_error_bound
from duskline.session import checkpoint

MIN_CELL_POINTS = 1_024
# Processing a cell takes up to a few kilobytes per point, and each executor core holds its own cell in memory.
MAX_CELL_POINTS = 50_000
MAX_LEAVES = 16_384
SAMPLE_POINTS_PER_LEAF = 64
SAMPLE_POINTS_PER_CUT = 256
MIN_SAMPLE_POINTS = 4_096
CAPACITY_HEADROOM = 1.25
QUERIES_PER_CELL_POINT = 4
QUERIES_PER_BATCH = 20_000

CellPairFunction = Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]]
BatchedCellFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterable[pa.RecordBatch]]
RadiusFunction = Callable[[pa.RecordBatch], np.ndarray]
RoutingFunction = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class CellPartitioner:
    """Maps points to cells using a tree of at most ``MAX_LEAVES`` leaves, small enough to send to every task.

    A leaf is a single cell unless it has more than ``capacity`` points, in which case it is recursively bisected.
    ``cuts`` stores the split at which each cell starts: the axis, the threshold and an id hash to break ties.
    """

    tree: BoxTree
    first_cells: np.ndarray
    n_points: int
    capacity: int
    cuts: np.ndarray

    @property
    def count(self) -> int:
        """The number of cells."""
        return int(self.first_cells[-1])

    def leaf_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the leaf that each cell belongs to."""
        return np.searchsorted(self.first_cells, cells, side="right") - 1

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column to the points that this partitioner was planned for."""

        @arrow_udf(IntegerType())
        def locate_cell(features: pa.Array, id_hashes: pa.Array) -> pa.Array:
            vectors = to_matrix(features)
            leaves = self.tree.locate(vectors)
            start = self.first_cells[leaves]
            end = self.first_cells[leaves + 1]
            while (end - start > 1).any():
                middle = (start + end) // 2
                axes, values, hashes = self.cuts[middle].T
                offsets = self.tree.along(vectors, axes.astype(int)) - values
                go_right = (
                    (middle == start)
                    | (offsets > 0)
                    | (offsets == 0) & (id_hashes.to_numpy() >= hashes)
                )
                start = np.where(go_right, middle, start)
                end = np.where(go_right, end, middle)
            return pa.array(start, pa.int32())

        return points.withColumn("cell", locate_cell("features", F.hash("record_id")))

    def in_each(
        self, points: DataFrame, func: Callable[[pa.Table], Iterable], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the rows of each cell. It must yield batches matching ``schema``."""
        output_schema = arrow_schema(schema)

        def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _emit_batches(
                output_schema, func(pa.Table.from_batches(batches))
            )

        return _group_by_task(points, "cell", self.count).applyInArrow(
            process_cell, schema
        )

    def send(
        self, queries: DataFrame, route: RoutingFunction, radius: RadiusFunction
    ) -> DataFrame:
        """Replicate rows to the other cells within their radius, limited to the leaves selected by ``route``.

        ``route`` yields (leaf, row indices) pairs. In the output, ``cell`` is the destination and ``home`` the source.
        """

        def replicate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                source_cells = batch["home"].to_numpy()
                projected = self.tree.place(to_matrix(batch["features"]))
                radii = radius(batch) * (1 + TOLERANCE) + projection_error_bound(
                    projected
                )
                for leaf, routed_rows in route(batch):
                    for cell, rows in self._cells_near(
                        leaf, routed_rows, projected, radii
                    ):
                        if len(to_copy := rows[source_cells[rows] != cell]):
                            yield batch.take(to_copy).append_column(
                                "cell", pa.repeat(np.int32(cell), len(to_copy))
                            )

        source_df = queries.withColumnRenamed("cell", "home")
        return source_df.mapInArrow(
            replicate_rows, source_df.withColumn("cell", lit(0)).schema
        )

    def send_within(self, queries: DataFrame, radius: RadiusFunction) -> DataFrame:
        """Replicate each row to all other cells within its search radius, measured from its ``features``."""
        return self.send(
            queries,
            lambda batch: self.tree.near(to_matrix(batch["features"]), radius(batch)),
            radius,
        )

    def side_by_side(
        self, left: DataFrame, right: DataFrame, func: CellPairFunction, schema: str
    ) -> DataFrame:
        """Cogroup by cell and apply ``func`` where both sides have rows. It must yield batches matching ``schema``."""
        output_schema = arrow_schema(schema)
        cogrouped = _group_by_task(left, "cell", self.count).cogroup(
            _group_by_task(right, "cell", self.count)
        )
        return cogrouped.applyInArrow(
            lambda a, b: to_table(
                output_schema, func(a, b) if a.num_rows and b.num_rows else []
            ),
            schema,
        )

    def meet(
        self,
        points: DataFrame,
        queries: DataFrame,
        func: CellPairFunction,
        schema: str,
        n_queries: int | None = None,
        queries_per_bucket: int | None = None,
    ) -> DataFrame:
        """Apply ``func`` to all of a cell's points and one batch of its queries at a time, producing ``schema``.

        To handle skew, a cell with more than ``queries_per_bucket`` queries is salted into buckets, each with all of
        its points and a share of the queries. Queries are checkpointed and counted only if ``n_queries``, their number
        before replication (``n_points`` by default), exceeds that limit.
        """

        def process_batches(
            cell_points: pa.Table, query_batches: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            return chain.from_iterable(
                func(cell_points, query_batch) for query_batch in query_batches
            )

        queries_per_bucket = (
            queries_per_bucket or QUERIES_PER_CELL_POINT * self.capacity
        )
        if (n_queries or self.n_points) <= queries_per_bucket:
            return self.in_turns(points, queries, process_batches, schema)
        queries = checkpoint(queries)
        bucket_counts = materialize_lookup(
            queries.groupBy("cell").agg(
                expr(f"ceil(count(*) / {queries_per_bucket}) AS lanes")
            )
        )
        stride = self.count + 1
        all_salted_keys = expr(
            f"explode(sequence(cell, cell + (lanes - 1) * {stride}, {stride}))"
        )
        salted_key = expr(f"cell + pmod(xxhash64(record_id), lanes) * {stride}")
        salted_points = points.join(bucket_counts, "cell").withColumn(
            "lane", all_salted_keys
        )
        salted_queries = queries.join(bucket_counts, "cell").withColumn(
            "lane", salted_key
        )
        return self.in_turns(
            salted_points, salted_queries, process_batches, schema, "lane"
        )

    def in_turns(
        self,
        points: DataFrame,
        queries: DataFrame,
        func: BatchedCellFunction,
        schema: str,
        key: str = "cell",
    ) -> DataFrame:
        """Apply ``func`` to each cell's points and a possibly empty iterator over batches of its queries.

        Queries are sorted after the points, so Spark buffers or spills them until they are consumed.
        """
        output_schema = arrow_schema(schema)
        point_columns = points.columns
        query_columns = queries.columns

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cell_points, query_batches in _iter_cogroups(batches, key):
                yield from func(
                    cell_points.select(point_columns),
                    (batch.select(query_columns) for batch in query_batches),
                )

        tagged_points = _pad_missing_columns(points, queries).withColumn(
            "_visits", lit(False)
        )
        combined = tagged_points.unionByName(
            _pad_missing_columns(queries, points).withColumn("_visits", lit(True))
        )
        partitioned = combined.repartitionById(
            self.count, expr(f"int({key} % {self.count})")
        )
        ordered = partitioned.sortWithinPartitions(expr(f"2L * {key} + int(_visits)"))
        return ordered.mapInArrow(
            lambda batches: _emit_batches(output_schema, process_partition(batches)),
            schema,
        )

    def _cells_near(
        self, leaf: int, rows: np.ndarray, projected: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield a leaf's cells, each with the ``rows`` whose search radius overlaps the region its splits define."""
        stack = [
            (*self.first_cells[leaf : leaf + 2], rows, np.zeros_like(projected[rows]))
        ]
        while stack:
            start, end, rows, gaps = stack.pop()
            if end - start == 1:
                yield start, rows
            elif end > start and len(rows):
                middle = (start + end) // 2
                axis = int(self.cuts[middle, 0])
                value = self.cuts[middle, 1]
                for child_range, sign in (((start, middle), 1), ((middle, end), -1)):
                    child_gaps = gaps.copy()
                    child_gaps[:, axis] = np.maximum(
                        gaps[:, axis], sign * (projected[rows, axis] - value)
                    )
                    in_radius = squared_norms(child_gaps) <= radii[rows] ** 2
                    stack.append((*child_range, rows[in_radius], child_gaps[in_radius]))


def plan_cells(
    points: DataFrame, n_points: int, capacity: int = MAX_CELL_POINTS
) -> CellPartitioner:
    """Partition ``n_points`` points into about one cell per core, or more if cells would exceed ``capacity``.

    Splits are fitted on a sample; the leaves' bounding boxes and sizes are then computed from all points.
    """
    parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism, n_points // MIN_CELL_POINTS
    )
    target_cell_count = max(
        parallelism, math.ceil(CAPACITY_HEADROOM * n_points / capacity)
    )
    n_leaves = min(2 ** math.ceil(math.log2(target_cell_count)), MAX_LEAVES)
    sample_fraction = (
        max(SAMPLE_POINTS_PER_LEAF * n_leaves, MIN_SAMPLE_POINTS) / n_points
    )
    sample = (
        points.filter(expr(uniform_draw(SEED, "record_id")) < sample_fraction)
        .toArrow()
        .sort_by("record_id")
    )
    fitted = BoxTree.fit(
        to_matrix(sample["features"]), max(sample.num_rows // n_leaves, 1)
    )
    tree = replace(fitted, order=fitted.order[:0])

    def compute_leaf_stats(batch: pa.RecordBatch) -> tuple:
        vectors = to_matrix(batch["features"])
        leaves = tree.locate(vectors)
        projected = tree.place(vectors)
        low, high = (
            np.full((tree.n_leaves, projected.shape[1]), bound)
            for bound in (np.inf, -np.inf)
        )
        np.minimum.at(low, leaves, projected)
        np.maximum.at(high, leaves, projected)
        return np.bincount(leaves, minlength=tree.n_leaves), low, high

    def merge_leaf_stats(left: tuple, right: tuple) -> tuple:
        return (
            left[0] + right[0],
            np.minimum(left[1], right[1]),
            np.maximum(left[2], right[2]),
        )

    sizes, low, high = fold(
        points.select("features"), compute_leaf_stats, merge_leaf_stats
    )
    first_cells = np.append(
        0,
        np.where(
            sizes > capacity, np.ceil(CAPACITY_HEADROOM * sizes / capacity), sizes > 0
        ).cumsum(),
    )
    partitioner = CellPartitioner(
        tree.with_boxes(low, high),
        first_cells.astype(int),
        n_points,
        capacity,
        np.empty((0, 3)),
    )
    return (
        replace(partitioner, cuts=_split_oversized_leaves(points, partitioner))
        if sizes.max() > capacity
        else partitioner
    )


def _split_oversized_leaves(
    points: DataFrame, partitioner: CellPartitioner
) -> np.ndarray:
    """Compute the ``cuts`` of all cells. Each multi-cell leaf is split in a task, using a sample of its points."""
    schema = "cell bigint, cut array<double>"
    output_schema = arrow_schema(schema)

    def bisect_cells(
        start: int, end: int, vectors: np.ndarray, hashes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if end - start > 1 and len(vectors):
            middle = (start + end) // 2
            axis = partitioner.tree.place(vectors).var(axis=0).argmax()
            values = partitioner.tree.along(vectors, np.full(len(vectors), axis))
            below, above = np.split(
                np.lexsort([hashes, values]),
                [len(vectors) * (middle - start) // (end - start)],
            )
            yield to_batch(
                np.array([middle]),
                np.array([[axis, values[above[0]], hashes[above[0]]]]),
            )
            yield from bisect_cells(start, middle, vectors[below], hashes[below])
            yield from bisect_cells(middle, end, vectors[above], hashes[above])

    def split_leaf(key: tuple, leaf_points: pa.Table) -> pa.Table:
        start, end = partitioner.first_cells[key[0].as_py() :][:2]
        return to_table(
            output_schema,
            bisect_cells(
                start,
                end,
                to_matrix(leaf_points["features"]),
                leaf_points["id_hash"].to_numpy(),
            ),
        )

    @arrow_udf(IntegerType())
    def locate_leaf(features: pa.Array) -> pa.Array:
        return pa.array(partitioner.tree.locate(to_matrix(features)), pa.int32())

    sample = points.filter(
        expr(uniform_draw(SEED, "record_id"))
        < SAMPLE_POINTS_PER_CUT / partitioner.capacity
    )
    with_leaf = sample.select(
        "features",
        F.hash("record_id").alias("id_hash"),
        locate_leaf("features").alias("leaf"),
    )
    split_rows = with_leaf.groupBy("leaf").applyInArrow(split_leaf, schema).toArrow()
    cuts = np.zeros((partitioner.count, 3))
    cuts[split_rows["cell"].to_numpy()] = to_matrix(split_rows["cut"])
    return cuts


def _pad_missing_columns(df: DataFrame, other: DataFrame) -> DataFrame:
    """Add the columns that only ``other`` has, filled with nulls or empty arrays.

    Arrays are empty rather than null because Spark is very slow to convert runs of null arrays to Arrow.
    """
    placeholders = (
        (array() if isinstance(field.dataType, ArrayType) else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in other.schema.toNullable()
        if field.name not in df.columns
    )
    return df.select("*", *placeholders)


def _iter_cogroups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.Table, Iterator[pa.Table]]]:
    """Yield each key's points with an iterator over the query batches that follow them. Skip keys with no points."""
    chunks = (
        batch.slice(rows[0], len(rows))
        for batch in batches
        for _, rows in group_rows(batch[key].to_numpy())
    )
    for _, key_chunks in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
        point_chunks, first_query_chunks = [], []
        for chunk in key_chunks:
            n_points = chunk["_visits"].false_count
            point_chunks.append(chunk.slice(0, n_points))
            if n_points < len(chunk):
                first_query_chunks.append(chunk.slice(n_points))
                break
        if len(point_chunks[0]):
            yield pa.Table.from_batches(point_chunks), _iter_query_batches(
                chain(first_query_chunks, key_chunks)
            )


def _iter_query_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the queries in tables of about ``QUERIES_PER_BATCH`` rows."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (n_buffered := n_buffered + len(chunk)) >= QUERIES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _emit_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch cast to ``schema``, then release unused Arrow memory so an idle worker does not retain it."""
    for batch in batches:
        yield batch.rename_columns(schema.names).cast(schema)
    pa.default_memory_pool().release_unused()


def _group_by_task(df: DataFrame, key: str, n_partitions: int) -> GroupedData:
    """Group with consecutive keys in separate partitions, avoiding the collisions and idle tasks of hashing."""
    # Fresh attribute ids allow two DataFrames derived from the same source to be cogrouped.
    with_partition_id = df.toDF(*df.columns).withColumn(
        "slot", expr(f"int({key} % {n_partitions})")
    )
    return with_partition_id.repartitionById(n_partitions, "slot").groupBy("slot", key)
