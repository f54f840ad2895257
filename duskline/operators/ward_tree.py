"""Exact Ward dendrograms over any number of named groups of points, such as source files.

Mutual nearest neighbours are always merged eventually, regardless of other merges (Bruynooghe, 1977). Each iteration
therefore merges all such pairs in parallel, until few enough clusters remain to finish the tree in a single task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, element_at, lit

from duskline.arrays import arrow_schema, to_matrix
from duskline.frames import union_all, with_group_totals, with_running_total
from duskline.functions import sql
from duskline.functions.vectors import mean_vector
from duskline.operators.rivals import CELL_ITEMS, closest_rivals
from duskline.operators.ward import Merge, cut_height, ward_merges
from duskline.session import checkpoint

MAX_TASK_CLUSTERS = 2_000

_MERGE_SCHEMA = (
    "left bigint, right bigint, height double, n_points bigint, n_groups bigint"
)


def build_merge_tree(
    points: DataFrame,
    group_col: str,
    dims: int,
    k: int,
    max_task_clusters: int = MAX_TASK_CLUSTERS,
    cell_capacity: int = CELL_ITEMS,
) -> DataFrame:
    """Return the merges of the ``group_col`` groups, numbered by ascending height, and the ``k``-cluster cut height.

    Each cluster is identified by its smallest group name. Ties in height are broken by name.
    """
    groups_df = checkpoint(
        points.groupBy(group_col).agg(
            *sql.to_named_columns(n_points="count(*)", features=mean_vector(dims))
        )
    )
    leaves_df = checkpoint(
        with_running_total(groups_df, "record_id", lit(1), [col(group_col)])
    )
    clusters_df = leaves_df.selectExpr(
        "record_id", "features", "n_points", "1L AS n_groups"
    )
    merge_history = []
    while (n_clusters := clusters_df.count()) > max_task_clusters:
        merges_df, remaining_df = (
            _merge_mutual_neighbours(clusters_df, n_clusters, cell_capacity)
            if merge_history
            else _merge_identical_centroids(clusters_df)
        )
        merge_history.append(merges_df)
        clusters_df = checkpoint(remaining_df)
    merges_df = checkpoint(union_all([*merge_history, _merge_in_task(clusters_df)]))

    cut = cut_height(
        [Merge(*row) for row in merges_df.orderBy(desc("height")).take(k)], k
    )
    numbered_df = with_running_total(
        merges_df, "merge_no", lit(1), [col(key) for key in ("height", "left", "right")]
    )
    for side in ("left", "right"):
        numbered_df = numbered_df.join(
            leaves_df.select(
                col("record_id").alias(side), col(group_col).alias(f"{side}_name")
            ),
            side,
        )
    columns = ("left_name", "right_name", "height", "n_points", "n_groups")
    return numbered_df.selectExpr(
        "int(merge_no) AS merge_no",
        *columns,
        f"double({sql.literal(cut)}) AS cut_height",
    )


def _merge_identical_centroids(clusters_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge leaves sharing a centroid into the lowest-ID leaf at height 0. Return the merges and remaining clusters."""
    sort_cols = [col("features"), col("record_id")]
    cumulative_df = with_running_total(
        clusters_df, "points_so_far", col("n_points"), sort_cols
    )
    cumulative_df = checkpoint(
        with_running_total(cumulative_df, "place", lit(1), sort_cols)
    )
    first_leaf_aggs = sql.to_named_columns(
        left="min(record_id)",
        points_before="min(points_so_far - n_points)",
        first_place="min(place)",
    )
    merges_df = (
        with_group_totals(
            cumulative_df, "features", first_leaf_aggs, salt_by="record_id"
        )
        .filter("record_id != left")
        .selectExpr(
            *("left", "record_id AS right", "0D AS height"),
            *(
                "points_so_far - points_before AS n_points",
                "place - first_place + 1 AS n_groups",
            ),
        )
    )
    cluster_aggs = sql.to_named_columns(
        record_id="min(record_id)", n_points="sum(n_points)", n_groups="count(*)"
    )
    return merges_df, clusters_df.groupBy("features").agg(*cluster_aggs)


def _merge_mutual_neighbours(
    clusters_df: DataFrame, n_clusters: int, cell_capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Merge all pairs of mutual nearest neighbours. Return the merges and remaining clusters."""
    # With these widths, distance / sqrt(width_a + width_b) equals the Ward merge height.
    items_df = clusters_df.selectExpr(
        "record_id", "features", "0.5D / n_points AS width"
    )
    nearest_df = closest_rivals(items_df, n_clusters, power=0.5, capacity=cell_capacity)
    pair_keys = sql.to_named_columns(
        left="least(record_id, rival)", right="greatest(record_id, rival)"
    )
    pair_aggs = sql.to_named_columns(
        height="min(cost)",
        n_points="sum(n_points)",
        n_groups="sum(n_groups)",
        members="sort_array(collect_list(struct(record_id, n_points, features)))",
    )
    pairs_df = checkpoint(
        clusters_df.join(nearest_df, "record_id").groupBy(*pair_keys).agg(*pair_aggs)
    )
    centroid_expr = "zip_with(members[0].features, last.features, (a, b) -> a + (b - a) * last.n_points / n_points)"
    remaining_df = pairs_df.withColumn("last", element_at("members", -1)).selectExpr(
        "members[0].record_id AS record_id",
        f"{centroid_expr} AS features",
        "n_points",
        "n_groups",
    )
    return pairs_df.filter("size(members) = 2").drop("members"), remaining_df


def _merge_in_task(clusters_df: DataFrame) -> DataFrame:
    """Compute all remaining merges for a small set of clusters in a single task."""
    schema = arrow_schema(_MERGE_SCHEMA)

    def compute_merges(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("record_id")
        ids, sizes, n_groups = (
            sorted_table[name].to_numpy()
            for name in ("record_id", "n_points", "n_groups")
        )
        merges = ward_merges(to_matrix(sorted_table["features"]), sizes, n_groups)
        rows = [
            merge._replace(left=ids[merge.left], right=ids[merge.right])._asdict()
            for merge in merges
        ]
        return pa.Table.from_pylist(rows, schema)

    return clusters_df.groupBy().applyInArrow(compute_merges, _MERGE_SCHEMA)
