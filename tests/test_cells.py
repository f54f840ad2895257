"""Test that task memory per cell stays bounded regardless of the number of indexed and query points."""

import tracemalloc

import numpy as np

from duskline.arrays import to_batch
from duskline.operators.cells import plan_cells
from duskline.operators.kmeans import MICRO_CLUSTER_MIN_GAIN, fit_kmeans_on_sample
from duskline.operators.points import PointBlock


def make_random_points(spark, n):
    return spark.range(n).selectExpr(
        "id AS record_id", "array(hash(id) / 1e9, hash(id, 1) / 1e9) AS features"
    )


def test_skewed_queries_are_paired_with_all_cell_points_in_bounded_batches(spark):
    points_df = make_random_points(spark, 100)
    cells = plan_cells(points_df, 100)
    queries_df = spark.range(90_000).selectExpr("id AS record_id", "0 AS cell")

    def summarise_batch(cell_points, query_points):
        yield to_batch(
            *np.array(
                [
                    [cell_points.num_rows],
                    [query_points.num_rows],
                    [query_points["record_id"].to_numpy().sum()],
                ]
            )
        )

    batch_stats = cells.meet(
        cells.assign(points_df),
        queries_df,
        summarise_batch,
        "hosts long, guests long, ids long",
        90_000,
    ).toPandas()
    assert set(batch_stats["hosts"]) == {100}
    assert (batch_stats["guests"].sum(), batch_stats["ids"].sum()) == (
        90_000,
        sum(range(90_000)),
    )
    assert batch_stats["guests"].max() <= 30_000


def test_cell_size_is_bounded_for_large_inputs(spark):
    points_df = make_random_points(spark, 600_000)
    sizes = (
        plan_cells(points_df, 600_000)
        .assign(points_df)
        .groupBy("cell")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 600_000 and sizes.max() <= 50_000


def test_kmeans_with_many_centres_avoids_full_distance_matrix():
    rng = np.random.default_rng(0)
    block = PointBlock(np.arange(10_000), rng.normal(size=(10_000, 3)), np.ones(10_000))
    tracemalloc.start()
    try:
        model = fit_kmeans_on_sample(block, 400, rng, MICRO_CLUSTER_MIN_GAIN)
        labels, (_, peak_bytes) = (
            model.label(block.vectors),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert np.bincount(labels, minlength=400).tolist() == model.sizes.tolist()
    assert peak_bytes < 10e6
