"""Tests for the helpers that limit job resource usage and for the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, desc

from duskline import arrays, frames, session
from tests.support import assert_same_rows


def test_running_total_spans_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals_df = frames.with_running_total(
            spark.range(1, 1001).repartition(5), "total", col("id"), [desc("id")]
        )
        assert_same_rows(totals_df, [(i, sum(range(i, 1001))) for i in range(1, 1001)])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_group_totals_are_added_to_every_row_of_skewed_key(spark):
    skewed_df = spark.range(3_000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    totals_df = frames.with_group_totals(
        skewed_df, "key", [count("*").alias("n")], salt_by="id"
    ).select("id", "n")
    assert_same_rows(totals_df, [(i, 1000 if i < 1000 else 1) for i in range(3_000)])


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, n_rows, is_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    lookup_df = frames.materialize_lookup(spark.range(n_rows))
    lookup_df.explain(extended=True)
    assert (lookup_df.count(), "strategy=broadcast" in capsys.readouterr().out) == (
        n_rows,
        is_broadcast,
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        frames.collect_bounded(spark.range(4), 3, "things")


def test_fold_merges_partitions_and_returns_none_for_empty_input(spark):
    def count_and_sum(batch):
        return batch.num_rows, int(batch["id"].to_numpy().sum())

    assert arrays.fold(spark.range(1_000, numPartitions=70), count_and_sum) == [
        1_000,
        499_500,
    ]
    assert arrays.fold(spark.range(0), count_and_sum) is None


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert session.new_folder_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
