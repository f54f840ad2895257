"""Tests for cluster validity indices against brute-force references, and for cluster count selection."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from duskline.frames import create_local_df
from duskline.queries import clustering
from tests.plain import geometry as plain
from tests.support import assert_same_rows


def make_labelled_points(spark, vectors, *labellings):
    rows = [
        (labelling_id, record_id, label, vector)
        for labelling_id, labels in enumerate(labellings)
        for record_id, (label, vector) in enumerate(
            zip(list(labels), vectors.tolist(), strict=True)
        )
    ]
    return create_local_df(
        spark,
        rows,
        "labelling int, record_id bigint, cluster bigint, features array<double>",
    )


def test_silhouette_scores_match_reference(spark, any_data_dir):
    ids, vectors, labels = plain.assign_to_stored_centres(any_data_dir)
    expected = pd.DataFrame(
        {"id": ids, "cluster": labels, "s": plain.silhouettes(vectors, labels)}
    )
    assert_same_rows(
        clustering.silhouette_per_record(spark, any_data_dir), expected, tolerance=0.01
    )
    expected_means = (
        expected.groupby("cluster")["s"]
        .agg(["size", "mean"])
        .assign(overall=expected["s"].mean())
        .reset_index()
    )
    assert_same_rows(
        clustering.mean_silhouette(spark, any_data_dir), expected_means, tolerance=0.02
    )


def test_cluster_count_sweep_and_gap_statistic_match_reference(
    spark, any_data_dir, tmp_path
):
    _, vectors = plain.read_stored_points(any_data_dir)
    sweep = (
        clustering.choose_cluster_count(spark, any_data_dir, str(tmp_path))
        .toPandas()
        .set_index("k")
    )
    gaps = clustering.gap_statistic(spark, any_data_dir).toPandas().set_index("k")
    uniform_sample = np.random.default_rng(0).uniform(
        vectors.min(axis=0), vectors.max(axis=0), vectors.shape
    )
    for k in range(3, 8):
        assert sweep["inertia"][k] == pytest.approx(
            plain.inertia(vectors, plain.best_kmeans(vectors, k)), rel=0.1
        )
        reference_log_inertia = np.log(
            plain.inertia(
                uniform_sample, plain.best_kmeans(uniform_sample, k, starts=3)
            )
        )
        assert gaps["reference_mean"][k] == pytest.approx(
            reference_log_inertia, abs=1.2 / np.sqrt(len(vectors))
        )
    assert gaps["log_inertia"].to_numpy() == pytest.approx(np.log(sweep["inertia"]))
    eligible_ks = [
        k
        for k in range(3, 7)
        if gaps["gap"][k] >= gaps["gap"][k + 1] - gaps["gap_error"][k + 1]
    ]
    assert gaps.index[gaps["is_chosen"]].tolist() == [min(eligible_ks, default=7)]
    votes = pd.read_parquet(tmp_path / "cluster_count_votes")
    assert (
        votes["voted_k"].value_counts().to_dict()
        == sweep["votes"][sweep["votes"] > 0].to_dict()
    )
    assert set(votes["chosen_k"]) == set(sweep.index[sweep["is_chosen"]])


def test_bootstrap_stability_reports_sample_sizes_inertia_and_ari(spark, any_data_dir):
    _, vectors = plain.read_stored_points(any_data_dir)
    rounds = clustering.bootstrap_stability(spark, any_data_dir).toPandas()
    assert (
        sorted(rounds["round_no"]) == list(range(1, 11))
        and rounds["n_sampled"].nunique() > 1
    )
    assert rounds["n_sampled"].to_numpy() == pytest.approx(
        0.8 * len(vectors), abs=2 * np.sqrt(len(vectors)) + 1
    )
    assert rounds["inertia"].mean() == pytest.approx(
        0.8 * plain.inertia(vectors, plain.best_kmeans(vectors, 7)), rel=0.1
    )
    assert rounds.loc[0, ["mean_ari", "sd_ari"]].tolist() == pytest.approx(
        [rounds["ari"].mean(), rounds["ari"].std(ddof=0)]
    )


def test_gmm_sweep_computes_bic_and_aic(spark, any_data_dir):
    _, vectors = plain.read_stored_points(any_data_dir)
    sweep = clustering.gmm_bic_sweep(spark, any_data_dir).toPandas().set_index("k")
    baseline_log_likelihood = plain.mixture_scores(
        vectors, *plain.estimate_mixture_params(vectors, np.zeros(len(vectors)))
    )[2].sum()
    assert sweep["n_parameters"].to_dict() == {k: 12 * k + 65 for k in range(3, 9)}
    assert (sweep["log_likelihood"] > baseline_log_likelihood).all() and sweep[
        "is_suggested"
    ].sum() == 1
    for criterion, penalty in (("bic", np.log(len(vectors))), ("aic", 2)):
        assert sweep[criterion].to_numpy() == pytest.approx(
            penalty * sweep["n_parameters"] - 2 * sweep["log_likelihood"]
        )
