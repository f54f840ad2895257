"""Tests for k-means, Gaussian mixtures and Ward clustering against single-node references and synthetic clusters."""

import numpy as np
import pandas as pd
import pytest

from duskline.frames import create_local_df
from duskline.operators import kmeans
from duskline.operators.ward_tree import build_merge_tree
from duskline.queries import clustering
from tests.plain import geometry as plain
from tests.support import assert_same_rows, to_pandas_by_record_id, make_point_cloud


def test_kmeans_converges_with_ordered_labels_and_near_best_inertia(
    spark, any_data_dir, tmp_path
):
    _, vectors = plain.read_stored_points(any_data_dir)
    result = to_pandas_by_record_id(
        clustering.kmeans_fit(spark, any_data_dir, str(tmp_path))
    )
    labels = result["cluster"].to_numpy()
    means = np.array([vectors[labels == cluster].mean(axis=0) for cluster in range(7)])
    assert result["cluster"].unique().tolist() == list(range(7))
    assert result["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(vectors - means[labels], axis=1), abs=1e-9
    )
    assert (
        plain.pairwise_distances(vectors, means).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert plain.inertia(vectors, labels) <= 1.02 * plain.inertia(
        vectors, plain.best_kmeans(vectors, 7)
    )
    saved_centres = kmeans.read_centres(
        spark.read.parquet(f"{tmp_path}/kmeans_centres")
    )
    assert np.array(list(saved_centres.values())) == pytest.approx(means)


def test_kmeans_fit_is_independent_of_row_order(spark):
    vectors = np.random.default_rng(1).normal(size=(6_000, 3))
    order = np.random.default_rng(2).permutation(len(vectors))
    problems = [kmeans.KMeansProblem(3, starts=2)]
    [sorted_fit], [shuffled_fit] = (
        kmeans.fit_kmeans(make_point_cloud(spark, vectors[ids], ids), problems)
        for ids in (np.sort(order), order)
    )
    assert sorted_fit.means == pytest.approx(shuffled_fit.means, abs=1e-9)


def test_kmeans_from_stored_centres_matches_lloyd_reference(spark, any_data_dir):
    (ids, vectors), (cluster_ids, initial_centres) = plain.read_stored_points(
        any_data_dir
    ), plain.read_stored_centres(any_data_dir)
    centres, iterations = plain.lloyd(vectors, initial_centres)
    distances = plain.pairwise_distances(vectors, centres)
    expected = pd.DataFrame(
        {
            "id": ids,
            "cluster": cluster_ids[distances.argmin(axis=1)],
            "d": distances.min(axis=1),
            "n": iterations,
        }
    )
    assert_same_rows(
        clustering.kmeans_from_start_centres(spark, any_data_dir), expected
    )


def test_ties_resolve_to_lowest_cluster_id_and_empty_cluster_keeps_centre(spark):
    cloud = make_point_cloud(spark, [[0.0, 0], [-2.0, 0], [2.0, 0]])
    initial_centres = {9: [1.0, 0], 4: [-1.0, 0], 7: [50.0, 50]}
    assert to_pandas_by_record_id(
        kmeans.assign_to_centres(cloud.points, initial_centres)
    )["cluster"].tolist() == [4, 4, 9]
    assert kmeans.refine_centres(cloud, initial_centres) == (
        {4: [-1, 0], 7: [50, 50], 9: [2, 0]},
        2,
    )


def test_soft_membership_and_confidence_bands_match_reference(spark, any_data_dir):
    ids, vectors, labels = plain.assign_to_stored_centres(any_data_dir)
    best_component, confidence, density = plain.mixture_scores(
        vectors, *plain.estimate_mixture_params(vectors, labels)
    )
    expected = zip(
        ids.tolist(),
        np.unique(labels)[best_component].tolist(),
        confidence,
        density,
        strict=True,
    )
    assert_same_rows(clustering.soft_membership(spark, any_data_dir), expected)
    counts = np.bincount(np.digitize(confidence, [0.6, 0.8]), minlength=3).tolist()
    bands = [
        (band, n, 100 * n / len(ids))
        for band, n in zip(("ambiguous", "peripheral", "core"), counts, strict=True)
    ]
    assert_same_rows(clustering.confidence_bands(spark, any_data_dir), bands)


def test_ward_cuts_are_nested_and_merge_lowest_cost_pair(spark, any_data_dir):
    _, vectors = plain.read_stored_points(any_data_dir)
    cuts = to_pandas_by_record_id(clustering.ward_clusters(spark, any_data_dir))
    for k in range(7, 3, -1):
        fine_labels, coarse_labels = cuts[f"cluster_{k}"], cuts[f"cluster_{k - 1}"]
        assert fine_labels.unique().tolist() == list(range(k))
        left, right, *_ = next(
            plain.ward(
                {cluster: vectors[fine_labels == cluster] for cluster in range(k)}
            )
        )
        assert plain.is_same_clustering(fine_labels.replace(right, left), coarse_labels)


def test_source_file_dendrogram_matches_reference(spark, data_dir):
    ids, vectors = plain.read_stored_points(data_dir)
    sources = (
        pd.read_parquet(f"{data_dir}/incidents.parquet")
        .set_index("record_id")["source_file"]
        .reindex(ids)
    )
    groups = {name: vectors[sources == name] for name in sources.dropna().unique()}
    merges = list(plain.ward(groups))
    cut_height = (merges[-6][2] + merges[-7][2]) / 2
    expected = [
        (
            step,
            left,
            right,
            height,
            sum(len(groups[name]) for name in members),
            len(members),
            cut_height,
        )
        for step, (left, right, height, members) in enumerate(merges, 1)
    ]
    assert_same_rows(clustering.ward_merge_tree(spark, data_dir), expected)


def test_distributed_mutual_nearest_neighbour_merges_match_reference_dendrogram(spark):
    rng = np.random.default_rng(4)
    groups = {
        f"file {i:02d}": rng.normal(size=(rng.integers(1, 9), 2))
        + 5 * rng.normal(size=2)
        for i in range(60)
    }
    groups |= {f"twin {i}": np.ones((i + 1, 2)) for i in range(4)}
    rows = [
        (name, vector)
        for name, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    points_df = create_local_df(spark, rows, "name string, features array<double>")
    expected = [
        (
            step,
            left,
            right,
            height,
            sum(len(groups[name]) for name in members),
            len(members),
        )
        for step, (left, right, height, members) in enumerate(plain.ward(groups), 1)
    ]
    tree_df = build_merge_tree(
        points_df, "name", dims=2, k=7, max_task_clusters=35, cell_capacity=30
    )
    assert_same_rows(tree_df.drop("cut_height"), expected)


def test_incident_tree_heights_match_inertia_increase_between_cuts(spark, data_dir):
    _, vectors = plain.read_stored_points(data_dir)
    merges = sorted(clustering.ward_incident_tree(spark, data_dir).collect())
    cuts = to_pandas_by_record_id(clustering.ward_clusters(spark, data_dir))
    inertia_increases = -np.diff(
        [plain.inertia(vectors, cuts[f"cluster_{k}"]) for k in range(3, 8)]
    )
    assert [merges[-k].height ** 2 / 2 for k in range(3, 7)] == pytest.approx(
        inertia_increases
    )
    assert (
        merges[-1].n_points == len(vectors)
        and merges[-7].height < merges[0].cut_height < merges[-6].height
    )
