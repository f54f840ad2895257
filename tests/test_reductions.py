"""Tests for PCA and 2D embeddings against brute-force reference implementations."""

import numpy as np
import pytest
from duskline.queries import reduction
from tests.plain import geometry as plain
from tests.support import assert_same_rows, to_pandas_by_record_id


def test_pca_scree_scores_and_loadings_match_svd(spark, any_data_dir):
    ids, vectors = plain.read_stored_points(any_data_dir)
    scores = plain.pca_scores(vectors)
    variances = scores.var(axis=0, ddof=1)
    ratios = variances / variances.sum()
    n_components = int((ratios.cumsum() < 0.95).sum()) + 1
    expected_scree = [
        (i + 1, variances[i], ratios[i], ratios[: i + 1].sum(), i < n_components)
        for i in range(11)
    ]
    assert_same_rows(reduction.pca_scree(spark, any_data_dir), expected_scree)
    expected_scores = [
        (int(ids[i]), j + 1, score)
        for (i, j), score in np.ndenumerate(scores[:, :n_components])
    ]
    assert_same_rows(reduction.pca_project(spark, any_data_dir), expected_scores)
    loadings = np.array(
        sorted(reduction.pca_loadings(spark, any_data_dir).collect())
    ).reshape(11, 11, 4)
    assert (vectors - loadings[0, :, 2]) @ loadings[:, :, 3].T == pytest.approx(
        scores, abs=1e-9
    )


def test_projection_stress_approximates_exact_pairwise_stress(spark, any_data_dir):
    _, vectors = plain.read_stored_points(any_data_dir)
    scores = plain.pca_scores(vectors)
    expected = [
        (n, plain.stress(vectors, scores[:, :n]), len(vectors)) for n in range(1, 12)
    ]
    assert_same_rows(
        reduction.projection_stress(spark, any_data_dir), expected, tolerance=0.002
    )


def test_mds_embedding_stress_is_close_to_full_smacof(spark, any_data_dir, tmp_path):
    ids, vectors = plain.read_stored_points(any_data_dir)
    embedding = to_pandas_by_record_id(
        reduction.mds_embedding(spark, any_data_dir, str(tmp_path))
    )
    assert embedding.index.tolist() == ids.tolist()
    stress = plain.stress(vectors, embedding.to_numpy())
    assert stress <= plain.stress(vectors, plain.pca_scores(vectors)[:, :2])
    assert stress <= 1.1 * plain.stress(vectors, plain.fit_mds(vectors))
    assert spark.read.parquet(f"{tmp_path}/map_stress").first().stress == pytest.approx(
        stress, abs=0.002
    )


def test_neighbour_reconstruction_errors_match_reference(spark, any_data_dir):
    ids, vectors = plain.read_stored_points(any_data_dir)
    weights = plain.lle_weight_matrix(vectors)
    errors = [
        ((x - weights @ x) ** 2).sum(axis=1)
        for x in (vectors, plain.pca_scores(vectors)[:, :2])
    ]
    expected = zip(ids.tolist(), *errors, strict=True)
    assert_same_rows(
        reduction.neighbour_reconstruction_error(spark, any_data_dir), expected
    )


def test_lle_embedding_preserves_neighbourhoods_better_than_pca(spark, data_dir):
    ids, vectors = plain.read_stored_points(data_dir)
    embedding = to_pandas_by_record_id(reduction.lle_embedding(spark, data_dir))
    pca_2d = plain.pca_scores(vectors)[:, :2]
    assert embedding.index.tolist() == ids.tolist()
    assert embedding.mean().to_numpy() == pytest.approx(0, abs=1e-6)
    assert embedding.cov(ddof=0).to_numpy() == pytest.approx(np.eye(2), abs=1e-6)
    residual = np.eye(len(ids)) - plain.lle_weight_matrix(vectors)
    assert np.linalg.norm(residual @ embedding.to_numpy()) < np.linalg.norm(
        residual @ (pca_2d / pca_2d.std(axis=0))
    )


def test_comparison_metrics_match_saved_embeddings(spark, any_data_dir, tmp_path):
    _, vectors = plain.read_stored_points(any_data_dir)
    metrics = {
        row.method: row
        for row in reduction.compare_reductions(
            spark, any_data_dir, str(tmp_path)
        ).collect()
    }
    embeddings = {
        method: to_pandas_by_record_id(
            spark.read.parquet(f"{tmp_path}/embedding_{method.lower()}")
        ).to_numpy()
        for method in metrics
    }
    assert [row.status for row in metrics.values()] == ["ok"] * 3
    assert embeddings["PCA"] == pytest.approx(plain.pca_scores(vectors)[:, :2])
    assert metrics["PCA"].variance_2d == pytest.approx(
        embeddings["PCA"].var(axis=0).sum() / vectors.var(axis=0).sum()
    )
    assert metrics["MDS"].stress == pytest.approx(
        plain.stress(vectors, embeddings["MDS"]), abs=0.002
    )
    expected_error = (
        (embeddings["LLE"] - plain.lle_weight_matrix(vectors) @ embeddings["LLE"]) ** 2
    ).sum()
    assert metrics["LLE"].reconstruction_error == pytest.approx(
        expected_error, rel=1e-6, abs=1e-10
    )
    assert (
        next(tmp_path.glob("reduction_comparison/*.csv"))
        .read_text()
        .startswith("method,kind,status,")
    )
