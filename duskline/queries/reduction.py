"""Dimensionality reduction and nearest-neighbour queries over the incident vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from duskline.frames import create_local_df
from duskline.operators import density_search, lle, mds
from duskline.operators.neighbours import APPROXIMATE_REACH, NEIGHBOURS, find_neighbours
from duskline.operators.pca import fit_pca
from duskline.operators.stress import stress_by_components
from duskline.plans.reductions import write_reductions
from duskline.queries.inputs import read_point_cloud
from duskline.session import run_concurrently, new_folder_path
from duskline.sources.sinks import write_parquet
from duskline.sources.tables import VECTOR_SIZE


def compare_reductions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the PCA, MDS and LLE embeddings of the incidents and return a comparison of them."""
    return write_reductions(
        read_point_cloud(spark, data_dir),
        output_dir or new_folder_path(spark, "reductions"),
    )


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each principal component's explained variance and whether it is needed to reach 95%."""
    return fit_pca(read_point_cloud(spark, data_dir)).scree(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loading on each principal component, for interpreting the components."""
    return fit_pca(read_point_cloud(spark, data_dir)).loadings(spark)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each incident onto the principal components that explain 95% of the variance."""
    cloud = read_point_cloud(spark, data_dir)
    pca = fit_pca(cloud)
    scores = cloud.points.withColumn("scores", pca.scores(pca.n_kept)).select(
        "record_id", posexplode_outer("scores")
    )
    return scores.selectExpr("record_id", "pos + 1 AS component", "col AS score")


def projection_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stress (distance distortion) for each number of leading principal components retained."""
    cloud = read_point_cloud(spark, data_dir)
    rows = [
        (n, stress, cloud.size)
        for n, stress in enumerate(stress_by_components(cloud, fit_pca(cloud)), 1)
    ]
    return create_local_df(
        spark, rows, "n_components int, stress double, n_points bigint"
    )


def mds_embedding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each incident's multidimensional scaling (MDS) coordinates and write the embedding's stress."""
    cloud = read_point_cloud(spark, data_dir)
    embedding = mds.fit_distance_map(cloud)
    metrics = [(embedding.stress, cloud.size, embedding.fell_back)]
    report = create_local_df(
        spark, metrics, "stress double, n_points bigint, fell_back_to_pca boolean"
    )
    write_parquet(report, f"{output_dir or new_folder_path(spark, 'mds')}/map_stress")
    return embedding.coordinates


def lle_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's ``x`` and ``y`` in a locally linear embedding (LLE) with 15 nearest neighbours."""
    return lle.fit_local_map(read_point_cloud(spark, data_dir)).coordinates


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 15 nearest neighbours of each incident."""
    return find_neighbours(
        read_point_cloud(spark, data_dir).points, NEIGHBOURS + 1
    ).edges()


def approx_knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15 approximate nearest neighbours per incident, trading a little recall for a much cheaper search."""
    return find_neighbours(
        read_point_cloud(spark, data_dir).points, NEIGHBOURS + 1, APPROXIMATE_REACH
    ).edges()


def neighbour_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of reconstructing each incident from its neighbours, in feature space and in 2D PCA space."""
    cloud = read_point_cloud(spark, data_dir)
    graph, pca = run_concurrently(
        spark,
        lambda: find_neighbours(cloud.points, NEIGHBOURS + 1),
        lambda: fit_pca(cloud),
    )
    return lle.reconstruction_errors(graph, pca)


def k_distance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descending k-distance curve (k = 20), flagging the knee as a suggested density clustering radius."""
    graph = find_neighbours(
        read_point_cloud(spark, data_dir).points,
        density_search.usual_min_points(VECTOR_SIZE),
    )
    curve = density_search.k_distance_curve(graph)
    return curve.withColumn(
        "is_knee", col("position") == density_search.find_knee(curve)[0]
    )
