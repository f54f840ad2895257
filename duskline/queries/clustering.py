"""Queries for clustering the incident vectors, model selection, and cluster evaluation and profiling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duskline.frames import create_local_df, create_summary_df
from duskline.operators import (
    cluster_summaries,
    kmeans,
    mixture,
    selection,
    silhouette,
    validity,
    ward,
)
from duskline.operators.dbscan import Density, dbscan
from duskline.operators.neighbours import find_neighbours
from duskline.operators.partitions import Partitions, describe_partitions
from duskline.operators.pca import fit_pca
from duskline.operators.ward_tree import build_merge_tree
from duskline.plans import cluster_report, labelling, runs
from duskline.plans import clustering as jobs
from duskline.queries.inputs import read_point_cloud, read_initial_centres
from duskline.session import new_folder_path
from duskline.sources.sinks import write_parquet, write_summary_csv
from duskline.sources.tables import VECTOR_SIZE, read_table, read_tables

N_CLUSTERS = 7
DENSITY = Density(radius=0.6, min_points=10)
REFERENCE_CATEGORY_COLUMNS = ("source_file", "incident_reason", "subject_race")


def choose_cluster_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate k from 3 to 7 on five criteria, then write and return the metrics, votes and selected k."""
    return jobs.write_cluster_count(
        read_point_cloud(spark, data_dir), _resolve_output_dir(spark, output_dir)
    ).metrics


def compare_cluster_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank four clustering algorithms by three validity indices. Also write their labels and the best model."""
    _, result = jobs.hold_contest(
        read_point_cloud(spark, data_dir),
        N_CLUSTERS,
        _resolve_output_dir(spark, output_dir),
    )
    return result.comparison


def champion_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each incident's cluster and silhouette under the best model, and its posteriors under the saved GMM."""
    return jobs.write_diagnostics(
        read_point_cloud(spark, data_dir),
        N_CLUSTERS,
        _resolve_output_dir(spark, output_dir),
    )


def gap_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap statistic for each k, comparing cluster compactness with a null reference distribution."""
    gap_stats, _ = selection.gap_statistic(read_point_cloud(spark, data_dir))
    schema = "k int, log_inertia double, reference_mean double, gap double, gap_error double, is_chosen boolean"
    return create_summary_df(spark, gap_stats, schema)


def bootstrap_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit seven clusters on each of ten 80% subsamples and measure agreement with the full-data clustering."""
    return selection.bootstrap_stability(read_point_cloud(spark, data_dir), N_CLUSTERS)


def kmeans_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit k-means with k=7, write the centroids, and return each incident's cluster and distance to its centroid."""
    cloud = read_point_cloud(spark, data_dir)
    model = jobs.final_kmeans(cloud, N_CLUSTERS)
    centres = kmeans.centres_to_df(spark, dict(enumerate(model.means.tolist())))
    write_parquet(centres, f"{_resolve_output_dir(spark, output_dir)}/kmeans_centres")
    return kmeans.with_cluster_and_distance(cloud, model).drop("features")


def kmeans_from_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means to convergence from the stored initial centres and assign each incident to its nearest centre."""
    cloud = read_point_cloud(spark, data_dir)
    centres, iterations = kmeans.refine_centres(
        cloud, read_initial_centres(spark, data_dir)
    )
    return (
        kmeans.assign_to_centres(cloud.points, centres)
        .drop("features")
        .withColumn("n_rounds", lit(iterations))
    )


def gmm_tied_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a seven-component tied-covariance GMM. Return each incident's cluster, confidence and density."""
    cloud = read_point_cloud(spark, data_dir)
    model = jobs.final_mixture(cloud, N_CLUSTERS)
    write_parquet(
        model.to_table(spark), f"{_resolve_output_dir(spark, output_dir)}/mixture"
    )
    return (
        mixture.memberships(cloud, model)
        .drop("posteriors")
        .withColumn("cluster", col("cluster").cast("int"))
    )


def gmm_bic_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute information criteria for tied-covariance GMMs with 3 to 8 components and select a component count."""
    return selection.mixture_size_sweep(read_point_cloud(spark, data_dir))


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's cluster labels from cutting the Ward hierarchy at each k from 3 to 7."""
    cloud = read_point_cloud(spark, data_dir)
    hierarchy = ward.fit_hierarchy(cloud)
    cut_labels = np.array(
        [hierarchy.cut(k) for k in selection.CLUSTER_COUNTS], np.int32
    )
    schema = ", ".join(f"cluster_{k} int" for k in selection.CLUSTER_COUNTS)
    return cloud.with_columns(
        lambda vectors: cut_labels[:, hierarchy.micro.label(vectors)], schema
    ).drop("features")


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dendrogram of source files from their incident vectors, with the cut height for seven clusters."""
    points = read_point_cloud(spark, data_dir).points.join(
        read_table(spark, data_dir, "incidents"), "record_id"
    )
    return build_merge_tree(
        points, "source_file", VECTOR_SIZE, N_CLUSTERS
    ).withColumnRenamed("n_groups", "n_files")


def ward_incident_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the micro-cluster dendrogram used by ``ward_clusters``, with the cut height for seven clusters."""
    return ward.fit_hierarchy(read_point_cloud(spark, data_dir)).to_table(
        spark, N_CLUSTERS
    )


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN and return each incident's cluster and role (core, border or noise)."""
    graph = find_neighbours(
        read_point_cloud(spark, data_dir).points, DENSITY.min_points
    )
    return dbscan(graph, [DENSITY]).select("record_id", "role", "cluster")


def dbscan_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate six DBSCAN settings around an estimated radius, select the best valid one and write its labels."""
    search_result = jobs.best_density_clusters(read_point_cloud(spark, data_dir))
    write_parquet(
        search_result.labels, f"{_resolve_output_dir(spark, output_dir)}/density_labels"
    )
    return search_result.settings


def cluster_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia, Calinski-Harabasz, Davies-Bouldin and per-cluster metrics for the stored-centre clustering."""
    cluster_stats = _describe_stored_clusters(spark, data_dir)
    return cluster_stats.clusters.join(
        validity.separation_indices(cluster_stats), "labelling"
    ).select(
        "cluster",
        "n_points",
        "inertia",
        "scatter",
        "total_inertia",
        "calinski_harabasz",
        "davies_bouldin",
    )


def mean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the stored-centre clustering, per cluster and overall."""
    return silhouette.mean_silhouettes(_describe_stored_clusters(spark, data_dir)).drop(
        "labelling"
    )


def silhouette_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to its nearest stored centre and compute its silhouette score."""
    return silhouette.with_silhouette(
        _describe_stored_clusters(spark, data_dir)
    ).select("record_id", "cluster", "silhouette")


def adjusted_rand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between the cluster labels and each of source file, reason and race."""
    return cluster_summaries.agreement_with_columns(
        _read_labelled_incidents(spark, data_dir), REFERENCE_CATEGORY_COLUMNS
    )


def soft_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's most likely cluster, confidence and density under a GMM of the stored-centre clusters."""
    model = mixture.mixture_over_partition(
        _read_labelled_points(spark, data_dir), VECTOR_SIZE
    )
    return mixture.memberships(read_point_cloud(spark, data_dir), model).drop(
        "posteriors"
    )


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of incidents in each membership confidence band: core, peripheral and ambiguous."""
    return mixture.confidence_bands(soft_membership(spark, data_dir))


def cluster_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each cluster's size and feature means to CSV and return the rows read back from the file."""
    profiles = cluster_summaries.feature_profiles(
        _read_labelled_points(spark, data_dir), VECTOR_SIZE
    )
    return write_summary_csv(
        profiles,
        f"{_resolve_output_dir(spark, output_dir)}/cluster_profiles",
        order=["cluster"],
    )


def cluster_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top source file, that file's city, and the breakdown by incident type and race."""
    departments = read_table(spark, data_dir, "departments")
    return cluster_summaries.composition(
        _read_labelled_incidents(spark, data_dir), departments
    )


def save_and_reload_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored-centre clustering as a run, then summarise its clusters using only the saved files."""
    cloud = read_point_cloud(spark, data_dir)
    centres = read_initial_centres(spark, data_dir)
    incidents = read_table(spark, data_dir, "incidents")
    pca = fit_pca(cloud)
    points = pca.plane(kmeans.assign_to_centres(cloud.points, centres))
    run = runs.Run(
        records=runs.with_incidents(
            points.selectExpr("record_id", "cluster", "x AS pc1", "y AS pc2"), incidents
        ),
        figures=create_local_df(
            spark,
            [(incidents.count(), pca.n_kept)],
            "n_raw bigint, n_components_95 int",
        ),
        tables={"centres": kmeans.centres_to_df(spark, centres)} | pca.to_tables(spark),
    )
    run_dir = _resolve_output_dir(spark, output_dir)
    runs.save_run(run, run_dir)
    return runs.summarise_saved_run(spark, run_dir)


def report_from_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the k selection, its stability and four models to ``run``, then write a ``report`` using only those files.

    Returns each model's validity indices and the size, inertia and centroid of each of its clusters.
    """
    base_dir = _resolve_output_dir(spark, output_dir)
    tables = read_tables(spark, data_dir, "incidents", "departments")
    cluster_report.save_complete_run(
        read_point_cloud(spark, data_dir), *tables, f"{base_dir}/run"
    )
    return cluster_report.write_cluster_report(
        spark, f"{base_dir}/run", f"{base_dir}/report"
    ).drop("saved_label")


def label_from_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature pipeline, PCA and three models (k=7), save them to ``run``, and use it to label raw incidents.

    Every incident is treated as new data, so the ``labels`` output includes outliers.
    """
    base_dir = _resolve_output_dir(spark, output_dir)
    incidents = read_table(spark, data_dir, "incidents")
    labelling.save_labelling_run(incidents, N_CLUSTERS, f"{base_dir}/run")
    return labelling.write_labels(incidents, f"{base_dir}/run", base_dir)


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the points and add the ID of the nearest stored centre as ``cluster``."""
    return kmeans.assign_to_centres(
        read_point_cloud(spark, data_dir).points, read_initial_centres(spark, data_dir)
    )


def _read_labelled_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_points(spark, data_dir).join(
        read_table(spark, data_dir, "incidents"), "record_id"
    )


def _describe_stored_clusters(spark: SparkSession, data_dir: str) -> Partitions:
    return describe_partitions(_read_labelled_points(spark, data_dir), VECTOR_SIZE)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_folder_path(spark, "clustering")
