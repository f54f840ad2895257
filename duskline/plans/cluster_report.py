"""Run end-to-end clustering on feature vectors and build the report's clustering sections from the saved run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from duskline.frames import broadcast_if_small, create_local_df, with_running_total
from duskline.functions import sql
from duskline.functions.statistics import SEED
from duskline.operators import cluster_summaries
from duskline.operators.cleaning import RACE_COLUMNS
from duskline.operators.pca import fit_pca
from duskline.operators.points import PointCloud
from duskline.plans.clustering import LABEL_COLUMNS, hold_vote_and_contest
from duskline.plans.runs import (
    Run,
    load_run,
    save_run,
    with_incidents,
    write_run_report,
)
from duskline.session import checkpoint, run_concurrently, new_folder_path
from duskline.sources.sinks import write_parquet, write_summary_csv

NOISE = -1


def save_complete_run(
    cloud: PointCloud,
    incidents: DataFrame,
    departments: DataFrame,
    run_dir: str,
    seed: int = SEED,
) -> None:
    """Select the number of clusters by vote, evaluate its stability, compare the four models and save the run.

    The saved records contain each point's ``features``, its label from every model and its incident fields. Department
    cities are also saved, so reporting needs no other input.
    """
    spark = cloud.spark
    (models, comparison, tables), n_raw = run_concurrently(
        spark,
        lambda: hold_vote_and_contest(cloud, new_folder_path(spark, "models"), seed),
        incidents.count,
    )
    pca = fit_pca(cloud)
    projected_df = pca.plane(cloud.points).withColumnsRenamed({"x": "pc1", "y": "pc2"})
    labelled_df = projected_df.join(comparison.labels, "record_id").withColumn(
        "cluster", col(LABEL_COLUMNS[comparison.champion])
    )
    metrics_df = create_local_df(
        spark,
        [(n_raw, cloud.size, cloud.dims, pca.n_kept, models.k, comparison.champion)],
        "n_raw bigint, n_clustered bigint, n_features int, n_components_95 int, chosen_k int, champion string",
    )
    tables |= pca.to_tables(spark) | {
        "departments": departments.select("dept_id", "city")
    }
    save_run(Run(with_incidents(labelled_df, incidents), metrics_df, tables), run_dir)


def write_cluster_report(
    spark: SparkSession, run_dir: str, output_dir: str
) -> DataFrame:
    """Report on a run saved by ``save_complete_run`` without refitting, and return the ``model_clusters`` table.

    Writes that table, the ``write_run_report`` tables, and the champion model's ``cluster_profiles`` (CSV),
    ``cluster_composition`` and ``cluster_cities``.
    """
    run = load_run(spark, run_dir)
    dims = run.figures.first().n_features
    matched_df = run.records.filter("is_matched")
    profiles_df = cluster_summaries.feature_profiles(run.records, dims)
    composition_df = cluster_summaries.composition(
        matched_df, run.tables["departments"]
    )
    cities_df = cluster_summaries.city_shares(matched_df, run.tables["departments"])
    return run_concurrently(
        spark,
        lambda: write_parquet(
            summarise_model_clusters(run, dims), f"{output_dir}/model_clusters"
        ),
        lambda: write_summary_csv(
            profiles_df, f"{output_dir}/cluster_profiles", ["cluster"]
        ),
        lambda: write_parquet(composition_df, f"{output_dir}/cluster_composition"),
        lambda: write_parquet(cities_df, f"{output_dir}/cluster_cities"),
        lambda: write_run_report(run, output_dir),
    )[0]


def summarise_model_clusters(run: Run, dims: int) -> DataFrame:
    """Return the size, inertia and centroid of every model's clusters, with model-level and run-level metrics.

    Clusters are numbered from 0 by their minimum ``record_id``, and noise is -1. ``saved_label`` is the label stored on
    the records, which differs from the cluster number only for DBSCAN.
    """
    label_structs = (
        f"struct('{model}' AS model, {column} AS saved_label)"
        for model, column in LABEL_COLUMNS.items()
    )
    missing_race_conditions = [
        "is_matched",
        *(
            f"{column} IS NULL"
            for column in RACE_COLUMNS
            if column in run.records.columns
        ),
    ]
    cluster_aggs = {
        "n_points": "count(*)",
        "n_no_race": f"count_if({' AND '.join(missing_race_conditions)})",
        "inertia": f"count(*) * ({' + '.join(f'var_pop(get(features, {i}))' for i in range(dims))})",
        "centroid_pc1": "avg(pc1)",
        "centroid_pc2": "avg(pc2)",
    }
    assignments_df = run.records.withColumn(
        "_label", explode(expr(sql.array(label_structs)))
    )
    grouped = assignments_df.groupBy(
        *sql.to_named_columns(model="_label.model", saved_label="_label.saved_label")
    )
    clusters_df = _add_cluster_numbers(
        checkpoint(
            grouped.agg(
                *sql.to_named_columns(first_id="min(record_id)", **cluster_aggs)
            )
        )
    )
    metric_cols = ["silhouette", "davies_bouldin", "calinski_harabasz", "is_champion"]
    comparison_df = broadcast_if_small(
        run.tables["model_comparison"].select("model", *metric_cols), len(LABEL_COLUMNS)
    )
    chosen_k_df = run.tables["cluster_count_metrics"].filter("is_chosen")
    run_metrics = {
        "chosen_k": chosen_k_df.select("k"),
        "votes": chosen_k_df.select("votes"),
        "mean_ari": run.tables["stability"].select("mean_ari").limit(1),
        "core_pct": run.tables["confidence_bands"]
        .filter("band = 'core'")
        .select("share_pct"),
        "n_components_95": run.figures.select("n_components_95"),
        "n_raw": run.figures.select("n_raw"),
    }
    run_metric_cols = (
        metric_df.scalar().alias(name) for name, metric_df in run_metrics.items()
    )
    return clusters_df.join(comparison_df, "model").select(
        "model", "cluster", *cluster_aggs, *metric_cols, *run_metric_cols, "saved_label"
    )


def _add_cluster_numbers(clusters_df: DataFrame) -> DataFrame:
    """Add the ``cluster`` number. Only DBSCAN clusters, of which there may be very many, need renumbering."""
    is_dbscan_cluster = expr("model = 'DBSCAN' AND saved_label IS NOT NULL")
    dbscan_df = with_running_total(
        clusters_df.filter(is_dbscan_cluster), "cluster", lit(1), [col("first_id")]
    )
    other_df = clusters_df.filter(~is_dbscan_cluster).withColumn(
        "cluster", expr(f"int(coalesce(saved_label, {NOISE}))")
    )
    return other_df.unionByName(
        dbscan_df.withColumn("cluster", expr("int(cluster - 1)"))
    )
