"""Fit and save the pipeline from raw incidents to cluster labels, and apply it to new incidents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duskline.arrays import paired_distances
from duskline.frames import create_local_df
from duskline.functions.statistics import SEED
from duskline.operators.cleaning import fit_cleaning
from duskline.operators.pca import fit_pca
from duskline.operators.points import with_derived_columns
from duskline.operators.recipe import Recipe
from duskline.plans.clustering import MODEL_TABLES, Model, fit_models, read_model
from duskline.plans.prepare import write_feature_matrix
from duskline.plans.runs import Run, load_run, save_run, with_incidents
from duskline.session import run_concurrently, new_folder_path
from duskline.sources.sinks import write_parquet
from duskline.sources.tables import conform_to_schema

_LABEL_SCHEMA = "pc1 double, pc2 double, kmeans_cluster int, distance double, gmm_cluster int, confidence double, ward_cluster int"


def save_labelling_run(
    incidents: DataFrame, k: int, run_dir: str, seed: int = SEED
) -> None:
    """Fit the feature pipeline, PCA and three models with ``k`` clusters each, and save them as a run.

    The run's records hold the cleaned incidents' PCA scores and labels; ``cluster`` is the k-means label.
    """
    spark = incidents.sparkSession
    cleaning_rules = fit_cleaning(incidents)
    matrix = write_feature_matrix(
        cleaning_rules.apply(incidents),
        cleaning_rules,
        new_folder_path(spark, "features"),
    )
    scaled = matrix.cloud()
    pca = fit_pca(scaled)
    scores = pca.reduce(scaled)
    models, model_tables = fit_models(scores, k, seed)
    labelled = scores.with_columns(
        lambda vectors: _predict_labels(vectors, models), _LABEL_SCHEMA
    )
    predictions = labelled.drop("features").withColumn("cluster", col("kmeans_cluster"))
    summary = create_local_df(
        spark,
        [
            (
                cleaning_rules.gaps.n_rows,
                cleaning_rules.n_kept,
                scaled.dims,
                pca.n_kept,
                k,
                "k-Means",
            )
        ],
        "n_raw bigint, n_clustered bigint, n_features int, n_components_95 int, chosen_k int, champion string",
    )
    records = with_incidents(
        predictions,
        conform_to_schema(incidents, "record_id bigint, source_file string"),
    )
    save_run(
        Run(
            records,
            summary,
            matrix.recipe.to_tables(spark) | pca.to_tables(spark) | model_tables,
        ),
        run_dir,
    )


def load_labeller(
    spark: SparkSession, run_dir: str
) -> Callable[[DataFrame], DataFrame]:
    """Load a saved run and return a function that labels raw incidents.

    Only ``run_dir`` is needed: either the output of ``save_labelling_run`` or a study's ``run`` directory.

    The function returns each row's ``record_id``, an ``is_outlier`` flag based on the saved outlier bounds, the PCA
    scores ``pc1`` and ``pc2``, the nearest saved k-means centre and the ``distance`` to it, the most likely mixture
    component and its ``confidence``, and the Ward cluster. Labelling needs no shuffle, so it also works on streaming
    DataFrames.
    """
    run = load_run(spark, run_dir)
    recipe, pca, models = run_concurrently(
        spark,
        lambda: Recipe.from_tables(run.tables),
        run.components,
        lambda: {name: read_model(run.tables, name) for name in MODEL_TABLES},
    )

    def predict_batch(vectors: np.ndarray) -> list[np.ndarray]:
        return _predict_labels(pca.kept_scores(vectors), models)

    return lambda raw_df: with_derived_columns(
        recipe.apply(raw_df), predict_batch, _LABEL_SCHEMA
    )


def write_labels(incidents: DataFrame, run_dir: str, output_dir: str) -> DataFrame:
    """Label the incidents using a saved run, write the result to ``output_dir/labels`` and return it."""
    return write_parquet(
        load_labeller(incidents.sparkSession, run_dir)(incidents),
        f"{output_dir}/labels",
    )


def _predict_labels(
    scores: np.ndarray, models: Mapping[str, Model]
) -> list[np.ndarray]:
    kmeans_model, gmm_model, ward_model = (models[name] for name in MODEL_TABLES)
    kmeans_labels, (posteriors, _) = kmeans_model.label(scores), gmm_model.posteriors(
        scores
    )
    return [
        scores[:, 0],
        scores[:, 1] if scores.shape[1] > 1 else np.zeros(len(scores)),
        kmeans_labels.astype(np.int32),
        paired_distances(scores, kmeans_model.sites[kmeans_labels]),
        gmm_model.clusters[posteriors.argmax(axis=0)].astype(np.int32),
        posteriors.max(axis=0),
        ward_model.label(scores).astype(np.int32),
    ]
