"""Tests for labelling and reporting using only a saved run, against pandas and brute-force references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from duskline import cli
from duskline.plans.labelling import load_labeller
from duskline.queries import clustering
from duskline.sources.tables import read_table
from tests.support import assert_same_rows, to_pandas_by_record_id

LABEL_COLUMNS = [
    "pc1",
    "pc2",
    "kmeans_cluster",
    "distance",
    "gmm_cluster",
    "confidence",
    "ward_cluster",
]


def read_saved_table(output_dir, table_name):
    return pd.read_parquet(output_dir / "run" / "save-000001" / table_name)


def posteriors(vectors, mixture):
    """Return posterior probabilities, with one column per component (row) of the saved mixture."""
    precision = np.linalg.inv(np.stack(mixture["covariance"].iloc[0]))
    offsets = vectors[:, None] - np.stack(mixture["mean"])
    log_scores = (
        np.log(mixture["weight"].to_numpy())
        - np.einsum("nki,ij,nkj->nk", offsets, precision, offsets) / 2
    )
    unnormalised_probs = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return unnormalised_probs / unnormalised_probs.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def labelled(spark, rough_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("labels")
    return (
        to_pandas_by_record_id(
            clustering.label_from_saved_run(spark, rough_data_dir, str(output_dir))
        ),
        output_dir,
    )


def test_labeller_handles_unseen_categories_missing_columns_and_numeric_strings(
    spark, rough_data_dir, labelled
):
    labels, output_dir = labelled
    record_id = int(labels.index[~labels["is_outlier"]][0])
    labeller = load_labeller(spark, f"{output_dir}/run")
    inlier_df = read_table(spark, rough_data_dir, "incidents").where(
        col("record_id") == record_id
    )

    def label_row(df=inlier_df, **overrides):
        modified_df = df.withColumns(
            {
                name: lit(value)
                for name, value in (overrides | {"record_id": -1}).items()
            }
        )
        return labeller(modified_df).collect()[0]

    assert label_row(pc1="clash", features=1)[1:] == pytest.approx(
        tuple(labels.loc[record_id])
    )
    assert (
        label_row(subject_age=" 31")
        == label_row(subject_age=31)
        != label_row(subject_age=50.0)
    )
    assert (
        label_row(inlier_df.drop("subject_age"))
        == label_row(subject_age=math.nan)
        == label_row(subject_age="20-29")
    )
    upper_limit = (
        read_saved_table(output_dir, "column_rules")
        .set_index("column_name")
        .loc["subject_age", "upper_limit"]
    )
    assert label_row(subject_age=math.inf) == (
        -1,
        True,
        *label_row(subject_age=float(upper_limit))[2:],
    )
    first_category, second_category, *_ = sorted(
        pd.read_parquet(f"{rough_data_dir}/incidents.parquet")["camera_on"]
        .dropna()
        .unique()
    )
    assert (
        label_row(camera_on="never seen")
        == label_row(camera_on=first_category)
        != label_row(camera_on=second_category)
    )


def test_streaming_and_cli_produce_same_labels_without_shuffle(
    spark, rough_data_dir, labelled, tmp_path
):
    expected = labelled[0].reset_index()
    run_dir = f"{labelled[1]}/run"
    incidents_df = read_table(spark, rough_data_dir, "incidents")
    labeller = load_labeller(spark, run_dir)
    assert (
        "Exchange"
        not in labeller(incidents_df)._jdf.queryExecution().executedPlan().toString()
    )
    incidents_df.write.parquet(f"{tmp_path}/new")
    cli.main(
        [
            "label",
            "--incidents",
            f"{tmp_path}/new",
            "--run-dir",
            run_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    writer = labeller(
        spark.readStream.schema(incidents_df.schema).parquet(f"{tmp_path}/new")
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/live", checkpointLocation=f"{tmp_path}/log"
    ).awaitTermination()
    for table_name in ("labels", "live"):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{table_name}"), expected)
