"""Tests for feature preparation with a custom schema and column role overrides."""

import pandas as pd
import pytest

from duskline import cli
from duskline.frames import create_local_df
from duskline.operators.profile import override_roles
from tests.support import assert_same_rows

INFERRED_ROLES = {
    "depth": "numeric",
    "Population": "geo",
    "ward": "categorical",
    "notes": "text",
}


def test_role_overrides_match_columns_case_insensitively():
    overrides = {"POPULATION": "numeric", "Ward": "text", "notes": "text"}
    assert override_roles(INFERRED_ROLES, overrides) == INFERRED_ROLES | {
        "Population": "numeric",
        "ward": "text",
    }


@pytest.mark.parametrize(
    "override",
    [("absent", "text"), ("ward", "numeric"), ("depth", "text"), ("notes", "other")],
)
def test_invalid_role_override_raises(override):
    with pytest.raises(ValueError, match=override[0]):
        override_roles(INFERRED_ROLES, dict([override]))


def test_prepare_resolves_roles_race_columns_and_ratio_operands_for_custom_schema(
    spark, tmp_path
):
    rows = [
        (
            i,
            [" w", "Caucasian", "B"][i % 3],
            "ab"[i % 2],
            i % 5 + 1.0,
            i % 7 + 1.0,
            i / 9,
        )
        for i in range(210)
    ]
    schema = "record_id bigint, Driver_Race string, ward string, TOTAL_FORCES double, Total_Population double, x double"
    create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/table")
    role_args = [
        "--role",
        "total_population",
        "numeric",
        "--role",
        "ward",
        "text",
        "--role",
        "x",
        "geo",
    ]
    cli.main(
        [
            "prepare",
            "--incidents",
            f"{tmp_path}/table",
            "--output-dir",
            str(tmp_path),
            *role_args,
        ]
    )

    features = pd.read_parquet(tmp_path / "kept_features").sort_values("position")
    assert list(features["feature"]) == [
        "TOTAL_FORCES",
        "Total_Population",
        "Driver_Race_enc",
        "force_rate_per_pop",
    ]
    assert list(features["mean"][:3]) == pytest.approx([3, 4, 2 / 3])
    operands = pd.read_parquet(tmp_path / "ratio_operands")
    assert_same_rows(
        operands, [("force_rate_per_pop", "TOTAL_FORCES", "Total_Population", 5.0)]
    )
    overridden_roles = pd.read_parquet(tmp_path / "column_roles").query(
        "inferred_role != final_role"
    )
    expected = [
        ("ward", "categorical", "text"),
        ("Total_Population", "geo", "numeric"),
        ("x", "numeric", "geo"),
    ]
    assert_same_rows(overridden_roles, expected)
    assert sorted(pd.read_parquet(tmp_path / "feature_matrix")["record_id"]) == list(
        range(210)
    )
