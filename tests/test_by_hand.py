"""Test small synthetic tables against hand-computed results, covering ties, nulls and boundary values."""

import math

import pandas as pd
import pytest

from duskline.frames import create_local_df
from duskline.operators import (
    disparity,
    profile,
)
from duskline.queries import audit, preparation
from tests.support import assert_same_rows, make_table

STOPS = "11-00001_Stops.csv"
FORCE = "11-00001_UOF.csv"
ARRESTS = "99-00009_Arrests.csv"


@pytest.fixture(scope="module")
def incidents(spark):
    rows = [
        (0, STOPS, "W", None, 1.0),
        (1, STOPS, "", math.nan, 2.0),
        (2, FORCE, None, 30.0, None),
        (3, FORCE, "W", math.inf, 3.0),
        (4, ARRESTS, None, 40.0, None),
    ]
    schema = "record_id bigint, source_file string, subject_race string, subject_age double, latitude double"
    return create_local_df(spark, rows, schema)


@pytest.fixture(scope="module")
def cities(spark):
    rows = [
        {
            "dept_id": "11-00001",
            "city": "Alder",
            "poverty_pct": 20.0,
            "median_income": 50.0,
        },
        {"dept_id": "22-00002", "city": "Birch", "poverty_pct": 20.0},
        {
            "dept_id": "33-00003",
            "city": "Cedar",
            "poverty_pct": 25.0,
            "median_income": 40.0,
        },
    ]
    return make_table(spark, "departments", rows)


@pytest.fixture(scope="module")
def residents(spark):
    rows = [
        {"dept_id": "11-00001", "race": race, "pop_pct": pct}
        for race, pct in (("Black", 25.0), ("White", 0.0))
    ]
    return make_table(spark, "population_shares", rows)


def make_reports_df(spark, columns, rows, name="force_reports"):
    return make_table(
        spark,
        name,
        [
            {"dept_id": "11-00001"} | dict(zip(columns, row, strict=True))
            for row in rows
        ],
    )


def test_profile_counts_null_and_nan_and_gives_ties_equal_rank(incidents):
    table_stats = (5, 2, 2, 3)
    assert_same_rows(
        profile.profile_columns(incidents),
        [
            ("source_file", "categorical", 0, 0.0, 4, *table_stats),
            ("subject_race", "categorical", 2, 40.0, 1, *table_stats),
            ("subject_age", "numeric", 2, 40.0, 1, *table_stats),
            ("latitude", "numeric", 2, 40.0, 1, *table_stats),
        ],
    )


def test_missing_patterns_break_top_source_ties_by_name(incidents):
    assert_same_rows(
        profile.profile_missing_patterns(incidents),
        [
            ("subject_age", 1, 2, 40.0, 1, STOPS),
            ("subject_race,latitude", 2, 2, 40.0, 2, FORCE),
            ("", 0, 1, 20.0, 1, FORCE),
        ],
    )


def test_column_is_classified_as_text_at_500_distinct_values(spark):
    df = spark.range(501).selectExpr(
        "id AS record_id",
        "'a' AS source_file",
        "string(nullif(id % 500, 0)) AS agency",
        "repeat('x', 70) || id % 500 AS note",
        "0D AS stop_lng",
        "0D AS shots",
    )
    expected = [
        ("source", 1, False),
        ("categorical", 499, True),
        ("text", 500, False),
        ("geo", None, False),
    ]
    assert_same_rows(
        profile.column_roles(df).drop("column_name"),
        [*expected, ("numeric", None, False)],
    )


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    tables = {
        "a": create_local_df(spark, [(1, "x")] * 2, "n int, s string"),
        "b": create_local_df(spark, [("y",)], "s string"),
    }
    assert_same_rows(
        disparity.stack_tables(tables), [("a", 1, "x"), ("a", 1, "x"), ("b", None, "y")]
    )


def test_top_reasons_break_ties_by_name_and_include_empty_groups(spark):
    rows = [
        ("Fled", "B", "FirearmType"),
        ("Fled", "B", None),
        ("Armed", "W", "K9Lead"),
        ("Other", "H", "K9Lead"),
    ]
    rows += [("Other", None, None), (None, "B", None)]
    force_df = make_reports_df(
        spark, ["reason_for_force", "subject_race", "type_of_force_used"], rows
    )
    assert_same_rows(
        disparity.severity_by_reason(force_df, top_reasons=2).drop("dept_id"),
        [
            ("Fled", "Black", 1, 2, 3.0),
            ("Fled", "White", 1, 0, None),
            ("Armed", "Black", 2, 0, None),
            ("Armed", "White", 2, 1, 3.0),
        ],
    )


def test_officer_group_denominator_includes_subjects_of_unknown_race(spark, residents):
    force_df = make_reports_df(
        spark,
        ["officer_race", "subject_race"],
        [("W", "B"), ("W", "B"), ("W", None), (None, "B")],
    )
    matrix_df = disparity.officer_subject_matrix(force_df, residents).where(
        "subject_race = 'Black'"
    )
    assert_same_rows(
        matrix_df.drop("dept_id", "subject_race"),
        [
            ("White", 2, 3, 66.7, 75.0, 0.0),
            ("Black", 0, 0, None, 0.0, 25.0),
            ("Hispanic", 0, 0, None, 0.0, None),
        ],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write incidents with ages 0-100, 1,000 and null, and return the directory. The first ten have a null shift."""
    path = tmp_path_factory.mktemp("by_hand")
    null_columns = (
        f"string(NULL) AS {name}"
        for name in preparation.ENCODED_COLUMNS
        if name != "shift_name"
    )
    spark.range(103).selectExpr(
        "id AS record_id",
        "if(id < 3, 'a', 'b') AS source_file",
        "CASE id WHEN 101 THEN 1000D WHEN 102 THEN NULL ELSE id END AS age",
        "1D AS flat",
        "if(id < 10, NULL, string(id % 3)) AS shift_name",
        *null_columns,
    ).write.parquet(f"{path}/incidents.parquet")
    return str(path)


IMPUTED_AGES = [(i, float(age)) for i, age in enumerate([*range(101), 1_000, 50.5])]
EXPECTED_OUTPUTS = {
    "rows_per_source": (audit.profile_incidents, None, [("a", 3), ("b", 100)]),
    "fenced_incidents": (
        preparation.outlier_fence_single_pass,
        ["record_id"],
        [*zip([*range(101), 102])],
    ),
    "fill_strategies": (
        preparation.impute_numeric_by_skew,
        ["column_name", "strategy", "fill_value"],
        [("age", "median", 50.5), ("flat", "median", 1.0)],
    ),
    "filled_measures": (
        preparation.fill_nonfinite_with_median,
        ["record_id", "age"],
        IMPUTED_AGES,
    ),
    "encoders": (
        preparation.encode_categories,
        ["encoder", "n_features"],
        [("one_hot", 2), *[("label", 1)] * 6],
    ),
    "selected_features": (preparation.select_features, None, IMPUTED_AGES),
    "missing_flags": (
        preparation.missing_flags,
        ["source_file", "shift_name_was_missing"],
        [("a", 1)] * 3 + [("b", 1)] * 7 + [("b", 0)] * 93,
    ),
}


@pytest.mark.parametrize("table", EXPECTED_OUTPUTS)
def test_query_writes_expected_output_table(spark, folder, tmp_path, table):
    query, columns, expected = EXPECTED_OUTPUTS[table]
    query(spark, folder, str(tmp_path))
    assert_same_rows(pd.read_parquet(tmp_path / table, columns=columns), expected)
