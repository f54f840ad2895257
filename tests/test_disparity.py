"""Tests for disparity metrics and the veil-of-darkness model on small tables with known results."""

import math

import pytest

from duskline.frames import create_local_df
from duskline.operators import disparity
from duskline.queries import disparity as queries
from duskline.queries import disparity_sql
from tests.support import assert_same_rows, collect_rows, run_sql, make_table

TWO_BY_TWO = "dept_id string, day_white bigint, day_black bigint, dark_white bigint, dark_black bigint"


@pytest.fixture(scope="module")
def population(spark):
    shares = {"White": 60.0, "Black": 20.0, "Asian": 0.05, "Other": 0.0}
    return make_table(
        spark,
        "population_shares",
        [
            {"dept_id": "d", "race": race, "pop_pct": pct}
            for race, pct in shares.items()
        ],
    )


@pytest.fixture(scope="module")
def places(spark):
    rows = [
        ("d", 44.98, -93.27, "America/Chicago"),
        ("polar", 78.2, 15.6, "Arctic/Longyearbyen"),
    ]
    return make_table(
        spark,
        "departments",
        [
            dict(zip(("dept_id", "latitude", "longitude", "time_zone"), row))
            for row in rows
        ],
    )


def make_events_df(spark, table_name, *groups):
    """Build events for department ``d``, repeating each ``(count, fields)`` group's row ``count`` times."""
    return make_table(
        spark,
        table_name,
        [{"dept_id": "d", **fields} for count, fields in groups for _ in range(count)],
    )


def test_population_gap_total_includes_unmatched_races_and_excludes_unknown(
    spark, population
):
    stops_df = make_events_df(
        spark,
        "vehicle_stops",
        *(
            (n, {"subject_race": race})
            for n, race in [(1, "W"), (2, " b"), (1, "H"), (9, None)]
        )
    )
    assert_same_rows(
        disparity.population_gap(stops_df, population).drop("dept_id", "pop_pct"),
        [
            ("White", 1, 4, 25.0, -35.0, 25 / 60),
            ("Black", 2, 4, 50.0, 30.0, 2.5),
            ("Asian", 0, 4, 0.0, -0.05, 0.0),
            ("Other", 0, 4, 0.0, 0.0, None),
        ],
    )


def test_small_cells_are_suppressed_but_included_in_overall_severity(spark):
    force_df = make_events_df(
        spark,
        "force_reports",
        (
            6,
            {
                "subject_race": "W",
                "subject_gender": "Male",
                "type_of_force_used": "K9Lead",
            },
        ),
        (
            5,
            {
                "subject_race": "W",
                "subject_gender": "Female",
                "type_of_force_used": "k9lead",
            },
        ),
    )
    expected = [
        ("d", "White", "Male", 6, 3.0, 23 / 11),
        ("d", "White", "Female", 0, None, 23 / 11),
    ]
    assert_same_rows(disparity.severity_by_gender(force_df), expected)


def test_discretion_index_is_zero_for_missing_race_and_null_for_empty_class(
    spark, population
):
    arrests_df = make_events_df(
        spark,
        "arrests",
        (3, {"subject_race": "B", "incident_reason": "Gambling"}),
        (1, {"subject_race": "W"}),
    )
    assert_same_rows(
        disparity.discretion_index(arrests_df, population),
        [("d", "Black", None, 5.0, 3), ("d", "White", None, 0.0, 1)],
    )


def test_discretion_regression_handles_perfect_and_degenerate_fits(spark):
    points = {
        "perfect": [(0.1, 0.37), (0.2, 0.44), (0.7, 0.79)],
        "upright": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
        "level": [(1.0, 0.7), (2.0, 0.7), (4.0, 0.7)],
        "short": [(1.0, 1.0), (2.0, 3.0), (3.0, None)],
        "loose": [(0.0, 0.0), (1.0, 2.0), (2.0, 1.0)],
    }
    rows = [(dept_id, *point) for dept_id in points for point in points[dept_id]]
    indices_df = create_local_df(
        spark,
        rows,
        "dept_id string, nondiscretionary_index double, discretionary_index double",
    )
    assert_same_rows(
        disparity.discretion_regression(indices_df),
        [
            ("perfect", 3, 0.7, 0.3, 1.0, 0.0, 0.0),
            ("upright", 3, None, None, None, None, None),
            ("level", 3, 0.0, 0.7, None, 0.0, None),
            ("loose", 3, 0.5, 0.5, 0.25, math.sqrt(0.75), 2 / 3),
        ],
        tolerance=1e-14,
    )


def test_trends_require_100_records_per_year_and_count_boundary_year_in_both_terms(
    spark, population
):
    years = [
        (100, "2009.0"),
        (99, "2010"),
        (100, "2011.5"),
        (100, "2000"),
        (100, "2019"),
        (100, "1e300"),
    ]
    stops_df = make_events_df(
        spark,
        "vehicle_stops",
        *((n, {"subject_race": "B", "incident_year": year}) for n, year in years)
    )
    force_df = make_events_df(
        spark, "force_reports", (100, {"subject_race": "B", "incident_date": "1/1/07"})
    )
    counts_df = disparity.yearly_counts(force_df, stops_df)
    assert_same_rows(
        disparity.yearly_trend(counts_df, population),
        [("vehicle_stops", "d", 2009, 100, 100, 5.0)],
    )
    periods = [("first", 1990, 2009), ("second", 2009, 9999), ("reversed", 2012, 2005)]
    terms_df = create_local_df(
        spark, periods, "term_name string, start_year int, end_year int"
    )
    assert_same_rows(
        disparity.term_trend(counts_df, population, terms_df).select("term_name"),
        [("first",), ("second",)],
    )


def assert_minimises_the_penalised_loss(
    model, day_white, day_black, dark_white, dark_black
):
    day_odds = model.daylight_odds
    dark_odds = model.daylight_odds * model.odds_ratio
    day_residual = (day_white + day_black) * day_odds / (1 + day_odds) - day_black
    dark_residual = (dark_white + dark_black) * dark_odds / (1 + dark_odds) - dark_black
    gradient = [
        day_residual + dark_residual,
        dark_residual + math.log(model.odds_ratio),
    ]
    assert gradient == pytest.approx([0, 0], abs=1e-12 * model.n_stops)


def test_darkness_odds_model_minimises_penalised_loss_on_stored_stops(
    spark, any_data_dir
):
    counts = {
        row[0]: row[1:5]
        for row in collect_rows(run_sql(any_data_dir, disparity_sql.TWILIGHT_COUNTS))
    }
    models = queries.darkness_odds_model(spark, any_data_dir).collect()
    assert {model.dept_id for model in models} == {
        dept_id for dept_id, n in counts.items() if sum(n[::2]) and sum(n[1::2])
    }
    for model in models:
        assert_minimises_the_penalised_loss(model, *counts[model.dept_id])
