"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import numpy as np
import pytest

from duskline.frames import create_local_df
from duskline.functions import sql, statistics, text, vocabulary


def evaluate(spark, build_expr, values, data_type="string"):
    result_df = create_local_df(spark, zip(values), f"value {data_type}").selectExpr(
        "value", build_expr("value")
    )
    return dict(result_df.collect())


def test_to_number_parses_finite_numbers_and_returns_null_otherwise(spark):
    expected = {"31": 31, " -0.5 ": -0.5, "2.5e1": 25, "+.5": 0.5, "5.": 5, "1E-400": 0}
    invalid_values = [
        "20-29",
        "41,2075",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "٣",
        ".",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    assert evaluate(spark, text.to_number, expected) == expected


def test_to_local_time_parses_naive_timestamps_without_rollover(spark):
    expected = {
        "2016-02-29": datetime(2016, 2, 29),
        " 3/4/2010 7:05 ": datetime(2010, 3, 4, 7, 5),
        "12/31/99 23:59:59": datetime(2099, 12, 31, 23, 59, 59),
        "2017-10-15 0:30": datetime(2017, 10, 15, 0, 30),
    }
    out_of_range = [
        "2015-02-29",
        "2/30/2016",
        "13/1/2010",
        "0/1/2010",
        "1/1/2010 24:00",
        "1/1/2010 1:60",
        "0000-01-01",
    ]
    malformed = [
        "2010-1-5",
        "1/1/201",
        "1/1/2010 1:5",
        "1/1/2010  1:05",
        "2010-01-05T01:00",
        "2010",
        "2010-01-05\n",
        "",
        None,
    ]
    expected |= dict.fromkeys([*out_of_range, "1/1/2010 23:59:60", *malformed])
    assert evaluate(spark, text.to_local_time, expected) == expected


def test_race_is_normalised_for_each_vocabulary(spark):
    expected = {
        "\xa0w\t": ("White", "White", "WHITE"),
        "Caucasian": ("Other", "White", "WHITE"),
        "Asian": ("Other", "Asian", "ASIAN"),
        "Polynesian": ("Other", "Other/Unknown", "ASIAN"),
        "Pacific Islander": ("Other", "Asian", "PACIFIC ISLANDER"),
        " No Data": ("Unknown", "Other/Unknown", "UNKNOWN"),
        "NO DATA": ("Other", "Other/Unknown", "UNKNOWN"),
        "NaN": ("Other", "Other/Unknown", None),
        "": ("Other", "Other/Unknown", ""),
        None: ("Unknown", "Other/Unknown", None),
    }
    normalisers = (
        vocabulary.disparity_race,
        vocabulary.coverage_bucket,
        vocabulary.feature_race,
    )
    assert (
        evaluate(
            spark,
            lambda race: f"struct({', '.join(normalise(race) for normalise in normalisers)})",
            expected,
        )
        == expected
    )


def test_incident_type_uses_first_matching_filename_marker(spark):
    expected = {
        "x_uof-ois.csv": "Use of Force",
        "Force_Stops": "Vehicle Stops",
        "Noise": "Officer-Involved",
        "x": "Other",
    }
    assert evaluate(spark, vocabulary.incident_type, expected) == expected


def test_chi_squared_tail_is_accurate_across_input_range(spark):
    values = [0.0, 1e-12, 0.3, 3.89, 5.999, 6.0, 25.0, 400.0, 1e9]
    actual = evaluate(spark, statistics.chi_squared_tail, values, "double")
    assert actual == pytest.approx(
        {x: math.erfc(math.sqrt(x / 2)) for x in values}, rel=1e-12, abs=0
    )


@pytest.mark.parametrize("degrees", [1, 2, 3, 4, 9])
def test_student_t_p_value_matches_numerical_integration(spark, degrees):
    def compute_reference_p_value(t):
        grid = np.linspace(-abs(t), abs(t), 200_001)
        scale = (
            math.gamma((degrees + 1) / 2)
            / math.gamma(degrees / 2)
            / math.sqrt(degrees * math.pi)
        )
        return 1 - scale * np.trapezoid(
            (1 + grid**2 / degrees) ** (-(degrees + 1) / 2), grid
        )

    values = [0.0, -0.7, 2.5, 11.0]
    actual = evaluate(
        spark, lambda t: statistics.student_t_p_value(t, str(degrees)), values, "double"
    )
    assert actual == pytest.approx(
        {t: compute_reference_p_value(t) for t in values}, abs=1e-9
    )


def test_round_half_even_tolerates_floating_point_error(spark):
    expected = {
        0.125: 0.12,
        0.135: 0.14,
        2.675: 2.68,
        100 * 7 / 200 / 2.8 / 10: 0.12,
        0.1251: 0.13,
    }
    assert (
        evaluate(
            spark,
            lambda value: statistics.round_half_even(value, 2),
            expected,
            "double",
        )
        == expected
    )


def test_sql_literals_round_trip(spark):
    values = [
        "plain",
        "it's \\n ${spark.app.name}",
        "café\n",
        "",
        0.1 + 0.2,
        -5e-324,
        math.inf,
        -(2**63),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(sql.literal, values)).first()) == values
