"""Tests for the report on synthetic raw files whose column names and value codes vary by department."""

import pandas as pd
import pytest

from duskline import cli
from tests.plain import files as plain
from tests.support import assert_same_rows, make_table

FILES = {
    "11-00001_Stops.csv": b"Driver Race,YEAR\n" + b"B,2015\n" * 75 + b"W,2015\n" * 25,
    "11-00001_Arrests.csv": b"VIOLATION,Driver Race,LATITUDE,LONGITUDE\n7,B,44.5,-93\n8,W,44.6,-93\n9,W,0,0",
    "22-00002_UOF.csv": b"SUBJECT_RACT,INCIDENT_DATE,SUBJECT_AGE\n"
    + b"B,1/2/2016,30\nW,1/3/2016,40\n" * 50,
    "33-00003_Stops.csv": b"SUBJECT_RACE,INCIDENT_REASON,SUBJECT_AGE\nB,Robbery,20\nW,Gambling,30\nW,Robbery,4\nW,,5",
    "44-00004_Stops.csv": b"DESCENT,SUBJECT_AGE\nB,20\nB,30",
}
CODED_FILE = {
    "55-00005_Stops.csv": b"SUBJECT_RACE,INCIDENT_REASON,INCIDENT_DATE\n1,11,20160102\n2,12,20160103"
}
DEPARTMENTS = ["11-00001", "22-00002", "33-00003", "44-00004", "55-00005"]


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run the report without and then with the numerically coded file, and return both output directories."""
    base_dirs = [tmp_path_factory.mktemp("report") for _ in range(2)]
    for base_dir, files in zip(base_dirs, (FILES, FILES | CODED_FILE), strict=True):
        raw_dir = plain.write_folder(base_dir / "raw", files)
        rows = [
            {"dept_id": dept_id, "race": "Black", "pop_pct": 25.0, "time_zone": "UTC"}
            for dept_id in DEPARTMENTS
        ]
        for table_name in ("departments", "population_shares"):
            make_table(spark, table_name, rows).write.parquet(
                f"{raw_dir}/{table_name}.parquet"
            )
        cli.main(
            [
                "report",
                "--data-dir",
                raw_dir,
                "--output-dir",
                f"{base_dir}/out",
                "--header",
                "subject_race",
                "descent",
            ]
        )
    return [base_dir / "out" for base_dir in base_dirs]


def test_aliased_columns_populate_gap_trend_and_map_tables(reports):
    gap, trend, breakdown = (
        pd.read_parquet(reports[1] / t)
        for t in ("population_gap", "yearly_trend", "map_breakdown")
    )
    assert_same_rows(
        gap[["dept_id", "disparity_index"]],
        zip(DEPARTMENTS, [3.0, 2.0, 1.0, 4.0, 0.0], strict=True),
    )
    assert_same_rows(
        trend[["dept_id", "year", "black_index"]],
        [("11-00001", 2015, 3.0), ("22-00002", 2016, 2.0)],
    )
    assert_same_rows(
        breakdown[breakdown.n_incidents > 0][["race", "n_incidents"]],
        [("Black", 1), ("White", 1)],
    )


def test_misspelt_header_is_reported_as_repaired(reports):
    statuses = pd.read_parquet(reports[0] / "department_overview").sort_values(
        "dept_id"
    )["race_status"]
    assert statuses.tolist() == [
        "recorded",
        "repaired",
        "recorded",
        "recorded",
        "no_records",
    ]


@pytest.mark.parametrize(
    "table", ["population_gap", "yearly_trend", "discretion_index", "map_breakdown"]
)
def test_numerically_coded_file_does_not_affect_other_departments(reports, table):
    without_codes, with_codes = (
        pd.read_parquet(output_dir / table) for output_dir in reports
    )
    assert len(without_codes) > 0
    assert_same_rows(with_codes[with_codes.dept_id != "55-00005"], without_codes)
