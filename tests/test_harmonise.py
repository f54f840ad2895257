"""Tests for harmonising varied CSV schemas into stop, force and arrest tables. Files written here are synthetic."""

import pandas as pd
import pytest

from duskline import cli
from duskline.queries.disparity import population_gap
from duskline.queries.ingest import HARMONISED_FIELDS, harmonise_event_files
from tests.plain import files as plain
from tests.support import assert_same_rows, make_table

FILES = {
    "11-00001_Stops.csv": b"VIOLATION,Descent,RACE_CODE,GEOLAT\n7,B,1, 44.50\n8,B,1,NA\n9,W,2\n9,B,1,0",
    "resent/11-00001_Stops.csv": b"VIOLATION,Descent,RACE_CODE,GEOLAT\n7,B,1, 44.50\n8,B,1,NA\n9,W,2\n9,B,1,0",
    "11-00001_Arrests.csv": b"Race of Officer,subject_ract\nW,01",
    "11-00001_UOF.csv": b'RACE\n"B',
    "99-99999_UOF.csv": b"AGE\n30",
}
TYPES = {
    "Vehicle Stops": ("VEHICLE-STOP", "STOPS"),
    "Use of Force": ("UOF", "FORCE"),
    "Arrests": ("ARREST",),
    "Officer-Involved": ("OIS",),
    "Incident Reports": ("INCIDENT",),
    "Other": ("",),
}


def expected_headers(parsed_csv):
    def find_first_header(predicate):
        return next(
            (name for name in parsed_csv.header if predicate(name.upper())), None
        )

    return {
        field: find_first_header(field.upper().__eq__) for field in HARMONISED_FIELDS
    } | {
        "subject_race": parsed_csv.race_column
        or find_first_header("SUBJECT_RACT".__eq__),
        "subject_gender": find_first_header(
            lambda name: "GENDER" in name and "OFFICER" not in name
        ),
        "officer_race": find_first_header(
            lambda name: "OFFICER" in name and "RACE" in name
        ),
        "incident_year": find_first_header(
            lambda name: "YEAR" in name and name != "OFFICER_YEARS_ON_FORCE"
        ),
        "location_latitude": find_first_header(lambda name: "LAT" in name),
        "location_longitude": find_first_header(lambda name: "LON" in name),
    }


def test_fields_keep_raw_values_from_first_matching_column_per_file(
    spark, data_dir, tmp_path
):
    known_dept_ids, expected = (
        set(pd.read_parquet(f"{data_dir}/departments.parquet")["dept_id"]),
        [],
    )
    for path, parsed_csv in plain.parse_readable_files(
        plain.distinct(plain.filter_event_files(plain.read_stored_files(data_dir)))
    ).items():
        file_name, headers = path.split("/")[-1], expected_headers(parsed_csv)
        dept_id = next(
            (
                dept_id
                for dept_id in known_dept_ids
                if file_name.startswith(f"{dept_id}_")
            ),
            None,
        )
        incident_type = next(
            name
            for name, markers in TYPES.items()
            if any(marker in file_name.upper() for marker in markers)
        )
        columns = (
            parsed_csv.column(header, parsed_csv.data) for header in headers.values()
        )
        expected += [
            (path, dept_id, incident_type, headers["subject_race"], *values)
            for values in zip(*columns, strict=True)
        ]
    assert_same_rows(harmonise_event_files(spark, data_dir, str(tmp_path)), expected)
    expected_arrests = [
        (row[1], row[4]) for row in expected if row[1] and row[2] == "Arrests"
    ]
    assert_same_rows(
        pd.read_parquet(tmp_path / "arrests.parquet")[["dept_id", "subject_race"]],
        expected_arrests,
    )


@pytest.fixture(scope="module")
def harmonised(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("events")
    raw_dir = plain.write_folder(base_dir / "raw", FILES)
    for table_name in ("departments", "population_shares"):
        rows = [{"dept_id": "11-00001", "race": "Black", "pop_pct": 25.0}]
        make_table(spark, table_name, rows).write.parquet(
            f"{raw_dir}/{table_name}.parquet"
        )
    header_args = [
        "--by-substring",
        "--header",
        "subject_race",
        "^descent$",
        "--bar",
        "location_latitude",
        "violation",
    ]
    cli.main(
        [
            "harmonise",
            "--data-dir",
            raw_dir,
            "--output-dir",
            f"{base_dir}/out",
            *header_args,
        ]
    )
    return base_dir / "out"


def test_header_overrides_and_exclusions_are_applied(harmonised):
    records = pd.read_parquet(harmonised / "incidents.parquet")
    stop_rows = [
        ("11-00001", "Descent", *values)
        for values in (("B", " 44.50"), ("B", None), ("W", None), ("B", "0"))
    ]
    other_rows = [("11-00001", "subject_ract", "01", None), (None, None, None, None)]
    assert_same_rows(
        records[["dept_id", "race_header", "subject_race", "location_latitude"]],
        stop_rows + other_rows,
    )


def test_matched_headers_and_skipped_files_are_reported(harmonised):
    matched_headers = pd.read_parquet(harmonised / "field_headers").query(
        "field == 'officer_race'"
    )
    expected = [
        ("11-00001_Stops.csv", None),
        ("11-00001_Arrests.csv", "Race of Officer"),
        ("99-99999_UOF.csv", None),
    ]
    assert_same_rows(matched_headers[["file_path", "header"]], expected)
    skipped_files = pd.read_parquet(harmonised / "file_audit").query(
        "status != 'loaded'"
    )[["file_path", "status"]]
    assert_same_rows(
        skipped_files,
        [
            ("resent/11-00001_Stops.csv", "duplicate"),
            ("11-00001_UOF.csv", "unreadable"),
        ],
    )


def test_disparity_queries_read_harmonised_output(spark, harmonised):
    assert_same_rows(
        population_gap(spark, str(harmonised))["race", "disparity_index"],
        [("Black", 3.0)],
    )
