"""Reference implementation of CSV parsing and loading using Python's ``csv`` module."""

import csv
import io
import math
import re
from dataclasses import dataclass

import pyarrow.parquet as pq

EVENT_FILE_PATTERN = (
    "UOF|FORCE|OIS|STOPS|ARRESTS|INCIDENT|VEHICLE[-_]STOP|FIELD[-_]INTERVIEW"
)


@dataclass
class Sheet:
    header: list[str]
    records: list[list[str | None]]

    @property
    def n_numbers(self):
        return (
            sum(number(cell) is not None for cell in self.records[0])
            if self.records
            else None
        )

    @property
    def has_alias(self):
        return len(self.records) >= 2 and self.n_numbers * 10 < 3 * len(self.header)

    @property
    def data(self):
        return self.records[self.has_alias :]

    @property
    def race_column(self):
        return next(
            (
                name
                for name in self.header
                if "RACE" in name.upper() and "OFFICER" not in name.upper()
            ),
            None,
        )

    def column(self, name, records):
        return [
            record[self.header.index(name)] if name in self.header else None
            for record in records
        ]


def read_stored_files(data_dir):
    table = pq.read_table(f"{data_dir}/csv_files.parquet").to_pydict()
    return {
        path: content
        for path, content in sorted(
            zip(table["file_path"], table["content"], strict=True)
        )
    }


def write_folder(output_dir, files):
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
    return str(output_dir)


def number(cell):
    is_numeric_literal = cell is not None and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
    )
    return float(cell) if is_numeric_literal and math.isfinite(float(cell)) else None


def is_numeric(cells):
    non_null = [cell for cell in cells if cell is not None]
    return bool(non_null) and 5 * sum(
        number(cell) is not None for cell in non_null
    ) >= 4 * len(non_null)


def parse_csv(content):
    """Parse CSV bytes into a ``Sheet``, or return None if the file is empty or malformed."""
    try:
        rows = [
            row
            for row in csv.reader(
                io.StringIO(content.decode("latin1"), newline=""), strict=True
            )
            if row
        ]
    except csv.Error:
        return None
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    padded = (row + [""] * (len(rows[0]) - len(row)) for row in rows[1:])
    return Sheet(
        rows[0],
        [
            [None if c in ("", "NA", "N/A", "NULL", "NaN") else c for c in row]
            for row in padded
        ],
    )


def parse_readable_files(files):
    return {
        path: sheet
        for path, content in files.items()
        if path.endswith(".csv") and (sheet := parse_csv(content))
    }


def filter_event_files(files):
    def is_event_file(name):
        return re.search(EVENT_FILE_PATTERN, name) and not re.search(
            "METADATA|ACS_", name
        )

    return {
        path: files[path]
        for path in files
        if path.endswith(".csv") and is_event_file(path.split("/")[-1].upper())
    }


def distinct(files):
    first_path_by_content = {}
    for path in sorted(files):
        first_path_by_content.setdefault(files[path], path)
    return {path: content for content, path in first_path_by_content.items()}


def parse_source_files(files):
    source_paths = [
        path
        for path in files
        if path.endswith(".csv")
        and "ACS_15" not in path
        and "metadata" not in path.lower()
    ]
    return parse_readable_files(distinct({path: files[path] for path in source_paths}))


def load(files):
    """Load event files into a dict of column lists, keyed by lowercase column name in order of first appearance."""
    sheets = parse_readable_files(distinct(filter_event_files(files)))
    for sheet in sheets.values():
        if "SUBJECT_RACE" not in sheet.header:
            sheet.header = [
                "SUBJECT_RACE" if name == "SUBJECT_RACT" else name
                for name in sheet.header
            ]
    paths = [path for path, sheet in sheets.items() for _ in sheet.data]
    table = {
        "record_id": list(range(len(paths))),
        "file_path": paths,
        "source_file": [p.split("/")[-1] for p in paths],
    }
    for name in dict.fromkeys(
        name for sheet in sheets.values() for name in sheet.header
    ):
        chunks = [sheet.column(name, sheet.data) for sheet in sheets.values()]
        if any(map(is_numeric, chunks)):
            chunks = [
                list(map(number, cells)) if is_numeric(cells) else [None] * len(cells)
                for cells in chunks
            ]
        column = name.lower().replace(" ", "_")
        table[f"{column}_2" if column in table else column] = [
            cell for cells in chunks for cell in cells
        ]
    return table
