"""Helpers for building small test inputs and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from duskline.frames import create_local_df
from duskline.operators.points import PointCloud
from duskline.sources.tables import SCHEMAS

TABLES = ("incidents", *SCHEMAS)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def make_table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, leaving unspecified fields null."""
    columns = re.findall(r"(?:^|, )(\w+) ", SCHEMAS[name])
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def make_point_cloud(spark, vectors, ids=None) -> PointCloud:
    """Create a multi-partition ``PointCloud`` from the vectors, with invalid rows appended."""
    vectors = np.asarray(vectors, float)
    dims = vectors.shape[1]
    ids = list(range(len(vectors)) if ids is None else map(int, ids))
    zeros = [0.0] * (dims - 1)
    invalid = [
        None,
        [],
        [0.0] * (dims + 1),
        [None, *zeros],
        [math.nan, *zeros],
        [*zeros, math.inf],
        [*zeros, -math.inf],
    ]
    rows = [*zip(ids, vectors.tolist(), strict=True), *enumerate(invalid, max(ids) + 1)]
    return PointCloud(create_local_df(spark, rows, SCHEMAS["incident_vectors"]), dims)


def make_blobs(sizes, dims=4, cluster_std=0.3, seed=0) -> tuple[np.ndarray, np.ndarray]:
    """Return shuffled points and their labels for well-separated isotropic Gaussian clusters of the given sizes."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    centres = rng.normal(size=(len(sizes), dims)) * 6
    return centres[labels] + cluster_std * rng.normal(size=(len(labels), dims)), labels


def collect_rows(result) -> list[tuple]:
    """Collect a Spark, Arrow or pandas table, or any iterable of rows, as tuples. pandas NaN becomes None."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    if isinstance(result, pd.DataFrame):
        result = (
            result.astype(object).where(result.notna(), None).itertuples(index=False)
        )
    return [tuple(row) for row in result]


def to_pandas_by_record_id(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("record_id").sort_index()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""

    def sort_key(row):
        exact = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            exact,
            [round(value, 6) for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    left, right = (
        sorted(collect_rows(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    mismatches = [
        (a, b)
        for a, b in zip(left, right, strict=True)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being\n{mismatches[0][0]}\ninstead of\n{mismatches[0][1]}"
