"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from duskline.session import build_session
from tests.support import TABLES

NON_NULL_COLUMNS = {"record_id", "source_file", "dept_id", "received_at"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that retries failed tasks once and uses a DST time zone to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_data_dir(small_data_dir, tmp_path_factory):
    """The smallest dataset with random nulls, two all-null columns and skew (one row is a third of each fact table)."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(f"{small_data_dir}/{name}.parquet")
        if name in (
            "incidents",
            "vehicle_stops",
            "force_reports",
            "arrests",
            "incident_vectors",
        ):
            table = _inject_dirty_values(
                table, rng, emptied=("shots_fired", "shift_name")
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session", params=["data_dir", "rough_data_dir"])
def any_data_dir(request):
    return request.getfixturevalue(request.param)


def _inject_dirty_values(table, rng, emptied):
    n_rows = table.num_rows
    row_indices = np.where(rng.random(n_rows) < 1 / 3, 0, np.arange(n_rows))
    columns = {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        null_rate = 0 if name in NON_NULL_COLUMNS else 0.03
        null_mask = (rng.random(n_rows) < null_rate) & (row_indices > 0) | (
            name in emptied
        )
        values = column if name == "record_id" else column.take(row_indices)
        columns[name] = pc.if_else(null_mask, pa.scalar(None, column.type), values)
    return pa.table(columns)
