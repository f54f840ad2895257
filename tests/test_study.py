"""End-to-end tests for the study, saved runs and the CLI."""

import shutil
from pathlib import Path

import pandas as pd
import pytest

from duskline import cli
from duskline.queries.clustering import save_and_reload_run
from tests.plain import geometry
from tests.support import assert_same_rows


def test_cli_reports_clear_error_for_empty_data_dir(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["load", "--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
        )
    assert "no CSV file" in capsys.readouterr().err


def test_saved_run_round_trips_and_save_is_idempotent(spark, any_data_dir, tmp_path):
    ids, vectors, labels = geometry.assign_to_stored_centres(any_data_dir)
    sources = pd.read_parquet(f"{any_data_dir}/incidents.parquet").set_index(
        "record_id"
    )["source_file"]
    scores = geometry.pca_scores(vectors)
    points = pd.DataFrame(
        {"source": sources.reindex(ids), "pc1": scores[:, 0], "pc2": scores[:, 1]}
    )
    summary = points.groupby(labels).agg(
        {"source": ["size", "count", "nunique"], "pc1": "mean", "pc2": "mean"}
    )
    n_components = (
        int((scores.var(axis=0).cumsum() < 0.95 * scores.var(axis=0).sum()).sum()) + 1
    )
    expected = summary.reset_index().assign(
        n_raw=len(sources), n_components=n_components
    )
    for _ in range(2):
        assert_same_rows(
            save_and_reload_run(spark, any_data_dir, str(tmp_path)), expected
        )
