"""Corpus fixtures built from the smallest dataset, plus edge-case rows and conflicting column names."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_rows, read_stored_rows


@pytest.fixture(scope="session")
def corpus_dir(small_data_dir, tmp_path_factory):
    return _write_corpus(
        read_stored_rows(small_data_dir) + make_edge_case_rows(),
        small_data_dir,
        tmp_path_factory.mktemp("corpus"),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(small_data_dir, tmp_path_factory):
    return _write_corpus([], small_data_dir, tmp_path_factory.mktemp("empty"))


def _write_corpus(rows, source_dir, output_dir):
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns["n_chars"] = pa.array(
        [len(text) if text else None for _, text in rows], pa.int64()
    )
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(table if rows else table[:0], output_dir / f"{name}.parquet")
    return str(output_dir)
