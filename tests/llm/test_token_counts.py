"""Test the distributed separator scan against a sequential scan of the token stream."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from duskline.frames import create_local_df
from duskline.llm.token_counts import count_tokens, list_token_files
from tests.support import assert_same_rows


def reference_document_spans(ids, separator):
    doc_index = start = 0
    for position, token_id in enumerate(ids):
        if token_id == separator:
            yield doc_index, start, position - start, True
            doc_index, start = doc_index + 1, position + 1
    if start < len(ids):
        yield doc_index, start, len(ids) - start, False


def write_files(output_dir, ids, split_offsets, dtype):
    (output_dir / "with space").mkdir()
    for file_index, chunk in enumerate(np.split(np.array(ids, dtype), split_offsets)):
        chunk.tofile(output_dir / "with space" / f"{file_index:03d}%.bin")


@pytest.mark.parametrize(
    ("dtype", "separator", "block_ids", "ending"),
    [("<u2", 0, 1, [0]), ("<u2", 256, 7, [5, 5]), ("<u4", 70_000, 64, [])],
)
def test_counts_tokens_across_block_and_file_boundaries(
    spark, tmp_path, dtype, separator, block_ids, ending
):
    rng = np.random.default_rng(block_ids)
    random_ids = np.where(
        rng.random(400) < 0.2, separator, rng.choice([1, 257, 65_535], 400)
    ).tolist()
    ids = [separator, separator, *random_ids, *[9] * 300, separator, *ending]
    write_files(tmp_path, ids, [1, 1, 50, 450, 451, 600], dtype)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), separator, dtype, block_ids
    )
    assert_same_rows(counts_df, reference_document_spans(ids, separator))


def test_ignores_nulls_duplicates_and_extra_columns(spark, tmp_path):
    write_files(tmp_path, [4, 4, 4], [], "<u2")
    files_df = list_token_files(spark, str(tmp_path))
    dirty_df = files_df.union(files_df).union(
        create_local_df(
            spark, [(None, 2), ("nowhere", None)], "uri string, n_bytes bigint"
        )
    )
    assert_same_rows(
        count_tokens(dirty_df.selectExpr("*", "1 AS start", "2 AS size"), 0),
        [(0, 0, 3, False)],
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 0).count() == 0


def test_truncated_token_id_raises(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="ends within an id"):
        count_tokens(list_token_files(spark, str(tmp_path)), 0)
