"""Test that results and output files stay correct when tasks are retried, e.g. after executor loss."""

from pyspark import TaskContext

from duskline.llm import queries, token_store
from duskline.llm.importance import resample
from duskline.llm.planes import PlaneWriter
from duskline.llm.simhash import find_near_duplicate_groups
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows

ROWS = [(i, generate_text(60, i % 20)) for i in range(50)]


def test_manifest_excludes_partially_written_shards(spark, tmp_path, monkeypatch):
    class FailOnFirstAttemptWriter(PlaneWriter):
        def finish(self):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("a failure made up for the test")
            super().finish()

    def write_and_read_store(store_dir):
        tokenizer_path = queries.tokenizer_file(queries.BYTE_TOKENIZER)
        manifest_df = token_store.write_store(
            make_documents_df(spark, ROWS),
            tokenizer_path,
            str(store_dir),
            0,
            block_ids=100,
        )
        return manifest_df.count(), token_store.read_store(spark, str(store_dir))

    _, baseline_df = write_and_read_store(tmp_path / "calm")
    monkeypatch.setattr(token_store, "PlaneWriter", FailOnFirstAttemptWriter)
    n_manifest_shards, retried_df = write_and_read_store(tmp_path / "rough")
    assert len(list(tmp_path.glob("rough/shards/*"))) == 2 * n_manifest_shards
    assert_same_rows(retried_df, baseline_df)
