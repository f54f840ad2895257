"""End-to-end corpus pipeline tests and empty-input tests for every query. Injected texts and secrets are synthetic."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from duskline.llm import queries
from tests.llm.corpus import read_stored_rows
from tests.support import assert_same_rows

QUERIES = [
    queries.benchmark_contamination,
    queries.stored_token_ids,
    queries.bpe_round_trip,
    queries.personal_data,
    queries.repetition_verdicts,
    queries.quality_selection,
    queries.near_duplicates,
    queries.leaked_secrets,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).toArrow().num_rows == 0


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_stored_rows(
            corpus_dir, "labels", ("doc_id", "quality")
        )
        if quality
    }
    words = " ".join(
        text
        for doc_id, text in read_stored_rows(corpus_dir)[:200]
        if doc_id in high_quality_ids
    ).split()[::-7]
    clean_texts = [
        " ".join(word for word in words[i * 400 : i * 400 + 400] if word.isalpha())
        for i in range(3)
    ]
    benchmark_text = max(
        (
            text
            for _, text in read_stored_rows(
                corpus_dir, "benchmark", ("item_id", "text")
            )
        ),
        key=len,
    )
    injected_docs = {
        900: clean_texts[0],
        901: "BUY!! NOW$$$ " * 200,
        902: clean_texts[0].replace(" ", "  "),
        903: f"{clean_texts[1]} {benchmark_text}",
        904: f"{clean_texts[2]} password=q8Zr2LmX0vTb7Kd4",
    }
    injected_table = pa.table(
        {"doc_id": list(injected_docs), "text": list(injected_docs.values())}
    )
    shutil.copytree(corpus_dir, tmp_path / "in")
    pq.write_table(
        pa.concat_tables([documents, injected_table], promote_options="default"),
        tmp_path / "in/documents.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == documents.column_names for output in stage_outputs
    )
    remaining_ids = [
        sorted(set(injected_docs) & set(output["doc_id"].to_pylist()))
        for output in stage_outputs
    ]
    assert remaining_ids == [
        [900, 902, 903, 904],
        [900, 903, 904],
        [900, 904],
        [900, 904],
    ]
    assert len(high_quality_ids - set(stage_outputs[0]["doc_id"].to_pylist())) <= 1
    final_rows = list(
        zip(
            stage_outputs[-1]["doc_id"].to_pylist(),
            stage_outputs[-1]["text"].to_pylist(),
            strict=True,
        )
    )
    assert (900, clean_texts[0]) in final_rows and (
        904,
        f"{clean_texts[2]} [SECRET]",
    ) in final_rows
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    expected = [
        (doc_id, np.array(tokenizer.encode(text).ids, "<u4").tobytes())
        for doc_id, text in final_rows
    ]
    assert_same_rows(result["doc_id", "token_ids"], expected)


@pytest.mark.parametrize(
    ("stage", "n_null_texts"),
    list(zip(corpus_pipeline.STAGES[:4], [0, 1, 2, 2], strict=True)),
)
def test_stage_handles_edge_case_rows_in_isolation(
    spark, corpus_dir, stage, n_null_texts
):
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = stage[1](spark, documents, corpus_dir)
    assert result.dtypes == documents.dtypes
    assert result.filter("text IS NULL").count() == n_null_texts
