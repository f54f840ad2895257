"""Corpus pipeline: quality filtering, near-deduplication, benchmark decontamination, secret masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All but
the last preserve the input columns, whatever their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duskline.frames import ensure_min_partitions
from duskline.llm import decontamination, importance, queries, secret_scan, simhash
from duskline.session import new_folder_path
from duskline.sources.sinks import write_parquet
from duskline.sources.tables import read_table


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, dropping null and blank texts. Duplicate rows are kept or dropped together."""
    docs = ensure_min_partitions(docs)
    return importance.resample(docs, read_table(spark, sf_dir, "labels")).kept(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash group, keeping the lowest ID. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the benchmark. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null texts remain null."""
    return secret_scan.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, packed ``token_ids``, token count and digests. Null texts produce no tokens."""
    return queries.encode_with_digests(
        docs, queries.tokenizer_file(queries.WORD_TOKENIZER)
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each writes Parquet under ``output_dir`` for the next to read."""
    output_root = output_dir or new_folder_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
