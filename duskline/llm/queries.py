"""Queries that run the operators on full tables in a data directory, summarising large outputs as counts and digests."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, sha2

from duskline.frames import ensure_min_partitions
from duskline.llm import (
    bpe,
    decontamination,
    importance,
    pii,
    repetition,
    secret_scan,
    simhash,
    token_store,
)
from duskline.llm.spans import format_spans
from duskline.session import new_folder_path
from duskline.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ids and texts from ``documents``, with enough partitions to use all cores even for a single small file."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` table, with a count and digest of the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlap = decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )
    digest = "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256"
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest,
        "contaminated",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to a new token store and read it back, returning each document's offset, length and checksum."""
    store_dir = new_folder_path(spark, "token-store")
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    token_store.write_store(
        read_table(spark, data_dir, "documents"), tokenizer_path, store_dir, END_ID
    )
    stored = token_store.read_store(spark, store_dir)
    return stored.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return encode_with_digests(read_documents(spark, data_dir), tokenizer_path).drop(
        "token_ids"
    )


def encode_with_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode documents using a lexicon built from the same corpus, and add digests for comparing runs."""
    encoded = bpe.encode(
        documents, bpe.build_lexicon(documents, tokenizer_path), with_decoded=True
    )
    digests = [
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr("doc_id", "n_tokens", *digests, "token_ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based (``certain``) matches."""
    documents = read_documents(spark, data_dir)
    pii_df = pii.find_pii(documents, pii.fit_span_model(documents))
    return _span_report(
        pii_df,
        "pii",
        F.filter("pii", lambda span: span["certain"]),
        ("email", "ip", "card", "phone"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality filter result and repetition ratios."""
    evaluated = repetition.evaluate_repetition(read_documents(spark, data_dir))
    reasons = array_join("exceeded", ",").alias("exceeded")
    return evaluated.select(
        "doc_id", *repetition.COUNTS, "base_failed", "kept", reasons, *repetition.LIMITS
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting the high-quality documents in ``labels``."""
    return importance.resample(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    ).verdicts


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based matches."""
    secrets_df = secret_scan.find_secrets(read_documents(spark, data_dir))
    kinds = secret_scan.PATTERN_KINDS
    return _span_report(
        secrets_df,
        "secrets",
        F.filter("secrets", lambda span: span["kind"].isin(*kinds)),
        kinds,
    )


def _span_report(
    df: DataFrame, spans_col: str, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``base_spans``, plus all spans in ``spans_col`` formatted as a string."""
    counts = (
        expr(f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in kinds
    )
    digest = sha2(format_spans(col("base")), 256).alias("base_sha256")
    return df.withColumn("base", base_spans).select(
        "doc_id", *counts, digest, format_spans(col(spans_col)).alias("spans")
    )
