"""Tests for the Bloom filter, and for semi and anti joins with and without it."""

import pytest
from pyspark.sql.functions import col

from duskline.llm.bloom import with_bloom_match
from duskline.llm.joins import row_key, semi_join_keys, anti_join_keys
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls = spark.range(120_000).selectExpr("id", "'site.test/' || id AS url")
    candidates = with_bloom_match(
        urls, col("url"), urls.filter("id < 20000").select("url"), "possible"
    ).filter("possible")
    assert candidates.filter("id < 20000").count() == 20_000
    assert candidates.filter("id >= 20000").count() < 300


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_semi_and_anti_joins_distinguish_rows_with_same_id(spark, max_broadcast):
    rows = make_edge_case_rows()
    key_rows = [rows[0], rows[3], rows[-2], rows[-3], rows[-6]]
    documents = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS possible", "2 AS block"
    )
    keys = make_documents_df(spark, key_rows * 2).select(row_key().alias("row_key"))
    matched = semi_join_keys(documents, keys, max_broadcast)
    unmatched = anti_join_keys(documents, keys, max_broadcast)
    assert matched.columns == unmatched.columns == documents.columns
    assert_same_rows(
        matched["doc_id", "text"], [row for row in rows if row in key_rows]
    )
    assert_same_rows(
        unmatched["doc_id", "text"], [row for row in rows if row not in key_rows]
    )
