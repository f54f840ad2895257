"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from duskline.frames import create_local_df
from duskline.llm import queries
from duskline.llm.decontamination import drop_contaminated, find_contamination
from duskline.llm.queries_sql import BENCHMARK_OVERLAP
from tests.llm.corpus import ascii_lower, make_documents_df
from tests.support import assert_same_rows, collect_rows, run_sql


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(documents, items):
    for doc_id, text in documents:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, split_words(item_text)) for item_id, item_text in items
        ):
            n = min(len(item_words), 13)
            ngrams = {
                tuple(item_words[i : i + n])
                for i in range(len(item_words) - n + 1)
                if n
            }
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in ngrams:
                    matched_positions.update(range(i, i + n))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS phrase", "2 AS doc_id"
    )


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_finds_short_overlapping_and_duplicate_items(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = [
        (size, " ".join(rng.choices("abc", k=size)))
        for size in (2, 3, 4, 5, 8, 12, 13, 14, 30)
    ]
    items += [
        items[-1],
        (31, items[-1][1]),
        (1, "É"),
        (40, None),
        (41, " ?! "),
        (None, "x y"),
        (42, "z " * 20),
    ]
    documents = [
        (i, " ".join(rng.choices("abcd", k=rng.randrange(60)))) for i in range(40)
    ]
    documents += [
        (100 + i, f"q {(text or '').upper().replace(' ', ', ')}-q")
        for i, (_, text) in enumerate(items)
    ]
    documents += [
        (None, items[8][1][4:]),
        (200, None),
        (201, "z " * 12),
        (201, "z " * 5_000),
        *[(7, items[7][1])] * 50,
    ]
    result = find_contamination(
        make_documents_df(spark, documents),
        make_benchmark_df(spark, items),
        13,
        5,
        max_broadcast_bytes,
    )
    assert_same_rows(
        result["doc_id", "n_words", "n_hit", "item_ids", "contaminated"],
        reference_contamination(documents, items),
    )


def test_drops_exactly_five_percent_overlap_and_keeps_twelve_word_match(spark):
    excerpt = make_numbered_words(0, 13)
    rows = [
        (1, f"{excerpt} {make_numbered_words(100, 347)}"),
        (1, f"{excerpt} {make_numbered_words(100, 348)}"),
        (2, make_numbered_words(0, 12)),
    ]
    documents = make_documents_df(spark, [*rows, (None, excerpt), (None, None)])
    result = drop_contaminated(
        documents, make_benchmark_df(spark, [(0, make_numbered_words(0, 20))])
    )
    assert result.columns == documents.columns
    assert_same_rows(result["doc_id", "text"], [*rows[1:], (None, None)])


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(
        result["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]
    ) == [(1, 2, 0, [], False)]
