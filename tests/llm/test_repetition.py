"""Test repetition metrics against a brute-force n-gram reference implementation."""

import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duskline.llm import queries
from duskline.llm.repetition import COUNTS, LIMITS, evaluate_repetition, measure_texts
from tests.llm.corpus import make_documents_df, generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = ["a ", "é#\n", "a b c ", "a " * 6, "\n", "\t", "😀"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_repetition_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    first_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicates = [line for i, line in enumerate(lines) if first_index[line] < i]
    n_chars = sum(map(len, words))

    def find_repeated_ngrams(n):
        starts_by_ngram = defaultdict(list)
        for i in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[i : i + n])].append(i)
        return [starts for starts in starts_by_ngram.values() if len(starts) > 1]

    def count_chars(starts, n):
        return sum(
            len(words[i]) for i in {start + j for start in starts for j in range(n)}
        )

    covered = [sum(len("".join(split_words(line))) for line in duplicates)]
    covered += [
        max(
            (
                (len(starts), count_chars(starts, n))
                for starts in find_repeated_ngrams(n)
            ),
            default=(0, 0),
        )[1]
        for n in range(2, 5)
    ]
    covered += [
        count_chars(
            [start for starts in find_repeated_ngrams(n) for start in starts[1:]], n
        )
        for n in range(5, 11)
    ]
    n_repeated_words = len(
        {
            start + j
            for starts in find_repeated_ngrams(8)
            for start in starts
            for j in range(8)
        }
    )
    counts = [
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(duplicates),
        n_repeated_words,
    ]
    return [
        *counts,
        len(duplicates) / max(len(lines), 1),
        *(n_covered / max(n_chars, 1) for n_covered in covered),
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_batched_metrics_match_brute_force(texts):
    for text, metrics in zip(
        texts, zip(*measure_texts(pa.array(texts)), strict=True), strict=True
    ):
        assert list(metrics) == pytest.approx(reference_repetition_metrics(text))


def test_repetition_query_matches_brute_force(spark, corpus_dir):
    expected = []
    for doc_id, text in read_stored_rows(corpus_dir):
        metrics = reference_repetition_metrics(text or "")
        base_failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        within_limits = all(
            share <= limit
            for share, limit in zip(metrics[5:], LIMITS.values(), strict=True)
        )
        expected.append(
            (doc_id, base_failed, within_limits and not base_failed, *metrics)
        )
    result_df = queries.repetition_verdicts(spark, corpus_dir)
    assert_same_rows(
        result_df.select("doc_id", "base_failed", "kept", *COUNTS, *LIMITS), expected
    )


def test_limits_are_inclusive_and_exceeded_limits_are_reported(spark):
    unique_lines = [" ".join(f"w{line}x{i}" for i in range(9)) for line in range(6)]
    rows = [(1, generate_text(19, 1)), (2, generate_text(20, 1))]
    rows += [
        (3, "\n".join(unique_lines + ["a"] * 4)),
        (4, "\n".join(unique_lines + ["a"] * 5)),
    ]
    result_df = evaluate_repetition(
        make_documents_df(spark, rows), keep=["doc_id", "kept", "n_words", "odd.name"]
    )
    assert sorted(
        collect_rows(result_df["doc_id", "base_failed", "exceeded", "kept"])
    ) == [
        (1, True, [], False),
        (2, False, [], True),
        (3, False, [], True),
        (4, False, ["dup_line_share"], False),
    ]
