"""Tests for PII detection: rule-based spans against reference regexes, and the classifier on held-out sentences.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import random
import re

import numpy as np

from duskline.llm import queries
from duskline.llm.pii import estimate_reliabilities, find_pii, fit_span_model
from tests.llm.corpus import make_documents_df, generate_text, read_stored_rows
from tests.support import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

# Sentence templates mapped to their expected PII type. Each # is replaced by a random digit from 2 to 7.
TEMPLATES = {
    "Call me on (###) ###-#### tomorrow.": "phone",
    "Ask at ###-###-#### first.": "phone",
    "The SSN is ###-##-####.": "national_id",
    "Write to kim## [at] mailbox [dot] org soon.": "email",
    "Pay to IBAN DE89 3704 0044 0532 0130 00 today.": "iban",
    "They live at ## Maple Street now.": "address",
    "We met Maria Garcia there.": "name",
    "Thanks to Dr. Quillfeather for this.": "name",
    "Order ###-###-#### has shipped.": None,
    "See ISBN 978-#-##-######-#-##-####-## for more.": None,
    "Part X###-##-####Z fits.": None,
    "Since version 10.0.####.### it works.": None,
    "Meet at Robert Park at noon.": None,
    "Dial 000-000-0000 to see.": None,
}


def reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def generate_pii_documents(seed, repeats):
    rng = random.Random(seed)
    templates = [*TEMPLATES.items()] * repeats
    sentences = [
        (re.sub("#", lambda _: rng.choice("234567"), template), kind)
        for template, kind in templates
    ]
    return [
        (i, f"{generate_text(20, i)} {text}") for i, (text, _) in enumerate(sentences)
    ], [kind for _, kind in sentences]


def test_query_includes_all_reference_spans(spark, corpus_dir):
    result = queries.personal_data(spark, corpus_dir).toArrow()
    expected = []
    detected_spans = {
        span for spans in result["spans"].to_pylist() for span in spans.split(",")
    }
    for doc_id, text in read_stored_rows(corpus_dir):
        spans = [":".join(map(str, span)) for span in reference_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
        assert detected_spans.issuperset(spans)
    assert_same_rows(result.drop("spans"), expected)


def test_rule_based_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(3)
    fragments = [
        *"0119.. -+()@aé😀",
        "255",
        "256",
        "1.2.3",
        "a@b.c",
        "4111111111111111",
        "4242 4242 ",
        "+49 30 ",
        "000000",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(1_500)]
    documents = make_documents_df(spark, rows)
    spans_by_doc = dict(
        collect_rows(find_pii(documents, fit_span_model(documents, max_patterns=50)))
    )
    for doc_id, text in rows:
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans_by_doc[doc_id]
            if s["certain"]
        ] == reference_spans(text)


def test_scans_long_character_runs_to_end_of_text_in_linear_time(spark):
    text = f"{'a' * 500_000} @ {'7' * 500_000} x 10.20.30.40"
    documents = make_documents_df(spark, [(1, text)])
    ((_, spans),) = collect_rows(find_pii(documents, fit_span_model(documents)))
    assert [(span["kind"], span["end"]) for span in spans] == [("ip", len(text))]


def test_classifier_is_accurate_on_held_out_sentences(spark):
    model = fit_span_model(make_documents_df(spark, generate_pii_documents(1, 30)[0]))
    rows, expected_kinds = generate_pii_documents(2, 10)
    spans_by_doc = dict(collect_rows(find_pii(make_documents_df(spark, rows), model)))
    misclassified = [
        (text, spans_by_doc[i])
        for i, text in rows
        if {span["kind"] for span in spans_by_doc[i]} != {expected_kinds[i]} - {None}
    ]
    assert len(misclassified) <= 0.03 * len(rows), misclassified[:3]


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.75, 0.6, 0.5])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < accuracy, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert np.allclose(
        estimate_reliabilities(patterns, counts, np.full(5, 0.7), prior_share=0),
        accuracy,
        atol=0.02,
    )
    assert (
        np.diff(estimate_reliabilities(patterns, counts, np.full(5, 0.7))) < 0
    ).all()
