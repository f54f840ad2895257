"""Helpers for building small test corpora. All texts here are synthetic."""

import random

import pyarrow.parquet as pq

from duskline.frames import create_local_df
from tests.support import collect_rows

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "row_key",
    "_row_key",
    "n_words",
    "n_tokens",
    "kept",
    "log_weight",
    "fingerprint",
    "component",
    "shingle",
    "good",
    "tie",
    "pii",
    "secrets",
    "base",
    "clean_text",
    "_salt",
    "count",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE école ΣΟΦΟΣ İstanbul e\u0301 straße ǅ ﬁ",
    "no\u00a0break\u2003em\u3000wide\u0085next\u2028line\x1cfile\x00nul",
    "😀😀 👩‍👩‍👧 中文字符 ٣٤ ½ \U000e0001",
    "it's they'll 'S 'tis <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "a  b   c\n\nd \n e\r\n\tf  ",
    "x" * 5_000,
    "line\nline\n\n\nline\n line\n",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ze pu gha wen".split()
    words, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(
            rng.choices(
                syllables, range(len(syllables), 0, -1), k=rng.choice([1, 2, 2, 3, 3])
            )
        )
        ends_sentence = rng.random() < 0.1
        words.append(
            (word.capitalize() if starts_sentence else word)
            + (rng.choice([". ", ".\n"]) if ends_sentence else " ")
        )
        starts_sentence = ends_sentence
    return "".join(words).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, null, negative and duplicate IDs, and three identical rows."""
    duplicate_row = (501, generate_text(40, 2))
    other_rows = [
        (500, generate_text(60_000, 1)),
        (502, generate_text(30, 3)),
        (502, generate_text(30, 4)),
        (None, generate_text(25, 5)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, -3),
        duplicate_row,
        duplicate_row,
        duplicate_row,
        *other_rows,
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with ``CONFLICTING_COLUMNS`` added."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_stored_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples."""
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
