"""Test word splitting, word hashing and batch slicing."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from duskline.llm.batches import SLICE_BYTES, iter_text_slices
from duskline.llm.words import ASCII_NON_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.corpus import ascii_lower

PATTERNS = {
    WHITE_SPACE: r"[^\x20\x09-\x0D]+",
    ASCII_NON_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(
    st.lists(st.text("aAbÉé1_.\x00\x1c\u00a0 \t\n😀"), max_size=5),
    st.sampled_from(list(PATTERNS)),
)
def test_words_match_regex_and_map_one_to_one_to_hashes(texts, separators):
    words = split_words(pa.array(["skipped", *texts])[1:], separators, lower=True)
    expected = [re.findall(PATTERNS[separators], ascii_lower(text)) for text in texts]
    decoded = [word[:-1].decode() for word in words.spelled().to_pylist()]
    assert decoded == [word for text_words in expected for word in text_words]
    assert words.counts().tolist() == list(map(len, expected))
    assert (
        len(set(zip(decoded, words.hashes(), strict=True)))
        == len(set(decoded))
        == len(set(words.hashes()))
    )


def test_slice_size_is_bounded_without_splitting_texts():
    texts = [None, "a" * (3 * SLICE_BYTES), *["b" * (SLICE_BYTES // 3)] * 7, ""]
    batch = pa.record_batch({"text": texts})
    slices = [
        text_slice.to_pylist() for _, text_slice in iter_text_slices([batch[:0], batch])
    ]
    assert [text for text_slice in slices for text in text_slice] == [
        text or "" for text in texts
    ]
    assert all(sum(map(len, text_slice[1:])) <= SLICE_BYTES for text_slice in slices)
