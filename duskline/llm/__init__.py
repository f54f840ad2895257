"""Prepare training data from a text corpus: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, they return
one row per input row, treat null text as empty, pass null and duplicate IDs through, return an empty DataFrame for
empty input, and ignore all other columns regardless of name. Nothing outside this subpackage depends on it.
"""
