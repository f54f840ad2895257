"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from duskline.frames import create_local_df
from duskline.llm import queries
from duskline.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows, collect_rows


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    """Return connected components, linking fingerprints within Hamming distance ``max_distance``."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any(
                ((value ^ other) % 2**64).bit_count() <= max_distance for other in group
            )
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_near_duplicates_query_matches_brute_force(spark, corpus_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_stored_rows(corpus_dir)
    ]
    expected = []
    for group in brute_force_components(fingerprint for _, fingerprint in rows):
        members = [row for row in rows if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert_same_rows(queries.near_duplicates(spark, corpus_dir), expected)


@given(
    st.sampled_from([0, 10**3, 10**6, 10**9, 10**11]),
    st.sets(st.integers(0, 63), max_size=4),
)
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(
    n_fingerprints, differing_bits
):
    assert any(
        mask & sum(1 << bit for bit in differing_bits) == 0
        for mask in build_block_masks(n_fingerprints, 4)
    )


@pytest.mark.parametrize("tile_size", [6, 1_024])
def test_finds_all_components_with_skewed_buckets(spark, tile_size):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(flip_random_bits(chain[-1], rng.choice([4, 4, 4, 5]), rng))
    dense_cluster = [
        flip_random_bits(centre, rng.randrange(7), rng) for _ in range(250)
    ]
    # These pairs differ in every block but the lowest, which all of them share.
    colliding = [rng.getrandbits(48) << 16 for _ in range(60)]
    near_duplicates = [
        value ^ (1 << 20 | 1 << 30 | 1 << 45 | 1 << 63) for value in colliding
    ]
    fingerprints = (
        np.array(chain + dense_cluster + colliding + near_duplicates, np.uint64)
        .view(np.int64)
        .tolist()
    )

    linked_df = link_fingerprints(
        create_local_df(
            spark, [(value,) for value in fingerprints], "fingerprint bigint"
        ),
        4,
        tile_size,
    )
    components = linked_df.toPandas().groupby("component").fingerprint.apply(sorted)
    assert sorted(components) == sorted(
        sorted(group)
        for group in brute_force_components(fingerprints)
        if len(group) > 1
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(3_000, 1)
    repeated_text = generate_text(200, 2)
    unique_text = generate_text(200, 3)
    rows = [
        *((i, long_text) for i in range(10, 300)),
        (5, f"{long_text.upper()} more"),
        (None, long_text),
        (5, unique_text),
    ]
    rows += [
        (400, repeated_text),
        (400, repeated_text),
        (401, repeated_text),
        (7, None),
        (6, " "),
        (None, "alone"),
        (None, "alone"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert set(collect_rows(deduplicated_df.select("row_key"))) == {("row_key",)}
    assert_same_rows(
        deduplicated_df["doc_id", "text"],
        [rows[290], (5, unique_text), (400, repeated_text), (6, " "), (None, "alone")],
    )
