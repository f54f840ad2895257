"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Fingerprints are split into blocks. Two fingerprints within Hamming distance d differ in at most d blocks, so they share
a bucket for at least one combination of blocks. Fingerprints are deduplicated before bucketing, and each task emits
only a spanning forest of its verified matches, which avoids materializing every pair in a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit

from duskline.arrays import to_batch
from duskline.frames import salted_join, with_group_totals
from duskline.llm import ragged
from duskline.llm.batches import map_texts
from duskline.llm.joins import (
    left_lookup_join,
    row_key,
    unique_column_name,
    semi_join_keys,
    anti_join_keys,
)
from duskline.llm.words import split_words
from duskline.operators.components import connected_components, union_nodes
from duskline.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 1_024

_BUCKET_COLLISION_BITS = 5
_WITNESSES_PER_TILE = 64


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, 64-bit ``fingerprint``, ``component_id`` and ``keeper``.

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are null. ``keeper`` is the key of the
    row with that id, with ties broken by text hash. Null and blank texts have fingerprint 0 and are linked as usual.
    Rows sharing an id are evaluated independently. ``tile_size`` bounds the work per task without affecting the result.
    """
    keyed = documents.select(row_key().alias("row_key"), "text")
    rows = map_texts(
        keyed,
        lambda texts: [compute_fingerprints(texts, shingle_words)],
        "fingerprint bigint",
        ["row_key"],
    )
    rows = checkpoint(rows)
    components = link_fingerprints(rows.select("fingerprint"), max_distance, tile_size)
    labeled = salted_join(rows, components, ["fingerprint"], "row_key", "left")
    labeled = checkpoint(
        labeled.withColumn("component", coalesce("component", "fingerprint"))
    )
    keeper_expr = expr(
        "min(struct(row_key.doc_id IS NULL AS no_id, row_key)).row_key AS keeper"
    )
    result = with_group_totals(labeled, "component", [keeper_expr], salt_by="row_key")
    return result.selectExpr(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "keeper",
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, even if that row has exact duplicates."""
    groups = find_near_duplicate_groups(documents, **options)
    key_counts = groups.groupBy("row_key", expr("row_key = keeper AS stays")).count()
    duplicate_keys = checkpoint(key_counts.filter("NOT stays OR count > 1"))
    unique_rows = anti_join_keys(documents, duplicate_keys)
    if duplicate_keys.filter("stays").isEmpty():
        return unique_rows
    key_col = unique_column_name(documents, "row_key")
    duplicate_rows = semi_join_keys(
        documents, duplicate_keys.filter("stays")
    ).withColumn(key_col, row_key())
    return unique_rows.union(duplicate_rows.dropDuplicates([key_col]).drop(key_col))


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes, counting duplicates.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words`` is treated
    as a single shingle.
    """
    words = split_words(texts, lower=True)
    shingle_sizes = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts() - shingle_sizes + 1, 0)
    shingle_starts = ragged.concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.phrases(
        shingle_starts, shingle_starts + np.repeat(shingle_sizes, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = 256 * np.repeat(np.arange(len(texts)), shingle_counts)
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
        )
        result[:, byte_index] = np.packbits(2 * bit_counts > shingle_counts[:, None])
    return result.view("<i8").ravel()


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return a ``component`` label for each distinct ``fingerprint`` that has a near duplicate.

    Skewed buckets are split into tiles, and each tile is first linked internally. This collapses a large cluster of
    near duplicates into one component whose members need no further comparison with each other. Only the bucket's
    remaining members are then compared against every tile.
    """
    distinct = checkpoint(fingerprints.distinct())
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in build_block_masks(distinct.count(), max_distance)
        )
    )
    entries = distinct.select("fingerprint", explode(masks).alias("mask"))
    entries = entries.selectExpr(
        "xxhash64(mask, fingerprint & mask) AS bucket", "fingerprint"
    )
    skewed_buckets = checkpoint(_find_skewed_buckets(entries, tile_size))
    with_n_parts = left_lookup_join(
        entries, skewed_buckets, "bucket", salt_by="fingerprint"
    )
    salted = with_n_parts.withColumn(
        "part", expr("pmod(xxhash64(bucket, fingerprint), coalesce(n_parts, 1))")
    )
    tiles = salted.selectExpr(
        "xxhash64(bucket, part) AS tile", "fingerprint", "fingerprint AS component"
    )
    components = _merge_components(tiles, max_distance).selectExpr(
        "node AS fingerprint", "root AS component"
    )
    if skewed_buckets.isEmpty():
        return components

    members = salted.filter("n_parts IS NOT NULL").join(
        components, "fingerprint", "left"
    )
    members = checkpoint(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )
    merged = _merge_components(
        _build_cross_tiles(members, tile_size), max_distance
    ).selectExpr("node AS component", "root")
    linked = components.union(
        merged.selectExpr("component AS fingerprint", "component")
    ).distinct()
    relabeled = salted_join(linked, merged, ["component"], "fingerprint", "left")
    return relabeled.selectExpr("fingerprint", "coalesce(root, component) AS component")


def build_block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build a bitmask for each way to omit ``max_distance`` blocks, using enough blocks to limit random collisions."""
    key_bits = n_fingerprints.bit_length() - _BUCKET_COLLISION_BITS
    n_blocks = next(
        n for n in count(max_distance + 1) if 64 * (n - max_distance) / n >= key_bits
    )
    blocks = [
        (1 << high) - (1 << low)
        for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_skewed_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Find buckets that need multiple tiles, estimating ``n_parts`` from a sample as it does not affect correctness."""
    stride = max(tile_size // _WITNESSES_PER_TILE, 1)
    sample_by_bucket = entries.filter(
        f"pmod(xxhash64(fingerprint), {stride}) = 0"
    ).groupBy("bucket")
    return sample_by_bucket.agg(
        expr(f"ceil(count(*) * {stride} / {tile_size}) AS n_parts")
    ).filter("n_parts > 1")


def _build_cross_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles pairing each ``part`` of a bucket with each chunk (``party``) outside its largest component."""
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = component_sizes.agg(
        expr("max(struct(count, component)).component AS largest"),
        expr(f"ceil((sum(count) - max(count)) / {tile_size}) AS n_parties"),
    )
    with_stats = left_lookup_join(
        members, bucket_stats, "bucket", salt_by="fingerprint"
    ).filter("n_parties > 0")
    targets = with_stats.withColumn(
        "party", expr("explode(sequence(0L, n_parties - 1))")
    )
    probes = with_stats.filter("component != largest").withColumn(
        "party", expr("pmod(hash(fingerprint), n_parties)")
    )
    tile_rows = targets.unionByName(
        probes.withColumn("part", expr("explode(sequence(0L, n_parts - 1))"))
    )
    return tile_rows.selectExpr(
        "xxhash64(bucket, part, party) AS tile", "fingerprint", "component"
    )


def _merge_components(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Merge components with near-duplicate fingerprints in the same tile, and map each ``node`` to its ``root``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_tile = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [partial_tile, [column.to_numpy() for column in batch.columns]]
            )
            complete_tiles, partial_tile = np.hsplit(
                rows, np.searchsorted(rows[0], rows[0, -1:])
            )
            yield _build_spanning_forest(*complete_tiles, max_distance)
        yield _build_spanning_forest(*partial_tile, max_distance)

    edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "left bigint, right bigint")
    )
    return checkpoint(connected_components(edges.withColumn("graph", lit(0))))


def _build_spanning_forest(
    tiles: np.ndarray, hashes: np.ndarray, components: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Check pairwise Hamming distances within each run of equal ``tiles`` and return a spanning forest of matches."""
    labels, nodes = np.unique(components, return_inverse=True)
    roots = np.arange(len(labels))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    rows, offset = np.arange(len(tiles)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matches = rows[
            np.bitwise_count((hashes[rows] ^ hashes[rows + offset]).view(np.uint64))
            <= max_distance
        ]
        union_nodes(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(labels)))
    return to_batch(labels[non_roots], labels[roots[non_roots]])
