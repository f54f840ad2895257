"""Document row keys and helpers for joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from duskline.frames import MAX_BROADCAST_ROWS, lookup_join
from duskline.llm.bloom import with_bloom_match
from duskline.session import checkpoint


def row_key() -> Column:
    """Build a key that identifies documents even with null or duplicate ids. Only exact duplicates share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def left_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join a narrow ``lookup`` table, using a broadcast join if its row count is small and a salted join otherwise."""
    checkpointed = checkpoint(lookup)
    return lookup_join(df, checkpointed, checkpointed.count(), [key], salt_by, "left")


def semi_join_keys(
    documents: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys``, preserving all columns."""
    return _filter_by_keys(documents, keys, "left_semi", max_broadcast)


def anti_join_keys(
    documents: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys``, preserving all columns."""
    return _filter_by_keys(documents, keys, "left_anti", max_broadcast)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def _filter_by_keys(
    documents: DataFrame, keys: DataFrame, how: str, max_broadcast: int
) -> DataFrame:
    """Semi or anti join on ``keys``: broadcast them if few, otherwise shuffle only rows whose id passes a Bloom filter."""
    key_col = unique_column_name(documents, "row_key")
    match_col = unique_column_name(documents, "possible")
    join_keys = checkpoint(keys.select(col("row_key").alias(key_col)))
    if join_keys.count() <= max_broadcast:
        return documents.join(broadcast(join_keys), row_key() == col(key_col), how)
    probed = with_bloom_match(
        documents,
        xxhash64("doc_id"),
        join_keys.select(xxhash64(col(key_col)["doc_id"])),
        match_col,
    )
    joined = (
        probed.filter(col(match_col))
        .drop(match_col)
        .join(join_keys, row_key() == col(key_col), how)
    )
    return (
        joined
        if how == "left_semi"
        else joined.union(probed.filter(~col(match_col)).drop(match_col))
    )
