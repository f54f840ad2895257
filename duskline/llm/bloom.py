"""A blocked Bloom filter (Putze et al., 2007) stored as a size-bounded table, built and probed in pure Spark SQL."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from duskline.session import checkpoint

BITS_PER_KEY = 16
WORDS_PER_BLOCK = 8
MAX_BLOCKS = 1 << 19


def with_bloom_match(
    df: DataFrame,
    key: Column,
    keys_df: DataFrame,
    output_col: str,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``output_col``, flagging rows whose ``key`` is in the single-column ``keys_df`` (about 0.1% false positives).

    Each key hashes to one 512-bit block and sets one bit per word. At most ``max_blocks`` blocks are broadcast, and
    ``df`` is not shuffled; exceeding that capacity only raises the false positive rate. Keys must have the same type
    on both sides. Null keys never match. ``keys_df`` is read twice, so materialize it first.
    """
    n_blocks = min(
        keys_df.count() * BITS_PER_KEY // (64 * WORDS_PER_BLOCK) + 1, max_blocks
    )
    block_id, masks = _get_block_and_bits(col("key"), n_blocks)
    word_aggs = (bit_or(mask).alias(word) for word, mask in masks.items())
    blocks_df = keys_df.toDF("key").groupBy(block_id.alias("block")).agg(*word_aggs)
    bloom_df = checkpoint(blocks_df.select(struct("*").alias(output_col)))
    matched_block = col(output_col)

    block_id, masks = _get_block_and_bits(key, n_blocks)
    all_bits_set = reduce(
        operator.and_,
        (matched_block[word].bitwiseAND(mask) != 0 for word, mask in masks.items()),
    )
    joined_df = df.join(broadcast(bloom_df), block_id == matched_block["block"], "left")
    return joined_df.withColumn(
        output_col, key.isNotNull() & coalesce(all_bits_set, lit(False))
    )


def _get_block_and_bits(key: Column, n_blocks: int) -> tuple[Column, dict[str, Column]]:
    """Return a key's block ID and its bitmask for each word in that block."""
    key_hash = xxhash64(lit(1), key)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    )
    masks = {
        f"word_{i}": call_function("shiftleft", expr("1L"), pos)
        for i, pos in enumerate(bit_positions)
    }
    return pmod(xxhash64(key), lit(n_blocks)), masks
