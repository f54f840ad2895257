"""Deterministic sampling. Random draws are row hashes, so they are independent of order, partitioning and retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log2, row_number

from duskline.frames import materialize_lookup
from duskline.functions import sql
from duskline.functions.statistics import SEED, uniform_draw
from duskline.session import checkpoint

BOOTSTRAP_ROUNDS = 10
BOOTSTRAP_FRACTION = 0.8
BANDS_PER_DOUBLING = 8


def mark_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Add a ``sampled`` flag that is true for the ``size`` records with the lowest draws, or all if there are fewer.

    Only about twice that many records are sorted to find the cutoff. Every record is then compared against it.
    """
    draw_expr = uniform_draw(seed, "record_id")
    draws_df = df.selectExpr(f"{draw_expr} AS draw", "record_id")
    fraction = size / max(df.count(), 1)
    while True:
        fraction *= 2
        sample_df = (
            draws_df.filter(col("draw") < fraction)
            .orderBy("draw", "record_id")
            .limit(size)
        )
        n_sampled, cutoff = sample_df.selectExpr(
            "count(*)", "max(struct(draw, record_id))"
        ).first()
        if n_sampled == size or fraction >= 1:
            break
    is_sampled = (
        f"({draw_expr}, record_id) <= ({', '.join(map(sql.literal, cutoff))})"
        if cutoff
        else "false"
    )
    return df.withColumn("sampled", expr(is_sampled))


def bootstrap_rounds(
    df: DataFrame,
    n_rounds: int = BOOTSTRAP_ROUNDS,
    fraction: float = BOOTSTRAP_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per ``round_no`` and record, with ``kept`` set by an independent Bernoulli draw."""
    trials_df = df.selectExpr(
        f"explode(sequence(1, {n_rounds})) AS round_no", "record_id"
    )
    return trials_df.withColumn(
        "kept", expr(uniform_draw(seed, "round_no", "record_id")) < fraction
    )


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows per group, or all rows of smaller groups. Rows need no key and may be duplicated.

    Each copy of a row gets its own exponential draw, and the lowest draws are selected. A row's draws are generated in
    ascending order as a cumulative sum of spacings (Renyi, 1953), so even a row with a billion duplicates produces only
    ``size`` candidates.
    """
    columns = [sql.quoted(name) for name in df.columns]
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    candidates_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, least(_copies, {size}) - 1)) AS _copy"
    )
    spacing = expr(f"-ln({uniform_draw(seed, '_copy', *columns)}) / (_copies - _copy)")
    draws_df = candidates_df.withColumn(
        "_draw", F.sum(spacing).over(Window.partitionBy(*columns).orderBy("_copy"))
    )
    return _select_lowest_draws(checkpoint(draws_df), group_cols, columns, size).select(
        *columns
    )


def _select_lowest_draws(
    draws_df: DataFrame,
    group_cols: Sequence[str],
    tie_break_cols: Sequence[str],
    size: int,
) -> DataFrame:
    """Select the ``size`` rows with the lowest ``_draw`` in each group. Draws must be positive.

    A log-scale histogram of the draws gives each group's cutoff bin. Only rows up to and including that bin, about 10%
    more than ``size``, are shuffled and ranked.
    """
    binned_df = draws_df.withColumn("_band", floor(log2("_draw") * BANDS_PER_DOUBLING))
    window = Window.partitionBy(*group_cols)
    cutoffs_df = (
        binned_df.groupBy(*group_cols, "_band")
        .count()
        .withColumn(
            "_earlier", F.sum("count").over(window.orderBy("_band")) - col("count")
        )
        .filter(col("_earlier") < size)
        .groupBy(*group_cols)
        .agg(F.max("_band").alias("_last_band"))
    )
    candidates_df = binned_df.join(
        materialize_lookup(cutoffs_df), list(group_cols)
    ).filter("_band <= _last_band")
    ranked_df = candidates_df.withColumn(
        "_rank", row_number().over(window.orderBy("_draw", *tie_break_cols))
    )
    return ranked_df.filter(col("_rank") <= size).drop("_band", "_last_band", "_rank")
