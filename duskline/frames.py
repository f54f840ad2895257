"""General DataFrame helpers that keep every collect, broadcast and window bounded."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duskline.session import checkpoint

MAX_BROADCAST_ROWS = 200_000
NUM_SALT_BUCKETS = 256


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_summary_df(
    spark: SparkSession, figures: pd.DataFrame, schema: str
) -> DataFrame:
    """Convert the pandas columns named in ``schema`` with ``create_local_df``, replacing NaN with null."""
    pdf = figures[StructType.fromDDL(schema).names]
    return create_local_df(
        spark,
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False),
        schema,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as a schema or a model, as Arrow. Raise ValueError if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return table


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize an aggregate for joining to a large table: broadcast it if small, otherwise checkpoint it.

    Adaptive query execution would also detect a small aggregate, but only after shuffling the large table.
    """
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return checkpoint(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if there are too few partitions; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive SQL expressions as columns, evaluating each only once per row.

    With ``withColumn``, predicate pushdown inlines the expression into every downstream filter on that column. A
    generator prevents this, because Spark does not push those filters through it.
    """
    struct_fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline_outer(array(struct({struct_fields})))")


def with_group_totals(
    df: DataFrame, key: str, agg_exprs: Sequence[Column], salt_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``key`` but using a salted join to handle skew.

    Aggregates are replicated only to the salt buckets present in their group, so small groups add no overhead.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    totals_df = salted_df.groupBy(key).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        totals_df.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted shuffle join to spread skewed join keys across tasks.

    Lookup rows are replicated only to the salt buckets their key uses. ``rows`` is read twice, so materialize it first.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    n_lookup_rows: int,
    join_keys: list[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow lookup table if its row count allows, otherwise fall back to ``salted_join``."""
    if n_lookup_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), join_keys, how)
    return salted_join(rows, lookup_df, join_keys, salt_by, how)


def with_running_total(
    df: DataFrame, name: str, amount: Column, order: Sequence[Column]
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount`` over a total ``order``, avoiding a single-partition window.

    Rows are range-partitioned, summed within each partition, and offset by the total of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep partition IDs consistent across the two reads below.
    partitioned_df = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets, offset = [], 0
    for partition_id, total in sorted(
        partitioned_df.groupBy("_range").agg(F.sum(amount)).collect()
    ):
        offsets.append((partition_id, offset))
        offset += total
    offsets_df = broadcast_if_small(
        create_local_df(df.sparkSession, offsets, "_range int, _before bigint"),
        len(offsets),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result_df = partitioned_df.join(offsets_df, "_range").withColumn(
        name, col("_before") + F.sum(amount).over(window)
    )
    return result_df.drop("_range", "_before")
