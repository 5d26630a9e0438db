"""Distributed ranking within groups of any size.

A window over an entire group would sort it in a single task. Instead, each group is split into
ordered blocks that are sorted independently, and only the block totals are summed across the
group. Block assignment depends only on the row itself, so ranks are stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.session import materialize

BLOCKS_PER_DOUBLING = 1024
HASH_BLOCK_BITS = 14


def count_frequencies(
    df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each non-null `value` per group as `n`, and compute any `extra_aggs`.

    Map-side aggregation prevents frequent values from becoming hot keys in the shuffle. The result
    is materialized because every distribution statistic reads it more than once.
    """
    non_null_df = df.filter(F.col("value").isNotNull())
    return materialize(
        non_null_df.groupBy(*group_cols, "value").agg(
            F.count("*").alias("n"), *extra_aggs
        )
    )


def with_value_ranks(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `below` (count of smaller values) and group `total` to `count_frequencies` output."""
    value = F.col("value")
    # Each block spans 0.07% of its magnitude. The smallest positive double is 2^-1074.
    magnitude = F.floor((F.log2(F.abs(value)) + 1075) * BLOCKS_PER_DOUBLING)
    block_id = F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
    return with_running_totals(counts_df, group_cols, block_id, value, F.col("n"))


def with_positions(df: DataFrame, group_cols: Sequence[str], key_col: str) -> DataFrame:
    """Add a zero-based `position` per group, in an order determined by the unique `key_col`."""
    block_id = F.shiftright(F.xxhash64(key_col), 64 - HASH_BLOCK_BITS)
    indexed_df = with_running_totals(df, group_cols, block_id, F.col(key_col), F.lit(1))
    return indexed_df.withColumnRenamed("below", "position").drop("total")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    block_id: Column,
    sort_key: Column,
    weight: Column,
) -> DataFrame:
    """Add `below`, the sum of `weight` over preceding rows in the group, and the group `total`.

    Rows are ordered by `block_id` and then by `sort_key`. Reads `df` twice.
    """
    blocked_df = df.withColumns(
        {"block": F.struct(*group_cols, block_id.alias("number")), "weight": weight}
    )

    group_window = Window.partitionBy(*(F.col("block")[name] for name in group_cols))
    preceding_blocks = group_window.orderBy("block.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocked_df.groupBy("block")
        .agg(F.sum("weight").alias("weight"))
        .select(
            "block",
            F.zeroifnull(F.sum("weight").over(preceding_blocks)).alias("offset"),
            F.sum("weight").over(group_window).alias("total"),
        )
    )

    preceding_rows = (
        Window.partitionBy("block")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.col("offset") + F.zeroifnull(F.sum("weight").over(preceding_rows))
    return blocked_df.join(offsets_df, "block").select(
        *df.columns, running_total.alias("below"), "total"
    )
