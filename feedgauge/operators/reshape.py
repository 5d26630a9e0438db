"""Helpers for reshaping between wide and long formats and joining group statistics to rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import percent
from feedgauge.session import materialize


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression that emits one row per variant.

    Each variant maps output column names to columns or literals. Missing columns are null.
    """
    variants = list(variants)
    names = dict.fromkeys(name for variant in variants for name in variant)
    structs = (
        F.struct(*(F.lit(variant.get(name)).alias(name) for name in names))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    return spark.range(1, numPartitions=1).select(explode_variants(rows))


def with_placeholders(df: DataFrame, keys: Iterable[Mapping[str, object]]) -> DataFrame:
    """Add an otherwise null row per key, so that downstream aggregations include empty groups."""
    return union_by_name([df, create_literal_df(df.sparkSession, keys)])


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot dimension columns into `dimension` and string `dimension_value` rows."""
    variants = (
        {"dimension": name, "dimension_value": F.col(name).cast("string")}
        for name in dimensions
    )
    return df.select(*keep, explode_variants(variants))


def unpivot_segments(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Like `unpivot_dimensions`, but drop rows with a null `dimension_value`."""
    return unpivot_dimensions(df, dimensions, keep).filter(
        F.col("dimension_value").isNotNull()
    )


def unpivot_array_segments(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Like `unpivot_segments`, but explode array-typed dimensions into one row per element."""
    arrays = explode_variants(
        {"dimension": name, "values": F.col(name).cast("array<string>")}
        for name in dimensions
    )
    value = F.explode("values").alias("dimension_value")
    return df.select(*keep, arrays).select(*keep, "dimension", value)


def unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metric columns into `metric` and double `value` rows, dropping nulls."""
    variants = (
        {"metric": name, "value": F.col(name).cast("double")} for name in metrics
    )
    return df.select(*keep, explode_variants(variants)).filter(
        F.col("value").isNotNull()
    )


def attach_group_stats(
    df: DataFrame, stats_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join the per-group statistics in `stats_df` to each row of `df`.

    The join is null-safe. If `group_cols` is empty, `stats_df` must have one row, which applies to
    all rows. No join hint is used because the number of groups is unbounded: adaptive query
    execution broadcasts `stats_df` if it is small at runtime, and otherwise splits skewed
    partitions.
    """
    if not group_cols:
        global_stats = stats_df.select(F.struct("*")).scalar()
        return df.withColumn("overall", global_stats).select(*df.columns, "overall.*")
    keyed_df = stats_df.withColumn("group_key", F.struct(*group_cols)).drop(*group_cols)
    return df.join(keyed_df, F.struct(*group_cols) == F.col("group_key")).drop(
        "group_key"
    )


def as_lookup_map(df: DataFrame, key_col: str) -> Column:
    """Convert a small, fixed-size DataFrame to a scalar subquery mapping `key_col` to its row."""
    entries = F.collect_list(F.struct(key_col, F.struct(*df.drop(key_col).columns)))
    return df.agg(F.map_from_entries(entries)).scalar()


def with_share(counts_df: DataFrame, count_col: str) -> DataFrame:
    """Add `share_pct`, each row's percentage of the `count_col` total."""
    materialized_df = materialize(counts_df)
    return materialized_df.withColumn(
        "share_pct", percent(count_col, materialized_df.agg(F.sum(count_col)).scalar())
    )
