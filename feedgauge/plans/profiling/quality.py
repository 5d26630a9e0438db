"""Data quality checks that report issues without modifying the logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.times import utc_day
from feedgauge.operators.reshape import explode_variants, union_by_name
from feedgauge.session import materialize
from feedgauge.sources.ledger import RowCountLedger
from feedgauge.sources.logs import (
    filter_identified,
    filter_by_days,
    read_feed,
    read_products,
)
from feedgauge.sources.reports import publish_report
from feedgauge.sources.tables import ParquetTable
from feedgauge.timeline import ALL_DAYS, TODAY, Period

ACTION_KEY = ("user_id", "post_id", "action")
DAILY_ATTRIBUTES = ("os", "gender", "age", "source")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their row counts. Nulls are treated as equal."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("num_duplicates"))
    return key_counts.filter(F.col("num_duplicates") > 1)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count total rows and each column's nulls by `day`, which is null for rows with no timestamp."""
    null_count_aggs = [
        F.count_if(F.isnull(name)).alias(f"missing_{name}") for name in df.columns
    ]
    return df.groupBy(utc_day().alias("day")).agg(
        F.count("*").alias("total_rows"), *null_count_aggs
    )


def build_quality_audit(null_counts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row per check: nulls in each column, duplicate keys and their surplus rows."""
    duplicate_totals = duplicates.agg(
        F.count("*").alias("duplicate_keys"),
        F.zeroifnull(F.sum(F.col("num_duplicates") - 1)).alias("surplus_rows"),
    )
    totals = union_by_name(
        [
            null_counts.agg(*sum_columns(*null_counts.drop("day").columns)),
            duplicate_totals,
        ]
    )
    return (
        totals.agg(*(F.max(name).alias(name) for name in totals.columns))
        .unpivot("total_rows", None, "check_name", "found")
        .select("check_name", "found", "total_rows")
    )


def duplicate_action_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed actions recorded more than once for the same user, post and timestamp."""
    return _find_duplicate_actions(read_feed(spark, data_dir)).drop("day")


def feed_quality_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Count nulls per column and duplicate actions across the full feed log.

    Publishes the `feed_quality` report with the `checks` and `duplicates` (duplicate keys) panels,
    and returns `checks`. Duplicates never span days, so results in `output_dir` are partitioned
    by day, and incremental runs audit only the days with new rows.
    """
    feed = read_feed(spark, data_dir)
    null_counts = count_missing_values(feed)
    duplicates = _find_duplicate_actions(feed)
    if output_dir is None:
        duplicates = materialize(duplicates)
    else:
        null_counts_table = ParquetTable(
            spark,
            f"{output_dir}/feed_nulls",
            null_counts.schema,
            "day",
            small_partitions=True,
        )
        duplicates_table = ParquetTable(
            spark, f"{output_dir}/feed_repeats", duplicates.schema, "day"
        )
        with RowCountLedger(null_counts_table).changed_days(feed) as changed_days:
            if changed_days:
                null_counts_table.replace_partitions(
                    count_missing_values(filter_by_days(feed, changed_days))
                )
                duplicates_table.replace_partitions(
                    _find_duplicate_actions(filter_by_days(feed, changed_days))
                )
        null_counts = null_counts_table.read()
        duplicates = duplicates_table.read()
    panels = {
        "checks": build_quality_audit(null_counts, duplicates),
        "duplicates": duplicates.drop("day"),
    }
    return publish_report(output_dir, "feed_quality", today, panels)["checks"]


def user_attribute_conflicts(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Find users with more than one OS, gender, age or source within a day, across both logs.

    The rollups and reports assume these conflicts are rare.
    """
    actions = filter_identified(read_products(spark, data_dir, period))
    profiles = actions.select(
        utc_day().alias("day"), "user_id", *DAILY_ATTRIBUTES
    ).distinct()
    distinct_value_aggs = (
        F.collect_set(F.nullif(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in DAILY_ATTRIBUTES
    )
    attribute_values = explode_variants(
        {
            "attribute": name,
            "value_count": F.size(name).cast("bigint"),
            "seen_values": F.sort_array(name),
        }
        for name in DAILY_ATTRIBUTES
    )
    return (
        profiles.withColumn(
            "profiles", F.count("*").over(Window.partitionBy("user_id", "day"))
        )
        # `collect_set` is expensive, so first filter to the few user-days that can have a conflict.
        .filter(F.col("profiles") > 1)
        .groupBy("user_id", "day")
        .agg(*distinct_value_aggs)
        .select("day", "user_id", attribute_values)
        .filter(F.col("value_count") > 1)
    )


def _find_duplicate_actions(feed: DataFrame) -> DataFrame:
    # Nearly every key is unique, so the aggregation spills and sorts. Putting `time` first is fastest.
    duplicates = duplicate_keys(feed, ["time", *ACTION_KEY])
    return duplicates.select(
        *ACTION_KEY, "time", "num_duplicates", utc_day().alias("day")
    )
