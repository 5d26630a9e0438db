"""Active users and posts by day and by hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import distinct_sketch, sum_columns
from feedgauge.functions.times import bucket_start, hour_of_day, utc_day
from feedgauge.operators.reshape import union_by_name
from feedgauge.sources.logs import filter_identified, read_feed, read_products
from feedgauge.timeline import ALL_DAYS, DAY, HOUR, TODAY, Period

# Lookback window, in days, for each active-user metric on the dashboard.
AUDIENCE_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def daily_activity(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Count distinct users and posts per day with feed activity, excluding today (incomplete)."""
    return (
        read_feed(spark, data_dir, Period.before(today), Period(today + DAY))
        .groupBy(utc_day().alias("day"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("post_id").alias("posts"),
        )
    )


def hourly_users(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Count distinct users per hour with feed activity, including the current partial hour."""
    grouped_by_hour = read_feed(spark, data_dir, period).groupBy(
        bucket_start("time", HOUR).alias("hour_start")
    )
    return grouped_by_hour.agg(F.count_distinct("user_id").alias("users"))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean active users and new posts by hour of day, for capacity and campaign planning.

    A post counts as published in the hour of its first action.
    """
    new_posts_df = (
        read_feed(spark, data_dir)
        .dropna(subset=["post_id", "time"])
        .groupBy("post_id")
        .agg(
            bucket_start(F.min("time"), HOUR).alias("hour_start"),
            F.lit(1).alias("new_posts"),
        )
    )
    active_hours = F.count("users")
    return (
        union_by_name([hourly_users(spark, data_dir), new_posts_df])
        .groupBy(hour_of_day("hour_start").alias("hour_of_day"))
        .agg(*sum_columns("users", "new_posts"), active_hours.alias("hours"))
        .select(
            "hour_of_day",
            F.try_divide("users", "hours").alias("mean_users"),
            F.try_divide("new_posts", "hours").alias("mean_new_posts"),
        )
    )


def rolling_active_users_approx(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Estimate rolling DAU, WAU and MAU for the feed and the messenger.

    One HyperLogLog sketch is built per product and day, then merged over the longer windows, so
    the logs are scanned once and no user IDs are shuffled.
    """
    product_window = Window.partitionBy("product").orderBy(F.unix_date("day"))
    active_user_cols = (
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(product_window.rangeBetween(1 - days, 0))
        ).alias(name)
        for name, days in AUDIENCE_DAYS.items()
    )
    return (
        filter_identified(read_products(spark, data_dir, Period.before(today)))
        .groupBy("product", utc_day().alias("day"))
        .agg(distinct_sketch("user_id").alias("users"))
        .select("product", "day", *active_user_cols)
    )
