"""Detection of total outages and city-level anomalies, which the product-wide alert rule misses."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import bucket_from_number, bucket_number, day_from_number
from feedgauge.operators.outliers import with_bounds, with_quartiles
from feedgauge.operators.series import fill_gaps, find_gaps
from feedgauge.sources.logs import PRODUCTS, read_feed, read_products
from feedgauge.timeline import (
    DAY,
    LAUNCH_DAY,
    NOW,
    SLOT,
    TODAY,
    Period,
    as_utc,
    start_of_day,
    bucket_index,
)


def silent_slot_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = LAUNCH_DAY,
    now: datetime = NOW,
) -> DataFrame:
    """Find runs of consecutive empty 15-minute slots in each of the feed and message logs."""
    period = Period(first_day, as_utc(now).date())
    active_slots = read_products(spark, data_dir, period).select(
        F.col("product").alias("monitor"), bucket_number("time", SLOT).alias("step")
    )
    expected_slots = range(
        bucket_index(start_of_day(first_day), SLOT), bucket_index(now, SLOT)
    )
    gaps = find_gaps(
        active_slots,
        ["monitor"],
        expected_slots,
        ({"monitor": name} for name in PRODUCTS),
    )
    first_step = F.col("first_step")
    length = F.col("length")
    return gaps.select(
        "monitor",
        bucket_from_number(first_step, SLOT).alias("gap_start"),
        bucket_from_number(first_step + length, SLOT).alias("gap_end"),
        length.alias("slots"),
    )


def city_anomaly_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days: int = 30,
    coefficient: float = 1.5,
) -> DataFrame:
    """Find regional outages and spikes: days when a city's DAU is outside its own IQR bounds."""
    period = Period.before(today, days)
    city_keys = ["country", "city"]
    daily_users = (
        read_feed(spark, data_dir, period)
        .dropna(subset=["user_id", *city_keys])
        .groupBy(*city_keys, bucket_number("time", DAY).alias("step"))
        .agg(F.count_distinct("user_id").alias("value"))
    )
    filled = fill_gaps(daily_users, city_keys, period.steps(DAY))
    users = F.col("value")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    return (
        with_bounds(with_quartiles(filled, city_keys), coefficient)
        .filter(~users.between(lower, upper))
        .select(
            *city_keys,
            day_from_number(F.col("step")).alias("day"),
            users.alias("users"),
            lower,
            upper,
            F.when(users < lower, "low").otherwise("high").alias("direction"),
        )
    )
