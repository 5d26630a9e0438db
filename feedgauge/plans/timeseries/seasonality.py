"""Decomposition of active users into trend, seasonal and residual components."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.segments import SOURCES
from feedgauge.functions.times import bucket_from_number, bucket_number, day_from_number
from feedgauge.operators.decomposition import decompose
from feedgauge.operators.series import fill_gaps
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.timeline import (
    DAY,
    HOUR,
    LAUNCH_DAY,
    NOW,
    TODAY,
    WEEK,
    Period,
    as_utc,
    bucket_index,
)

ALL_USERS_SEGMENT = "all"


def daily_users_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = LAUNCH_DAY,
    today: date = TODAY
) -> DataFrame:
    """Decompose DAU through yesterday into trend, weekly seasonality and residual."""
    history = Period(first_day, today - DAY)
    user_counts_df = (
        read_feed(spark, data_dir, history)
        .groupBy(bucket_number("time", DAY).alias("step"))
        .agg(F.count_distinct("user_id").alias(ALL_USERS_SEGMENT))
    )
    components_df = _decompose_segments(user_counts_df, history.steps(DAY), WEEK // DAY)
    return components_df.select(day_from_number(F.col("step")).alias("day"), "*").drop(
        "segment", "step"
    )


def hourly_users_decomposition(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = LAUNCH_DAY,
    now: datetime = NOW
) -> DataFrame:
    """Decompose hourly users, overall and by source, into trend, daily seasonality and residual."""
    history = Period(first_day, as_utc(now).date())
    user_counts_df = (
        filter_identified(read_feed(spark, data_dir, history))
        .groupBy(bucket_number("time", HOUR).alias("step"), "user_id")
        .agg(
            *(F.bool_or(F.col("source") == source).alias(source) for source in SOURCES)
        )
        .groupBy("step")
        .agg(
            F.count("*").alias(ALL_USERS_SEGMENT),
            *(F.count_if(name).alias(name) for name in SOURCES)
        )
    )
    hourly_steps = range(history.steps(HOUR).start, bucket_index(now, HOUR) + 1)
    components_df = _decompose_segments(user_counts_df, hourly_steps, DAY // HOUR)
    return components_df.withColumn(
        "step", bucket_from_number(F.col("step"), HOUR)
    ).withColumnRenamed("step", "hour_start")


def _decompose_segments(
    user_counts_df: DataFrame, steps: range, period: int
) -> DataFrame:
    """Unpivot every column except `step` into a `segment`, then fill gaps and decompose each."""
    segments = user_counts_df.drop("step").columns
    series_df = user_counts_df.unpivot("step", segments, "segment", "value")
    filled_df = fill_gaps(
        series_df, ["segment"], steps, ({"segment": name} for name in segments)
    )
    return decompose(filled_df, ["segment"], period).withColumnRenamed("value", "users")
