"""Forecasts of active users and server load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.times import bucket_from_number, bucket_number, day_from_number
from feedgauge.operators.forecasting import hourly_count_forecast, trend_season_forecast
from feedgauge.operators.series import fill_gaps
from feedgauge.sources.logs import PRODUCTS, read_feed, read_products
from feedgauge.timeline import DAY, HOUR, LAUNCH_DAY, TODAY, WEEK, Period


def daily_users_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = LAUNCH_DAY,
    today: date = TODAY,
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast baseline DAU per country from a linear trend plus day-of-week seasonality."""
    history = Period(first_day, today - DAY)
    training_steps = history.steps(DAY)
    dau_df = (
        read_feed(spark, data_dir, history)
        .dropna(subset=["user_id", "country"])
        .groupBy("country", bucket_number("time", DAY).alias("step"))
        .agg(F.count_distinct("user_id").alias("value"))
    )
    series_df = fill_gaps(
        dau_df,
        ["country"],
        range(training_steps.start, training_steps.stop + days_ahead),
    )
    return trend_season_forecast(
        series_df, ["country"], training_steps.stop, WEEK // DAY
    ).select(
        "country", day_from_number(F.col("step")).alias("day"), "trend", "forecast"
    )


def hourly_load_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = LAUNCH_DAY,
    today: date = TODAY,
    week_start: date | None = None,
) -> DataFrame:
    """Forecast one week of hourly feed and messenger load, with a 95% upper prediction bound.

    The model trains only on hours before `week_start`. By default the past week is held out, so
    `forecast` can be compared with `actual` and the seasonal naive baseline `week_before`. Set
    `week_start` to today to forecast the coming week.
    """
    week_start = week_start or today - WEEK
    training_period = Period(first_day, week_start - DAY)
    full_period = Period(first_day, week_start + WEEK - DAY)
    hourly_load_df = (
        read_products(spark, data_dir, full_period)
        .groupBy("product", bucket_number("time", HOUR).alias("step"))
        .agg(F.count("*").alias("value"))
    )
    product_window = Window.partitionBy("product").orderBy("step")
    series_df = fill_gaps(
        hourly_load_df,
        ["product"],
        full_period.steps(HOUR),
        ({"product": name} for name in PRODUCTS),
    ).withColumn("week_before", F.lag("value", WEEK // HOUR, 0).over(product_window))
    return hourly_count_forecast(
        series_df, ["product"], training_period.steps(HOUR).stop
    ).select(
        "product",
        bucket_from_number(F.col("step"), HOUR).alias("hour_start"),
        F.col("value").alias("actual"),
        "week_before",
        "forecast",
        F.col("upper").alias("upper_95"),
    )
