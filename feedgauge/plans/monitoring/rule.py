"""The IQR alert rule: each metric is compared with its baseline for the same hour of day."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import hour_of_day
from feedgauge.operators.outliers import (
    with_bounds,
    with_quartiles,
    with_outlier_scores,
    with_trailing_quartiles,
)
from feedgauge.operators.reshape import union_by_name
from feedgauge.operators.series import recency
from feedgauge.plans.monitoring.buckets import (
    BASELINE_DAYS,
    FEED_COUNTS,
    HOURLY_METRIC,
    MESSAGE_COUNTS,
    LookbackWindow,
    feed_slot_metrics,
    unpivot_slots,
    message_slot_metrics,
    monitored_metrics,
)
from feedgauge.sources.logs import read_feed, read_messages
from feedgauge.timeline import DAY, HOUR, NOW, SLOT, floor_to_bucket

# Interquartile range (IQR) multiplier for each metric's bounds. Lower is more sensitive.
COEFFICIENTS = {
    "users_feed": 1.5,
    "likes": 0.6,
    "views": 0.6,
    "ctr": 0.5,
    "users_message": 1.4,
    "messages_sent": 1.4,
}

# An outlier triggers an alert only if it breaches its bound by more than this percentage.
THRESHOLD_PCT = 1.0

BAND_DAYS = 4
BASELINE_KEY = ("metric", "hour_of_day")
BOUNDED_VALUE_COLUMNS = (
    "metric",
    "bucket_start",
    "value",
    "lower_bound",
    "upper_bound",
)


def metric_coefficient(coefficients: Mapping[str, float]) -> Column:
    """Look up the IQR coefficient for each row's metric, using the default unless overridden."""
    if unknown := coefficients.keys() - COEFFICIENTS.keys():
        raise ValueError(f"no such metrics: {', '.join(sorted(unknown))}")
    merged = {**COEFFICIENTS, **coefficients}
    lookup = F.map_from_arrays(
        F.lit(list(merged)), F.lit(list(map(float, merged.values())))
    )
    return lookup[F.col("metric")]


def score_with_global_bounds(
    metrics: DataFrame, coefficients: Mapping[str, float]
) -> DataFrame:
    """Score long-format metrics against hour-of-day bounds computed from all input buckets."""
    quartiles = with_quartiles(_with_hour_of_day(metrics), BASELINE_KEY)
    return with_outlier_scores(with_bounds(quartiles, metric_coefficient(coefficients)))


def with_past_quartiles(metrics: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Add trailing quartiles to long-format metrics, as of the end of each bucket."""
    return with_trailing_quartiles(
        _with_hour_of_day(metrics), BASELINE_KEY, "bucket_start", days
    )


def filter_latest_days(scored: DataFrame, days: int = BAND_DAYS) -> DataFrame:
    """Keep up to `days` days' worth of each metric's latest buckets, ranked by `recency`."""
    buckets_per_day = F.when(F.col("metric") == HOURLY_METRIC, DAY // HOUR).otherwise(
        DAY // SLOT
    )
    ranked = scored.withColumn("recency", recency(["metric"], "bucket_start"))
    return ranked.filter(F.col("recency") <= days * buckets_per_day)


def hourly_metric_bounds(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    coefficients: Mapping[str, float] = COEFFICIENTS,
) -> DataFrame:
    """Compute quartiles and bounds per metric and hour of day over the lookback window."""
    metrics = monitored_metrics(spark, data_dir, LookbackWindow(now, days))
    stat_cols = ["q1", "q3", "lower_bound", "upper_bound"]
    return (
        score_with_global_bounds(metrics, coefficients)
        .groupBy(*BASELINE_KEY)
        .agg(
            F.count("*").alias("buckets"),
            *(F.first(name).alias(name) for name in stat_cols),
        )
    )


def metric_band_series(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    coefficients: Mapping[str, float] = COEFFICIENTS,
) -> DataFrame:
    """Return the last four days of each monitored metric with its bounds and outlier flags."""
    metrics = monitored_metrics(spark, data_dir, LookbackWindow(now, days))
    bands = filter_latest_days(score_with_global_bounds(metrics, coefficients))
    return bands.select(*BOUNDED_VALUE_COLUMNS, "is_outlier", "ratio_pct")


def alert_sensitivity_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    candidates: Sequence[float] = (0.5, 0.75, 1.0, 1.25, 1.5),
    threshold: float = THRESHOLD_PCT,
) -> DataFrame:
    """Count the alerts each candidate coefficient would have triggered over the full history.

    As in the live check, each 15-minute slot is scored using only the data available at its end.
    """
    is_complete_slot = F.col("time") < floor_to_bucket(now, SLOT)
    feed = feed_slot_metrics(read_feed(spark, data_dir).filter(is_complete_slot))
    messages = message_slot_metrics(
        read_messages(spark, data_dir).filter(is_complete_slot)
    )
    metrics = union_by_name(
        [unpivot_slots(feed, FEED_COUNTS), unpivot_slots(messages, MESSAGE_COUNTS)]
    )
    trials = with_past_quartiles(metrics).withColumn(
        "coefficient", F.explode(F.lit(sorted(set(map(float, candidates)))))
    )
    is_alert = F.col("deviation") > threshold
    value = F.col("value")
    return (
        with_outlier_scores(with_bounds(trials, F.col("coefficient")))
        .groupBy("metric", "coefficient")
        .agg(
            F.count("*").alias("slots_checked"),
            F.count_if(is_alert & (value < F.col("lower_bound"))).alias("low_alerts"),
            F.count_if(is_alert & (value > F.col("upper_bound"))).alias("high_alerts"),
        )
    )


def _with_hour_of_day(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("hour_of_day", hour_of_day("bucket_start"))
