"""Monitored metrics by time bucket: counts per 15-minute slot and CTR per hour.

Buckets with no log rows produce no metrics; the `outages` module detects those gaps.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, likes, percent, views
from feedgauge.functions.times import (
    bucket_from_number,
    bucket_number,
    bucket_start,
    hour_of_day,
)
from feedgauge.operators.reshape import unpivot_metrics, explode_variants, union_by_name
from feedgauge.operators.series import fill_gaps
from feedgauge.session import materialize
from feedgauge.sources.logs import read_feed, read_messages
from feedgauge.timeline import (
    DAY,
    HOUR,
    NOW,
    SLOT,
    TODAY,
    Period,
    as_utc,
    floor_to_bucket,
    start_of_day,
    bucket_index,
)

BASELINE_DAYS = 7

FEED_COUNTS = ("users_feed", "likes", "views")
MESSAGE_COUNTS = ("users_message", "messages_sent")
HOURLY_METRIC = "ctr"


@dataclass(frozen=True)
class LookbackWindow:
    """The range of buckets that start after midnight `days` days ago and are complete by `now`."""

    now: datetime
    days: int = BASELINE_DAYS

    @property
    def period(self) -> Period:
        """The date range covered by the window."""
        today = as_utc(self.now).date()
        return Period(today - self.days * DAY, today)

    def holds(self, time_col: str, width: timedelta) -> Column:
        """Return a range predicate, eligible for pushdown, limiting `time_col` to the window."""
        start = start_of_day(self.period.first) + width
        end = floor_to_bucket(self.now, width)
        return (F.col(time_col) >= start) & (F.col(time_col) < end)


def feed_slot_metrics(feed: DataFrame) -> DataFrame:
    """Count distinct users, likes and views per 15-minute slot. Expects non-null `time`."""
    slots = feed.groupBy(bucket_start("time", SLOT).alias("slot_start"))
    return slots.agg(F.count_distinct("user_id").alias("users_feed"), likes(), views())


def message_slot_metrics(messages: DataFrame) -> DataFrame:
    """Count messages and distinct senders per 15-minute slot. Expects non-null `time`."""
    return messages.groupBy(bucket_start("time", SLOT).alias("slot_start")).agg(
        F.count_distinct("user_id").alias("users_message"),
        F.count("*").alias("messages_sent"),
    )


def feed_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS
) -> DataFrame:
    """Count feed users, likes and views per completed 15-minute slot in the lookback window."""
    lookback = LookbackWindow(now, days)
    feed = read_feed(spark, data_dir, lookback.period)
    return feed_slot_metrics(feed.filter(lookback.holds("time", SLOT)))


def message_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS
) -> DataFrame:
    """Count senders and messages per completed 15-minute slot in the lookback window."""
    lookback = LookbackWindow(now, days)
    messages = read_messages(spark, data_dir, lookback.period)
    return message_slot_metrics(messages.filter(lookback.holds("time", SLOT)))


def hourly_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS
) -> DataFrame:
    """Return feed likes, views and CTR per completed hour in the lookback window."""
    lookback = LookbackWindow(now, days)
    return (
        read_feed(spark, data_dir, lookback.period)
        .filter(lookback.holds("time", HOUR))
        .groupBy(bucket_start("time", HOUR).alias("hour_start"))
        .agg(likes(), views())
        .withColumn("ctr_pct", ctr_pct())
    )


def monitored_metrics(
    spark: SparkSession, data_dir: str, lookback: LookbackWindow
) -> DataFrame:
    """Run `build_long_metrics` over the lookback window, scanning each log once."""
    feed = feed_slots(spark, data_dir, now=lookback.now, days=lookback.days)
    messages = message_slots(spark, data_dir, now=lookback.now, days=lookback.days)
    return build_long_metrics(feed, messages, lookback.holds("hour_start", HOUR))


def build_long_metrics(
    feed: DataFrame, messages: DataFrame, is_complete_hour: Column
) -> DataFrame:
    """Unpivot all six feed and message metrics to `monitor`, `metric`, `bucket_start` and `value`.

    CTR is rolled up from the 15-minute slots for each `hour_start` matching `is_complete_hour`.
    """
    slot = F.col("slot_start")
    hour = F.col("hour_start")
    feed = _with_hourly_ctr(feed)
    should_emit_ctr = (slot == F.col("first_slot")) & is_complete_hour
    ctr_value = F.when(should_emit_ctr, F.col("ctr_pct"))
    feed_metrics = [
        *(
            {"metric": name, "bucket_start": slot, "value": F.col(name)}
            for name in FEED_COUNTS
        ),
        {"metric": HOURLY_METRIC, "bucket_start": hour, "value": ctr_value},
    ]
    metrics_by_monitor = {
        "feed": feed.select(explode_variants(feed_metrics)).dropna(subset="value"),
        "message": unpivot_slots(messages, MESSAGE_COUNTS),
    }
    return union_by_name(
        df.select(F.lit(name).alias("monitor"), "*")
        for name, df in metrics_by_monitor.items()
    )


def read_stored_metrics(
    spark: SparkSession, history_path: str, lookback: LookbackWindow
) -> DataFrame:
    """Read the same rows as `monitored_metrics` from a precomputed metrics table."""
    is_hourly = F.col("metric") == HOURLY_METRIC
    in_window = lookback.holds("bucket_start", SLOT) & (
        ~is_hourly | lookback.holds("bucket_start", HOUR)
    )
    return spark.read.parquet(history_path).filter(in_window).drop("week")


def fill_missing_slots(metrics: DataFrame, lookback: LookbackWindow) -> DataFrame:
    """Zero-fill the counts from `monitored_metrics` for 15-minute slots with no log rows."""
    slots = range(
        bucket_index(start_of_day(lookback.period.first), SLOT) + 1,
        bucket_index(lookback.now, SLOT),
    )
    required_series = [
        {"monitor": monitor, "metric": name}
        for monitor, names in [("feed", FEED_COUNTS), ("message", MESSAGE_COUNTS)]
        for name in names
    ]
    is_count = F.col("metric") != HOURLY_METRIC
    counts = metrics.filter(is_count).withColumn(
        "step", bucket_number("bucket_start", SLOT)
    )
    filled = fill_gaps(
        counts, ["monitor", "metric"], slots, required_series
    ).withColumn("bucket_start", bucket_from_number(F.col("step"), SLOT))
    return union_by_name([metrics.filter(~is_count), filled.drop("step")])


def unpivot_slots(slots: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Unpivot 15-minute metric columns into `bucket_start`, `metric` and `value` rows."""
    renamed = slots.withColumnRenamed("slot_start", "bucket_start")
    return unpivot_metrics(renamed, metrics, keep=["bucket_start"])


def feed_metric_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days: int = BASELINE_DAYS
) -> DataFrame:
    """Return the past week's 15-minute feed metrics, with each hour's CTR on its first slot.

    Does not need the current time: the latest slot and the latest hour with data are assumed
    to be incomplete and are excluded.
    """
    first_day = today - days * DAY
    feed = read_feed(spark, data_dir, Period(first_day))
    slots = materialize(
        feed_slot_metrics(feed.filter(F.col("time") >= start_of_day(first_day) + SLOT))
    )
    slot = F.col("slot_start")
    latest_slot = F.col("newest")
    has_ctr = (
        (slot == F.col("hour_start"))
        & (slot > start_of_day(first_day))
        & (slot < bucket_start(latest_slot, HOUR))
    )
    return (
        _with_hourly_ctr(slots)
        .withColumn("newest", slots.agg(F.max("slot_start")).scalar())
        .filter(slot < latest_slot)
        .select(
            "slot_start",
            *FEED_COUNTS,
            F.when(has_ctr, F.col("ctr_pct")).alias("ctr_pct"),
            hour_of_day(slot).alias("hour_of_day"),
        )
    )


def _with_hourly_ctr(slots: DataFrame) -> DataFrame:
    """Add `hour_start` and that hour's `ctr_pct` and `first_slot` to each feed slot."""
    hour_window = Window.partitionBy("hour_start")
    return slots.withColumn("hour_start", bucket_start("slot_start", HOUR)).withColumns(
        {
            "ctr_pct": percent(
                F.sum("likes").over(hour_window), F.sum("views").over(hour_window)
            ),
            "first_slot": F.min("slot_start").over(hour_window),
        }
    )
