"""Append-only metrics that are emitted once, when the watermark closes their window.

A window closes when the maximum event time reaches the window end plus `delay`. Rows that arrive
later are dropped; `alert_baseline_update` maintains a corrected table with the same metrics.
State is evicted as windows close. A future-dated row closes every earlier window, so event times
must come from a trusted clock.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, likes, sum_columns, views
from feedgauge.functions.times import format_interval
from feedgauge.session import resolve_output_dir
from feedgauge.sources.logs import largest_backlog, stream_log
from feedgauge.sources.tables import ParquetTable
from feedgauge.streaming.runner import run
from feedgauge.timeline import HOUR, SLOT

NO_DELAY = "0 seconds"


def closed_feed_slots(feed: DataFrame, delay: str) -> DataFrame:
    """Count distinct users, likes and views per closed 15-minute window of a feed stream."""
    return _closed_slots(feed, delay, "users_feed", likes(), views())


def closed_message_slots(messages: DataFrame, delay: str) -> DataFrame:
    """Count distinct senders and messages per closed 15-minute window of a message stream."""
    return _closed_slots(
        messages, delay, "users_message", F.count("*").alias("messages_sent")
    )


def closed_hourly_ctr(feed: DataFrame, delay: str) -> DataFrame:
    """Compute likes, views and CTR per closed hourly window of a feed stream."""
    return (
        feed.withWatermark("time", delay)
        .groupBy(F.window("time", format_interval(HOUR)))
        .agg(likes(), views())
        .select(F.col("window.start").alias("hour_start"), "likes", "views")
        .withColumn("ctr_pct", ctr_pct())
    )


def stream_message_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    delay: str = NO_DELAY,
    files_per_batch: int | None = None,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append sender and message counts to `message_slots` as each 15-minute window closes."""
    messages = stream_log(spark, data_dir, "message_actions", files_per_batch)
    slots = closed_message_slots(messages, delay)
    count_backlog = partial(largest_backlog, spark, data_dir, "message_actions")
    return _append_to_file_sink(
        slots, "message_slots", every, output_dir, count_backlog
    )


def stream_hourly_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    delay: str = NO_DELAY,
    files_per_batch: int | None = None,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the feed CTR to `hourly_ctr` as each hourly window closes."""
    feed = stream_log(spark, data_dir, "feed_actions", files_per_batch)
    return _append_to_file_sink(
        closed_hourly_ctr(feed, delay), "hourly_ctr", every, output_dir
    )


def _closed_slots(
    events: DataFrame, delay: str, users_col: str, *counters: Column
) -> DataFrame:
    """Aggregate by user, then by slot, for exact user counts with one small state row each."""
    watermarked = events.withWatermark("time", delay)
    per_user = watermarked.groupBy(
        F.window("time", format_interval(SLOT)), "user_id"
    ).agg(*counters)
    counter_cols = per_user.drop("window", "user_id").columns
    return (
        per_user.groupBy("window")
        .agg(F.count("user_id").alias(users_col), *sum_columns(*counter_cols))
        .select(F.col("window.start").alias("slot_start"), users_col, *counter_cols)
    )


def _append_to_file_sink(
    stream: DataFrame,
    table_name: str,
    trigger_interval: str | None,
    output_dir: str | None,
    count_backlog: Callable[[], int] | None = None,
) -> DataFrame:
    """Append a stream to a Parquet table. The file sink's metadata log makes this exactly-once."""
    spark = stream.sparkSession
    output_root = resolve_output_dir(spark, output_dir)
    table = ParquetTable(spark, f"{output_root}/{table_name}", stream.schema)
    writer = stream.writeStream.format("parquet").option("path", table.path)
    run(spark, output_root, {table_name: writer}, trigger_interval, count_backlog)
    return table.read()
