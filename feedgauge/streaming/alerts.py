"""Streaming anomaly alerts: each time bucket is scored once, when it closes."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_day, utc_week
from feedgauge.operators.outliers import with_bounds, with_outlier_scores
from feedgauge.operators.reshape import unpivot_metrics, union_by_name
from feedgauge.plans.monitoring.buckets import (
    BASELINE_DAYS,
    FEED_COUNTS,
    HOURLY_METRIC,
    MESSAGE_COUNTS,
    unpivot_slots,
)
from feedgauge.plans.monitoring.rule import (
    COEFFICIENTS,
    THRESHOLD_PCT,
    metric_coefficient,
    with_past_quartiles,
)
from feedgauge.session import cached, resolve_output_dir
from feedgauge.sources.logs import PRODUCTS, largest_backlog, stream_log
from feedgauge.sources.tables import ParquetTable
from feedgauge.streaming.closed import (
    NO_DELAY,
    closed_feed_slots,
    closed_hourly_ctr,
    closed_message_slots,
)
from feedgauge.streaming.runner import for_each_batch, run
from feedgauge.timeline import DAY, start_of_week

BUCKET_KEY = ["bucket_start", "metric"]
BUCKET_SCHEMA = "metric string, bucket_start timestamp, value double"
HISTORY_SCHEMA = f"{BUCKET_SCHEMA}, week date"
ALERT_SCHEMA = (
    f"{BUCKET_SCHEMA}, lower_bound double, upper_bound double, ratio_pct double"
)


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    coefficients: Mapping[str, float] = COEFFICIENTS,
    threshold: float = THRESHOLD_PCT,
    delay: str = NO_DELAY,
    files_per_batch: int | None = None,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each closed bucket against its trailing week, and append outliers to `stream_alerts`.

    Closed buckets are stored in the `metric_history` table, so the baseline never rescans the
    logs. Each monitor runs as a separate query, so a stalled log cannot block the other's alerts.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    bucket_streams = _closed_buckets(
        stream_log(spark, data_dir, "feed_actions", files_per_batch),
        stream_log(spark, data_dir, "message_actions", files_per_batch),
        delay,
    )
    writers, alert_tables = {}, []
    for monitor, stream in bucket_streams.items():
        history_path = f"{base_dir}/metric_history/monitor={monitor}"
        history = ParquetTable(
            spark, history_path, HISTORY_SCHEMA, "week", small_partitions=True
        )
        alerts = ParquetTable(
            spark, f"{base_dir}/stream_alerts/monitor={monitor}", ALERT_SCHEMA
        )
        process_batch = partial(
            _score_closed_buckets,
            history,
            alerts,
            metric_coefficient(coefficients),
            threshold,
        )
        writers[f"{monitor}_alerts"] = for_each_batch(stream, "append", process_batch)
        alert_tables.append(alerts)
    get_backlog = partial(largest_backlog, spark, data_dir, *PRODUCTS.values())
    run(spark, base_dir, writers, every, get_backlog)
    return union_by_name(table.read() for table in alert_tables)


def _closed_buckets(
    feed: DataFrame, messages: DataFrame, delay: str
) -> dict[str, DataFrame]:
    """Return each monitor's stream of closed buckets as `bucket_start`, `metric` and `value`."""
    hourly_ctr = closed_hourly_ctr(feed, delay).withColumnsRenamed(
        {"hour_start": "bucket_start", "ctr_pct": HOURLY_METRIC}
    )
    feed_metrics = [
        unpivot_slots(closed_feed_slots(feed, delay), FEED_COUNTS),
        unpivot_metrics(hourly_ctr, [HOURLY_METRIC], keep=["bucket_start"]),
    ]
    return {
        "feed": union_by_name(feed_metrics),
        "message": unpivot_slots(closed_message_slots(messages, delay), MESSAGE_COUNTS),
    }


def _score_closed_buckets(
    history: ParquetTable,
    alerts: ParquetTable,
    coefficient: Column,
    threshold: float,
    closed: DataFrame,
) -> None:
    """Upsert newly closed buckets into `history` and append any outliers to `alerts`."""
    history.upsert(closed.withColumn("week", utc_week("bucket_start")), BUCKET_KEY)
    first_day = closed.agg(utc_day(F.min("bucket_start"))).first()[0]
    recent = history.read().filter(
        F.col("week") >= start_of_week(first_day - BASELINE_DAYS * DAY)
    )
    outliers = (
        with_outlier_scores(with_bounds(with_past_quartiles(recent), coefficient))
        .filter(F.col("deviation") > threshold)
        .join(closed, BUCKET_KEY, "left_semi")
    )
    with cached(outliers.coalesce(1)) as new_alerts:
        alerts.append_new(new_alerts, BUCKET_KEY)
