"""The alert baseline: stored history of all six metrics, updated with late-arriving rows.

`anomaly_alert_check` reads the `alert_baseline` table when its path is passed as `history`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_week
from feedgauge.operators.reshape import union_by_name
from feedgauge.plans.monitoring.buckets import (
    BASELINE_DAYS,
    LookbackWindow,
    feed_slot_metrics,
    build_long_metrics,
    message_slot_metrics,
)
from feedgauge.session import materialize, resolve_output_dir
from feedgauge.sources.ledger import RowCountLedger
from feedgauge.sources.logs import (
    filter_by_days,
    read_feed,
    read_late_feed,
    read_messages,
)
from feedgauge.sources.tables import ParquetTable
from feedgauge.timeline import HOUR, NOW, SLOT, floor_to_bucket

SCHEMA = (
    "monitor string, metric string, bucket_start timestamp, value double, week date"
)
KEY_COLUMNS = ["bucket_start", "metric"]


class AlertBaseline:
    """A table of both logs' metrics for non-empty buckets completed by `week.now`."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, week: LookbackWindow
    ) -> None:
        path = f"{resolve_output_dir(spark, output_dir)}/alert_baseline"
        self.table = ParquetTable(
            spark, path, SCHEMA, partition_by="week", small_partitions=True
        )
        self.table.finish_interrupted_rewrites()
        self.week = week

    def load(self, feed: DataFrame, messages: DataFrame) -> None:
        """Backfill missing buckets of any age, leaving existing rows unchanged."""
        logs = [
            log.filter(F.col("time") < floor_to_bucket(self.week.now, SLOT))
            for log in (feed, messages)
        ]
        is_complete_hour = F.col("hour_start") < floor_to_bucket(self.week.now, HOUR)
        with RowCountLedger(self.table).changed_days(
            union_by_name(logs), self.week.period.last
        ) as changed_days:
            if changed_days:
                feed, messages = (filter_by_days(log, changed_days) for log in logs)
                metrics = build_long_metrics(
                    feed_slot_metrics(feed),
                    message_slot_metrics(messages),
                    is_complete_hour,
                )
                self.table.append_new(materialize(_with_week(metrics)), KEY_COLUMNS)

    def refresh(self, feed: DataFrame, messages: DataFrame) -> DataFrame:
        """Recompute and upsert the trailing week, then return the table with `previous_value`."""
        feed, messages = (
            log.filter(self.week.holds("time", SLOT)) for log in (feed, messages)
        )
        is_complete_hour = self.week.holds("hour_start", HOUR)
        recomputed = build_long_metrics(
            feed_slot_metrics(feed), message_slot_metrics(messages), is_complete_hour
        )
        existing = self.table.read().select(
            *KEY_COLUMNS, F.col("value").alias("previous_value")
        )
        is_changed = ~F.col("value").eqNullSafe(F.col("previous_value"))
        changes = materialize(
            _with_week(recomputed)
            .join(existing, KEY_COLUMNS, "left")
            .filter(is_changed)
        )
        self.table.upsert(changes, KEY_COLUMNS)

        overwritten = changes.select(
            *KEY_COLUMNS, "previous_value", F.lit(True).alias("changed")
        )
        previous_value = F.when(F.col("changed"), F.col("previous_value")).otherwise(
            F.col("value")
        )
        return (
            self.table.read()
            .join(overwritten, KEY_COLUMNS, "left")
            .select(
                "metric",
                "bucket_start",
                "value",
                previous_value.alias("previous_value"),
            )
        )


def alert_baseline_update(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the alert baseline from both logs and the late-arriving feed actions.

    Buckets in the trailing week are recomputed from on-time and late rows together. Older buckets
    keep their loaded values. Missing buckets are backfilled, so skipped runs leave no gaps.
    """
    lookback = LookbackWindow(now, days)
    baseline = AlertBaseline(spark, output_dir, lookback)
    baseline.load(read_feed(spark, data_dir), read_messages(spark, data_dir))
    feed = union_by_name(
        reader(spark, data_dir, lookback.period)
        for reader in (read_feed, read_late_feed)
    )
    return baseline.refresh(feed, read_messages(spark, data_dir, lookback.period))


def _with_week(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("week", utc_week("bucket_start"))
