"""Anomaly notifications: the 15-minute alert and the weekly digest."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.text import concat_ordered, format_number
from feedgauge.functions.times import format_minute
from feedgauge.operators.outliers import RATIO_DECIMALS, select_top_anomalies
from feedgauge.operators.series import recency
from feedgauge.plans.monitoring.buckets import (
    BASELINE_DAYS,
    LookbackWindow,
    monitored_metrics,
    read_stored_metrics,
    fill_missing_slots,
)
from feedgauge.plans.monitoring.rule import (
    BOUNDED_VALUE_COLUMNS,
    COEFFICIENTS,
    THRESHOLD_PCT,
    filter_latest_days,
    score_with_global_bounds,
)
from feedgauge.session import materialize, resolve_output_dir
from feedgauge.sources.reports import publish_report
from feedgauge.sources.tables import ParquetTable
from feedgauge.timeline import NOW, SLOT, as_utc, floor_to_bucket

TOP_ANOMALY_COUNT = 3
LEGEND = "Each cell: percent of the violated bound - value."


def anomaly_alert_check(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    coefficients: Mapping[str, float] = COEFFICIENTS,
    threshold: float = THRESHOLD_PCT,
    buckets_to_check: int = 1,
    hits: int = TOP_ANOMALY_COUNT,
    count_silence: bool = False,
    history: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Check each metric's latest bucket against the past week and alert on outliers.

    Appends one row to the `alerts` table per monitor with outliers, containing the alert text, the
    outliers and the last four days of its metrics with their bounds. Retries within the same
    15-minute slot are idempotent. Returns the outliers from the current slot's alerts.

    Empty slots are skipped, so a total outage goes undetected unless `count_silence` is set to
    zero-fill them. Use it for logs that normally have events in every slot.

    To avoid rescanning a week of large logs every 15 minutes, pass the path of a stored metrics
    table as `history`; no logs are then read. The `alert_baseline` table from
    `alert_baseline_update` includes late-arriving rows; `metric_history` from
    `stream_anomaly_alerts` does not.
    """
    now = floor_to_bucket(now, SLOT)
    lookback = LookbackWindow(now, days)
    if history:
        metrics = read_stored_metrics(spark, history, lookback)
    else:
        metrics = monitored_metrics(spark, data_dir, lookback)
    if count_silence:
        metrics = fill_missing_slots(materialize(metrics), lookback)
    scored = materialize(score_with_global_bounds(metrics, coefficients))
    recent_outliers = scored.withColumn(
        "recency", recency(["metric"], "bucket_start")
    ).filter((F.col("recency") <= buckets_to_check) & (F.col("deviation") > threshold))
    top_anomalies = select_top_anomalies(
        recent_outliers, ["monitor"], "bucket_start", threshold, hits
    )
    band_points = F.sort_array(F.collect_list(F.struct(*BOUNDED_VALUE_COLUMNS)))
    bands = (
        filter_latest_days(scored).groupBy("monitor").agg(band_points.alias("bands"))
    )
    alerts = (
        _format_messages(top_anomalies, f"Alert at {now:%Y-%m-%d %H:%M} UTC")
        .join(bands, "monitor")
        .select(F.lit(now).alias("checked_at"), "*")
    )

    table = ParquetTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/alerts", alerts.schema
    )
    table.append_new(materialize(alerts), ["checked_at", "monitor"])
    return (
        table.read()
        .filter(F.col("checked_at") == now)
        .select("monitor", F.inline("outliers"))
    )


def top_anomaly_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = BASELINE_DAYS,
    coefficients: Mapping[str, float] = COEFFICIENTS,
    threshold: float = THRESHOLD_PCT,
    hits: int = TOP_ANOMALY_COUNT,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the week's most anomalous buckets per monitor, with all their out-of-range metrics.

    Publishes the `anomaly_digest` report with `hits` and `text` panels and returns `hits`.
    """
    now = as_utc(now)
    metrics = monitored_metrics(spark, data_dir, LookbackWindow(now, days))
    scored = score_with_global_bounds(metrics, coefficients)
    top_anomalies = materialize(
        select_top_anomalies(scored, ["monitor"], "bucket_start", threshold, hits)
    )
    hits_panel = top_anomalies.select(
        "monitor",
        "hit",
        "metric",
        format_minute("bucket_start").alias("slot_text"),
        "value",
        _rounded_ratio_pct().alias("ratio_pct"),
    )
    text_panel = _format_messages(
        top_anomalies, f"Worst moments up to {now:%Y-%m-%d %H:%M} UTC"
    ).drop("outliers")
    return publish_report(
        output_dir,
        "anomaly_digest",
        now.date(),
        {"hits": hits_panel, "text": text_panel},
    )["hits"]


def _format_messages(anomalies: DataFrame, title: str) -> DataFrame:
    """Return each monitor's `outliers` and `text` table, one line per bucket, most severe first."""
    cell = F.format_string(
        "%s: %d - %s", "metric", _rounded_ratio_pct(), format_number("value")
    )
    bucket_summaries = anomalies.groupBy("monitor", "hit", "bucket_start").agg(
        concat_ordered(cell, F.col("metric"), " | ").alias("cells"),
        F.collect_list(F.struct(*BOUNDED_VALUE_COLUMNS, "ratio_pct")).alias("outliers"),
    )
    heading = F.concat(F.lit(f"{title}: "), "monitor", F.lit(f" monitor\n{LEGEND}\n"))
    line = F.concat_ws(" | ", format_minute("bucket_start"), "cells")
    return bucket_summaries.groupBy("monitor").agg(
        F.concat(heading, concat_ordered(line, F.col("hit"))).alias("text"),
        F.sort_array(F.flatten(F.collect_list("outliers"))).alias("outliers"),
    )


def _rounded_ratio_pct() -> Column:
    return F.bround(F.round("ratio_pct", RATIO_DECIMALS)).cast("bigint")
