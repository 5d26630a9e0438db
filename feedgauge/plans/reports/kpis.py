"""Daily feed KPIs: active users, likes, views and CTR."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, likes, views
from feedgauge.functions.text import concat_ordered, format_number
from feedgauge.functions.times import utc_day
from feedgauge.operators.reshape import explode_variants, with_placeholders
from feedgauge.session import materialize
from feedgauge.sources.logs import read_feed
from feedgauge.sources.reports import publish_report
from feedgauge.timeline import DAY, TODAY, Period

# Display label for each `daily_kpis` column, in report order.
KPI_LABELS = {
    "active_users": "AU",
    "likes": "likes",
    "views": "views",
    "ctr_pct": "CTR (%)",
}


def daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute KPIs for each day with feed rows. CTR is rounded half to even to two decimals."""
    return (
        feed.filter(F.col("time").isNotNull())
        .groupBy(utc_day().alias("day"))
        .agg(F.count_distinct("user_id").alias("active_users"), likes(), views())
        .withColumn("ctr_pct", F.bround(ctr_pct(), 2))
    )


def build_snapshot(kpis: DataFrame, report_days: Sequence[date]) -> DataFrame:
    """Unpivot the KPIs for `report_days` into `metric` and `value` rows, each with a `status`.

    A day is `ok` if it has exactly one row in `kpis`. A `missing` or `duplicate` day gets null
    values so that it cannot be mistaken for a day with low activity.
    """
    report_kpis = kpis.filter(F.col("day").isin(*report_days)).withColumn(
        "report_day", F.col("day")
    )
    row_count = F.count("day")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count == 1, "ok")
        .otherwise("duplicate")
    )
    kpi_aggs = (F.when(row_count == 1, F.max(name)).alias(name) for name in KPI_LABELS)
    metrics = explode_variants(
        {"metric": label, "value": F.col(name)} for name, label in KPI_LABELS.items()
    )
    return (
        with_placeholders(report_kpis, ({"report_day": day} for day in report_days))
        .groupBy("report_day")
        .agg(status.alias("status"), *kpi_aggs)
        .select("report_day", metrics, "status")
    )


def format_snapshot(snapshot: DataFrame) -> DataFrame:
    """Format the output of `build_snapshot` as one plain-text message per report day."""
    null_label = F.when(F.col("status") == "ok", "n/a").otherwise(F.col("status"))
    line = F.format_string(
        "%-8s %s", "metric", F.coalesce(format_number("value"), null_label)
    )
    sort_key = F.array_position(F.lit(list(KPI_LABELS.values())), F.col("metric"))
    heading = F.format_string("Feed metrics for %s", F.col("report_day").cast("string"))
    text = F.concat_ws("\n", heading, concat_ordered(line, sort_key))
    return snapshot.groupBy("report_day").agg(text.alias("text"))


def kpi_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    report_days: Sequence[date] = (),
) -> DataFrame:
    """Return KPIs for selected days as metric and value rows, flagging missing days.

    The default days are yesterday, which should be `ok`, and tomorrow, which should be `missing`
    unless the log contains future timestamps.
    """
    report_days = report_days or (today - DAY, today + DAY)
    feed = read_feed(spark, data_dir, *Period.covering(report_days))
    return build_snapshot(daily_kpis(feed), report_days)


def daily_kpi_report(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    day_offset: int = 0,
    days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish daily feed KPIs, by default for the seven days ending yesterday.

    `day_offset` shifts the window back to allow for ingestion lag. The `daily_kpis` report has
    two panels: `days`, which is returned, and `text`, a summary message for the last day.
    """
    period = Period.before(today - day_offset * DAY, days)
    kpis = materialize(daily_kpis(read_feed(spark, data_dir, period)))
    panels = {
        "days": kpis,
        "text": format_snapshot(build_snapshot(kpis, [period.last])),
    }
    return publish_report(output_dir, "daily_kpis", today, panels)["days"]
