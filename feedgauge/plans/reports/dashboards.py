"""Pre-aggregated tables for BI tools, so dashboards never query the raw logs.

Both dashboards share a long-format schema: `chart`, `product`, `period_start`, `segment`, `metric`
and `value`. Filter on `chart` to get the data for one chart.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, sum_columns
from feedgauge.functions.segments import MISSING_LABEL, ROLLUP_AGES
from feedgauge.functions.times import (
    bucket_from_number,
    bucket_number,
    bucket_start,
    utc_day,
)
from feedgauge.operators.reshape import (
    unpivot_dimensions,
    unpivot_metrics,
    union_by_name,
)
from feedgauge.plans.profiling.posts import post_metrics
from feedgauge.plans.reports.visits import (
    ATTRIBUTES,
    COUNTERS,
    VisitHistory,
    action_count_aggs,
    update_visit_history,
)
from feedgauge.sources.logs import read_feed, read_products
from feedgauge.sources.reports import publish_report
from feedgauge.timeline import (
    DAY,
    NOW,
    SLOT,
    Period,
    as_utc,
    floor_to_bucket,
    start_of_day,
)

DAYS_BACK = {"today": 0, "yesterday": 1, "week_before": 7}
TOP_POSTS = 100


def dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    top_posts: int = TOP_POSTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the strategic and operational dashboard tables for both products.

    The strategic dashboard covers all complete days in the `daily_total`, `daily_<attribute>` and
    `lifecycle` charts. Incremental runs with the same `output_dir` aggregate only the days with
    new rows. See `operational_dashboard` for the operational charts. Publishes both tables as
    panels of the `dashboards` report and returns their union.
    """
    now = as_utc(now)
    history = update_visit_history(spark, data_dir, now.date(), output_dir)
    dashboards = {
        "strategic": union_by_name([_daily_chart(history), _lifecycle_chart(history)]),
        "operational": operational_dashboard(
            spark, data_dir, now=now, top_posts=top_posts
        ),
    }
    published = publish_report(output_dir, "dashboards", now.date(), dashboards)
    return union_by_name(
        df.select(F.lit(name).alias("dashboard"), "*") for name, df in published.items()
    )


def operational_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    top_posts: int = TOP_POSTS,
) -> DataFrame:
    """Build today's charts. Reads only three days of data, so it can run every few minutes.

    `intraday` compares today's 15-minute slots with yesterday and the same day last week, and
    `top_posts` lists today's most viewed posts.
    """
    now = as_utc(now)
    today = now.date()
    comparison_periods = Period.covering(
        today - days * DAY for days in DAYS_BACK.values()
    )
    intraday_chart = _intraday_chart(
        read_products(spark, data_dir, *comparison_periods), now
    )
    top_posts_chart = _top_posts_chart(
        read_feed(spark, data_dir, Period(today, today)), now, top_posts
    )
    return union_by_name([intraday_chart, top_posts_chart])


def _daily_chart(history: VisitHistory) -> DataFrame:
    count_cols = ["users", "new_users", *COUNTERS]
    grouped_first_visits = history.first_visits.groupBy("product", "day", *ATTRIBUTES)
    segments = union_by_name(
        [history.segments, grouped_first_visits.agg(F.count("*").alias("new_users"))]
    )
    with_total = segments.withColumns(
        {
            "total": F.lit("all"),
            "age": ROLLUP_AGES.label("age"),
            "period_start": bucket_from_number(F.unix_date("day"), DAY),
        }
    )
    daily_metrics = (
        unpivot_dimensions(
            with_total,
            ["total", *ATTRIBUTES],
            keep=["product", "period_start", *count_cols],
        )
        .fillna(MISSING_LABEL, "dimension_value")
        .groupBy("product", "period_start", "dimension", "dimension_value")
        .agg(*sum_columns(*count_cols))
        .withColumn("actions_per_user", F.try_divide("actions", "users"))
    )
    chart_name = F.concat(F.lit("daily_"), "dimension")
    metrics = [*count_cols, "actions_per_user", "ctr_pct"]
    return _to_chart_rows(
        _with_feed_metrics(daily_metrics),
        chart_name,
        metrics,
        segment=F.col("dimension_value"),
    )


def _lifecycle_chart(history: VisitHistory) -> DataFrame:
    weekly_metrics = history.lifecycle()
    weekly_metrics = weekly_metrics.withColumn(
        "period_start", bucket_from_number(F.unix_date("week"), DAY)
    )
    return _to_chart_rows(
        weekly_metrics, "lifecycle", ["new_users", "retained_users", "lost_users"]
    )


def _intraday_chart(actions: DataFrame, now: datetime) -> DataFrame:
    """Aggregate closed 15-minute slots for each comparison day and align them to today's time axis."""
    days_back = F.datediff(F.lit(now.date()), utc_day("slot"))
    aligned_slot = bucket_number("slot", SLOT) + days_back * (DAY // SLOT)
    slot_metrics = (
        actions.filter(F.col("time") < floor_to_bucket(now, SLOT))
        .groupBy("product", bucket_start("time", SLOT).alias("slot"))
        .agg(F.count_distinct("user_id").alias("users"), *action_count_aggs())
        .withColumn("period_start", bucket_from_number(aligned_slot, SLOT))
    )
    day_label = F.coalesce(
        *(F.when(days_back == days, name) for name, days in DAYS_BACK.items())
    )
    return _to_chart_rows(
        _with_feed_metrics(slot_metrics),
        "intraday",
        ["users", *COUNTERS, "ctr_pct"],
        day_label,
    )


def _top_posts_chart(todays_feed: DataFrame, now: datetime, limit: int) -> DataFrame:
    ranked_posts = (
        post_metrics(todays_feed.filter(F.col("time") < now))
        .orderBy(F.desc("views"), F.desc("likes"), "post_id")
        .limit(limit)
        .withColumns(
            {"product": F.lit("feed"), "period_start": F.lit(start_of_day(now.date()))}
        )
    )
    post_id = F.col("post_id").cast("string")
    return _to_chart_rows(
        ranked_posts, "top_posts", ["likes", "views", "ctr_pct"], segment=post_id
    )


def _with_feed_metrics(df: DataFrame) -> DataFrame:
    """Add CTR and set likes and views to null on messenger rows."""
    is_feed = F.col("product") == "feed"
    counters = {name: F.when(is_feed, F.col(name)) for name in ("likes", "views")}
    return df.withColumns({**counters, "ctr_pct": ctr_pct()})


def _to_chart_rows(
    df: DataFrame,
    chart_name: Column | str,
    metrics: Sequence[str],
    segment: Column | str = "all",
) -> DataFrame:
    labelled = df.withColumns({"chart": F.lit(chart_name), "segment": F.lit(segment)})
    return unpivot_metrics(
        labelled, metrics, keep=["chart", "product", "period_start", "segment"]
    )
