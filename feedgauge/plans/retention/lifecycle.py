"""Weekly user lifecycle metrics. Weeks start on Sunday, and any action counts as activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_week
from feedgauge.operators.reshape import explode_variants
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.timeline import TODAY, WEEK, Period, start_of_week

LIFECYCLE_WEEKS = 8


def active_weeks(
    log_df: DataFrame, earliest: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per user and active week, with first week and adjacent-week activity flags.

    If `earliest` is given, earlier activity is clamped to that week.
    """
    week = F.col("week")
    all_weeks = F.col("all_weeks")
    event_week = (
        utc_week() if earliest is None else F.greatest(utc_week(), F.lit(earliest))
    )
    return (
        filter_identified(log_df)
        .select(*by, "user_id", event_week.alias("week"))
        .distinct()
        .groupBy(*by, "user_id")
        .agg(F.sort_array(F.collect_list("week")).alias("all_weeks"))
        .withColumn("week", F.explode(all_weeks))
        .select(
            *by,
            "user_id",
            week,
            all_weeks[0].alias("start_week"),
            all_weeks,
            F.array_contains(all_weeks, F.date_sub(week, 7)).alias("is_previous_week"),
            F.array_contains(all_weeks, F.date_add(week, 7)).alias("is_next_week"),
        )
    )


def lifecycle(
    log_df: DataFrame, today: date, weeks: int = LIFECYCLE_WEEKS, by: Sequence[str] = ()
) -> DataFrame:
    """Count new, retained and churned users in each of the last `weeks` complete weeks.

    Churn (`lost_users`) is negative. Users reactivated after a gap fall into no category. A week
    is reported only if both it and the previous week had active users. `log_df` must cover the
    full history, or existing users are misclassified as new.
    """
    last_week = start_of_week(today) - WEEK
    first_week = start_of_week(today) - weeks * WEEK
    # Older history only shows that a user is not new, so collapse it to one row per user.
    user_weeks_df = active_weeks(log_df, earliest=first_week - 2 * WEEK, by=by)
    week = F.col("week")
    is_same_week = F.col("own_week")
    reporting_weeks = explode_variants(
        [
            {"reported": week, "own_week": True},
            {"reported": F.date_add(week, 7), "own_week": False},
        ]
    )
    return (
        user_weeks_df.select("*", reporting_weeks)
        .filter(F.col("reported").between(first_week, last_week))
        .groupBy(*by, "reported")
        .agg(
            F.count_if(is_same_week & (week == F.col("start_week"))).alias("new_users"),
            F.count_if(is_same_week & F.col("is_previous_week")).alias(
                "retained_users"
            ),
            (-F.count_if(~is_same_week & ~F.col("is_next_week"))).alias("lost_users"),
            (F.bool_or(is_same_week) & F.bool_or(~is_same_week)).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
        .withColumnRenamed("reported", "week")
    )


def user_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's active weeks, with first week and adjacent-week activity flags."""
    return active_weeks(read_feed(spark, data_dir))


def weekly_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    weeks: int = LIFECYCLE_WEEKS
) -> DataFrame:
    """Count new, retained and churned feed users in each of the last `weeks` complete weeks."""
    return lifecycle(
        read_feed(spark, data_dir, Period.before(start_of_week(today))), today, weeks
    )
