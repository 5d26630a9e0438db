"""Diagnose a DAU drop by comparing users who were active that day with those who were not.

The `on_drop` group contains users active on the drop day. The `control` group contains the
affected users: inactive that day but active the day after. A member is a user with one set of
attributes, so a user whose attributes changed counts as several members. Members first seen on
their group's day are excluded, because new users cannot have contributed to the drop.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import percent
from feedgauge.functions.segments import RETENTION_AGES
from feedgauge.functions.times import utc_day
from feedgauge.operators.reshape import unpivot_segments
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.sources.reports import publish_report
from feedgauge.timeline import DAY, DROP_DAY, Period

GROUPS = ("on_drop", "control")
ATTRIBUTES = ("gender", "os", "country", "city", "age_group", "source")
MIN_CITY_GAP_PP = 0.1


def drop_user_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_day: date = DROP_DAY,
    day_after: date | None = None,
) -> DataFrame:
    """Return users active on the drop day or only the day after, with their group and activity."""
    day_after = day_after or drop_day + DAY
    members = (
        filter_identified(read_feed(spark, data_dir))
        .withColumn("age_group", RETENTION_AGES.label("age"))
        .groupBy("user_id", *ATTRIBUTES)
        .agg(utc_day(F.min("time")).alias("start_day"))
    )

    is_drop_day = utc_day() == drop_day
    active_on_drop_day = F.col("present")
    metric_conditions = {
        "likes": F.col("action") == "like",
        "views": F.col("action") == "view",
    }
    user_activity = (
        filter_identified(
            read_feed(spark, data_dir, *Period.covering([drop_day, day_after]))
        )
        .groupBy("user_id")
        .agg(
            F.bool_or(is_drop_day).alias("present"),
            *(
                F.when(F.bool_or(is_drop_day), F.count_if(condition & is_drop_day))
                .otherwise(F.count_if(condition))
                .alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
    )
    group_label = F.when(active_on_drop_day, "on_drop").otherwise("control")
    return (
        members.join(user_activity, "user_id")
        .filter(
            F.col("start_day")
            != F.when(active_on_drop_day, drop_day).otherwise(day_after)
        )
        .select(
            "user_id",
            group_label.alias("drop_group"),
            *metric_conditions,
            "start_day",
            *ATTRIBUTES,
        )
    )


def group_activity(members: DataFrame) -> DataFrame:
    """Compute each group's size and its mean likes and views per member."""
    return members.groupBy("drop_group").agg(
        F.count("*").alias("users"),
        F.avg("likes").alias("likes_per_user"),
        F.avg("views").alias("views_per_user"),
    )


def group_composition(members: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each group's member count and share per dimension value, and the share difference.

    The difference is null for values seen in only one group. `members` is scanned twice.
    """
    count_aggs = [
        F.count_if(F.col("drop_group") == name).alias(f"{name}_users")
        for name in GROUPS
    ]
    totals = members.agg(F.struct(*count_aggs)).scalar()
    shares = {
        f"{name}_pct": percent(
            F.nullifzero(f"{name}_users"), F.col(f"totals.{name}_users")
        )
        for name in GROUPS
    }
    return (
        unpivot_segments(members, dimensions, keep=["drop_group"])
        .groupBy("dimension", "dimension_value")
        .agg(*count_aggs)
        .withColumn("totals", totals)
        .withColumns(shares)
        .withColumn("delta_pp", F.col("on_drop_pct") - F.col("control_pct"))
        .drop("totals")
    )


def changed_cities(
    members: DataFrame, min_gap_pp: float = MIN_CITY_GAP_PP
) -> DataFrame:
    """Rank cities whose share differs between groups by over `min_gap_pp`, largest loss first.

    Each group's shares sum to 100, so at most 200 / `min_gap_pp` cities enter the ranking window.
    """
    if min_gap_pp <= 0:
        raise ValueError("min_gap_pp must be above 0")
    rank_window = Window.partitionBy("dimension").orderBy("delta_users", "city")
    return (
        group_composition(members, ["city"])
        .filter(F.abs("delta_pp") > min_gap_pp)
        .withColumnRenamed("dimension_value", "city")
        .withColumn("delta_users", F.col("on_drop_users") - F.col("control_users"))
        .withColumn("sort_position", F.row_number().over(rank_window))
        .drop("dimension")
    )


def drop_group_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_day: date = DROP_DAY,
    day_after: date | None = None,
) -> DataFrame:
    """Compare likes and views per user between users active and inactive on the drop day."""
    return group_activity(
        drop_user_groups(spark, data_dir, drop_day=drop_day, day_after=day_after)
    )


def drop_city_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_day: date = DROP_DAY,
    day_after: date | None = None,
    min_gap_pp: float = MIN_CITY_GAP_PP,
) -> DataFrame:
    """Return the cities whose share of users changed most on the drop day."""
    members = drop_user_groups(spark, data_dir, drop_day=drop_day, day_after=day_after)
    return changed_cities(materialize(members.select("drop_group", "city")), min_gap_pp)


def dau_drop_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    drop_day: date = DROP_DAY,
    day_after: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Identify the attributes that distinguish inactive from active users on the drop day.

    Publishes the `drop_diagnosis` report, dated `drop_day`, with the panels `composition`,
    `activity` and `cities`. Returns `composition`.
    """
    members = drop_user_groups(spark, data_dir, drop_day=drop_day, day_after=day_after)
    members = materialize(members.drop("user_id"))
    panels = {
        "composition": group_composition(members, [*ATTRIBUTES, "start_day"]),
        "activity": group_activity(members),
        "cities": changed_cities(members),
    }
    return publish_report(output_dir, "drop_diagnosis", drop_day, panels)["composition"]
