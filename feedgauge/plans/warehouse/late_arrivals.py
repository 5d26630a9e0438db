"""Jobs that upsert late-arriving feed actions into keyed tables.

Each job first ingests the days that have new log rows since its last run, however long ago that
was. It returns the final table with each row's `outcome` for this run: `inserted`, `updated`
or `unchanged`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_day, utc_week
from feedgauge.operators.reshape import union_by_name
from feedgauge.plans.monitoring.buckets import (
    FEED_COUNTS,
    LookbackWindow,
    feed_slot_metrics,
)
from feedgauge.session import materialize, resolve_output_dir
from feedgauge.sources.ledger import RowCountLedger
from feedgauge.sources.logs import (
    filter_identified,
    filter_by_days,
    read_feed,
    read_late_feed,
)
from feedgauge.sources.tables import ParquetTable
from feedgauge.sources.user_tables import UserTable
from feedgauge.timeline import NOW, SLOT, floor_to_bucket

REFRESH_DAYS = 7


def slot_metrics_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    days: int = REFRESH_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the trailing week of stored 15-minute feed metrics to pick up late actions.

    Completed slots missing from the table are first backfilled from the log, which does not count
    as a change in `outcome`. Distinct user counts are not additive, so the week's slots are then
    recomputed from the union of the log and the late actions. Older slots keep their stored values.
    """
    lookback = LookbackWindow(now, days)
    completed_feed_df = read_feed(spark, data_dir).filter(
        F.col("time") < floor_to_bucket(now, SLOT)
    )
    recent_feed_df = union_by_name(
        read(spark, data_dir, lookback.period) for read in (read_feed, read_late_feed)
    )
    recomputed_df = _weekly_slots(recent_feed_df.filter(lookback.holds("time", SLOT)))

    path = f"{resolve_output_dir(spark, output_dir)}/slot_metrics"
    table = ParquetTable(
        spark, path, recomputed_df.schema, partition_by="week", small_partitions=True
    )
    table.finish_interrupted_rewrites()
    with RowCountLedger(table).changed_days(completed_feed_df) as changed_days:
        if changed_days:
            table.append_new(
                materialize(
                    _weekly_slots(filter_by_days(completed_feed_df, changed_days))
                ),
                ["slot_start"],
            )

    changes_df = _filter_changed_rows(
        _join_stored_values(recomputed_df, table.read(), "slot_start", FEED_COUNTS),
        FEED_COUNTS,
    )
    table.upsert(changes_df, ["slot_start"])
    return _with_merge_outcomes(table.read(), changes_df, "slot_start").drop(
        "week", "stored"
    )


def user_first_seen_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each user's first and last active feed day, upserting late actions.

    The first run does a full load from the log; later runs also upsert new log rows.
    Cohort jobs can read start days from `user_first_seen` instead of scanning the full history.
    """
    user_table = first_seen_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/user_first_seen"
    )
    user_table.table.finish_interrupted_rewrites()
    feed_df = read_feed(spark, data_dir)
    incoming_df = read_late_feed(spark, data_dir)
    date_cols = ["start_day", "last_day"]
    with RowCountLedger(user_table.table).changed_days(feed_df) as changed_days:
        if user_table.table.is_blank():
            user_table.add(_first_and_last_day(feed_df))
        else:
            incoming_df = union_by_name(
                [incoming_df, filter_by_days(feed_df, changed_days)]
            )
        merged_df = (
            _join_stored_values(
                _first_and_last_day(incoming_df),
                user_table.read(),
                "user_id",
                date_cols,
            )
            .withColumn("start_day", F.least("start_day", "stored.start_day"))
            .withColumn("last_day", F.greatest("last_day", "stored.last_day"))
        )
        changes_df = _filter_changed_rows(merged_df, date_cols)
        user_table.add(changes_df)

    is_unchanged = F.col("outcome") == "unchanged"
    previous_start = F.when(is_unchanged, F.col("start_day")).otherwise(
        F.col("stored.start_day")
    )
    return _with_merge_outcomes(user_table.read(), changes_df, "user_id").select(
        "user_id", *date_cols, previous_start.alias("previous_start_day"), "outcome"
    )


def first_seen_table(spark: SparkSession, path: str) -> UserTable:
    """Return the table maintained by `user_first_seen_merge`."""
    merge_aggs = {"start_day": F.min("start_day"), "last_day": F.max("last_day")}
    return UserTable(spark, path, "start_day date, last_day date", merge_aggs)


def _weekly_slots(feed_df: DataFrame) -> DataFrame:
    return feed_slot_metrics(feed_df).withColumn("week", utc_week("slot_start"))


def _first_and_last_day(feed_df: DataFrame) -> DataFrame:
    return (
        filter_identified(feed_df)
        .groupBy("user_id")
        .agg(
            utc_day(F.min("time")).alias("start_day"),
            utc_day(F.max("time")).alias("last_day"),
        )
    )


def _join_stored_values(
    df: DataFrame, stored_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    return df.join(
        stored_df.select(key, F.struct(*value_cols).alias("stored")), key, "left"
    )


def _filter_changed_rows(
    candidates_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose `value_cols` differ from their `stored` struct, with an `outcome`."""
    outcome = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    is_changed = ~F.struct(*value_cols).eqNullSafe(F.col("stored"))
    # Materialize before writing, since the result depends on the files that the write replaces.
    return materialize(candidates_df.filter(is_changed).withColumn("outcome", outcome))


def _with_merge_outcomes(
    final_df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    outcomes_df = changes_df.select(key, "stored", "outcome")
    return final_df.join(outcomes_df, key, "left").fillna("unchanged", "outcome")
