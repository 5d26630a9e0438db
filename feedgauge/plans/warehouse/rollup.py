"""Daily rollup of activity counters by OS, gender and age band.

The load, backfill and late-action merge jobs share the `activity_rollup` table. Each day is a
single-file partition that is always overwritten in full, so it is never partially written and all
jobs are idempotent. The table's ledgers track which days are finished and which have had late
actions merged; reloading a merged day preserves its late actions.

If a `table` name is given, the jobs use that table in the session catalog, creating it in
`output_dir` if it does not exist.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import sum_columns
from feedgauge.functions.segments import MISSING_LABEL
from feedgauge.functions.times import utc_day
from feedgauge.operators.reshape import unpivot_dimensions, union_by_name
from feedgauge.plans.warehouse.user_days import ATTRIBUTES, COUNTERS, activity_cube
from feedgauge.session import resolve_output_dir
from feedgauge.sources.folders import Folder
from feedgauge.sources.ledger import RowCountLedger
from feedgauge.sources.logs import (
    filter_identified,
    read_feed,
    read_late_feed,
    read_messages,
    read_products,
)
from feedgauge.sources.tables import CatalogTable, ParquetTable
from feedgauge.timeline import ALL_DAYS, DAY, TODAY, Period

ROLLUP_SCHEMA = (
    "event_date date, dimension string, dimension_value string, "
    + ", ".join(f"{counter} bigint" for counter in COUNTERS)
)

# Approximate upper bound on the log rows that an interrupted backfill has to reprocess.
ROWS_PER_COMMIT = 1_000_000_000


def dimension_rollup(
    cube_df: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Sum the user-day counters by day, dimension and dimension value.

    Once summed, `users_sent` and `users_received` count sender-recipient pairs, not distinct users.
    """
    return (
        unpivot_dimensions(cube_df, dimensions, keep=["event_date", *COUNTERS])
        .fillna(MISSING_LABEL, "dimension_value")
        .groupBy("event_date", "dimension", "dimension_value")
        .agg(*sum_columns(*COUNTERS))
    )


def daily_activity_etl(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    day_offset: int = 1,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one day, by default yesterday, into the activity rollup and return the table."""
    rollup = _RollupTable(spark, data_dir, output_dir, table)
    day = today - day_offset * DAY
    rollup.replace_days([day])
    if day < today:
        rollup.mark_finished([day])
    return rollup.table.read()


def activity_rollup_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_DAYS,
    today: date = TODAY,
    rows_per_commit: int = ROWS_PER_COMMIT,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the activity rollup for a range of past days, resuming where an earlier run stopped.

    Days are loaded in batches of about `rows_per_commit` log rows. A batch is recorded in the
    ledger only after its data is committed, and recorded days are neither reread nor rewritten.
    """
    rollup = _RollupTable(spark, data_dir, output_dir, table)
    last_complete_day = min(period.last or date.max, today - DAY)
    rollup.load_unfinished_days(
        Period(period.first, last_complete_day), rows_per_commit
    )
    return rollup.table.read()


def activity_rollup_late_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge late feed actions into the activity rollup by overwriting the affected partitions.

    Missing past days are backfilled from the logs first. Incrementing stored counts would be
    incorrect: a late action can change a user's attributes for that day, moving all their counters
    to another row. Days with no new late actions are not rewritten.
    """
    rollup = _RollupTable(spark, data_dir, output_dir, table)
    past_period = Period.before(today)
    rollup.load_unfinished_days(past_period, ROWS_PER_COMMIT)

    late_df = filter_identified(read_late_feed(spark, data_dir, past_period))
    with rollup.merges.changed_days(late_df) as changed_days:
        if changed_days:
            rollup.replace_days(changed_days, with_late_actions=True)
    return rollup.table.read()


def rollup_catalog_table(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ALL_DAYS,
    today: date = TODAY,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a range of past days into a catalog rollup table and return weekly totals per segment.

    Days already in the table are reloaded. The table name defaults to `activity_rollup_` plus a
    checksum of `data_dir`, which keeps rollups of different inputs separate.
    """
    table = table or f"activity_rollup_{zlib.crc32(data_dir.encode()):08x}"
    past_period = Period(period.first, min(period.last or date.max, today - DAY))
    _RollupTable(spark, data_dir, output_dir, table).load(
        [past_period], ROWS_PER_COMMIT
    )
    week = F.next_day(F.date_sub("event_date", 7), "Sunday").alias("week")
    weekly_segments = spark.table(table).groupBy(week, "dimension", "dimension_value")
    return weekly_segments.agg(F.count("*").alias("days"), *sum_columns(*COUNTERS))


class _RollupTable:
    """Manages the rollup table, its ledgers and source logs, creating the table if needed."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str | None,
    ) -> None:
        path = f"{resolve_output_dir(spark, output_dir)}/activity_rollup"
        table_options = {
            "schema": ROLLUP_SCHEMA,
            "partition_by": "event_date",
            "small_partitions": True,
        }
        self.spark = spark
        self.data_dir = data_dir
        if name:
            self.table = CatalogTable(spark, name, path, **table_options)
        else:
            self.table = ParquetTable(spark, path, **table_options)
        self.ledger = Folder(spark, f"{self.table.path}/_finished")
        self.merges = RowCountLedger(self.table, "_late_rows_per_day")

    def replace_days(
        self, days: Sequence[date], with_late_actions: bool = False
    ) -> None:
        periods = Period.covering(days)
        feed_df = read_feed(self.spark, self.data_dir, *periods)
        if late_periods := Period.covering(
            days if with_late_actions else self.merges.taken_in(days)
        ):
            feed_df = union_by_name(
                [feed_df, read_late_feed(self.spark, self.data_dir, *late_periods)]
            )
        messages_df = read_messages(self.spark, self.data_dir, *periods)
        self.table.replace_partitions(
            dimension_rollup(activity_cube(feed_df, messages_df))
        )

    def mark_finished(self, days: Sequence[date]) -> None:
        for period in Period.covering(days):
            self.ledger.mark(str(period))

    def load_unfinished_days(self, period: Period, rows_per_commit: int) -> None:
        if unfinished_periods := period.without(map(Period.parse, self.ledger.names())):
            self.load(unfinished_periods, rows_per_commit)

    def load(self, periods: Sequence[Period], rows_per_commit: int) -> None:
        logs_df = read_products(self.spark, self.data_dir, *periods)
        rows_per_day = dict(logs_df.groupBy(utc_day()).count().collect())
        for batch_days in _batch_days_for_commit(rows_per_day, rows_per_commit):
            self.replace_days(batch_days)
            self.mark_finished(batch_days)


def _batch_days_for_commit(
    rows_per_day: Mapping[date, int], rows_per_commit: int
) -> Iterator[list[date]]:
    batch_days: list[date] = []
    row_count = 0
    for day in sorted(rows_per_day):
        batch_days.append(day)
        row_count += rows_per_day[day]
        if row_count >= rows_per_commit:
            yield batch_days
            batch_days, row_count = [], 0
    if batch_days:
        yield batch_days
