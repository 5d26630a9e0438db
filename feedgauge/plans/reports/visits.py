"""Incremental visit history that lets recurring reports aggregate only changed days.

A visit is a user's activity in one product on one day with one set of attributes. Rows with a
null `user_id` also form visits: they count toward activity, but not toward user counts.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import likes, sum_columns, views
from feedgauge.functions.times import bucket_from_number, utc_day
from feedgauge.operators.reshape import union_by_name
from feedgauge.plans.retention.lifecycle import LIFECYCLE_WEEKS, lifecycle
from feedgauge.session import materialize
from feedgauge.sources.ledger import RowCountLedger
from feedgauge.sources.logs import filter_by_days, read_products
from feedgauge.sources.tables import ParquetTable
from feedgauge.sources.user_tables import UserTable
from feedgauge.timeline import DAY, WEEK, Period, start_of_week

ATTRIBUTES = ("os", "gender", "source", "age")
COUNTERS = ("actions", "likes", "views")


@dataclass(frozen=True)
class VisitHistory:
    """Visits, daily segment aggregates and each user's first visit for all days before `today`."""

    today: date
    visits: DataFrame
    segments: DataFrame
    first_visits: DataFrame

    def lifecycle(self) -> DataFrame:
        """Count weekly new, retained and lost users per product from recent and first visits."""
        first_day = start_of_week(self.today) - (LIFECYCLE_WEEKS + 1) * WEEK
        lifecycle_visits = union_by_name(
            [self.visits.filter(F.col("day") >= first_day), self.first_visits]
        )
        events = lifecycle_visits.withColumn(
            "time", bucket_from_number(F.unix_date("day"), DAY)
        )
        return lifecycle(events, self.today, by=["product"])


def action_count_aggs() -> list[Column]:
    """Return aggregate expressions that count actions, likes and views in log rows."""
    return [F.count("*").alias("actions"), likes(), views()]


def update_visit_history(
    spark: SparkSession, data_dir: str, today: date, output_dir: str | None
) -> VisitHistory:
    """Incrementally update the three history tables in `output_dir` for days with new log rows.

    Without `output_dir`, no later run can reuse the results, so no tables are written.
    """
    actions = read_products(spark, data_dir, Period.before(today))
    if output_dir is None:
        updated_visits = materialize(_aggregate_visits(actions))
        return VisitHistory(
            today,
            updated_visits,
            _aggregate_segments(updated_visits),
            _flatten_first_visits(_first_visits(updated_visits)),
        )

    schema_df = _aggregate_visits(actions)
    visits_table = ParquetTable(spark, f"{output_dir}/visits", schema_df.schema, "day")
    segments_table = ParquetTable(
        spark,
        f"{output_dir}/visit_segments",
        _aggregate_segments(schema_df).schema,
        "day",
        small_partitions=True,
    )
    columns_ddl = _first_visits(schema_df).drop("user_id").schema.toDDL()
    first_visits_table = UserTable(
        spark, f"{output_dir}/first_visits", columns_ddl, {"visit": F.min("visit")}
    )
    with RowCountLedger(visits_table).changed_days(actions) as changed_days:
        if changed_days:
            updated_visits = materialize(
                _aggregate_visits(filter_by_days(actions, changed_days))
            )
            visits_table.replace_partitions(updated_visits)
            segments_table.replace_partitions(_aggregate_segments(updated_visits))
            first_visits_table.add(_first_visits(updated_visits))
    history_dfs = (
        visits_table.read(),
        segments_table.read(),
        _flatten_first_visits(first_visits_table.read()),
    )
    return VisitHistory(today, *(df.filter(F.col("day") < today) for df in history_dfs))


def _aggregate_visits(actions: DataFrame) -> DataFrame:
    group_keys = ["user_id", "product", utc_day().alias("day"), *ATTRIBUTES]
    return actions.groupBy(*group_keys).agg(*action_count_aggs())


def _visit_sort_key() -> Column:
    """Order by day, then actions descending. Late-arriving rows can only lower a visit's key."""
    return F.struct("day", (-F.col("actions")).alias("idleness"), *ATTRIBUTES)


def _aggregate_segments(visits: DataFrame) -> DataFrame:
    """Aggregate visits by product, day and attributes.

    Each user is counted once per product and day, under the attributes with the most actions,
    so user counts are additive across segments.
    """
    visit_rank = F.row_number().over(
        Window.partitionBy("user_id", "product", "day").orderBy(_visit_sort_key())
    )
    return (
        visits.withColumn("is_main", (visit_rank == 1) & F.col("user_id").isNotNull())
        .groupBy("product", "day", *ATTRIBUTES)
        .agg(F.count_if("is_main").alias("users"), *sum_columns(*COUNTERS))
    )


def _first_visits(visits: DataFrame) -> DataFrame:
    grouped_visits = visits.dropna(subset="user_id").groupBy("user_id", "product")
    return grouped_visits.agg(F.min(_visit_sort_key()).alias("visit"))


def _flatten_first_visits(first_visits: DataFrame) -> DataFrame:
    return first_visits.select("user_id", "product", "visit.*").drop("idleness")
