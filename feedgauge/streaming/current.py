"""Incrementally updated tables that accept arbitrarily late data.

These streams are stateless in Spark. The state needed to merge a late row into its bucket is in the
tables, which are partitioned by day, so a batch only touches the partitions it has rows for. Replays
are idempotent: id sets are append-only, and counters record the last batch id applied to them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import distinct_sketch, likes, sum_columns, views
from feedgauge.functions.times import bucket_start, utc_day
from feedgauge.operators.partitioning import broadcast_if_small
from feedgauge.operators.reshape import union_by_name
from feedgauge.session import materialize, resolve_output_dir
from feedgauge.sources.logs import PRODUCTS, filter_identified, stream_log
from feedgauge.sources.tables import ParquetTable
from feedgauge.streaming.runner import for_each_summary, run
from feedgauge.timeline import HOUR, SLOT


def stream_feed_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain exact user, like and view counts per 15-minute slot in `feed_slots`.

    A user is appended to `feed_slot_users` by the batch that first sees them in a slot, and only
    that batch counts them.
    """
    output_root = resolve_output_dir(spark, output_dir)
    common_ddl = "slot_start timestamp, batch bigint, day date"
    metrics_ddl = "users_feed bigint, likes bigint, views bigint"
    slot_users = ParquetTable(
        spark, f"{output_root}/feed_slot_users", f"user_id bigint, {common_ddl}", "day"
    )
    slots = ParquetTable(
        spark,
        f"{output_root}/feed_slots",
        f"{common_ddl}, {metrics_ddl}",
        "day",
        small_partitions=True,
    )

    def aggregate_by_user(feed: DataFrame) -> DataFrame:
        slot = bucket_start("time", SLOT).alias("slot_start")
        return feed.groupBy(utc_day().alias("day"), slot, "user_id").agg(
            likes(), views()
        )

    def write_batch(user_counts: DataFrame, batch_id: int) -> None:
        identified_users = user_counts.dropna(subset="user_id").withColumn(
            "batch", F.lit(batch_id)
        )
        slot_users.append_new(identified_users, ["slot_start", "user_id"])
        new_users = slot_users.read_partitions_of(user_counts).filter(
            F.col("batch") == batch_id
        )
        increments = union_by_name(
            [user_counts, new_users.withColumn("users_feed", F.lit(1))]
        )
        _apply_increments_once(
            slots,
            increments,
            batch_id,
            ["slot_start"],
            sum_columns("users_feed", "likes", "views"),
        )

    feed = stream_log(spark, data_dir, "feed_actions", files_per_batch)
    run(
        spark,
        output_root,
        {"feed_slots": for_each_summary(feed, aggregate_by_user, write_batch)},
        every,
    )
    return slots.read().drop("batch", "day")


def stream_active_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep actions and estimated users per hour and country current in `hourly_country_users`.

    Each row holds a sketch of its users, whose size does not depend on the audience.
    """
    output_root = resolve_output_dir(spark, output_dir)
    output_ddl = (
        "hour_start timestamp, country string, actions bigint, users_estimate bigint"
    )
    schema = f"{output_ddl}, sketch binary, batch bigint, day date"
    table = ParquetTable(
        spark,
        f"{output_root}/hourly_country_users",
        schema,
        "day",
        small_partitions=True,
    )

    def aggregate_by_hour(feed: DataFrame) -> DataFrame:
        hour = bucket_start("time", HOUR).alias("hour_start")
        return feed.groupBy(utc_day().alias("day"), hour, "country").agg(
            F.count("*").alias("actions"), distinct_sketch("user_id").alias("sketch")
        )

    def write_batch(hourly_metrics: DataFrame, batch_id: int) -> None:
        sketch = F.hll_union_agg("sketch")
        user_aggs = [
            sketch.alias("sketch"),
            F.hll_sketch_estimate(sketch).alias("users_estimate"),
        ]
        _apply_increments_once(
            table,
            hourly_metrics,
            batch_id,
            ["hour_start", "country"],
            [*sum_columns("actions"), *user_aggs],
        )

    feed = filter_identified(
        stream_log(spark, data_dir, "feed_actions", files_per_batch)
    )
    run(
        spark,
        output_root,
        {
            "hourly_country_users": for_each_summary(
                feed, aggregate_by_hour, write_batch
            )
        },
        every,
    )
    return table.read().drop("sketch", "batch", "day")


def stream_shared_users(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append users to `shared_users` as soon as they have used both products on the same day.

    `product_users` has one row per user, day and product. A stream-stream join would instead keep
    every action in state, and pair all of a high-volume account's views with all of its messages.
    """
    output_root = resolve_output_dir(spark, output_dir)
    product_users = ParquetTable(
        spark,
        f"{output_root}/product_users",
        "day date, user_id bigint, product string",
        "day",
    )
    shared_users = ParquetTable(
        spark, f"{output_root}/shared_users", "day date, user_id bigint", "day"
    )
    key_cols = ["day", "user_id"]

    def select_distinct_users(actions: DataFrame) -> DataFrame:
        return actions.select(utc_day().alias("day"), "user_id", "product").distinct()

    def write_batch(users: DataFrame, _: int) -> None:
        product_users.append_new(users, users.columns)
        incoming_users = broadcast_if_small(
            users.withColumnRenamed("product", "arrived"), users.count()
        )
        matched_users = (
            product_users.read_partitions_of(users)
            .join(incoming_users, key_cols)
            .filter("product != arrived")
        )
        shared_users.append_new(
            materialize(matched_users.select(key_cols).distinct()), key_cols
        )

    actions = union_by_name(
        stream_log(spark, data_dir, log_name, files_per_batch).withColumn(
            "product", F.lit(product)
        )
        for product, log_name in PRODUCTS.items()
    )
    writer = for_each_summary(
        filter_identified(actions), select_distinct_users, write_batch
    )
    run(spark, output_root, {"shared_users": writer}, every)
    return shared_users.read()


def _apply_increments_once(
    table: ParquetTable,
    increments: DataFrame,
    batch_id: int,
    key_cols: Sequence[str],
    aggs: Sequence[Column],
) -> None:
    """Merge a batch's increments by rewriting whole day partitions, skipping any already updated."""
    table.finish_interrupted_rewrites()
    existing = table.read_partitions_of(increments)
    applied_days = (
        existing.filter(F.col("batch") >= batch_id).agg(F.collect_set("day")).first()[0]
    )
    combined = union_by_name([existing, increments]).filter(
        ~F.col("day").isin(applied_days)
    )
    table.rewrite(
        combined.groupBy("day", *key_cols)
        .agg(*aggs)
        .withColumn("batch", F.lit(batch_id))
    )
