"""Helpers for starting streaming queries and awaiting their termination."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgauge.session import (
    ROCKSDB_STATE_SETTINGS,
    defaults,
    is_local_mode,
    get_shared_dir,
)
from feedgauge.sources.folders import Folder

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# The first batch contains the whole backlog, and may have nearly as many state keys as rows.
ROWS_PER_STATE_STORE = 1_500_000
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def for_each_batch(
    stream: DataFrame, output_mode: str, store: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that passes the result of every non-empty micro-batch to `store`.

    The result is first staged in the shared directory. That updates the state exactly once, even
    if `store` reads the rows repeatedly or executors are lost. After a restart Spark may replay
    the last batch, so `store` must be idempotent.
    """
    writer = for_each_summary(stream, lambda rows: rows, lambda rows, _: store(rows))
    return writer.outputMode(output_mode)


def for_each_summary(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    store: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Like `for_each_batch`, but pass `store` a summary of each batch and the batch id."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Folder(spark, get_shared_dir(spark)).scratch() as staging_dir:
            summary = summarize(batch_df)
            summary.write.mode("append").parquet(staging_dir.path)
            rows = spark.read.schema(summary.schema).parquet(staging_dir.path)
            if not rows.isEmpty():
                store(rows, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run(
    spark: SparkSession,
    output_root: str,
    writers: Mapping[str, DataStreamWriter],
    trigger_interval: str | None,
    count_backlog: Callable[[], int] | None = None,
) -> None:
    """Run named queries concurrently, at `trigger_interval` if set, or else with `availableNow`.

    If one fails, the others are stopped and the error is raised. Queries whose state grows with
    their input pass `count_backlog`, which counts the pending rows. It is only called on the first
    run, since later runs keep the checkpoint's number of state stores.
    """
    checkpoints = Folder(spark, f"{output_root}/_checkpoints")
    is_resuming = all(
        any(checkpoints.child(f"{name}/commits").names()) for name in writers
    )
    backlog_rows = count_backlog() if count_backlog and not is_resuming else 0
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        # A query keeps the settings it was started with.
        with defaults(spark, _state_settings(spark)), _scale_partitions_for_backlog(
            spark, backlog_rows
        ):
            for name, writer in writers.items():
                checkpoint = checkpoints.child(name).path
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _scale_partitions_for_backlog(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily use more partitions for a large backlog, to limit the rows aggregated per task."""
    original_partitions = spark.conf.get(PARTITIONS_SETTING, None)
    required_partitions = math.ceil(rows / ROWS_PER_STATE_STORE)
    with defaults(spark, SMALL_SPLIT_SETTINGS if required_partitions > 1 else {}):
        if required_partitions <= int(spark.conf.get(PARTITIONS_SETTING)):
            yield
            return
        spark.conf.set(PARTITIONS_SETTING, required_partitions)
        try:
            with defaults(spark, ROCKSDB_STATE_SETTINGS):
                yield
        finally:
            if original_partitions is None:
                spark.conf.unset(PARTITIONS_SETTING)
            else:
                spark.conf.set(PARTITIONS_SETTING, original_partitions)


def _state_settings(spark: SparkSession) -> Mapping[str, str]:
    """Use one state store per core locally, or RocksDB on a cluster to keep state off the heap."""
    if is_local_mode(spark):
        return {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    return ROCKSDB_STATE_SETTINGS
