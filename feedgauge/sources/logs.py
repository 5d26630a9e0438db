"""Batch and streaming readers for the input tables.

`data_dir` is a directory containing each table as `NAME.parquet`, either a single file or a
directory of files. Pass `catalog:NAMESPACE` to read from that catalog namespace instead.

A log may be partitioned by `event_date`, the UTC date of its `time`. Reading a period then uses
partition pruning, in addition to skipping row groups through predicate pushdown on `time`.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from feedgauge.sources.schemas import SCHEMAS, typed_columns
from feedgauge.timeline import ALL_DAYS, DAY, Period, start_of_day

CATALOG_PREFIX = "catalog:"
LOG_PARTITION = "event_date"
PRODUCTS = {"feed": "feed_actions", "message": "message_actions"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if data_dir.startswith(CATALOG_PREFIX):
        return _read_catalog_table(spark.read, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, *periods: Period) -> DataFrame:
    """Read feed actions within any of `periods`, or the whole log if none is given."""
    return _filter_by_periods(read_table(spark, data_dir, "feed_actions"), periods)


def read_messages(spark: SparkSession, data_dir: str, *periods: Period) -> DataFrame:
    """Read messages within any of `periods`, or the whole log if none is given."""
    return _filter_by_periods(read_table(spark, data_dir, "message_actions"), periods)


def read_products(spark: SparkSession, data_dir: str, *periods: Period) -> DataFrame:
    """Union both logs, tagging rows by `product` and filling missing columns with nulls."""
    feed, messages = (
        _filter_by_periods(read_table(spark, data_dir, name), periods).withColumn(
            "product", F.lit(product)
        )
        for product, name in PRODUCTS.items()
    )
    return feed.unionByName(messages, allowMissingColumns=True)


def read_late_feed(spark: SparkSession, data_dir: str, *periods: Period) -> DataFrame:
    """Read late-arriving feed actions, deduplicated by `receipt_id`."""
    late_actions = _filter_by_periods(
        read_table(spark, data_dir, "feed_late_actions"), periods
    )
    return late_actions.dropDuplicates(["receipt_id"])


def stream_log(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a log as a file stream, dropping rows with a null `time`."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _filter_by_periods(_read_file_stream(reader, data_dir, name), [ALL_DAYS])


def largest_backlog(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Return the largest backlog, in rows, that a new stream would have on any of the logs."""
    counts = [0]
    for name in names:
        try:
            counts.append(_read_file_stream(spark.read, data_dir, name).count())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return max(counts)


def filter_identified(log: DataFrame) -> DataFrame:
    """Keep rows with a non-null `user_id` and `time`."""
    return log.filter(F.col("user_id").isNotNull() & F.col("time").isNotNull())


def filter_by_days(log: DataFrame, days: Sequence[date | None]) -> DataFrame:
    """Keep rows on any of `days`, where `None` matches rows with a null `time`."""
    predicates = [
        _period_predicate(period, partitioned=False)
        for period in Period.covering(filter(None, days))
    ]
    return log.filter(
        reduce(operator.or_, predicates, F.isnull("time") & F.lit(None in days))
    )


def _read_file_stream(
    reader: DataFrameReader | DataStreamReader, data_dir: str, name: str
) -> DataFrame:
    if data_dir.startswith(CATALOG_PREFIX):
        return _read_catalog_table(reader, data_dir, name)
    # A plain stream path must be a directory, whereas a glob also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(SCHEMAS[name]).parquet(pattern, recursiveFileLookup=True)


def _read_catalog_table(
    reader: DataFrameReader | DataStreamReader, data_dir: str, name: str
) -> DataFrame:
    table = reader.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    partition_cols = [LOG_PARTITION] if LOG_PARTITION in table.columns else []
    return table.select(
        *typed_columns(StructType.fromDDL(SCHEMAS[name])), *partition_cols
    )


def _filter_by_periods(log: DataFrame, periods: Sequence[Period]) -> DataFrame:
    partitioned = LOG_PARTITION in log.columns
    if periods:
        log = log.filter(
            reduce(
                operator.or_,
                (_period_predicate(period, partitioned) for period in periods),
            )
        )
    return log.drop(LOG_PARTITION) if partitioned else log


def _period_predicate(period: Period, partitioned: bool) -> Column:
    time_col = F.col("time")
    partition_col = F.col(LOG_PARTITION)
    predicate = time_col.isNotNull()
    if period.first:
        predicate &= time_col >= start_of_day(period.first)
        if partitioned:
            predicate &= partition_col >= period.first
    if period.last:
        predicate &= time_col < start_of_day(period.last + DAY)
        if partitioned:
            predicate &= partition_col <= period.last
    return predicate
