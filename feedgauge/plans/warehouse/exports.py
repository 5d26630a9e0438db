"""Ingestion of feed text exports into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_day
from feedgauge.operators.partitioning import broadcast_if_small
from feedgauge.operators.reshape import union_by_name
from feedgauge.session import materialize, resolve_output_dir
from feedgauge.sources.export import parse_export_lines, read_export_files
from feedgauge.sources.logs import LOG_PARTITION, read_table
from feedgauge.sources.schemas import FEED_SCHEMA, FEED_FIELDS, SCHEMAS
from feedgauge.sources.tables import ParquetTable

LINE_KEY = ("file_name", "line_id")


def load_export_lines(lines_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Append valid lines to `exported_feed` and invalid ones to `export_quarantine` with a reason.

    Lines already in either table are skipped before parsing, so reloading a file is idempotent.
    Returns every line loaded so far with its status and, if that is `ok`, its parsed values.
    """
    spark = lines_df.sparkSession
    base_dir = resolve_output_dir(spark, output_dir)
    schema = f"line_id bigint, file_name string, {FEED_SCHEMA}, {LOG_PARTITION} date"
    feed_table = ParquetTable(
        spark, f"{base_dir}/exported_feed", schema, partition_by=LOG_PARTITION
    )
    quarantine_table = ParquetTable(
        spark,
        f"{base_dir}/export_quarantine",
        f"{SCHEMAS['feed_export_lines']}, reason string",
    )
    if not (feed_table.is_blank() and quarantine_table.is_blank()):
        lines_df = _exclude_loaded_lines(
            lines_df,
            union_by_name([feed_table.read(), quarantine_table.read()]).select(
                *LINE_KEY
            ),
        )
    is_valid = F.col("status") == "ok"
    parsed_df = parse_export_lines(lines_df).withColumn(
        "raw_line", F.when(~is_valid, F.col("raw_line"))
    )
    parsed_df = materialize(parsed_df)
    feed_table.append(parsed_df.filter(is_valid).withColumn(LOG_PARTITION, utc_day()))
    quarantine_table.append(
        parsed_df.filter(~is_valid).withColumnRenamed("status", "reason")
    )

    status = F.coalesce("reason", F.lit("ok")).alias("status")
    return union_by_name([feed_table.read(), quarantine_table.read()]).select(
        "line_id", status, *FEED_FIELDS
    )


def feed_export_load(
    spark: SparkSession,
    data_dir: str,
    *,
    text_files: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load exported feed lines into a typed table, quarantining those that violate its schema.

    Reads from the `text_files` directory if given, otherwise from the `feed_export_lines` table.
    """
    if text_files:
        return load_export_lines(read_export_files(spark, text_files), output_dir)
    return load_export_lines(
        read_table(spark, data_dir, "feed_export_lines"), output_dir
    )


def _exclude_loaded_lines(lines_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Drop already loaded lines, first pruning fully loaded files by line count and ID checksum."""

    def fingerprint_files(df: DataFrame) -> DataFrame:
        fingerprint = F.struct(F.count("*"), F.bit_xor(F.xxhash64("line_id")))
        return df.groupBy("file_name").agg(fingerprint.alias("ids"))

    pending_files_df = materialize(
        fingerprint_files(lines_df).join(
            fingerprint_files(loaded_df), ["file_name", "ids"], "left_anti"
        )
    )
    pending_files_df = broadcast_if_small(pending_files_df, pending_files_df.count())
    lines_df, loaded_df = (
        df.join(pending_files_df, "file_name", "left_semi")
        for df in (lines_df, loaded_df)
    )
    return lines_df.join(loaded_df, list(LINE_KEY), "left_anti")
