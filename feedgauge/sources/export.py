"""Read and parse the feed log's text export: eleven unquoted, tab-separated fields per line."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators.ranking import with_running_totals
from feedgauge.sources.schemas import FEED_FIELDS

# The export's null markers, integer and UTC timestamp formats, and supported year range.
NULL_MARKERS = ("", "\\N")
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
YEAR_RANGE = ("1970", "2105")


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a directory of text files as `raw_line`, `file_name` and a 1-based `line_id`.

    `file_name` is the full path, since exports often reuse names across directories. Large files
    are read by multiple tasks, but line numbers do not depend on the input splits.
    """
    lines = spark.read.text(export_dir, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        "_metadata.file_block_start",
        F.col("value").alias("raw_line"),
    )
    indexed = lines.withColumn("read_order", F.monotonically_increasing_id())
    numbered = with_running_totals(
        indexed, ["file_name"], F.col("file_block_start"), F.col("read_order"), F.lit(1)
    )
    return numbered.select(
        (F.col("below") + 1).alias("line_id"), "file_name", "raw_line"
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding a `status` column and the typed feed columns.

    The status is the first of `bad_field_count`, `bad_number` and `bad_time` that applies, or
    else `ok`. Malformed lines get null feed columns and never fail the job.
    """
    fields = F.col("fields")
    raw_fields = {
        name: F.get(fields, position) for position, name in enumerate(FEED_FIELDS)
    }
    parsed = lines.withColumn("fields", F.split("raw_line", "\t")).withColumns(
        {
            name: _parse_field(raw_fields[name], dtype)
            for name, dtype in FEED_FIELDS.items()
        }
    )

    def has_parse_error(*dtypes: str) -> Column:
        names = [name for name, dtype in FEED_FIELDS.items() if dtype in dtypes]
        errors = (
            F.col(name).isNull() & ~raw_fields[name].isin(*NULL_MARKERS)
            for name in names
        )
        return reduce(operator.or_, errors)

    status = (
        F.when(~F.array_size(fields).eqNullSafe(len(FEED_FIELDS)), "bad_field_count")
        .when(has_parse_error("int", "bigint"), "bad_number")
        .when(has_parse_error("timestamp"), "bad_time")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    values = (F.when(is_valid, F.col(name)).alias(name) for name in FEED_FIELDS)
    return parsed.withColumn("status", status).select(*lines.columns, "status", *values)


def _parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as `dtype`, returning null if it is missing or malformed."""
    if dtype == "string":
        return F.when(~text.isin(*NULL_MARKERS), text)
    if dtype == "timestamp":
        well_formed = text.rlike(TIME_PATTERN) & F.substring(text, 1, 4).between(
            *YEAR_RANGE
        )
        return F.when(well_formed, F.concat(text, F.lit("Z")).try_cast(dtype))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
