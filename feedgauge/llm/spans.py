"""Merge spans and remove them from text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans_df: DataFrame, **aggregations: Column) -> DataFrame:
    """Merge overlapping or adjacent `(begin, end)` rows into a sorted `spans` array per `row_id`.

    `aggregations` are computed over the rows of each merged span and added to it as extra fields.
    """
    window = Window.partitionBy("row_id").orderBy("begin", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn(
        "opens", F.coalesce(F.col("begin") > prev_max_end, F.lit(True))
    )
    merged_df = (
        flagged_df.withColumn("run", F.count_if("opens").over(window))
        .groupBy("row_id", "run")
        .agg(
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("begin", "end", *aggregations)))
    return merged_df.groupBy("row_id").agg(sorted_spans.alias("spans"))


def covered_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["begin"]
    )


def outside(text: Column, spans: Column) -> Column:
    """Remove the sorted `spans` from a string or binary column and return the rest as a string.

    Offsets are zero-based and count characters for strings and bytes for binary. For binary input
    the result may not be valid UTF-8, so cast it back to binary before using it.
    """
    gap_starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    gap_ends = F.concat(spans["begin"], F.array(F.length(text).cast("long")))

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(
            text, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    return F.array_join(F.zip_with(gap_starts, gap_ends, slice_text), "")
