"""Operators for regular time series in long format.

Time is an integer `step` column, such as days or hours since the epoch. A series has at most one
row per step, so its size is bounded by the time range rather than by event volume.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.reshape import with_placeholders


def recency(by: Sequence[str], time_col: str) -> Column:
    """Return the row number within each series by descending time, where 1 is the latest row."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(time_col)))


def fill_gaps(
    series: DataFrame,
    by: Sequence[str],
    steps: range,
    required_keys: Iterable[Mapping[str, object]] = (),
) -> DataFrame:
    """Return one row per series and step in `steps`, filling `value` with 0 for missing steps.

    Series listed in `required_keys` are included even if they have no input rows.
    """
    step = F.col("step")
    observed = series.filter(step.between(steps[0], steps[-1]))
    sentinel_rows = [{**key, "step": steps.stop} for key in required_keys]
    if sentinel_rows:
        observed = with_placeholders(observed, sentinel_rows)

    window = Window.partitionBy(*by).orderBy("step")
    is_last = F.lead("step").over(window).isNull()
    spans = observed.withColumns(
        {
            "span_first": F.coalesce(F.lag("step").over(window) + 1, F.lit(steps[0])),
            "span_last": F.when(is_last, steps.stop).otherwise(step),
        }
    )
    exploded_step = F.col("covered")
    return (
        spans.withColumn("covered", F.explode(F.sequence("span_first", "span_last")))
        .filter(exploded_step < steps.stop)
        .select(
            *by,
            exploded_step.alias("step"),
            F.when(exploded_step == step, F.col("value")).otherwise(0).alias("value"),
        )
    )


def find_gaps(
    series: DataFrame,
    by: Sequence[str],
    steps: range,
    required_keys: Iterable[Mapping[str, object]],
) -> DataFrame:
    """Return `first_step` and `length` for each run of missing `steps` in the required series."""
    step = F.col("step")
    observed = series.filter(step.between(steps.start, steps.stop - 1)).select(
        *by, "step"
    )
    padded = with_placeholders(
        observed, ({**key, "step": steps.stop} for key in required_keys)
    )
    prev_step = F.lag("step", default=steps.start - 1).over(
        Window.partitionBy(*by).orderBy("step")
    )
    return (
        padded.distinct()
        .withColumn("first_step", prev_step + 1)
        .select(*by, "first_step", (step - F.col("first_step")).alias("length"))
        .filter(F.col("length") > 0)
    )
