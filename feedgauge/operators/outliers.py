"""The interquartile outlier rule on metric series.

The input has one `value` per series and time bucket. A window here therefore holds a number of
rows that is set by the calendar, however many events stand behind them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import percent
from feedgauge.functions.times import bucket_start
from feedgauge.operators.distributions import EDGE_TOLERANCE
from feedgauge.operators.reshape import explode_variants
from feedgauge.timeline import DAY

RATIO_DECIMALS = 9


def with_quartiles(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `q1` and `q3` of all the values of the row's group, its own included."""
    quartiles = F.percentile("value", [0.25, 0.75]).over(Window.partitionBy(*by))
    return series.withColumn("quartiles", quartiles).select(
        *series.columns,
        F.col("quartiles")[0].alias("q1"),
        F.col("quartiles")[1].alias("q3")
    )


def with_trailing_quartiles(
    series: DataFrame, by: Sequence[str], time: str, days: int
) -> DataFrame:
    """Add `q1` and `q3` as they stood at each row's time, so later rows never affect them.

    The baseline is the group's rows after midnight `days` days earlier, up to the row itself.
    """
    day_seconds = int(DAY.total_seconds())
    seconds = F.unix_seconds(time)
    frame = (
        Window.partitionBy(*by)
        .orderBy(seconds)
        .rangeBetween(-(days + 1) * day_seconds, 0)
    )
    cutoff = F.unix_seconds(bucket_start(time, DAY)) - days * day_seconds
    baseline = F.filter("recent", lambda entry: entry["seconds"] > cutoff)["value"]
    recent = F.collect_list(F.struct(seconds.alias("seconds"), "value")).over(frame)
    q1, q3 = (
        _quantile_of_sorted(F.col("baseline"), fraction) for fraction in (0.25, 0.75)
    )
    return (
        series.withColumn("recent", recent).withColumn(
            "baseline", F.sort_array(baseline)
        )
        # As plain columns, the quartiles and their sort would be copied into every later filter.
        .select(*series.columns, explode_variants([{"q1": q1, "q3": q3}]))
    )


def with_bounds(rows: DataFrame, coefficient: Column | float) -> DataFrame:
    """Add `lower_bound` and `upper_bound`, `coefficient` interquartile ranges past a quartile."""
    q1, q3 = F.col("q1"), F.col("q3")
    reach = (q3 - q1) * coefficient
    return rows.withColumns({"lower_bound": q1 - reach, "upper_bound": q3 + reach})


def with_outlier_scores(bounded: DataFrame) -> DataFrame:
    """Add `is_outlier`, `ratio_pct` and `deviation` to rows that have bounds.

    `ratio_pct` is the value in percent of the bound it violates, and `deviation` is how far that
    lies from 100. Both are null within the bounds and against a bound of 0.
    """
    value = F.col("value")
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    violated = F.when(value < lower - EDGE_TOLERANCE, lower).when(
        value > upper + EDGE_TOLERANCE, upper
    )
    ratio = F.when(F.abs(violated) > EDGE_TOLERANCE, percent(value, violated))
    return bounded.withColumns(
        {"is_outlier": violated.isNotNull(), "ratio_pct": ratio}
    ).withColumn("deviation", F.round(F.abs(F.col("ratio_pct") - 100), RATIO_DECIMALS))


def select_top_anomalies(
    scored: DataFrame, by: Sequence[str], time: str, threshold: float, hits: int
) -> DataFrame:
    """The outliers of each group's `hits` worst times, numbered by `hit` from 1.

    A time counts if any of its deviations exceeds `threshold`, and then lists all its outliers.
    """
    worst = F.max("deviation").over(Window.partitionBy(*by, time))
    ranking = Window.partitionBy(*by).orderBy(F.desc("worst"), time)
    return (
        scored.filter(F.col("deviation").isNotNull())
        .withColumn("worst", worst)
        .filter(F.col("worst") > threshold)
        .withColumn("hit", F.dense_rank().over(ranking))
        .filter(F.col("hit") <= hits)
        .drop("worst")
    )


def _quantile_of_sorted(values: Column, fraction: float) -> Column:
    position = (F.size(values) - 1) * fraction
    lower = values[F.floor(position).cast("int")]
    upper = values[F.ceil(position).cast("int")]
    return lower + (upper - lower) * (position % 1)
