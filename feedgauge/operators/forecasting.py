"""Trend and seasonality forecasts for gap-free time series (`step`, `value`).

Each series must already contain rows for the steps to predict, starting at `origin`. Their values
are excluded from training, so they may hold actuals for evaluating the forecast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def trend_season_forecast(
    series_df: DataFrame, group_cols: Sequence[str], origin: int, period: int
) -> DataFrame:
    """Return the future rows with a least-squares linear `trend` and a `forecast`.

    The forecast is the trend plus the mean residual at the same phase of the `period`.
    """
    relative_step = F.col("step") - origin
    training_value = F.when(relative_step < 0, F.col("value"))
    group_window = Window.partitionBy(*group_cols)
    phase_window = Window.partitionBy(*group_cols, F.pmod("step", period))
    intercept, slope = (
        fit(training_value, relative_step).over(group_window)
        for fit in (F.regr_intercept, F.regr_slope)
    )
    trend = F.col("trend")
    return (
        series_df.withColumn("trend", intercept + slope * relative_step)
        .withColumn(
            "forecast", trend + F.avg(training_value - trend).over(phase_window)
        )
        .filter(relative_step >= 0)
    )


def hourly_count_forecast(
    series_df: DataFrame,
    group_cols: Sequence[str],
    origin: int,
    coverage: float = 0.95,
    half_life_weeks: float = 4,
    calibration_weeks: int = 4,
) -> DataFrame:
    """Return the future rows of hourly counts with a median `forecast` and an `upper` bound.

    The expected count is a weekly level times hour-of-day and day-of-week factors. All three are
    fitted on the full history, with weights that halve every `half_life_weeks`; the level follows
    a linear trend. Count noise grows with the square root of the mean, so residuals are scaled
    accordingly. Their recent median and `coverage` quantile are then rescaled and added to the
    expected count.
    """
    week, value, level, expected = map(F.col, ("week", "value", "level", "expected"))
    weight = F.when(week < 0, F.pow(2.0, week / half_life_weeks))

    def weighted_sum(term: Column, *extra_keys: Column) -> Column:
        return F.sum(weight * term).over(Window.partitionBy(*group_cols, *extra_keys))

    def seasonal_factor(phase: Column) -> Column:
        return F.coalesce(
            F.try_divide(weighted_sum(value, phase), weighted_sum(level, phase)),
            F.lit(1.0),
        )

    step = F.col("step")
    centred_week = F.col("centred_week")
    one = F.lit(1)
    slope = F.zeroifnull(
        F.try_divide(
            weighted_sum(centred_week * value),
            weighted_sum(centred_week * centred_week),
        )
    )
    hour = F.pmod(step, HOURS_PER_DAY)
    weekday = F.pmod(F.floor(step / HOURS_PER_DAY), 7)
    error_scale = F.sqrt(expected + 1)
    recent_error = F.when(
        week.between(-calibration_weeks, -1), (value - expected) / error_scale
    )

    def forecast_quantile(quantile_idx: int) -> Column:
        return F.greatest(
            expected + F.col("errors")[quantile_idx] * error_scale, F.lit(0.0)
        )

    return (
        series_df.withColumn("week", F.floor((step - origin) / HOURS_PER_WEEK))
        .withColumn(
            "centred_week", F.round(week - weighted_sum(week) / weighted_sum(one), 9)
        )
        .withColumn(
            "level",
            F.greatest(
                weighted_sum(value) / weighted_sum(one) + slope * centred_week,
                F.lit(0.0),
            ),
        )
        .withColumn(
            "expected", level * seasonal_factor(hour) * seasonal_factor(weekday)
        )
        .withColumn(
            "errors",
            F.percentile(recent_error, [0.5, coverage]).over(
                Window.partitionBy(*group_cols)
            ),
        )
        .filter(week >= 0)
        .select(
            *series_df.columns,
            forecast_quantile(0).alias("forecast"),
            forecast_quantile(1).alias("upper")
        )
    )
