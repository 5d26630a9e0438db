"""Tests for decomposition, forecasting and campaign impact on synthetic and holdout data."""

from datetime import date

import numpy as np
import pytest

from feedgauge.operators.counterfactuals import (
    POSTERIOR_COLUMNS,
    regression_impact,
    structural_impact,
)
from feedgauge.operators.decomposition import decompose
from feedgauge.operators.forecasting import hourly_count_forecast
from feedgauge.operators.series import fill_gaps, find_gaps
from feedgauge.plans.timeseries import activity, campaigns, forecasts, seasonality, sql
from feedgauge.timeline import DAY, HOUR, WEEK
from tests.compare import make_df, records, run_sql, to_tuples
from tests.logs import parse_utc, view
from tests.plain import reference_stl

SERIES_SCHEMA = "name string, step bigint, value double"
SERIES_KEYS = [{"name": "a"}, {"name": "b"}]


def build_series_df(spark, **series_by_name):
    rows = [
        (name, *point)
        for name, values in series_by_name.items()
        for point in enumerate(values)
    ]
    return make_df(spark, SERIES_SCHEMA, rows[::-1])


def test_fill_gaps_zero_fills_both_ends_and_missing_series(spark):
    rows = [("a", 1, 9.0), ("a", 4, 5.0), ("a", 6, 7.0), ("a", 8, 9.0), (None, 7, 1.0)]
    filled_df = fill_gaps(
        make_df(spark, SERIES_SCHEMA, rows), ["name"], range(3, 8), SERIES_KEYS
    )
    expected = {None: [0, 0, 0, 0, 1], "a": [0, 5, 0, 7, 0], "b": [0] * 5}
    assert to_tuples(filled_df) == [
        (name, *point)
        for name, values in expected.items()
        for point in enumerate(values, 3)
    ]


def test_find_gaps_includes_leading_and_trailing_gaps(spark):
    observed_df = make_df(
        spark, "name string, step bigint", [("a", s) for s in (-5, 2, 2, 3, 7, 10)]
    )
    gaps_df = find_gaps(observed_df, ["name"], range(10), SERIES_KEYS)
    assert to_tuples(gaps_df) == [("a", 0, 2), ("a", 4, 3), ("a", 8, 2), ("b", 0, 10)]


@pytest.mark.parametrize(
    ("period", "size", "windows", "passes"),
    [(7, 69, (15, 9), 15), (7, 31, (15, 9), 1), (24, 230, (47, 25), 3)],
)
def test_decomposition_matches_reference_stl(spark, period, size, windows, passes):
    steps = np.arange(size)
    values = 100 + steps + 20 * np.sin(2 * np.pi * steps / period)
    values += 4 * np.random.default_rng(size).standard_t(3, size)
    components = records(
        decompose(
            build_series_df(spark, x=values), ["name"], period, robust_passes=passes
        )
    )
    trend, seasonal = reference_stl(values, period, *windows, passes)
    assert [row["trend"] for row in components] == pytest.approx(trend, abs=1e-6)
    assert [row["seasonal"] for row in components] == pytest.approx(seasonal, abs=1e-6)


def test_spike_stays_in_remainder_and_zero_series_decomposes_to_zeros(spark):
    trend = 500 + 3.0 * np.arange(84)
    seasonal = np.tile([30, 10, -20, -25, -15, 0, 20], 12)
    values = trend + seasonal + np.random.default_rng(0).normal(0, 1, 84)
    values[40] += 400
    components_pdf = decompose(
        build_series_df(spark, planted=values, silent=[0.0] * 84), ["name"], 7
    ).toPandas()
    spiked_pdf = components_pdf[components_pdf["name"] == "planted"].sort_values("step")
    assert spiked_pdf["trend"].to_numpy() == pytest.approx(trend, abs=2)
    assert spiked_pdf["seasonal"].to_numpy() == pytest.approx(seasonal, abs=3)
    assert spiked_pdf["remainder"].iloc[40] == pytest.approx(400, abs=5)
    assert not components_pdf[components_pdf["name"] == "silent"][
        ["trend", "seasonal", "remainder"]
    ].any(axis=None)


def test_daily_decomposition_covers_every_day_and_sums_to_observed(spark, sample_dir):
    components = records(seasonality.daily_users_decomposition(spark, sample_dir))
    expected = records(run_sql(sample_dir, sql.DAILY_ACTIVITY_SQL))
    assert [(row["day"], row["users"]) for row in components] == [
        (r["day"], r["users"]) for r in expected
    ]
    trend, seasonal = reference_stl(
        np.array([float(row["users"]) for row in expected]), 7, 15, 9, 15
    )
    assert [row["trend"] for row in components] == pytest.approx(trend, abs=1e-6)
    assert [row["users"] - row["remainder"] for row in components] == pytest.approx(
        trend + seasonal
    )


def test_hourly_decomposition_counts_distinct_users_per_segment(spark, logs):
    event_time = "2023-08-01 18:05"
    logs.feed(
        view(1, event_time),
        view(1, event_time, source="organic"),
        view(2, event_time, source="Ads"),
        view(None, event_time),
    )
    components_df = seasonality.hourly_users_decomposition(
        spark, logs.path, first_day=date(2023, 7, 25)
    )
    assert components_df.count() == 3 * (7 * 24 + 19)
    assert to_tuples(
        components_df.where("users > 0").select("segment", "hour_start", "users")
    ) == [
        (segment, parse_utc("2023-08-01 18:00"), user_count)
        for segment, user_count in [("ads", 1), ("all", 2), ("organic", 1)]
    ]


def test_hours_without_new_posts_lower_the_mean(spark, logs):
    logs.feed(
        view(1, "2023-07-01 09:00", post_id=1),
        view(2, "2023-07-01 09:59", post_id=2),
        view(None, "2023-07-02 09:30", post_id=1),
    )
    assert to_tuples(activity.hour_of_day_profile(spark, logs.path)) == [(9, 1.0, 1.0)]


def test_count_forecast_extrapolates_trend_with_daily_and_weekly_seasonality(spark):
    hours = np.arange(7 * 168)
    load = (
        (1000 + 100 * (hours // 168))
        * (1 + hours % 24)
        * np.where(hours // 24 % 7 < 2, 1.3, 1)
    )
    predictions = records(
        hourly_count_forecast(build_series_df(spark, x=load), ["name"], origin=6 * 168)
    )
    assert [row["forecast"] for row in predictions] == pytest.approx(
        load[-168:], rel=1e-6
    )


@pytest.mark.parametrize("weeks_back", [1, 2, 3])
def test_load_forecast_beats_seasonal_naive_baseline_on_holdout_week(
    spark, sample_dir, weeks_back
):
    week_start = date(2023, 8, 1) - weeks_back * WEEK
    forecast_pdf = forecasts.hourly_load_forecast(
        spark, sample_dir, week_start=week_start
    ).toPandas()
    assert forecast_pdf.groupby("product").size().to_dict() == {
        "feed": 168,
        "message": 168,
    }
    for _, product_pdf in forecast_pdf.groupby("product"):
        mae = (
            product_pdf[["forecast", "week_before"]]
            .sub(product_pdf["actual"], axis=0)
            .abs()
            .mean()
        )
        assert mae["forecast"] < mae["week_before"]
        assert (product_pdf["actual"] <= product_pdf["upper_95"]).mean() >= 0.9
        assert product_pdf["forecast"].between(0, product_pdf["upper_95"]).all()


def test_load_forecast_has_no_data_leakage_from_forecast_week(spark, logs):
    logs.feed(
        *(view(None, parse_utc("2023-07-01") + n * HOUR) for n in range(0, 24 * 24, 5))
    )
    before = forecasts.hourly_load_forecast(spark, logs.path).toArrow()
    logs.feed(*[view(1, "2023-07-25 00:00")] * 500)
    after = forecasts.hourly_load_forecast(spark, logs.path).toArrow()
    assert records(before.drop("actual")) == records(after.drop("actual"))
    assert sum(after["actual"].to_pylist()) == 500
    assert sum(after["week_before"].to_pylist()) == 34


IMPACT_SCHEMA = "name int, step int, observed double, control double"


def test_regression_falls_back_to_mean_for_constant_control(spark):
    rows = [(0, -2, 4, 7), (0, -1, 6, 7), (0, 0, 9, 100), (0, 1, 4, 0)]
    impact_df = regression_impact(make_df(spark, IMPACT_SCHEMA, rows), ["name"])
    assert to_tuples(impact_df.select("step", "expected", "cumulative_effect")) == [
        (0, 5, 4),
        (1, 5, 3),
    ]


def simulate_drifting_cities(spark, num_cities, lift):
    """Simulate city series tracking a control with random-walk drift, plus a daily `lift` from step 0."""
    rng = np.random.default_rng(11)
    steps = np.arange(-28, 7)
    rows = []
    for city in range(num_cities):
        control = 1000 + 200 * np.sin(steps) + rng.normal(0, 30, len(steps))
        noise = rng.normal(0, 4, len(steps)) + rng.normal(0, 0.6, len(steps)).cumsum()
        observed = 20 + 0.1 * control + noise + lift * (steps >= 0)
        rows += [(city, *values) for values in zip(steps, observed, control)]
    return make_df(spark, IMPACT_SCHEMA, rows)


def test_credible_intervals_cover_true_lift_at_near_nominal_rate(spark):
    impact_df = structural_impact(
        simulate_drifting_cities(spark, 200, lift=25), ["name"], seed=0, draws=1000
    )
    last_step_pdf = impact_df.where("step = 6").toPandas()
    covered = (last_step_pdf["cumulative_effect_low"] < 175) & (
        last_step_pdf["cumulative_effect_high"] > 175
    )
    assert 0.9 <= covered.mean() <= 0.99
    assert last_step_pdf["cumulative_effect"].mean() == pytest.approx(175, abs=4)
    assert last_step_pdf["probability_positive"].min() > 0.95


def test_bayesian_impact_detects_effective_campaign_and_is_deterministic(spark, logs):
    start_day = date(2023, 7, 20)
    rng = np.random.default_rng(5)
    for offset in range(-28, 12):
        event_time, baseline = parse_utc("2023-07-20") + offset * DAY, 30 + 10 * (
            offset % 7 < 2
        )
        user_counts = {
            "Aldorf": baseline + 25 * (offset >= 0),
            "Birkau": baseline,
            "Elsewhere": 3 * baseline,
        }
        logs.feed(
            *(
                view(user_id, event_time, city=city)
                for city, user_count in user_counts.items()
                for user_id in range(user_count + rng.integers(-3, 4))
            )
        )
    logs.add(
        "campaigns",
        (
            {"campaign_id": campaign_id, "city": city, "start_day": start_day}
            for campaign_id, city in enumerate(["Aldorf", "Birkau", "Nowhere"])
        ),
    )
    daily_impact = records(campaigns.campaign_impact_bayesian(spark, logs.path))
    assert daily_impact == records(campaigns.campaign_impact_bayesian(spark, logs.path))
    with_lift, no_lift, no_users = (
        row for row in daily_impact if row["day"] == date(2023, 7, 31)
    )
    assert (
        0
        < with_lift["cumulative_effect_low"]
        < 12 * 25
        < with_lift["cumulative_effect_high"]
    )
    assert no_lift["cumulative_effect_low"] <= 0 <= no_lift["cumulative_effect_high"]
    assert {no_users[name] for name in POSTERIOR_COLUMNS} == {None}
