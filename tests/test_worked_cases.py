"""Hand-computed test cases covering nulls, ties and boundary conditions for each job."""

import math
from datetime import date

from pytest import approx

from feedgauge.plans.experiments.effects import experiment_effect_by_segment
from feedgauge.plans.experiments.linearization import linearized_likes_test
from feedgauge.plans.experiments.units import experiment_unit_summary
from feedgauge.plans.monitoring.buckets import feed_metric_frame
from feedgauge.plans.monitoring.outages import city_anomaly_scan
from feedgauge.plans.monitoring.rule import alert_sensitivity_backtest
from feedgauge.plans.profiling.audience import top_geographies
from feedgauge.plans.profiling.quality import user_attribute_conflicts
from feedgauge.plans.retention.cohorts import cohort_gap_histogram, day_n_retention
from tests.compare import to_tuples
from tests.logs import parse_utc, like, message, make_ab_user_actions, view

NULL_TEST_RESULT = (None, None, None)

# CTRs of [0, 1] vs. [1, 1] give t = -1 with one degree of freedom, so p = 0.5.
FOUR_UNITS = [
    *make_ab_user_actions(1, 1, 0, 1),
    *make_ab_user_actions(2, 1, 1, 1),
    *make_ab_user_actions(3, 2, 1, 1),
    *make_ab_user_actions(4, 2, 1, 1),
]
EXPECTED_TEST_RESULT = (approx(-1), approx(1), approx(0.5))


def test_segment_effect_requires_non_null_segment_and_two_users_per_arm(spark, logs):
    logs.feed(
        *FOUR_UNITS,
        *make_ab_user_actions(1, 1, 1, 4, os="Android"),
        *make_ab_user_actions(5, 2, 1, 0, os="ios"),
    )
    logs.feed(*make_ab_user_actions(6, 2, 1, 1, os=None))
    rows = to_tuples(
        experiment_effect_by_segment(spark, logs.path).filter("dimension = 'os'")
    )
    assert rows == [
        ("os", "Android", 1, 0, 0.25, None, *NULL_TEST_RESULT),
        ("os", "iOS", 2, 2, 0.5, 1.0, *EXPECTED_TEST_RESULT),
    ]


def test_linearized_likes_require_views_in_control_arm(spark, logs):
    logs.feed(
        *FOUR_UNITS,
        *make_ab_user_actions(5, 0, 1, 0),
        *make_ab_user_actions(6, 3, 1, 2),
        view(7, "2023-07-07"),
    )
    assert to_tuples(linearized_likes_test(spark, logs.path)) == [
        (0, 3, "ctr", 0, 1, *NULL_TEST_RESULT),
        (0, 3, "linearized_likes", 0, 0, *NULL_TEST_RESULT),
        (1, 2, "ctr", 2, 2, *EXPECTED_TEST_RESULT),
        (1, 2, "linearized_likes", 2, 2, *EXPECTED_TEST_RESULT),
    ]


def test_unit_summary_counts_user_once_per_arm_and_keeps_arm_without_ctr(spark, logs):
    logs.feed(
        *make_ab_user_actions(1, 1, 1, 0),
        *make_ab_user_actions(1, 2, 3, 4),
        *make_ab_user_actions(2, None, 1, 1),
    )
    rows = {
        row[1:3]: row[3:]
        for row in to_tuples(experiment_unit_summary(spark, logs.path))
    }
    assert len(rows) == 9
    assert rows["1", "ctr"] == (0, *[None] * 7)
    assert rows["2", "ctr"] == (1, 0.75, None, *[0.75] * 5)
    assert rows["1+2", "likes"] == approx((2, 2, math.sqrt(2), 1, 1.5, 2, 2.5, 3))


def test_backtest_computes_bounds_from_current_and_preceding_slots(spark, logs):
    # The last slot's quartiles are 1 and 2, so its count of 5 exceeds every bound up to 3.5.
    counts = {"10:00": 1, "10:15": 1, "10:30": 1, "10:45": 5, "18:00": 99}
    logs.messages(
        *(message(1, 2, f"2023-08-01 {t}") for t, n in counts.items() for _ in range(n))
    )
    rows = to_tuples(
        alert_sensitivity_backtest(spark, logs.path).filter("coefficient = 1.5")
    )
    assert rows == [("messages_sent", 1.5, 4, 0, 1), ("users_message", 1.5, 4, 0, 0)]


def test_anomaly_scan_flags_missing_day_as_low_for_stable_city(spark, logs):
    logs.feed(*(view(1, f"2023-07-{day:02}") for day in range(2, 32) if day != 9))
    logs.feed(
        view(1, "2023-07-31", country="Austria"), view(1, "2023-07-01", city="Birkau")
    )
    assert to_tuples(city_anomaly_scan(spark, logs.path)) == [
        ("Austria", "Aldorf", date(2023, 7, 31), 1, 0, 0, "high"),
        ("Germany", "Aldorf", date(2023, 7, 9), 0, 1, 1, "low"),
    ]


def test_metric_frame_excludes_latest_slot_and_latest_hourly_value(spark, logs):
    logs.feed(
        *(
            view(1, f"2023-07-25 {time}")
            for time in ("00:00", "01:00", "02:00", "02:15")
        )
    )
    logs.feed(like(None, "2023-07-25 01:59:59"))
    assert to_tuples(feed_metric_frame(spark, logs.path)) == [
        (parse_utc("2023-07-25 01:00"), 1, 0, 1, 100, 1),
        (parse_utc("2023-07-25 01:45"), 0, 1, 0, None, 1),
        (parse_utc("2023-07-25 02:00"), 1, 0, 1, None, 2),
    ]


def test_day_7_retention_counts_exact_day_and_excludes_incomplete_days(spark, logs):
    logs.feed(view(1, "2023-07-24"), view(2, "2023-07-24"), view(3, "2023-07-25"))
    logs.feed(
        view(1, "2023-07-31"),
        view(2, "2023-07-30"),
        view(2, "2023-07-31", source="Ads"),
    )
    assert to_tuples(day_n_retention(spark, logs.path)) == [
        (date(2023, 7, 24), "ads", 7, 2, 1, 50)
    ]


def test_gap_histogram_uses_three_bins_for_three_gaps_and_includes_upper_bound(
    spark, logs
):
    # Only the ads user, nobody, or only the organic user returns: mean gaps of -50, 0 and 50.
    for day, retained_source in [(2, "ads"), (4, None), (6, "organic")]:
        users = {"ads": day, "organic": day + 1}
        logs.feed(
            *(
                view(user, f"2023-07-0{day}", source=name)
                for name, user in users.items()
            )
        )
        logs.feed(
            view(users.get(retained_source), "2023-07-23", source=retained_source)
        )
    bin_width = 100 / 3
    expected = [
        approx((n, n * bin_width - 50, (n + 1) * bin_width - 50, 1)) for n in range(3)
    ]
    assert to_tuples(cohort_gap_histogram(spark, logs.path)) == expected


def test_top_geographies_breaks_ties_by_name_and_computes_shares_before_limit(
    spark, logs
):
    countries = ["Germany", "Germany", *"fedcBA", None]
    logs.feed(
        *(view(user, "2023-07-02", country=name) for user, name in enumerate(countries))
    )
    top_df = top_geographies(spark, logs.path).filter(
        "scope = 'all' AND dimension = 'country'"
    )
    expected = [
        (1, "Germany", 2, 25),
        *((n, name, 1, 12.5) for n, name in enumerate("ABcd", 2)),
    ]
    assert to_tuples(top_df.drop("scope", "dimension")) == expected


def test_attribute_conflicts_are_detected_across_logs_and_ignore_null_or_empty_values(
    spark, logs
):
    logs.feed(view(1, "2023-07-01"), view(1, "2023-07-01", os="", gender=None))
    logs.messages(
        message(1, 2, "2023-07-01", age=100), message(1, 2, "2023-07-02", os="Android")
    )
    conflicts = to_tuples(user_attribute_conflicts(spark, logs.path))
    assert conflicts == [(date(2023, 7, 1), 1, "age", 2, ["100", "30"])]
