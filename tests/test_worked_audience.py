"""Tests for audience, engagement and retention analyses against hand-calculated results."""

import math
from datetime import date
from statistics import NormalDist, fmean

import pytest

from tests.compare import assert_rows, to_tuples
from tests.logs import like, message, make_ab_user_actions, view

JULY_31 = date(2023, 7, 31)


def density(ages: list[int], bandwidth: float, age: float) -> float:
    return fmean(NormalDist(sample_age, bandwidth).pdf(age) for sample_age in ages)


@pytest.fixture
def two_profiles(logs):
    """Log two profiles for one user: one with views and likes, one with a null country and only a share."""
    logs.feed(
        *make_ab_user_actions(1, 1, 3, 2),
        view(1, "2023-07-02", post_id=2, action="share"),
    )
    logs.feed(view(1, "2023-08-01", post_id=None, action="share", country=None))
    logs.feed(view(1, "2023-07-01 23:59:59"), view(None, "2023-07-02"))


@pytest.fixture
def both_products(logs):
    """Log two feed users: user 1 has two OS values and sends two messages; user 2 only receives one."""
    logs.feed(
        view(1, "2023-07-31"), like(1, "2023-07-31", os=None), view(1, "2023-08-01")
    )
    logs.feed(view(2, "2023-07-31", age=33))
    logs.messages(message(1, 2, "2023-07-31"), message(1, None, "2023-07-31", age=50))


@pytest.fixture
def one_mixed_cohort(logs):
    """Log a cohort with day-1 retention of 50% (ads) and 100% (organic), and a later null-source visit."""
    logs.feed(view(1, "2023-07-06"), view(2, "2023-07-06"), view(1, "2023-07-07"))
    logs.feed(
        *(
            view(3, f"2023-07-{day}", source="organic")
            for day in ("06", "07", "07", "24")
        )
    )
    logs.feed(view(2, "2023-07-09", source=None), view(4, "2023-07-08"))


def test_profiles_are_deduplicated_by_exact_match(logs, result_of):
    logs.feed(
        *(
            view(1, "2023-07-02", city=city)
            for city in ("Aldorf", "Aldorf", "Aldorf ", None)
        )
    )
    logs.feed(view(2, None), view(3, "2023-07-01 23:59:59"))
    expected = [
        (1, 1, "iOS", "ads", 30, "Germany", city)
        for city in (None, "Aldorf", "Aldorf ")
    ]
    assert to_tuples(result_of("active_user_profiles")) == expected


def test_age_density_requires_two_distinct_ages_up_to_sixty(logs, result_of):
    logs.feed(*(view(age, "2023-07-02", age=age) for age in (40, 60, 61)))
    logs.feed(*(view(user_id, "2023-07-02", source="organic") for user_id in (1, 2)))
    bandwidth = math.sqrt(200) * 2**-0.2
    grid = [40 - 2 * bandwidth + i * (20 + 4 * bandwidth) / 99 for i in range(100)]
    expected = {
        ("ads", n): (2, bandwidth, x, density([40, 60], bandwidth, x))
        for n, x in enumerate(grid)
    }
    assert_rows(result_of("age_density_by_source"), expected)


def test_all_action_types_count_toward_profiles_and_unique_posts(
    two_profiles, result_of
):
    expected = {
        (1, 30, "Germany", "iOS", 1, "ads"): ("Germany", 2, 3, 2, 150),
        (1, 30, None, "iOS", 1, "ads"): ("non-Germany", 0, 0, 0, None),
    }
    assert_rows(result_of("user_engagement"), expected)


def test_histograms_include_zero_engagement_profiles(two_profiles, result_of):
    bins = {0: (0, 0.1, 1), 19: (1.9, 2, 1)}
    expected = {
        (metric, n): bins[n] for metric in ("views", "unique_posts") for n in bins
    }
    assert_rows(result_of("user_engagement_histograms"), expected)


def test_boxplot_whiskers_end_at_last_value_within_iqr_fences(logs, result_of):
    for views in (1, 2, 3, 4, 8):
        logs.feed(
            *make_ab_user_actions(
                views, 1, 0, views, gender=None, os=None, country=None
            )
        )
    boxplot_stats = {"views": (5, 2, 3, 4, 1, 4, 1), "ctr_pct": (5, 0, 0, 0, 0, 0, 0)}
    segments = [("source", "ads"), ("country", "non-Germany")]
    expected = {
        (*segment, metric): boxplot_stats[metric]
        for segment in segments
        for metric in boxplot_stats
    }
    assert_rows(result_of("engagement_by_segment"), expected)


def test_ctr_by_age_matches_ads_source_exactly_and_has_no_age_cap(logs, result_of):
    logs.feed(
        *make_ab_user_actions(1, 1, 0, 1, source=None),
        *make_ab_user_actions(2, 1, 1, 1, source="Ads"),
    )
    logs.feed(
        *make_ab_user_actions(3, 1, 1, 2, age=123),
        *make_ab_user_actions(4, 1, 1, 0),
        *make_ab_user_actions(5, 1, 1, 1, age=None),
    )
    expected = {(False, 30): (2, 0, 25, 50, 75, 100), (True, 123): (1, *[50] * 5)}
    assert_rows(result_of("ctr_by_age"), expected)


def test_shared_user_day_counts_messages_across_all_profiles(both_products, result_of):
    counts_by_profile = {
        ("feed", 1, 30, "iOS"): (0, 1, None),
        ("feed", 1, 30, None): (1, 0, None),
        ("feed", 2, 33, "iOS"): (0, 1, None),
        ("message", 1, 30, "iOS"): (None, None, 1),
        ("message", 1, 50, "iOS"): (None, None, 1),
        ("shared", 1, 30, "iOS"): (0, 1, 2),
        ("shared", 1, 30, None): (1, 0, 2),
    }
    expected = {
        (product, JULY_31, user_id, age, 1, os, "ads"): counts
        for (product, user_id, age, os), counts in counts_by_profile.items()
    }
    assert_rows(result_of("product_user_days"), expected)
    assert_rows(result_of("shared_dau_by_os"), {(JULY_31, "iOS"): (1,)})


def test_age_profile_weights_ages_below_fifty_by_user_days(both_products, result_of):
    ages = [30, 30, 33]
    bandwidth = 0.08 * math.sqrt(3)
    expected = {
        ("feed", 1, 30): (2, 200 / 3, density(ages, bandwidth, 30)),
        ("feed", 1, 33): (1, 100 / 3, density(ages, bandwidth, 33)),
        ("message", 1, 30): (1, 100, None),
        ("shared", 1, 30): (2, 100, None),
    }
    assert_rows(result_of("age_profile_by_product"), expected)


def test_retention_gap_requires_both_sources_and_active_cohort_member(
    one_mixed_cohort, result_of
):
    cohort_key = (date(2023, 7, 6),)
    assert_rows(
        result_of("retention_gap_matrix"), {cohort_key: (0, 50, None, 0, *[None] * 14)}
    )
    assert_rows(result_of("cohort_mean_gap"), {cohort_key: (3, 50 / 3)})


def test_active_weeks_start_on_sunday_at_midnight(logs, result_of):
    logs.feed(
        *(view(1, t) for t in ("2023-07-01 23:59:59", "2023-07-02", "2023-07-22", None))
    )
    weeks = [date(2023, 6, 25), date(2023, 7, 2), date(2023, 7, 16)]
    adjacent_week_flags = [(False, True), (True, False), (False, False)]
    expected = [
        (1, week, weeks[0], weeks, *flags)
        for week, flags in zip(weeks, adjacent_week_flags)
    ]
    assert to_tuples(result_of("user_active_weeks")) == expected


def test_retention_matrix_omits_sources_absent_from_cohort(one_mixed_cohort, result_of):
    # The columns cover July 2 through July 23.
    expected = {
        ("ads", date(2023, 7, 6)): (*[None] * 4, 100, 50, None, 0, *[None] * 14),
        ("organic", date(2023, 7, 6)): (*[None] * 4, 100, 100, None, 0, *[None] * 14),
        ("ads", date(2023, 7, 8)): (*[None] * 6, 100, *[None] * 15),
    }
    assert_rows(result_of("retention_matrix_by_source"), expected)
