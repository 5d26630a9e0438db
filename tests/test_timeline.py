"""Tests for date ranges and timestamp bucketing."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.timeline import DAY, HOUR, SLOT, Period, floor_to_bucket, start_of_week
from tests.logs import parse_utc

date_strategy = st.dates(date(2023, 1, 1), date(2023, 1, 20))


@given(st.lists(date_strategy))
def test_covering_returns_non_adjacent_periods_with_exactly_the_input_days(days):
    periods = Period.covering(days)
    assert [day for period in periods for day in period.days()] == sorted(set(days))
    assert all(
        later.first - earlier.last > DAY for earlier, later in zip(periods, periods[1:])
    )


@settings(max_examples=300)
@given(st.lists(st.tuples(date_strategy, date_strategy), min_size=1, max_size=5))
def test_period_subtraction_matches_set_difference(date_pairs):
    base_period, *excluded_periods = (
        Period.parse(str(Period(*sorted(pair)))) for pair in date_pairs
    )
    remaining_days = set(base_period.days()).difference(
        *(period.days() for period in excluded_periods)
    )
    assert base_period.without(excluded_periods) == Period.covering(remaining_days)


def test_period_subtraction_preserves_unbounded_ends():
    july = Period.parse("2023-07-01..2023-07-31")
    assert list(map(str, Period().without([july]))) == ["..2023-06-30", "2023-08-01.."]
    assert Period.parse("..2023-06-01").without([july]) == [
        Period(last=date(2023, 6, 1))
    ]


@given(st.dates(date(1960, 1, 1), date(2100, 1, 1)))
def test_start_of_week_is_sunday_on_or_before_date(day):
    assert start_of_week(day).isoweekday() == 7
    assert 0 <= (day - start_of_week(day)).days < 7


def test_period_before_excludes_reference_date():
    assert Period.before(date(2023, 8, 1), 7) == Period(
        date(2023, 7, 25), date(2023, 7, 31)
    )
    assert len(Period.before(date(2023, 8, 1), 7).steps(HOUR)) == 168


def test_period_rejects_reversed_bounds_and_unbounded_iteration():
    with pytest.raises(ValueError, match="after its last day"):
        Period(date(2023, 8, 2), date(2023, 8, 1))
    with pytest.raises(ValueError, match="first and a last day"):
        Period(last=date(2023, 8, 1)).days()


def test_floor_to_bucket_uses_utc_regardless_of_input_timezone():
    kathmandu = timezone(timedelta(hours=5, minutes=45))
    assert floor_to_bucket(
        datetime(2023, 8, 1, 6, 0, tzinfo=kathmandu), HOUR
    ) == parse_utc("2023-08-01 00:00")
    assert floor_to_bucket(datetime(2023, 8, 1, 18, 29), SLOT) == parse_utc(
        "2023-08-01 18:15"
    )
