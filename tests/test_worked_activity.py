"""Tests for activity metrics, monitors and forecasts against hand-calculated results."""

from datetime import date, timedelta

from tests.compare import assert_rows, to_tuples
from tests.logs import parse_utc, like, message, view

LAUNCH = parse_utc("2023-05-24")
JULY_1 = date(2023, 7, 1)


def test_duplicate_key_detection_is_null_safe_and_case_sensitive(logs, result_of):
    logs.feed(view(1, "2023-07-01"), view(1, "2023-07-01", os="Android"))
    logs.feed(
        view(1, "2023-07-01", action="View"), *[view(None, None, post_id=None)] * 3
    )
    expected = {
        (1, 1, "view", parse_utc("2023-07-01")): (2,),
        (None, None, "view", None): (3,),
    }
    assert_rows(result_of("duplicate_action_keys"), expected)


def test_kpi_snapshot_rounds_half_to_even_and_flags_missing_day(logs, result_of):
    # One like in 32 views gives a CTR of 3.125%.
    logs.feed(like(1, "2023-07-31 23:59:59"), *[view(None, "2023-07-31")] * 32)
    kpis = {"AU": 1, "likes": 1, "views": 32, "CTR (%)": 3.12}
    expected = {
        (date(2023, 7, 31), metric): (value, "ok") for metric, value in kpis.items()
    }
    expected |= {(date(2023, 8, 2), metric): (None, "missing") for metric in kpis}
    assert_rows(result_of("kpi_snapshot"), expected)


def test_self_message_counts_as_sent_and_received(logs, result_of):
    pairs = [(1, 1), (1, 2), (1, 2), (1, None), (None, 2)]
    logs.messages(
        *(message(*pair, "2023-07-01") for pair in pairs), message(1, 2, None)
    )
    expected = {(JULY_1, 1): (3, 2, 1, 1), (JULY_1, 2): (0, 0, 2, 1)}
    assert_rows(result_of("message_user_day"), expected)


def test_activity_gaps_extend_through_last_completed_slot(logs, result_of):
    logs.feed(view(None, "2023-05-24 00:14:59"), view(1, "2023-05-24 00:45"))
    logs.feed(view(1, "2023-08-01 18:00"))
    end_time = parse_utc("2023-08-01 18:00")
    total_slots = 69 * 96 + 72
    assert to_tuples(result_of("silent_slot_runs")) == [
        ("feed", parse_utc("2023-05-24 00:15"), parse_utc("2023-05-24 00:45"), 2),
        ("feed", parse_utc("2023-05-24 01:00"), end_time, total_slots - 4),
        ("message", LAUNCH, end_time, total_slots),
    ]


def test_outlier_is_reported_as_percentage_of_violated_bound(logs, result_of):
    # For this hour, Q1 = 1 and Q3 = 2.
    counts = {
        parse_utc(f"2023-08-01 10:{m}"): n
        for m, n in [("00", 1), ("15", 1), ("30", 1), ("45", 5)]
    }
    logs.messages(
        *(message(1, 2, slot) for slot, n in counts.items() for _ in range(n))
    )
    logs.messages(
        message(1, 2, "2023-07-25 00:14:59"), message(1, 2, "2023-08-01 18:00")
    )
    outlier_fields = {1: (False, None), 5: (True, 500 / 3.4)}
    expected = {
        ("messages_sent", slot): (n, -0.4, 3.4, *outlier_fields[n])
        for slot, n in counts.items()
    }
    expected |= {("users_message", slot): (1, 1, 1, False, None) for slot in counts}
    assert_rows(result_of("metric_band_series"), expected)


def test_visit_at_history_midpoint_raises_forecast_only_for_its_weekday(
    logs, result_of
):
    # The visit is at the midpoint of the 69-day history (one of nine Tuesdays), so the trend is flat.
    logs.feed(view(1, LAUNCH + timedelta(days=34)), view(2, "2023-08-01"))
    logs.feed(view(3, "2023-07-01", country=None))
    days = [date(2023, 8, day) for day in range(1, 15)]
    expected = {
        ("Germany", day): (1 / 69, 1 / 9 if day.day in (1, 8) else 0) for day in days
    }
    assert_rows(result_of("daily_users_forecast"), expected)


def test_null_sender_counts_toward_slot_messages_but_not_users(logs, result_of):
    logs.messages(
        *(message(user_id, 2, "2023-08-01 17:59:59") for user_id in (1, 1, None))
    )
    logs.messages(
        message(1, 2, "2023-07-25 00:14:59"), message(1, 2, "2023-08-01 18:00")
    )
    assert_rows(result_of("message_slots"), {(parse_utc("2023-08-01 17:45"),): (1, 3)})


def test_hourly_users_includes_partial_hour_and_hour_with_only_null_users(
    logs, result_of
):
    logs.feed(
        view(None, "2023-08-01 17:59:59"),
        *[view(1, "2023-08-01 18:00")] * 2,
        view(2, None),
    )
    expected = {
        (parse_utc("2023-08-01 17:00"),): (0,),
        (parse_utc("2023-08-01 18:00"),): (1,),
    }
    assert_rows(result_of("hourly_users"), expected)


def test_feed_user_day_treats_empty_os_as_null_and_groups_by_age_band(logs, result_of):
    logs.feed(
        view(1, "2023-07-01", os="", age=26), like(1, "2023-07-01", os=None, age=55)
    )
    logs.feed(view(1, "2023-07-01", os=None, age=25), view(None, "2023-07-01"))
    expected = {
        (JULY_1, 1, None, 1, "26-55"): (1, 1),
        (JULY_1, 1, None, 1, "0-25"): (1, 0),
    }
    assert_rows(result_of("feed_user_day"), expected)
