"""Test that incremental runs update only changed data and match a full recomputation."""

from datetime import date

import pytest

from feedgauge.plans.monitoring.alerts import anomaly_alert_check
from feedgauge.plans.monitoring.baseline import alert_baseline_update
from feedgauge.plans.profiling.quality import feed_quality_audit
from feedgauge.plans.reports.dashboards import dashboard_extracts
from feedgauge.plans.reports.product import product_report
from feedgauge.timeline import DAY, SLOT
from tests.compare import assert_results_equal, list_parquet_files, to_tuples
from tests.logs import parse_utc, make_late_action, like, message, view


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (product_report, "visits"),
        (dashboard_extracts, "visit_segments"),
        (feed_quality_audit, "feed_nulls"),
    ],
)
def test_rerun_rewrites_only_partitions_with_new_rows(
    spark, logs, output_dir, job, table
):
    days = ["2023-07-03", "2023-07-10", "2023-07-17"]
    logs.feed(
        *(view(user, day) for user, day in enumerate(days)),
        view(1, days[2]),
        view(1, None),
    )
    logs.messages(message(1, 2, days[0]))
    job(spark, logs.path, output_dir=output_dir)
    files_before = list_parquet_files(f"{output_dir}/{table}")

    # Late rows move user 1's first-seen date a week earlier and make Android user 0's most-used OS.
    logs.feed(like(1, days[0], age=None), *[view(0, days[0], os="Android")] * 2)
    assert_results_equal(
        job(spark, logs.path, output_dir=output_dir), job(spark, logs.path)
    )
    changed_files = files_before ^ list_parquet_files(f"{output_dir}/{table}")
    assert {file.parent.name for file in changed_files} == {f"day={days[0]}"}


def test_dashboards_include_null_users_in_action_counts_but_not_user_counts(
    spark, logs
):
    logs.feed(view(1, "2023-07-31"), view(None, "2023-07-31"), like(None, "2023-07-31"))
    totals_df = dashboard_extracts(spark, logs.path).filter("chart = 'daily_total'")
    expected = {
        "users": 1,
        "new_users": 1,
        "actions": 3,
        "views": 2,
        "likes": 1,
        "ctr_pct": 50,
    }
    assert dict(to_tuples(totals_df.select("metric", "value"))) == expected | {
        "actions_per_user": 3
    }


def test_baseline_backfills_missed_runs_and_corrects_only_last_week(
    spark, logs, output_dir
):
    old_slot, partial_slot, backfill_slot, recent_slot = (
        parse_utc(f"2023-07-{day}") for day in ("01", "02", "10", "31")
    )
    logs.feed(view(1, old_slot), view(1, partial_slot), like(1, partial_slot))
    alert_baseline_update(
        spark, logs.path, now=partial_slot + SLOT, output_dir=output_dir
    )
    logs.feed(view(1, recent_slot))
    logs.messages(message(1, 2, backfill_slot), message(1, 2, recent_slot))
    alert_baseline_update(spark, logs.path, output_dir=output_dir)

    logs.messages(message(1, 3, backfill_slot), message(1, 3, recent_slot))
    logs.late_feed(
        make_late_action(1, like(2, old_slot)),
        *[make_late_action(2, like(2, recent_slot))] * 2,
    )
    unchanged = [
        ("ctr", old_slot, 0, 0),
        ("ctr", partial_slot, 100, 100),
        ("messages_sent", backfill_slot, 1, 1),
    ]
    for previous_ctr, previous_messages in [(0, 1), (100, 2)]:
        baseline_df = alert_baseline_update(spark, logs.path, output_dir=output_dir)
        changed = [
            ("ctr", recent_slot, 100, previous_ctr),
            ("messages_sent", recent_slot, 2, previous_messages),
        ]
        assert to_tuples(
            baseline_df.filter("metric IN ('ctr', 'messages_sent')")
        ) == sorted(unchanged + changed)


def test_alerts_from_stored_baseline_match_full_recomputation(spark, logs, output_dir):
    latest_slot = parse_utc(f"{date(2023, 8, 1)} 17:45")
    baseline_visits = [
        (user, latest_slot - days_ago * DAY)
        for days_ago in range(7)
        for user in range(3 + days_ago % 2)
    ]
    logs.feed(
        *(
            action(user, slot)
            for user, slot in baseline_visits
            for action in (view, view, like)
        )
    )
    logs.messages(*(message(user, 0, slot) for user, slot in baseline_visits))
    alert_baseline_update(spark, logs.path, output_dir=output_dir)

    late_likes = [like(user, latest_slot) for user in range(30)]
    logs.late_feed(
        *(
            make_late_action(receipt_id, action)
            for receipt_id, action in enumerate(late_likes)
        )
    )
    logs.messages(*[message(1, 0, latest_slot)] * 30)
    alert_baseline_update(spark, logs.path, output_dir=output_dir)
    anomalies_df = anomaly_alert_check(
        spark, logs.path, history=f"{output_dir}/alert_baseline"
    )
    alerted_metrics = {metric for (metric,) in to_tuples(anomalies_df.select("metric"))}
    assert alerted_metrics == {"ctr", "likes", "messages_sent", "users_feed"}
    logs.feed(*late_likes)
    assert_results_equal(anomalies_df, anomaly_alert_check(spark, logs.path))
