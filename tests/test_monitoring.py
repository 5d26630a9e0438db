"""Test IQR outlier detection and alert publishing."""

import pytest
from pyspark.sql import functions as F

from feedgauge.operators import outliers
from feedgauge.plans.monitoring import alerts, rule
from feedgauge.sources.reports import read_panel
from feedgauge.timeline import NOW, SLOT, TODAY
from tests.compare import list_parquet_files, make_df, records, to_tuples
from tests.logs import parse_utc, like, message, view

LAST_SLOT = parse_utc("2023-08-01 17:45")


@pytest.fixture
def steady(logs):
    """Write eight days of logs with four views, one like and one message per 15-minute slot."""
    slots = [LAST_SLOT - n * SLOT for n in range(-1, 8 * 96)]
    logs.feed(*(row for slot in slots for row in [like(1, slot), *[view(1, slot)] * 4]))
    logs.messages(*(message(1, 2, slot) for slot in slots))
    return logs


def test_iqr_rule_worked_example(spark):
    values_df = make_df(
        spark, "hour int, value double", [(9, v) for v in [*range(10, 17), 40]]
    )
    bounds_df = outliers.with_bounds(outliers.with_quartiles(values_df, ["hour"]), 1.5)
    outliers_df = outliers.with_outlier_scores(bounds_df).filter("is_outlier")
    assert to_tuples(
        outliers_df.select("value", "lower_bound", "upper_bound", "ratio_pct")
    ) == [(40, 6.5, 20.5, pytest.approx(195.121951))]


def test_bounds_are_inclusive_and_zero_bound_gives_null_ratio(spark):
    rows = [
        (1, 100, 50, 100),
        (2, 101, 50, 100),
        (3, 25, 50, 100),
        (4, 3, 0, 0),
        (5, None, 0, 1),
    ]
    schema = "time int, value double, lower_bound double, upper_bound double"
    scored_df = outliers.with_outlier_scores(make_df(spark, schema, rows)).withColumn(
        "monitor", F.lit("feed")
    )
    assert to_tuples(scored_df.select("time", "is_outlier", "ratio_pct")) == [
        (1, False, None),
        (2, True, 101),
        (3, True, 50),
        (4, True, None),
        (5, False, None),
    ]
    anomalies_df = outliers.select_top_anomalies(
        scored_df, ["monitor"], "time", threshold=1, hits=3
    )
    assert to_tuples(anomalies_df.select("time", "hit")) == [(3, 1)]


def test_floating_point_error_in_zero_bound_flags_no_outliers(spark):
    values_df = make_df(spark, "hour int, value double", [(6, 0), (6, 200 / 13)])
    bounds_df = outliers.with_bounds(outliers.with_quartiles(values_df, ["hour"]), 0.5)
    assert bounds_df.first().lower_bound > 0
    assert outliers.with_outlier_scores(bounds_df).filter("is_outlier").isEmpty()


def test_spike_in_incomplete_slot_publishes_no_alert(spark, steady, output_dir):
    steady.feed(*[view(2, "2023-08-01 18:01")] * 100)
    assert alerts.anomaly_alert_check(
        spark, steady.path, output_dir=output_dir
    ).isEmpty()
    assert not list_parquet_files(output_dir)


def test_spike_alerts_affected_monitor_once_with_text_and_bands(
    spark, steady, output_dir
):
    steady.feed(*[like(1, LAST_SLOT)] * 2)
    for now in (NOW, parse_utc("2023-08-01 18:12")):
        anomalies_df = alerts.anomaly_alert_check(
            spark, steady.path, now=now, output_dir=output_dir
        )
        assert to_tuples(anomalies_df) == [
            ("feed", "ctr", parse_utc("2023-08-01 17:00"), 37.5, 25, 25, 150),
            ("feed", "likes", LAST_SLOT, 3, 1, 1, 300),
        ]

    (alert,) = records(spark.read.parquet(f"{output_dir}/alerts"))
    assert (alert["checked_at"], alert["monitor"]) == (
        parse_utc("2023-08-01 18:00"),
        "feed",
    )
    assert alert["text"].splitlines()[-2:] == [
        "2023-08-01 17:45 | likes: 300 - 3",
        "2023-08-01 17:00 | ctr: 150 - 37.5",
    ]
    assert len(alert["bands"]) == 3 * 384 + 96


def test_check_time_threshold_and_bucket_count_are_configurable(spark, steady):
    steady.messages(message(1, 2, LAST_SLOT - SLOT))

    def get_alerted_metrics(**options):
        return to_tuples(
            alerts.anomaly_alert_check(spark, steady.path, **options).select("metric")
        )

    assert get_alerted_metrics() == []
    assert get_alerted_metrics(buckets_to_check=2) == [("messages_sent",)]
    assert get_alerted_metrics(now=LAST_SLOT) == [("messages_sent",)]
    assert get_alerted_metrics(now=LAST_SLOT, threshold=100) == []


def test_total_outage_alerts_only_when_count_silence_is_enabled(spark, steady):
    now = LAST_SLOT + 3 * SLOT
    steady.messages(message(1, 2, now - SLOT))
    assert alerts.anomaly_alert_check(spark, steady.path, now=now).isEmpty()
    anomalies_df = alerts.anomaly_alert_check(
        spark, steady.path, now=now, count_silence=True
    )
    assert to_tuples(anomalies_df.select("metric", "bucket_start", "value")) == [
        (metric, now - SLOT, 0) for metric in ("likes", "users_feed", "views")
    ]


def test_coefficient_override_affects_only_specified_metric(spark, sample_dir):
    bounds_df = rule.hourly_metric_bounds(spark, sample_dir, coefficients={"views": 3})
    coefficients_df = bounds_df.filter("q3 > q1").selectExpr(
        "metric", "round((upper_bound - q3) / (q3 - q1), 6)"
    )
    assert set(to_tuples(coefficients_df)) == set(
        (rule.COEFFICIENTS | {"views": 3}).items()
    )
    with pytest.raises(ValueError, match="no such metrics: vews"):
        rule.metric_coefficient({"vews": 3})


def test_digest_text_orders_anomalies_by_severity(spark, steady, output_dir):
    for day, num_senders in {28: 1, 29: 4, 30: 2, 31: 3}.items():
        event_time = f"2023-07-{day} {day - 20:02}:15"
        steady.messages(*(message(10 + n, 2, event_time) for n in range(num_senders)))
    alerts.top_anomaly_digest(spark, steady.path, output_dir=output_dir)
    ((monitor, text),) = to_tuples(
        read_panel(spark, output_dir, "anomaly_digest", TODAY, "text")
    )
    assert monitor == "message"
    assert text.splitlines()[2:] == [
        "2023-07-29 09:15 | messages_sent: 500 - 5 | users_message: 500 - 5",
        "2023-07-31 11:15 | messages_sent: 400 - 4 | users_message: 400 - 4",
        "2023-07-30 10:15 | messages_sent: 300 - 3 | users_message: 300 - 3",
    ]
