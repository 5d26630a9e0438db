"""Tests for warehouse loads, reruns, resumable backfills and late-arriving data."""

from datetime import date

import pytest

from feedgauge.plans.warehouse import exports, late_arrivals, rollup, sql, user_days
from feedgauge.sources.export import parse_export_lines
from feedgauge.sources.folders import Folder
from feedgauge.sources.schemas import FEED_FIELDS
from feedgauge.sources.tables import ParquetTable
from feedgauge.timeline import Period
from tests.compare import (
    assert_results_equal,
    list_parquet_files,
    make_df,
    records,
    run_sql,
    to_tuples,
)
from tests.logs import parse_utc, make_late_action, like, message, view

DAYS = [date(2023, 7, day) for day in (28, 29, 30, 31)]


@pytest.fixture
def four_days(logs):
    logs.feed(
        *(action(day.day, f"{day} 10:00") for day in DAYS for action in (view, like))
    )
    logs.messages(*(message(1, 2, f"{day} 11:00", os="Android") for day in DAYS))
    return logs


def list_partition_files(output_dir, day):
    return list_parquet_files(f"{output_dir}/activity_rollup/event_date={day}")


def test_cube_prefers_feed_attributes_and_keeps_receive_only_users(spark, logs):
    event_time = "2023-07-31 10:00"
    logs.feed(
        view(1, event_time, os="", age=None),
        like(1, event_time, os=None, gender=0, age=None),
    )
    logs.messages(
        *[message(1, 2, event_time, os="Android", age=56)] * 2,
        message(1, 1, event_time, age=70),
    )
    assert to_tuples(user_days.user_day_cube(spark, logs.path).drop("event_date")) == [
        (1, "Android", 0, "55+", 1, 1, 1, 3, 1, 2),
        (2, None, None, None, 0, 0, 2, 0, 1, 0),
    ]


def test_daily_load_rerun_overwrites_only_target_partition(
    spark, four_days, output_dir
):
    rollup.daily_activity_etl(
        spark, four_days.path, day_offset=2, output_dir=output_dir
    )
    previous_day_files = list_partition_files(output_dir, DAYS[2])
    rollup.daily_activity_etl(spark, four_days.path, output_dir=output_dir)
    four_days.feed(view(99, "2023-07-31 23:59:59"))
    rollup_df = rollup.daily_activity_etl(spark, four_days.path, output_dir=output_dir)

    expected_sql = (
        f"FROM ({sql.ACTIVITY_ROLLUP_BACKFILL_SQL}) WHERE event_date >= '{DAYS[2]}'"
    )
    assert_results_equal(rollup_df, run_sql(four_days.path, expected_sql))
    assert list_partition_files(output_dir, DAYS[2]) == previous_day_files


@pytest.mark.parametrize(
    "step",
    [(ParquetTable, "replace_partitions"), (Folder, "mark")],
    ids=["data", "ledger"],
)
def test_backfill_resumes_without_reprocessing_committed_days(
    spark, four_days, output_dir, monkeypatch, step
):
    options = {"rows_per_commit": 6, "output_dir": output_dir}
    original_write, calls = getattr(*step), []

    def fail_on_second_commit(*args):
        calls.append(args)
        if len(calls) == 2:
            raise InterruptedError
        original_write(*args)

    monkeypatch.setattr(*step, fail_on_second_commit)
    with pytest.raises(InterruptedError):
        rollup.activity_rollup_backfill(spark, four_days.path, **options)
    committed_files = [list_partition_files(output_dir, day) for day in DAYS[:2]]
    assert all(committed_files)

    rollup_df = rollup.activity_rollup_backfill(spark, four_days.path, **options)
    assert_results_equal(
        rollup_df, run_sql(four_days.path, sql.ACTIVITY_ROLLUP_BACKFILL_SQL)
    )
    assert [
        list_partition_files(output_dir, day) for day in DAYS[:2]
    ] == committed_files


def test_backfill_skips_days_from_daily_load_unless_incomplete(
    spark, four_days, output_dir
):
    for day_offset in (1, 0):
        options = {"today": DAYS[3], "day_offset": day_offset, "output_dir": output_dir}
        rollup.daily_activity_etl(spark, four_days.path, **options)
    complete_day_files, partial_day_files = (
        list_partition_files(output_dir, day) for day in DAYS[2:]
    )
    rollup.activity_rollup_backfill(spark, four_days.path, output_dir=output_dir)
    assert list_partition_files(output_dir, DAYS[2]) == complete_day_files
    assert list_partition_files(output_dir, DAYS[3]) != partial_day_files


def test_backfill_loads_only_requested_date_range(spark, four_days):
    rollup_df = rollup.activity_rollup_backfill(
        spark, four_days.path, period=Period(*DAYS[1:3])
    )
    assert {row["event_date"] for row in records(rollup_df)} == set(DAYS[1:3])


def test_late_merge_overwrites_only_affected_partitions_and_drops_stale_rows(
    spark, four_days, output_dir
):
    rollup.activity_rollup_backfill(spark, four_days.path, output_dir=output_dir)
    untouched_files = [list_partition_files(output_dir, day) for day in DAYS[1:]]
    # This late action supplies the receiver's previously missing attributes for that day.
    four_days.late_feed(
        *[make_late_action(1, view(2, "2023-07-28 09:00"))] * 2,
        make_late_action(2, view(2, "2023-08-01")),
    )

    for _ in range(2):
        rollup_df = rollup.activity_rollup_late_merge(
            spark, four_days.path, output_dir=output_dir
        )
        assert_results_equal(
            rollup_df, run_sql(four_days.path, sql.ACTIVITY_ROLLUP_LATE_MERGE_SQL)
        )
    missing_value_rows = records(rollup_df.filter("dimension_value = 'missing_value'"))
    assert {row["event_date"] for row in missing_value_rows} == set(DAYS[1:])
    assert [
        list_partition_files(output_dir, day) for day in DAYS[1:]
    ] == untouched_files


def test_late_merge_skips_days_without_new_arrivals(spark, four_days, output_dir):
    four_days.late_feed(
        make_late_action(1, view(7, "2023-07-28")),
        make_late_action(2, view(7, "2023-07-29")),
    )
    rollup.activity_rollup_late_merge(spark, four_days.path, output_dir=output_dir)
    files_before = list_partition_files(output_dir, DAYS[0])

    four_days.late_feed(make_late_action(3, view(8, "2023-07-29")))
    rollup_df = rollup.activity_rollup_late_merge(
        spark, four_days.path, output_dir=output_dir
    )
    assert_results_equal(
        rollup_df, run_sql(four_days.path, sql.ACTIVITY_ROLLUP_LATE_MERGE_SQL)
    )
    assert list_partition_files(output_dir, DAYS[0]) == files_before


def test_daily_rerun_preserves_merged_late_actions(spark, four_days, output_dir):
    def run_and_sum_views(job, **options):
        last_day_df = job(spark, four_days.path, **options).filter(
            f"event_date = '{DAYS[3]}'"
        )
        return sum(
            row["views"] for row in records(last_day_df) if row["dimension"] == "os"
        )

    four_days.late_feed(make_late_action(1, view(7, "2023-07-31")))
    merge_job = rollup.activity_rollup_late_merge
    daily_job = rollup.daily_activity_etl
    assert [
        run_and_sum_views(job, output_dir=output_dir)
        for job in (merge_job, daily_job, merge_job)
    ] == [2, 2, 2]
    assert run_and_sum_views(daily_job) == 1


def test_loads_resolve_shared_catalog_table_by_name(spark, four_days, tmp_path):
    output_dir = f"{tmp_path}/with space"
    options = {"period": Period(DAYS[0], DAYS[2]), "table": "named_rollup"}
    rollup.rollup_catalog_table(spark, four_days.path, output_dir=output_dir, **options)
    rollup.daily_activity_etl(spark, four_days.path, table="named_rollup")
    last_day_files = list_partition_files(output_dir, DAYS[3])
    four_days.feed(view(99, "2023-07-29"))
    weekly_df = rollup.rollup_catalog_table(spark, four_days.path, **options)
    ios_df = weekly_df.filter("dimension_value = 'iOS'").select("week", "days", "views")
    assert to_tuples(ios_df) == [(date(2023, 7, 23), 2, 3), (date(2023, 7, 30), 2, 2)]
    assert spark.table("named_rollup").select("event_date").distinct().count() == 4
    assert (
        last_day_files and list_partition_files(output_dir, DAYS[3]) == last_day_files
    )


def test_slot_refresh_backfills_gaps_after_missed_runs(spark, logs, output_dir):
    stored_slot = parse_utc("2023-07-01")
    open_slot = parse_utc("2023-07-02 12:00")
    missed_slot = parse_utc("2023-07-10 10:00")
    logs.feed(view(1, stored_slot), view(1, open_slot))
    now = parse_utc("2023-07-02 12:05")
    late_arrivals.slot_metrics_refresh(spark, logs.path, now=now, output_dir=output_dir)
    logs.feed(view(2, stored_slot), like(2, missed_slot))
    metrics_df = late_arrivals.slot_metrics_refresh(
        spark, logs.path, output_dir=output_dir
    )
    expected = [(stored_slot, 1, 0, 1), (open_slot, 1, 0, 1), (missed_slot, 1, 1, 0)]
    assert to_tuples(metrics_df.drop("outcome")) == expected


def test_slot_refresh_upserts_trailing_week_idempotently(spark, logs, output_dir):
    expired_slot, unchanged_slot, updated_slot, new_slot = (
        parse_utc(f"2023-07-25 00:{minute}") for minute in ("00", "15", "30", "45")
    )
    logs.feed(
        view(1, expired_slot),
        view(1, unchanged_slot),
        view(1, updated_slot),
        view(1, "2023-08-01 18:00"),
    )
    actions = [
        view(2, expired_slot),
        view(1, unchanged_slot, action="share"),
        like(1, updated_slot),
        view(None, new_slot),
    ]
    logs.late_feed(
        *(
            make_late_action(receipt_id, action)
            for receipt_id, action in [*enumerate(actions)] * 2
        )
    )
    expected = [
        (expired_slot, 1, 0, 1),
        (unchanged_slot, 1, 0, 1),
        (updated_slot, 1, 1, 1),
        (new_slot, 0, 0, 1),
    ]

    for outcomes in (
        ["unchanged", "unchanged", "updated", "inserted"],
        ["unchanged"] * 4,
    ):
        metrics_df = late_arrivals.slot_metrics_refresh(
            spark, logs.path, output_dir=output_dir
        )
        assert to_tuples(metrics_df) == [
            (*row, outcome) for row, outcome in zip(expected, outcomes)
        ]


def test_first_seen_merge_only_extends_date_ranges_and_is_idempotent(
    spark, logs, output_dir
):
    day1, day2, day3, day4 = DAYS
    logs.feed(
        *(view(user_id, str(day)) for user_id in (1, 2, 3) for day in (day2, day3))
    )
    arrivals = [(1, day1), (2, day4), (3, day3), (4, day2), (None, day1)]
    logs.late_feed(
        *(
            make_late_action(n, view(user_id, str(day)))
            for n, (user_id, day) in enumerate(arrivals)
        )
    )

    merged_rows = to_tuples(
        late_arrivals.user_first_seen_merge(spark, logs.path, output_dir=output_dir)
    )
    assert merged_rows == [
        (1, day1, day3, day2, "updated"),
        (2, day2, day4, day2, "updated"),
        (3, day2, day3, day2, "unchanged"),
        (4, day2, day2, None, "inserted"),
    ]
    files_before = list_parquet_files(output_dir)
    rerun_rows = to_tuples(
        late_arrivals.user_first_seen_merge(spark, logs.path, output_dir=output_dir)
    )
    assert rerun_rows == [
        (user_id, start, last, start, "unchanged")
        for user_id, start, last, *_ in merged_rows
    ]
    assert list_parquet_files(output_dir) == files_before


def test_first_seen_merge_catches_up_after_missed_runs(spark, logs, output_dir):
    logs.feed(view(1, "2023-06-01"))
    late_arrivals.user_first_seen_merge(spark, logs.path, output_dir=output_dir)
    files_before = list_parquet_files(output_dir)
    backdated_day = date(2023, 5, 30)
    missed_day = date(2023, 7, 10)
    logs.feed(view(1, "2023-07-31"), view(2, "2023-07-31"), view(1, str(backdated_day)))
    logs.feed(view(3, str(missed_day)), view(4, str(missed_day)), view(4, "2023-07-30"))
    first_seen_df = late_arrivals.user_first_seen_merge(
        spark, logs.path, output_dir=output_dir
    )
    assert to_tuples(first_seen_df.drop("previous_start_day")) == [
        (1, backdated_day, DAYS[3], "updated"),
        (2, DAYS[3], DAYS[3], "inserted"),
        (3, missed_day, missed_day, "inserted"),
        (4, missed_day, DAYS[2], "inserted"),
    ]
    assert files_before < list_parquet_files(output_dir)


def make_export_line(**overrides):
    """Build a synthetic TSV export line; tests use `overrides` to inject malformed fields."""
    defaults = "7|8|view|2023-07-01 09:05:00|1|30|Germany|Aldorf|iOS|ads|2".split("|")
    return "\t".join((dict(zip(FEED_FIELDS, defaults)) | overrides).values())


INVALID_NUMBERS = [
    "+5",
    " 5",
    "5 ",
    "5\n",
    "5.0",
    "1e3",
    "0x1f",
    "-",
    "２７",
    "2147483648",
    "\\n",
]
INVALID_TIMESTAMPS = [
    "2023-02-29 00:00:00",
    "2100-02-29 00:00:00",
    "2023-13-01 00:00:00",
    "2023-07-00 00:00:00",
    "2023-07-01 24:00:00",
    "2023-07-01 23:59:60",
    "2023-07-01T09:05:00",
    "2023-7-1 09:05:00",
    "2023-07-01 09:05:00\n",
    "1969-12-31 23:59:59",
    "2106-01-01 00:00:00",
]
VALID_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2024-02-29 02:30:00",
    "2105-12-31 23:59:59",
    "",
    "\\N",
]


def test_parser_assigns_status_for_each_validation_error(spark):
    lines_by_status = {
        "bad_field_count": [
            None,
            "",
            make_export_line() + "\t",
            make_export_line()[:20],
            make_export_line(age="x") + make_export_line(),
        ],
        "bad_number": [
            *(make_export_line(age=text) for text in INVALID_NUMBERS),
            make_export_line(user_id=str(2**63)),
            make_export_line(age="x", time="x"),
            "\t".join(FEED_FIELDS),
        ],
        "bad_time": [make_export_line(time=text) for text in INVALID_TIMESTAMPS],
        "ok": [
            "\t" * 10,
            make_export_line(user_id=str(-(2**63))),
            *(make_export_line(time=text) for text in VALID_TIMESTAMPS),
        ],
    }
    expected = {
        line: status for status, lines in lines_by_status.items() for line in lines
    }
    parsed_rows = records(
        parse_export_lines(make_df(spark, "raw_line string", zip(expected)))
    )
    assert {row["raw_line"]: row["status"] for row in parsed_rows} == expected
    assert all(
        row[name] is None
        for row in parsed_rows
        if row["status"] != "ok"
        for name in FEED_FIELDS
    )


def test_parser_preserves_string_fields_in_valid_lines(spark):
    line = make_export_line(
        user_id="0" * 30 + "7", post_id="\\N", action="like ", country="", city='"\\n" '
    )
    parsed_df = parse_export_lines(make_df(spark, "raw_line string", [(line,)])).select(
        *FEED_FIELDS
    )
    event_time = parse_utc("2023-07-01 09:05")
    assert to_tuples(parsed_df) == [
        (7, None, "like ", event_time, 1, 30, None, '"\\n" ', "iOS", "ads", 2)
    ]


def test_export_load_is_idempotent(spark, logs, output_dir):
    files = {
        "a.tsv": {1: make_export_line(), 2: make_export_line(), 3: "cut"},
        "b.tsv": {4: make_export_line(), 5: make_export_line(age="old")},
    }
    for name, lines in files.items():
        rows = (
            {"line_id": n, "file_name": name, "raw_line": line}
            for n, line in lines.items()
        )
        logs.add("feed_export_lines", rows)
        exports.feed_export_load(spark, logs.path, output_dir=output_dir)

    valid_df = spark.read.parquet(f"{output_dir}/exported_feed")
    assert to_tuples(valid_df.select("line_id", "user_id")) == [(1, 7), (2, 7), (4, 7)]
    assert to_tuples(spark.read.parquet(f"{output_dir}/export_quarantine")) == [
        (3, "a.tsv", "cut", "bad_field_count"),
        (5, "b.tsv", make_export_line(age="old"), "bad_number"),
    ]


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path, output_dir):
    lines = [
        make_export_line(user_id=str(line_id)) if line_id % 7 else ""
        for line_id in range(1, 301)
    ]
    for name in ("a.tsv", "b.tsv"):
        (tmp_path / name).write_text("\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4000")

    options = {"text_files": f"{tmp_path}/*.tsv", "output_dir": output_dir}
    for session in (small_split_session, spark):
        loaded_df = exports.feed_export_load(session, str(tmp_path), **options)
        assert to_tuples(loaded_df.select("line_id", "user_id")) == [
            (line_id, line_id if line_id % 7 else None)
            for line_id in range(1, 301)
            for _ in "ab"
        ]


def test_files_with_same_basename_are_each_loaded_and_parsed_once(
    spark, tmp_path, output_dir, monkeypatch
):
    parsed_line_counts = []

    def count_and_parse(lines_df):
        parsed_line_counts.append(lines_df.count())
        return parse_export_lines(lines_df)

    monkeypatch.setattr(exports, "parse_export_lines", count_and_parse)
    for user_id in "121":
        (tmp_path / user_id).mkdir(exist_ok=True)
        (tmp_path / user_id / "part-0.tsv").write_text(
            make_export_line(user_id=user_id)
        )
        options = {"text_files": f"{tmp_path}/{user_id}", "output_dir": output_dir}
        loaded_df = exports.feed_export_load(spark, str(tmp_path), **options)
    assert to_tuples(loaded_df.select("line_id", "user_id")) == [(1, 1), (1, 2)]
    assert parsed_line_counts == [1, 1, 0]
    assert (
        len(list_parquet_files(f"{output_dir}/exported_feed/event_date=2023-07-01"))
        == 2
    )
