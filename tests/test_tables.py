"""Tests for log readers, table write guarantees and report publishing."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_day
from feedgauge.session import SHARED_DIR_SETTING, resolve_output_dir, get_shared_dir
from feedgauge.sources import user_tables
from feedgauge.sources.ledger import RowCountLedger
from feedgauge.sources.logs import read_feed, read_late_feed
from feedgauge.sources.reports import publish_report, read_panel
from feedgauge.sources.tables import ParquetTable
from feedgauge.streaming.current import stream_feed_slots
from feedgauge.timeline import Period
from tests.compare import assert_results_equal, list_parquet_files, make_df, to_tuples
from tests.logs import make_late_action, view

SCHEMA = "part int, key string, value int"
FIRST, SECOND = date(2023, 7, 1), date(2023, 7, 2)


@pytest.fixture
def table(spark, output_dir):
    table = ParquetTable(spark, output_dir, SCHEMA, partition_by="part")
    table.append(
        make_df(spark, SCHEMA, [(1, "a", 1), (1, None, 2), (1, "b", 3), (2, "c", 4)])
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, output_dir):
    assert_results_equal(
        ParquetTable(spark, output_dir, SCHEMA, "part").read(),
        make_df(spark, SCHEMA, []),
    )


def test_replace_partitions_preserves_other_partition_files(spark, table):
    untouched_files = list_parquet_files(f"{table.path}/part=2")
    table.replace_partitions(make_df(spark, SCHEMA, [(1, "z", 9)]))
    assert to_tuples(table.read()) == [(1, "z", 9), (2, "c", 4)]
    assert list_parquet_files(f"{table.path}/part=2") == untouched_files


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = to_tuples(table.read())
    failing_df = spark.range(4).selectExpr(
        "1 AS part", "'k' AS key", "1 / (id - 3) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace_partitions(failing_df)
    assert to_tuples(table.read()) == rows_before


def test_upsert_is_null_safe_and_idempotent(spark, table):
    untouched_files = list_parquet_files(f"{table.path}/part=2")
    expected = [(1, None, 20), (1, "a", 1), (1, "b", 30), (2, "c", 4), (3, "d", 5)]
    for _ in range(2):
        table.upsert(
            make_df(spark, SCHEMA, [(1, None, 20), (1, "b", 30), (3, "d", 5)]), ["key"]
        )
        assert to_tuples(table.read()) == expected
    assert list_parquet_files(f"{table.path}/part=2") == untouched_files
    assert not list_parquet_files(f"{table.path}/_staged")


def test_upsert_recovers_interrupted_partition_overwrite_exactly_once(
    spark, table, monkeypatch
):
    def delete_partition_and_fail(self, df):
        for file in list_parquet_files(f"{self.path}/part=1"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace_partitions", delete_partition_and_fail)
        table.upsert(make_df(spark, SCHEMA, [(1, "b", 30)]), ["key"])

    table.upsert(make_df(spark, SCHEMA, [(1, "a", 10)]), ["key"])
    table.upsert(make_df(spark, SCHEMA, [(2, "c", 40)]), ["key"])
    assert to_tuples(table.read()) == [
        (1, None, 2),
        (1, "a", 10),
        (1, "b", 30),
        (2, "c", 40),
    ]


def test_append_new_skips_existing_keys(spark, table):
    files_before = list_parquet_files(table.path)
    table.append_new(
        make_df(spark, SCHEMA, [(1, None, 20), (1, "z", 9)]), ["part", "key"]
    )
    expected = [(1, None, 2), (1, "a", 1), (1, "b", 3), (1, "z", 9), (2, "c", 4)]
    assert to_tuples(table.read()) == expected
    assert files_before < list_parquet_files(table.path)


def test_append_does_not_commit_orphaned_task_files(spark, table):
    (file,) = list_parquet_files(f"{table.path}/part=2")
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_202307010000_0001_m_000000/part=2"
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "left.parquet").write_bytes(file.read_bytes())
    table.append(make_df(spark, SCHEMA, [(2, "d", 5)]))
    assert to_tuples(table.read().filter("part = 2")) == [(2, "c", 4), (2, "d", 5)]


def test_ledger_reports_day_as_changed_until_committed(spark, logs, table):
    def commit_changed_days(**options):
        with RowCountLedger(table).changed_days(
            read_feed(spark, logs.path), **options
        ) as days:
            return set(days)

    logs.feed(view(1, "2023-07-01"), view(1, "2023-07-02"), view(1, None))
    with pytest.raises(InterruptedError), RowCountLedger(table).changed_days(
        read_feed(spark, logs.path)
    ):
        raise InterruptedError
    assert commit_changed_days(still_open=SECOND) == {FIRST, SECOND, None}
    assert commit_changed_days() == {SECOND}
    logs.feed(view(1, "2023-07-01"))
    assert [commit_changed_days(), commit_changed_days()] == [{FIRST}, set()]
    assert table.read().count() == 4


def test_user_table_appends_updates_then_compacts(spark, output_dir, monkeypatch):
    monkeypatch.setattr(user_tables, "APPENDS_PER_COMPACTION", 3)
    users = user_tables.UserTable(spark, output_dir, "low int", {"low": F.min("low")})
    row_counts = []
    for rows in ([(1, 5), (2, 5)], [(1, 3)], [(2, 9)]):
        users.add(make_df(spark, "user_id bigint, low int", rows))
        row_counts.append(users.table.read().count())
    assert row_counts == [2, 3, 2]
    assert to_tuples(users.read()) == [(1, 3), (2, 5)]


def test_republishing_overwrites_all_panels_for_target_date_only(spark, output_dir):
    panels = {
        "numbers": spark.range(3),
        "words": make_df(spark, "word string", [("x",), (None,)]),
    }
    for day in (FIRST, SECOND):
        published_panels = publish_report(output_dir, "demo", day, panels)
        assert_results_equal(published_panels["words"], panels["words"])
    publish_report(
        output_dir, "demo", SECOND, {name: df.limit(0) for name, df in panels.items()}
    )

    assert to_tuples(read_panel(spark, output_dir, "demo", FIRST, "numbers")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert all(
        read_panel(spark, output_dir, "demo", SECOND, name).isEmpty() for name in panels
    )


def test_period_filter_includes_entire_last_day(spark, logs):
    timestamps = [
        "2023-06-30 23:59:59",
        "2023-07-01",
        "2023-07-02 23:59:59",
        "2023-07-03",
        None,
    ]
    logs.feed(
        *(view(user_id, timestamp) for user_id, timestamp in enumerate(timestamps))
    )
    filtered_df = read_feed(spark, logs.path, Period(FIRST, SECOND))
    assert to_tuples(filtered_df.select("user_id")) == [(1,), (2,)]
    assert read_feed(spark, logs.path).count() == 5


def test_late_feed_deduplicates_by_receipt_not_by_payload(spark, logs):
    action = view(1, "2023-07-01")
    logs.late_feed(
        make_late_action(1, action),
        make_late_action(1, action),
        make_late_action(2, action),
    )
    assert read_late_feed(spark, logs.path).count() == 2


def test_date_partitioned_log_supports_partition_pruning_and_streaming(
    spark, logs, output_dir
):
    logs.feed(view(1, "2023-07-01 10:00"), view(2, "2023-07-02 10:00"), view(3, None))
    unpartitioned_df = read_feed(spark, logs.path)
    writer = unpartitioned_df.withColumn("event_date", utc_day()).write.partitionBy(
        "event_date"
    )
    writer.parquet(f"{output_dir}/feed_actions.parquet")
    assert_results_equal(read_feed(spark, output_dir), unpartitioned_df)
    assert stream_feed_slots(spark, output_dir).agg(F.sum("views")).first()[0] == 2

    # Corrupt the other day's partition so the read fails unless it is pruned.
    for file in list_parquet_files(
        f"{output_dir}/feed_actions.parquet/event_date={FIRST}"
    ):
        file.write_text("not parquet")
    assert to_tuples(
        read_feed(spark, output_dir, Period(SECOND)).select("user_id")
    ) == [(2,)]


def test_catalog_reads_enforce_declared_schema(spark, logs):
    logs.feed(view(1, "2023-07-01 10:00"), view(2, "2023-07-02 10:00"))
    feed_df = read_feed(spark, logs.path)
    mismatched_df = feed_df.select(F.lit("extra"), *feed_df.columns[::-1]).withColumn(
        "age", F.lit("30")
    )
    mismatched_df.createOrReplaceGlobalTempView("feed_actions")
    catalog_df = read_feed(spark, "catalog:global_temp", Period(SECOND))
    assert_results_equal(catalog_df, feed_df.filter("user_id = 2"))


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_each_run_gets_unique_output_dir_under_shared_dir():
    cluster_session = make_stub_session("yarn", {SHARED_DIR_SETTING: "hdfs:///shared"})
    first_dir = resolve_output_dir(cluster_session, None)
    second_dir = resolve_output_dir(cluster_session, None)
    assert first_dir.startswith("hdfs:///shared/") and first_dir != second_dir


def test_shared_dir_setting_is_optional_only_in_local_mode():
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(make_stub_session("yarn", {}))
