"""Snapshots, history, the daily job and its replay, in fresh folders."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.plans import absence, backfill, care, daily
from rollbook.sinks.storage import fresh_folder
from rollbook.sinks.tables import append_history, read_history, replace_history_day, write_snapshot
from rollbook.sources.tables import SchoolTables
from tests.conftest import folder, rows

D = dt.date(2024, 3, 15)


def test_daily_run_writes_snapshots_and_appends(spark):
    root, out = folder("sf0.01"), fresh_folder(spark, "test-daily")
    first = rows(daily.daily_report_run(spark, root, out_root=out))
    expected = rows(absence.absence_report(spark, root).select(F.lit(D).alias("run_date"), "*"))
    assert first == expected and first
    daily.daily_report_run(spark, root, out_root=out)      # same day again: appended twice
    history = read_history(spark, f"{out}/history")
    assert history.count() == 2 * len(expected)
    care_snap = spark.read.parquet(f"{out}/care_snapshot")
    assert rows(care_snap) == rows(care.care_report(spark, root))
    assert care_snap.columns[-1] == "care_stage"


def test_empty_report_clears_snapshot(spark):
    target = fresh_folder(spark, "test-snapshot")
    report = care.care_report(spark, folder("sf0.01"))
    write_snapshot(report, target)
    write_snapshot(report.where(F.lit(False)), target)
    back = spark.read.parquet(target)
    assert back.count() == 0 and back.columns == report.columns


def test_replace_day_keeps_other_days(spark):
    target = fresh_folder(spark, "test-history")
    df = spark.createDataFrame([(1, "a")], "group_id long, name string")
    append_history(df, target, "2024-03-14")
    append_history(df, target, "2024-03-15")
    append_history(df, target, "2024-03-15")
    replace_history_day(df.where(F.lit(False)), target, "2024-03-15")
    got = rows(read_history(spark, target))
    assert got == [(1, "a", dt.date(2024, 3, 14))]


def test_failed_check_writes_nothing(spark):
    root, out = folder("sf0.01"), fresh_folder(spark, "test-failed")
    # a run instant before any group started: no active groups
    with pytest.raises(daily.RunCheckFailed):
        daily.daily_report_run(spark, root, as_of="2023-06-01 10:00:00", out_root=out)
    from rollbook.sinks.storage import path_exists
    assert not path_exists(spark, out)


def test_replay_resumes_and_equals_backfill(spark):
    root, out = folder("sf0.001"), fresh_folder(spark, "test-replay")
    first, last = "2024-03-08", "2024-03-15"
    assert daily.replay_daily_runs(spark, root, out, first, last, max_days=3) == 3   # stopped
    assert daily.replay_daily_runs(spark, root, out, first, last) == 5                # resumed
    assert daily.replay_daily_runs(spark, root, out, first, last) == 0                # all done
    history = read_history(spark, f"{out}/history", daily.HISTORY_COLUMNS)
    assert rows(history) == rows(backfill.absence_backfill(spark, root, first, last))
    assert [d for d in daily.completed_days(spark, out)] == [
        dt.date(2024, 3, 8) + dt.timedelta(days=i) for i in range(8)]


def test_backfill_equals_union_of_daily_reports(spark):
    root = folder("odd")
    tables = SchoolTables.read(spark, root)
    days = ["2024-03-12", "2024-03-13", "2024-03-14", "2024-03-15"]
    got = rows(backfill.build_absence_backfill(tables, days[0], days[-1]))
    expected = []
    for d in days:
        expected += rows(absence.absence_report(spark, root, as_of=f"{d} 10:00:00")
                         .select(F.lit(dt.date.fromisoformat(d)).alias("run_date"), "*"))
    assert got == sorted(expected, key=repr)
    care_got = rows(backfill.build_care_report_backfill(tables, days[0], days[-1]))
    care_expected = []
    for d in days:
        care_expected += rows(care.care_report(spark, root, as_of=f"{d} 10:00:00")
                              .where("care_stage > 0")
                              .select(F.lit(dt.date.fromisoformat(d)).alias("run_date"),
                                      "group_id", "type", "session_count", "care_stage"))
    assert care_got == sorted(care_expected, key=repr)


def test_report_set_counts(spark):
    root = folder("sf0.01")
    got = {r.report: r.row_count for r in daily.report_set_publish(spark, root).collect()}
    assert got == {"care": care.care_report(spark, root).count(),
                   "absence": absence.absence_report(spark, root).count()}


def test_days_of_a_replay_do_not_count_members_and_sessions_again(spark):
    tables, first, last = SchoolTables.read(spark, folder("odd")), dt.date(2024, 3, 12), D
    common = daily.RangeInputs(care.build_group_headcounts(tables.users, tables.memberships).localCheckpoint(),
                               care.build_session_days(tables.sessions, first, last).localCheckpoint())
    marks = absence.build_marks(tables.attendance, tables.sessions).localCheckpoint()
    for day in (first, last):
        clock = RunClock.on_day(day)
        plain = daily.build_reports(tables, clock)
        shared = daily.build_reports(replace(tables, marks=marks), clock, common)
        assert [rows(df) for df in shared] == [rows(df) for df in plain]
        for report in shared:
            read = [f.rsplit("/", 1)[-1] for f in report.inputFiles()]
            assert read == ["community_groups.parquet"]
