"""Typed loading, the stored marks table and merging by record id."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.plans import sources
from rollbook.plans.absence import build_marks
from rollbook.sinks.storage import fresh_folder, path_exists
from rollbook.sources.loading import SchemaMismatch, check_schema
from rollbook.sources.tables import SCHEMAS, SOURCE_TABLES, read_marks_store, read_table
from tests.conftest import folder, rows


def test_load_counts_rows(spark):
    root = folder("odd")
    got = {r.table_name: r.row_count for r in sources.load_school_tables(spark, root).collect()}
    assert got == {t: spark.read.parquet(f"{root}/{t}.parquet").count() for t in got}
    assert len(got) == 5


def test_schema_check_rejects_missing_and_mismatched_columns(spark):
    declared = SCHEMAS["users"]
    check_schema("users", declared, declared)
    missing = spark.createDataFrame([(1,)], "id long").schema
    with pytest.raises(SchemaMismatch, match="missing column is_tester"):
        check_schema("users", missing, declared)
    wrong = spark.createDataFrame([(1, "x")], "id long, is_tester string").schema
    with pytest.raises(SchemaMismatch, match="is_tester"):
        check_schema("users", wrong, declared)
    narrow = spark.createDataFrame([(1, 0)], "id int, is_tester int").schema
    check_schema("users", narrow, declared)


@pytest.mark.parametrize("bad", ["lacks a column", "other type"])
def test_load_fails_before_writing(spark, bad):
    root, out = fresh_folder(spark, "test-source"), fresh_folder(spark, "test-target")
    for name in SOURCE_TABLES:
        read_table(spark, folder("odd"), name).write.parquet(f"{root}/{name}.parquet")
    last = read_table(spark, folder("odd"), "course_time_students_tbl").limit(1)  # one bad part file
    last = last.drop("status") if bad == "lacks a column" else last.withColumn("status", F.lit("x"))
    last.write.mode("append").parquet(f"{root}/course_time_students_tbl.parquet")
    with pytest.raises(SchemaMismatch, match="status"):
        sources.load_school_tables(spark, root, out)
    assert not path_exists(spark, out)


def test_marks_store_round_trip(spark):
    root = folder("sf0.001")
    got = sources.attendance_marks(spark, root)
    expected = build_marks(read_table(spark, root, "course_time_students_tbl"),
                           read_table(spark, root, "course_times_tbl"))
    assert rows(got) == rows(expected)


def test_upsert_is_idempotent_and_order_free(spark):
    root = folder("odd")
    att = read_table(spark, root, "course_time_students_tbl")
    ses = read_table(spark, root, "course_times_tbl").where("date_attendance BETWEEN '2024-02-20' AND '2024-03-20'")
    bucket = F.pmod(F.xxhash64("id"), F.lit(3))
    parts = [att.where(bucket == i) for i in range(3)]
    one, two = fresh_folder(spark, "test-store"), fresh_folder(spark, "test-store")
    for p in parts + parts[:1]:
        sources.upsert_marks(p, ses, one)
    for p in reversed(parts):
        sources.upsert_marks(p, ses, two)
    expected = rows(build_marks(att, ses).dropDuplicates(["id"]))
    assert rows(sources.read_marks(spark, one)) == expected
    assert rows(sources.read_marks(spark, two)) == expected


def test_a_record_that_moves_to_another_day_is_stored_once(spark):
    # sessions 1 and 2 on two days; the records are made up for the test
    sessions = spark.createDataFrame([(1, 9, dt.date(2024, 3, 1)), (2, 9, dt.date(2024, 3, 2))], SCHEMAS["course_times_tbl"])

    def batch(*records):
        return spark.createDataFrame([(i, s, 5, status, None) for i, s, status in records], SCHEMAS["course_time_students_tbl"])

    store = fresh_folder(spark, "test-store")
    moved = batch((10, 2, 0))
    for records in (batch((10, 1, 1), (5_000_000, 2, 1)), moved, moved, batch((11, 3, 1)), batch()):
        sources.upsert_marks(records, sessions, store)
    assert [(r.id, r.course_time_id, r.status, r.date_attendance.day) for r in sources.read_marks(spark, store).orderBy("id").collect()] \
        == [(10, 2, 0, 2), (5_000_000, 2, 1, 2)]
    sources.upsert_marks(batch((10, 1, 1)), sessions, store)     # and back to the day it left empty
    assert [r.date_attendance.day for r in sources.read_marks(spark, store).orderBy("id").collect()] == [1, 2]
    with pytest.raises(ValueError, match="one row per record"):
        read_marks_store(spark, store)


def test_a_merge_writes_only_what_is_new_or_changes(spark):
    # two sessions on different days; the records are made up for the test
    sessions = spark.createDataFrame([(1, 9, dt.date(2024, 3, 1)), (2, 9, dt.date(2024, 3, 2))], SCHEMAS["course_times_tbl"])
    store = fresh_folder(spark, "test-store")

    def merge(*records):
        batch = spark.createDataFrame([(i, s, 5, status, None) for i, s, status in records], SCHEMAS["course_time_students_tbl"])
        sources.upsert_marks(batch, sessions, store)
        return set(spark.read.parquet(store).inputFiles())

    first = merge((10, 1, 1), (20, 2, 1))
    assert merge((10, 1, 1)) == first                        # nothing changes
    second = merge((10, 1, 1), (15, 1, 0), (30, 2, 0))
    assert first < second                                    # new rows are added beside the old ones
    third = merge((10, 1, 0))
    assert {f for f in third if "03-02" in f} == {f for f in second if "03-02" in f}
    assert [(r.id, r.status) for r in sources.read_marks(spark, store).orderBy("id").collect()] == [(10, 0), (15, 0), (20, 1), (30, 0)]


def test_reports_from_stored_marks_equal_reports_from_sources(spark):
    from rollbook.functions.clock import RunClock
    from rollbook.plans.absence import absence_report_for, build_absence_streaks
    from rollbook.sources.tables import SchoolTables
    for name in ("odd", "sf0.01"):
        root = folder(name)
        store = fresh_folder(spark, "test-marks")
        sources.attendance_marks(spark, root, target=store)
        plain, stored = SchoolTables.read(spark, root), SchoolTables.read(spark, root, store)
        for lag in (0, 1):
            clock = RunClock.at(None)
            assert rows(build_absence_streaks(stored.attendance, stored.sessions, clock, lag,
                                              marks=stored.marks)) == \
                rows(build_absence_streaks(plain.attendance, plain.sessions, clock, lag))
        assert rows(absence_report_for(stored, RunClock.at(None))) == \
            rows(absence_report_for(plain, RunClock.at(None)))


def test_stored_marks_read_only_the_lookback_days(spark):
    from rollbook.functions.clock import RunClock
    from rollbook.plans.absence import build_absence_streaks
    from rollbook.sources.tables import SchoolTables
    root = folder("sf0.001")
    store = fresh_folder(spark, "test-marks")
    sources.attendance_marks(spark, root, target=store)
    t = SchoolTables.read(spark, root, store)
    plan = build_absence_streaks(t.attendance, t.sessions, RunClock.at(None), marks=t.marks) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_attendance" in plan
    assert "course_time_students_tbl" not in plan


def test_backfill_from_stored_marks_equals_backfill_from_sources(spark):
    from rollbook.plans import backfill
    root = folder("odd")
    store = fresh_folder(spark, "test-marks")
    sources.attendance_marks(spark, root, target=store)
    assert rows(backfill.absence_backfill(spark, root, marks_path=store)) == \
        rows(backfill.absence_backfill(spark, root))


def test_whole_history_jobs_from_stored_marks_equal_jobs_from_sources(spark):
    from rollbook.plans import absence, approx, quality
    root = folder("odd")
    store = fresh_folder(spark, "test-marks")
    sources.attendance_marks(spark, root, target=store)
    for job in (absence.trailing_absence_run, quality.out_of_order_marks,
                quality.attendance_daily_summary, approx.approx_absent_students_per_day):
        assert rows(job(spark, root, marks_path=store)) == rows(job(spark, root)), job.__name__
