"""Approximate summaries stay within their error bounds; the risk model ranks better than chance."""

from __future__ import annotations

import pytest
from rollbook.operators import spread
from rollbook.plans import approx, quality
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import read_table
from rollbook.streaming.attendance_summary import AttendanceSummaryStream
from tests.conftest import duck, folder, rows

MARKS_SQL = """SELECT a.id, a.student_id, a.status, s.group_id, s.date_attendance
FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id"""


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_absent_students_per_day_within_bounds(spark, name):
    root = folder(name)
    exact = dict(duck(root).execute(f"""
        SELECT date_attendance, count(DISTINCT student_id) FROM ({MARKS_SQL}) m
        WHERE status IS DISTINCT FROM 1 GROUP BY date_attendance""").fetchall())
    got = {r["date_attendance"]: r["absent_students"]
           for r in approx.approx_absent_students_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[d] - n) / n for d, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_rate_quantiles_within_rank_bound(spark, name):
    root = folder(name)
    rates = sorted(r[0] for r in duck(root).execute(f"""
        SELECT count(*) FILTER (WHERE status IS DISTINCT FROM 1) / count(*)
        FROM ({MARKS_SQL}) m
        WHERE date_attendance BETWEEN DATE '2024-02-13' AND DATE '2024-03-15'
        GROUP BY student_id""").fetchall())
    n = len(rates)
    got = {r["q"]: r["absence_rate"] for r in approx.approx_absence_rate_quantiles(spark, root).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        below = sum(x < v - 1e-12 for x in rates)
        at_or_below = sum(x <= v + 1e-12 for x in rates)
        assert at_or_below > 0
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_top_absent_students_within_bounds(spark, name):
    root = folder(name)
    con = duck(root)
    counts = dict(con.execute("""SELECT student_id, count(*) FROM course_time_students_tbl
                                 WHERE status IS DISTINCT FROM 1 GROUP BY student_id""").fetchall())
    total = con.execute("SELECT count(*) FROM course_time_students_tbl").fetchall()[0][0]
    got = approx.approx_top_absent_students(spark, root, k=20).collect()
    slack = 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert len(got) == min(20, len(counts))
    assert len({r["student_id"] for r in got}) == len(got)
    for r in got:
        assert abs(r["absences"] - counts[r["student_id"]]) <= slack
        assert counts[r["student_id"]] >= kth - slack


def test_repeated_records_are_found_with_one_shuffle(spark):
    schema = "id long, course_time_id long, student_id long, status int, absence_count int"
    # made up for the test
    records = spark.createDataFrame([(1, 1, 7, None, 0), (1, 1, 7, None, 0), (2, 1, 7, 1, 0), (3, 1, 8, 1, 0),
                                     (4, 2, 7, 0, 0), (5, 2, 7, 0, 0)], schema)
    found = quality.build_duplicate_attendance_records(records)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan
    assert rows(found) == [(1, 7, 3, 2, 2), (2, 7, 2, 2, 1)]


def test_daily_summary_of_many_records_takes_more_tasks(spark, monkeypatch):
    root = folder("sf0.001")
    usual = rows(quality.attendance_daily_summary(spark, root))
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 100)
    many = quality.attendance_daily_summary(spark, root)
    assert many._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
    assert rows(many) == usual


def test_summary_stream_of_many_records_takes_more_tasks(spark, monkeypatch):
    root = folder("sf0.001")
    monkeypatch.setattr(spread, "ROWS_IN_TASK", 100)
    job = AttendanceSummaryStream(spark, read_table(spark, root, "course_times_tbl"), fresh_folder(spark, "test-state"))
    job.process(read_table(spark, root, "course_time_students_tbl"), 0)
    found = job.current()
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == rows(quality.attendance_daily_summary(spark, root))
