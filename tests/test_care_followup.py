"""Follow-up jobs against daily reports computed one by one, and small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from rollbook.functions.clock import RunClock
from rollbook.plans import absence, backfill, calls, care, care_gaps, rolls
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import SCHEMAS, SchoolTables
from tests.conftest import duck, folder, rows

MARCH = dt.date(2024, 3, 1)
NOON = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def school(spark, groups=(), users=(), members=(), sessions=(), attendance=()) -> SchoolTables:
    """Tables made up for the test. Groups are (id, type, start day); sessions (id, group, day in March)."""
    def table(name, data):
        return spark.createDataFrame(list(data), SCHEMAS[name])
    return SchoolTables(
        groups=table("community_groups", [(g, "G", kind, "N5", 1, 1, "", start, NOON) for g, kind, start in groups]),
        users=table("users", users), memberships=table("community_group_users", members),
        sessions=table("course_times_tbl", [(i, g, dt.date(2024, 3, day)) for i, g, day in sessions]),
        attendance=table("course_time_students_tbl", [(i, s, u, status, None) for i, s, u, status in attendance]))


def test_two_sessions_on_one_day_miss_a_milestone(spark):
    # matgoc is due at 3 and at 8 sessions
    days = {1: [1, 2, 2 + 1, 4],        # 3 sessions from the 3rd on: shown
            2: [1, 2, 4, 4],            # 2, then 4: missed on the 4th
            3: [1, 2, 3, 4],            # as the first, but started on the 4th: its report never showed 3
            4: [1, 2, 3]}               # at 3 on the run day: not past it
    sessions = [(10 * g + i, g, d) for g, ds in days.items() for i, d in enumerate(ds)]
    start = {3: dt.date(2024, 3, 4)}
    tables = school(spark, groups=[(g, "matgoc", start.get(g, MARCH)) for g in days], users=[(1, 0)],
                    members=[(g, 1) for g in days], sessions=sessions)
    got = care_gaps.build_missed_care_milestones(tables, RunClock.at("2024-03-06 10:00:00")).orderBy("group_id").collect()
    assert [(r.group_id, r.session_count, r.care_stage, r.missed_on.day) for r in got] == [(2, 4, 1, 4), (3, 4, 1, 4)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_missed_milestones_equal_a_search_through_earlier_reports(spark, data):
    root = folder(data)
    clock = RunClock.at(None)
    shown = {(r[0], r[1]) for r in duck(root).execute(f"""
        WITH day AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2024-03-15', INTERVAL 1 DAY) t(d)),
        count AS (SELECT g.id AS group_id, g.type, d, count(*) AS session_count
                  FROM community_groups g, day, course_times_tbl s
                  WHERE g.start_date BETWEEN DATE '2024-01-01' AND d AND s.group_id = g.id AND s.date_attendance <= d GROUP BY ALL)
        SELECT DISTINCT group_id, {care.CARE_STAGE_CASE_SQL} FROM count""").fetchall()}
    expected = {(r.group_id, stage) for r in care.care_report(spark, root).collect()
                for (kind, stage), top in care_gaps.stage_tops().items()
                if kind == r.type and top < r.session_count and (r.group_id, stage) not in shown}
    got = care_gaps.build_missed_care_milestones(SchoolTables.read(spark, root), clock).collect()
    assert {(r.group_id, r.care_stage) for r in got} == expected and len(got) == len(expected)


def test_rolls_count_each_member_once(spark):
    tables = school(
        spark, groups=[(1, "vip1", MARCH)], users=[(1, 0), (2, 0), (3, 2), (9, 1)],
        members=[(1, 1), (1, 1), (1, 2), (1, 3), (1, 9)],                # a repeated row and a tester
        sessions=[(10, 1, 2), (11, 1, 3), (12, 1, 4), (13, 1, 6)],       # the last one is on the run day
        attendance=[(1, 10, 1, 0), (1, 10, 1, 0), (2, 10, 1, None), (3, 10, 2, None), (4, 10, 8, 1),   # 8 is no member
                    (5, 11, 1, 1), (6, 11, 2, 3), (7, 11, 3, 0)])
    got = rolls.build_incomplete_class_rolls(tables, RunClock.at("2024-03-06 10:00:00")).orderBy("session_id").collect()
    assert [(r.session_id, r.members, r.marked, r.unmarked, r.no_record) for r in got] == [(10, 3, 1, 1, 1), (12, 3, 0, 0, 3)]


def test_sessions_are_numbered_by_date_then_id(spark):
    tables = school(
        spark, groups=[(1, "matgoc", MARCH), (2, "matgoc", MARCH)], users=[(1, 0), (9, 1)],
        sessions=[(12, 1, 2), (11, 1, 2), (10, 1, 5), (13, 1, 6), (20, 2, 1), (30, 7, 1)],   # group 7 is unknown
        attendance=[(1, 11, 1, 1), (2, 10, 1, 1), (3, 10, 1, None), (4, 13, 9, 1), (5, 20, 1, 0), (6, 30, 1, 1)])
    got = rolls.build_attendance_by_session_number(tables, RunClock.at("2024-03-06 10:00:00")).orderBy("session_no").collect()
    assert [tuple(r) for r in got] == [("matgoc", 1, 2, 2, 1, 0.5, 0), ("matgoc", 3, 1, 2, 1, 0.5, 1)]


def test_care_history_holds_every_days_report(spark):
    root, path = folder("odd"), fresh_folder(spark, "test-care-history")
    first, last = "2024-03-12", "2024-03-15"
    got = backfill.care_report_history(spark, root, first, last, history_path=path)
    days = [dt.date(2024, 3, d) for d in range(12, 16)]
    expected = sorted(((day, *r) for day in days for r in rows(care.care_report(spark, root, f"{day} 10:00:00"))), key=repr)
    assert rows(got) == expected and expected
    again = backfill.care_report_history(spark, root, last, last, history_path=path)      # a day run again is appended
    assert again.count() == len(expected) + sum(r[0] == days[-1] for r in expected)


def test_followup_outcomes_equal_the_marks_after_each_call(spark):
    root = folder("odd")
    got = rows(backfill.absence_followup_outcomes(spark, root, "2024-03-05", "2024-03-08"))
    marks = [r for r in absence.all_marks(spark, root).where("date_attendance BETWEEN '2024-03-05' AND '2024-03-16'").collect()]
    expected = []
    for day in (dt.date(2024, 3, d) for d in range(5, 9)):
        for case in absence.new_absence_cases(spark, root, f"{day} 10:00:00").collect():
            after = [m for m in marks if (m.group_id, m.student_id) == (case.group_id, case.student_id)
                     and 1 <= (m.date_attendance - day).days <= 7]
            came = [m.date_attendance for m in after if m.status == 1]
            expected.append((day, case.group_id, case.student_id, case.continuous_missing_count, len(after), bool(came), min(came, default=None)))
    assert got == sorted(expected, key=repr) and expected


def test_return_rates_follow_runs_across_blocks(spark):
    # statuses in order of record id; None is an absence too
    marks = {(1, 1): [0, 0, 1, None, 0, 0], (1, 2): [1, 0, 1], (1, 9): [0, 0], (2, 1): [0]}
    sessions = [(g, g, 1) for g in (1, 2)]
    attendance = [(10 * u + i, g, u, status) for (g, u), found in marks.items() for i, status in enumerate(found)]
    tables = school(spark, groups=[(1, "vip1", MARCH), (2, None, MARCH)], users=[(1, 0), (2, 0), (9, 1)],
                    sessions=sessions, attendance=attendance)
    expected = rows(spark.createDataFrame(
        [("vip1", 1, 3, 1, 2, 0, 1 / 3), ("vip1", 2, 2, 1, 1, 0, 0.5), ("vip1", 3, 1, 0, 0, 1, None), (None, 1, 1, 0, 0, 1, None)],
        "type string, missed long, reached long, returned long, continued long, pending long, return_rate double"))
    for span in (1, 2, 1 << 24):
        assert rows(calls.build_return_rates(tables, RunClock.at("2024-03-06 10:00:00"), span)) == expected
