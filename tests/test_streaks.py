"""The trailing-run operator and the absence streak rules, on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.operators.streaks import trailing_run
from rollbook.plans import absence, backfill
from rollbook.plans.absence import build_absence_streaks, build_running_presence_count

D = dt.date(2024, 3, 15)
CLOCK = RunClock.at("2024-03-15 10:00:00")
ATT = "id long, course_time_id long, student_id long, status int, absence_count int"
SES = "id long, group_id long, date_attendance date"


def day(n: int) -> dt.date:
    return D - dt.timedelta(days=n)


def streaks(spark, attendance, sessions, lag=0):
    a = spark.createDataFrame(attendance, ATT)
    s = spark.createDataFrame(sessions, SES)
    out = build_absence_streaks(a, s, CLOCK, lag_days=lag).collect()
    return {(r.group_id, r.student_id): (r.date_attendance, r.continuous_missing_count) for r in out}


def test_current_run_not_longest(spark):
    sessions = [(i, 1, day(10 - i)) for i in range(11)]
    # absences, a presence, then three absences up to today
    status = [0, 0, 0, 0, 0, 1, 0, 0, 2, None, 0]
    att = [(100 + i, i, 7, st_, None) for i, st_ in enumerate(status)]
    assert streaks(spark, att, sessions) == {(1, 7): (D, 5)}


def test_presence_on_latest_record_removes_student(spark):
    sessions = [(i, 1, day(5 - i)) for i in range(6)]
    att = [(100 + i, i, 7, 0, None) for i in range(5)] + [(200, 5, 7, 1, None)]
    assert streaks(spark, att, sessions) == {}


def test_latest_means_highest_id_not_latest_date(spark):
    sessions = [(i, 1, day(6 - i)) for i in range(7)]
    # the presence for the oldest session is entered last, so it ends every earlier absence
    att = [(100 + i, i, 7, 0, None) for i in range(1, 7)] + [(900, 0, 7, 1, None)]
    assert streaks(spark, att, sessions) == {}


def test_null_and_other_statuses_are_absences(spark):
    sessions = [(i, 1, day(2 - i)) for i in range(3)]
    att = [(100, 0, 7, None, None), (101, 1, 7, 2, None), (102, 2, 7, 3, None)]
    assert streaks(spark, att, sessions) == {(1, 7): (D, 3)}


def test_duplicates_count_twice_and_missing_sessions_neither_extend_nor_break(spark):
    sessions = [(0, 1, day(3)), (1, 1, day(2)), (2, 1, day(1)), (3, 1, day(0))]
    att = [(100, 0, 7, 0, None), (100, 0, 7, 0, None), (103, 3, 7, 0, None)]
    assert streaks(spark, att, sessions) == {(1, 7): (D, 3)}


def test_group_must_meet_today_and_student_must_be_marked_today_anywhere(spark):
    sessions = [(0, 1, day(3)), (1, 1, day(2)), (2, 1, day(1)), (3, 1, day(0)),
                (10, 2, day(3)), (11, 2, day(2)), (12, 2, day(1)),   # group 2: no session today
                (20, None, day(0))]                                  # today, group unknown
    att = [(100, 0, 7, 0, None), (101, 1, 7, 0, None), (102, 2, 7, 0, None),
           (110, 10, 8, 0, None), (111, 11, 8, 0, None), (112, 12, 8, 0, None),
           # student 9: absent in group 1 but marked today only in the NULL group
           (120, 0, 9, 0, None), (121, 1, 9, 0, None), (122, 2, 9, 0, None), (123, 20, 9, 1, None)]
    got = streaks(spark, att, sessions)
    # student 7 has no mark today at all; student 8's group does not meet today
    assert got == {(1, 9): (day(1), 3)}


def test_reported_date_can_precede_anchor(spark):
    sessions = [(i, 1, day(4 - i)) for i in range(5)] + [(9, 2, day(0))]
    att = [(100 + i, i, 7, 0, None) for i in range(3)] + [(200, 9, 7, 1, None)]
    assert streaks(spark, att, sessions) == {(1, 7): (day(2), 3)}


def test_lookback_bounds(spark):
    sessions = [(0, 1, day(32)), (1, 1, day(31)), (2, 1, day(30)), (3, 1, day(0)),
                (4, 1, day(1))]
    att = [(100, 0, 7, 0, None), (101, 1, 7, 0, None), (102, 2, 7, 0, None),
           (103, 3, 7, 0, None), (104, 4, 7, 0, None)]
    # today: D-31 .. D, four marks; D-32 is outside
    assert streaks(spark, att, sessions) == {(1, 7): (D, 4)}
    # yesterday: D-31 .. D-1 with anchor D-1 holds three of them; today's record is ignored
    assert streaks(spark, att, sessions, lag=1) == {(1, 7): (day(1), 3)}


def test_running_presence_count_keeps_repeats(spark):
    sessions = [(i, 1, day(3 - i)) for i in range(4)]
    att = [(100, 0, 7, 1, None), (101, 1, 7, 0, None), (102, 2, 7, 1, None),
           (102, 2, 7, 1, None), (103, 3, 7, 0, None)]
    counts = build_running_presence_count(spark.createDataFrame(att, ATT), spark.createDataFrame(sessions, SES), CLOCK)
    got = sorted((r.id, r.presences_after) for r in counts.collect())
    assert got == [(100, 3), (101, 2), (102, 2), (102, 2), (103, 0)]


def brute_force_run(rows, min_length):
    """Plain backwards loop over each key's rows in descending order."""
    by_key = {}
    for key, order, brk, d in rows:
        by_key.setdefault(key, []).append((order, brk, d))
    out = {}
    for key, items in by_key.items():
        items.sort(key=lambda t: -t[0])
        run = []
        last_break = None
        for order, brk, d in items:
            if brk:
                last_break = order if last_break is None else max(last_break, order)
        run = [(o, d) for o, brk, d in items if last_break is None or o > last_break]
        if len(run) >= min_length:
            out[key] = (max(d for _, d in run), len(run), min(o for o, _ in run))
    return out


row = st.tuples(st.integers(0, 4), st.integers(0, 30), st.booleans(), st.integers(0, 20))


@settings(max_examples=25, deadline=None)
@given(st.lists(row, max_size=60), st.integers(1, 4), st.integers(1, 7),
       st.sampled_from([1, 4, 1 << 24]))
def test_trailing_run_matches_backwards_loop(spark, data, min_length, partitions, span):
    rows = [(k, o, b, dt.date(2024, 1, 1) + dt.timedelta(days=d)) for k, o, b, d in data]
    # rows equal in order value are copies of each other, as record ids are
    first = {}
    for k, o, b, d in rows:
        first.setdefault((k, o), (b, d))
    rows = [(k, o) + first[(k, o)] for k, o, _, _ in rows]
    df = spark.createDataFrame(rows, "k int, o int, b boolean, d date").repartition(partitions)
    got = trailing_run(df, ["k"], "o", F.col("b"), "d", min_length=min_length,
                       first_name="first", span=span).collect()
    assert {r.k: (r.last_date, r.run_length, r.first) for r in got} == brute_force_run(rows, min_length)


def scale_plan(spark, query) -> str:
    """The physical plan as it is for tables too large to broadcast."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        return query()._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def attendance_scans(plan: str) -> int:
    return sum("FileScan" in line and "course_time_id" in line for line in plan.splitlines())


def test_attendance_is_read_for_the_marks_and_for_the_students_of_the_day(spark, small):
    for query in (absence.absence_streaks_today, absence.running_presence_count, backfill.absence_backfill):
        assert attendance_scans(scale_plan(spark, lambda: query(spark, small))) == 2
    assert attendance_scans(scale_plan(spark, lambda: absence.trailing_absence_run(spark, small))) == 1


def test_no_pair_is_worked_on_where_all_marks_of_its_student_are(spark, small):
    for query in (absence.absence_streaks_today, absence.running_presence_count, backfill.absence_backfill):
        lines = scale_plan(spark, lambda: query(spark, small)).splitlines()
        windows = [i for i, line in enumerate(lines) if "Window [" in line]
        assert windows
        for i in windows:
            exchange = next(line for line in lines[i:] if "Exchange hashpartitioning(" in line)
            assert "group_id" in exchange and "student_id" in exchange


def test_closed_cases_flag_only_later_presences(spark):
    from rollbook.plans.absence import REPORT_COLUMNS, build_closed_absence_cases
    report = "group_id long, name string, date_attendance date, student_id long, continuous_missing_count long"
    before = spark.createDataFrame([
        (1, "A", day(1), 7, 3), (2, "B", day(1), 8, 4), (1, "A", day(1), 9, 3),
        (3, "C", day(2), 10, 5), (1, "A", day(1), 11, 3), (1, "A", day(1), 12, 3)], report)
    today = spark.createDataFrame([(1, "A", day(0), 9, 4)], report)
    marks = spark.createDataFrame([
        (200, 50, 7, 1, 1, day(0)),                            # came back today
        (201, 51, 8, 0, 2, day(0)),                            # still absent, group left the report
        (202, 52, 10, 1, 3, day(5)),                           # presence before the streak only
        (203, 53, 11, 1, 1, day(1)),                           # presence on the streak's own day
        (204, 54, 12, 1, 1, day(0)), (204, 54, 12, 1, 1, day(0)),  # repeated presence rows
    ], "id long, course_time_id long, student_id long, status int, group_id long, date_attendance date")
    got = {(r.group_id, r.student_id): r.came_back
           for r in build_closed_absence_cases(before, today, marks).collect()}
    assert got == {(1, 7): True, (2, 8): False, (3, 10): False, (1, 11): False, (1, 12): True}
    assert build_closed_absence_cases(before, today, marks).count() == 5
    assert build_closed_absence_cases(before, today, marks).columns == [*REPORT_COLUMNS, "came_back"]


def test_group_absence_share_counts_distinct_students(spark):
    from rollbook.plans.absence import build_group_absence_share
    active = spark.createDataFrame([(1, "A", "vip1", 1), (2, "B", "captoc", 4), (3, "C", "kaiwa", 2)],
                                   "group_id long, name string, type string, count_students long")
    report = spark.createDataFrame([
        (1, "A", day(0), 7, 3), (1, "A", day(0), 8, 3),        # two on a streak, one counted member
        (2, "B", day(0), 9, 3), (2, "B", day(0), 9, 3),        # a repeated row is one student
    ], "group_id long, name string, date_attendance date, student_id long, continuous_missing_count long")
    members = spark.createDataFrame([(1, 7), (2, 9), (2, 10), (3, 8)], "group_id long, user_id long")
    got = {r.group_id: (r.students_on_streak, r.streak_share)
           for r in build_group_absence_share(active, report, members).collect()}
    assert got == {1: (1, 1.0), 2: (1, 0.25), 3: (0, 0.0)}
