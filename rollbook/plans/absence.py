"""Absence streaks and the absence report.

A *mark* is an attendance record joined to its session, which gives it a group and a date
(records whose session does not exist are dropped). A student's current absence streak in a
group is the run of their marks after the last presence, in record-id order: the id, not the
date, decides what is latest, so a presence entered late for an old session still ends the
streak. Every status other than 1 is an absence, NULL included, and repeated records count
each time.

For an anchor day ``A`` (the run day, or the day before) only marks dated ``D-31`` through
``A`` are used, and only those whose group has a session on ``A`` and whose student has a mark
on ``A`` in any group. The two tests are independent semi-joins. Pairs with three or more
streak marks are reported, with the latest date of the streak.

Plan shape: the sessions are cut to the lookback before they are joined to the attendance
table (the largest table), so the join and everything after it only sees 32 days; runtime
filters from that small side also prune the attendance side before its shuffle. The two
semi-join sides are one day of data. The streak itself is found by the trailing-run operator,
which summarizes blocks of record ids, so a student with very many marks is no single task's work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import DAY_MICROS, DEFAULT_SINCE, RunClock, in_lookback, parse_date
from rollbook.operators.running import running_sum
from rollbook.operators.streaks import SPAN, trailing_run
from rollbook.plans.care import (ACTIVE_GROUPS_SQL, build_active_group_members, build_active_groups,
                                 build_group_headcounts)
from rollbook.sources.tables import SchoolTables, read_marks_store, read_table

STREAK_COLUMNS = ("date_attendance", "group_id", "student_id", "continuous_missing_count")
REPORT_COLUMNS = ("group_id", "name", "date_attendance", "student_id", "continuous_missing_count")

LOOKBACK_DAYS = 31
MIN_STREAK = 3


def build_marks(attendance: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attendance records with their session's group and date (records without one dropped)."""
    s = sessions.select(F.col("id").alias("course_time_id"), "group_id", "date_attendance")
    a = attendance.select("id", "course_time_id", "student_id", "status")
    return a.join(s, "course_time_id", "inner").select(
        "id", "course_time_id", "student_id", "status", "group_id", "date_attendance")


def all_marks(spark: SparkSession, root: str, marks_path: str | None = None) -> DataFrame:
    """Every mark of the whole history: the stored marks table when ``marks_path`` is given
    (it holds exactly this join), otherwise attendance joined to the sessions."""
    if marks_path:
        return read_marks_store(spark, marks_path).select(
            "id", "course_time_id", "student_id", "status", "group_id", "date_attendance")
    return build_marks(read_table(spark, root, "course_time_students_tbl"),
                       read_table(spark, root, "course_times_tbl"))


def is_presence():
    return F.col("status") == F.lit(1)


def is_absence():
    return F.coalesce(F.col("status") != F.lit(1), F.lit(True))


def lookback_sessions(sessions: DataFrame, clock: RunClock, lag_days: int = 0,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Sessions dated ``D - lookback_days`` through the anchor day ``D - lag_days``."""
    return sessions.where(in_lookback(F.col("date_attendance"), clock, lookback_days, lag_days))


def anchor_day_groups(sessions: DataFrame, clock: RunClock, lag_days: int = 0) -> DataFrame:
    """Distinct groups with a session on the anchor day ``D - lag_days``."""
    anchor = clock.date(lag_days)
    return sessions.where((F.col("date_attendance") == anchor)
                          & F.col("group_id").isNotNull()).select("group_id").distinct()


def anchor_day_students(marks: DataFrame, clock: RunClock, lag_days: int = 0) -> DataFrame:
    """Distinct students with a mark on the anchor day, in any group."""
    anchor = clock.date(lag_days)
    return marks.where(F.col("date_attendance") == anchor).select("student_id").distinct()


def with_anchor_students(rows: DataFrame, marks: DataFrame, clock: RunClock,
                         lag_days: int = 0) -> DataFrame:
    """The rows whose student has one of ``marks`` on the anchor day, in any group.

    The test keeps or drops whole (group, student) pairs, so it is applied after the work per
    pair. Before it, the join would bring all marks of a student into one task. It is an inner
    join with distinct students because the planner moves a semi-join below that work.
    """
    return rows.join(anchor_day_students(marks, clock, lag_days), "student_id", "inner") \
        .select(*rows.columns)


def streaks_of(kept: DataFrame, min_length: int = MIN_STREAK) -> DataFrame:
    """Current absence streaks of at least ``min_length`` marks among the kept marks."""
    runs = trailing_run(kept, ["group_id", "student_id"], "id", is_presence(),
                        "date_attendance", min_length=min_length,
                        length_name="continuous_missing_count", date_name="date_attendance")
    return runs.select(*STREAK_COLUMNS)


def build_absence_streaks(attendance: DataFrame, sessions: DataFrame, clock: RunClock,
                          lag_days: int = 0, lookback_days: int = LOOKBACK_DAYS,
                          min_length: int = MIN_STREAK, marks: DataFrame | None = None) -> DataFrame:
    """Current absence streaks at anchor ``D - lag_days``.

    ``marks`` is an optional stored marks table partitioned by date; when given, the lookback
    is a partition filter on it and the attendance table is not read at all.

    Both day tests keep or drop whole (group, student) pairs, so they commute with the
    per-pair streak: the group test cuts the sessions before the marks join, and the student
    test is applied to the streaks.
    """
    if marks is None:
        marks = build_marks(attendance, lookback_sessions(sessions, clock, lag_days, lookback_days))
    else:
        marks = marks.where(in_lookback(F.col("date_attendance"), clock, lookback_days, lag_days))
    in_groups = marks.join(anchor_day_groups(sessions, clock, lag_days), "group_id", "left_semi")
    streaks = streaks_of(in_groups, min_length)
    return with_anchor_students(streaks, marks, clock, lag_days)


def build_absence_report(active: DataFrame, streaks: DataFrame, keep_all: bool = False) -> DataFrame:
    """Streaks with the active group's name; ``keep_all`` keeps streaks of inactive groups too."""
    names = active.select("group_id", "name")
    if keep_all:
        joined = streaks.join(names, "group_id", "left")
    else:
        joined = names.join(streaks, "group_id", "inner")
    return joined.select(*REPORT_COLUMNS)


def absence_report_for(tables: SchoolTables, clock: RunClock, keep_all: bool = False) -> DataFrame:
    active = build_active_groups(tables.groups, tables.users, tables.memberships, clock)
    streaks = build_absence_streaks(tables.attendance, tables.sessions, clock, marks=tables.marks)
    return build_absence_report(active, streaks, keep_all)


def build_running_presence_count(attendance: DataFrame, sessions: DataFrame, clock: RunClock,
                                 lag_days: int = 0, lookback_days: int = LOOKBACK_DAYS,
                                 span: int = SPAN) -> DataFrame:
    """Per mark the streaks are computed from, the presences of its pair at or after it in
    record-id order.

    Repeated rows share their count. A pair's marks are counted in blocks of record ids (see
    :func:`rollbook.operators.running.running_sum`), so no pair is counted in one task.
    """
    marks = build_marks(attendance, lookback_sessions(sessions, clock, lag_days, lookback_days))
    in_groups = marks.join(anchor_day_groups(sessions, clock, lag_days), "group_id", "left_semi") \
        .where("student_id IS NOT NULL") \
        .select("id", "group_id", "student_id", "status", "date_attendance")
    counted = running_sum(in_groups, ["group_id", "student_id"], block=-F.floor(F.col("id") / span),
                          order=[F.col("id").desc()], value=F.when(is_presence(), 1).otherwise(0),
                          name="presences_after", read_once=True)
    return with_anchor_students(counted, marks, clock, lag_days)


def trailing_absence_run_of(marks: DataFrame, min_length: int = MIN_STREAK) -> DataFrame:
    """Per (group, student) of ``marks``, the absence run at the end of its whole history."""
    return trailing_run(marks.where(F.col("group_id").isNotNull()), ["group_id", "student_id"],
                        "id", is_presence(), "date_attendance", min_length=min_length,
                        length_name="run_length", date_name="last_date", first_name="first_id") \
        .select("group_id", "student_id", "run_length", "last_date", "first_id")


def build_trailing_absence_run(attendance: DataFrame, sessions: DataFrame,
                               min_length: int = MIN_STREAK) -> DataFrame:
    return trailing_absence_run_of(build_marks(attendance, sessions), min_length)


def build_students_marked_on_day(attendance: DataFrame, sessions: DataFrame, day: dt.date) -> DataFrame:
    day_sessions = sessions.where(F.col("date_attendance") == F.lit(day))
    return build_marks(attendance, day_sessions).select("student_id").distinct()


# ---------------------------------------------------------------------------------------
# jobs
# ---------------------------------------------------------------------------------------

def _att_sessions(spark: SparkSession, root: str):
    return (read_table(spark, root, "course_time_students_tbl"),
            read_table(spark, root, "course_times_tbl"))


def absence_streaks_today(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Current absence streaks of three or more marks, anchored on the run day."""
    a, s = _att_sessions(spark, root)
    return build_absence_streaks(a, s, RunClock.at(as_of), lag_days=0)


def absence_streaks_yesterday(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The same streak query anchored one day earlier, as run by hand for a missed day."""
    a, s = _att_sessions(spark, root)
    return build_absence_streaks(a, s, RunClock.at(as_of), lag_days=1)


def absence_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The published absence report: today's streaks in active groups, with the group name."""
    return absence_report_for(SchoolTables.read(spark, root), RunClock.at(as_of))


def absence_report_all(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Today's streaks with the group name, inactive groups included."""
    return absence_report_for(SchoolTables.read(spark, root), RunClock.at(as_of), keep_all=True)


def running_presence_count(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per lookback mark, the presences of its student in that group at or after it in entry order."""
    a, s = _att_sessions(spark, root)
    return build_running_presence_count(a, s, RunClock.at(as_of))


def trailing_absence_run(spark: SparkSession, root: str, min_length: int = MIN_STREAK,
                         marks_path: str | None = None) -> DataFrame:
    """The current absence run at the end of every pair's whole history, without date window."""
    return trailing_absence_run_of(all_marks(spark, root, marks_path), min_length)


def students_marked_on_day(spark: SparkSession, root: str, day="2024-03-15") -> DataFrame:
    """Students with any attendance record on the run day, in any group."""
    a, s = _att_sessions(spark, root)
    return build_students_marked_on_day(a, s, parse_date(day))


def inactive_group_streaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Today's streaks that the published report leaves out because their group is not active."""
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    active = build_active_groups(t.groups, t.users, t.memberships, clock)
    streaks = build_absence_streaks(t.attendance, t.sessions, clock)
    outside = streaks.join(active.select("group_id"), "group_id", "left_anti")
    known = t.groups.select(F.col("id").alias("group_id"), F.lit(True).alias("group_exists"))
    return outside.join(known, "group_id", "left").select(
        *STREAK_COLUMNS, F.coalesce("group_exists", F.lit(False)).alias("group_exists"))


def new_absence_cases(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Report entries that were not in the previous day's report, for follow-up calls."""
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    today = absence_report_for(t, clock)
    before = absence_report_for(t, clock.minus_days(1)).select("group_id", "student_id")
    return today.join(before, ["group_id", "student_id"], "left_anti").select(*REPORT_COLUMNS)


def build_closed_absence_cases(before: DataFrame, today: DataFrame, marks: DataFrame) -> DataFrame:
    """Entries of the earlier report missing from today's, with ``came_back``: whether the
    pair has a presence dated after the earlier streak's last date, up to today's marks."""
    gone = before.join(today.select("group_id", "student_id"), ["group_id", "student_id"], "left_anti")
    presences = marks.where(is_presence()).select("group_id", "student_id",
                                                  F.col("date_attendance").alias("_present_on"))
    came_back = gone.join(presences, ["group_id", "student_id"], "inner") \
        .where(F.col("_present_on") > F.col("date_attendance")) \
        .select("group_id", "student_id").distinct().withColumn("came_back", F.lit(True))
    return gone.join(came_back, ["group_id", "student_id"], "left").select(
        *REPORT_COLUMNS, F.coalesce("came_back", F.lit(False)).alias("came_back"))


def build_previous_meeting_report(tables: SchoolTables, clock: RunClock) -> DataFrame:
    """For every group that meets on the run day, its absence report of its previous meeting day.

    Few groups meet on two days in a row, so each group has its own earlier day, at most
    ``LOOKBACK_DAYS`` back. The rules are those of the daily report on that day at the same time.
    """
    earlier = tables.sessions.where(in_lookback(F.col("date_attendance"), clock, 2 * LOOKBACK_DAYS, 1))
    previous = earlier.where(F.col("date_attendance") >= clock.date(LOOKBACK_DAYS)) \
        .join(anchor_day_groups(tables.sessions, clock), "group_id", "left_semi") \
        .groupBy("group_id").agg(F.max("date_attendance").alias("_met"))
    kept = earlier.join(previous, "group_id").where(
        F.col("date_attendance").between(F.date_sub("_met", LOOKBACK_DAYS), F.col("_met"))).drop("_met")
    streaks = streaks_of(build_marks(tables.attendance, kept))

    days = previous.select(F.col("_met").alias("date_attendance")).distinct()
    marked = build_marks(tables.attendance, earlier.join(days, "date_attendance", "left_semi")) \
        .select("student_id", F.col("date_attendance").alias("_met")).distinct()
    time_before = F.datediff(clock.date(), "_met").cast("long") * DAY_MICROS
    active = tables.groups.withColumnRenamed("id", "group_id").join(previous, "group_id") \
        .where(F.col("start_date").between(F.lit(DEFAULT_SINCE), F.col("_met"))
               & (F.unix_micros("expired_at") >= F.lit(clock.micros) - time_before)) \
        .join(build_group_headcounts(tables.users, tables.memberships), "group_id", "left_semi")
    return streaks.join(active.select("group_id", "name", "_met"), "group_id") \
        .join(marked, ["student_id", "_met"]).select(*REPORT_COLUMNS)


def closed_absence_cases(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Report entries of each group's previous meeting that are gone today, and whether the student came back.

    Only groups that meet on the run day are looked at, since no other can be in today's report. The
    care team closes these follow-ups: ``came_back`` is true when the student has a presence in that
    group dated after the streak's last date and no later than the run day. Otherwise the entry left
    for another reason: the student has no mark today, or the group expired.
    """
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    marks = build_marks(t.attendance, lookback_sessions(t.sessions, clock))
    return build_closed_absence_cases(build_previous_meeting_report(t, clock), absence_report_for(t, clock), marks)


def build_group_absence_share(active: DataFrame, report: DataFrame, members: DataFrame) -> DataFrame:
    """Per active group: counted headcount, how many of its ``members`` are on a current streak, and
    their share."""
    counted = members.select("group_id", F.col("user_id").alias("student_id"))
    on_streak = report.join(counted, ["group_id", "student_id"], "left_semi").groupBy("group_id").agg(F.countDistinct("student_id").alias("students_on_streak"))
    joined = active.select("group_id", "name", "type", "count_students") \
        .join(on_streak, "group_id", "left")
    n = F.coalesce("students_on_streak", F.lit(0).cast("long"))
    return joined.select("group_id", "name", "type", "count_students", n.alias("students_on_streak"),
                         (n.cast("double") / F.col("count_students")).alias("streak_share"))


def group_absence_share(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per active group, how many of its counted students are on a current absence streak.

    Classes where a large share of students stop coming are a teaching or schedule problem
    rather than a set of individual cases, and the care team handles them as one. Testers and
    students who are not members are left out of both numbers, so the share is at most 1.
    """
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    active = build_active_groups(t.groups, t.users, t.memberships, clock)
    streaks = build_absence_streaks(t.attendance, t.sessions, clock, marks=t.marks)
    return build_group_absence_share(active, build_absence_report(active, streaks),
                                     build_active_group_members(active, t.users, t.memberships))


def streak_length_distribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How many of today's streaks have each length."""
    return absence_streaks_today(spark, root, as_of).groupBy("continuous_missing_count").agg(
        F.count(F.lit(1)).alias("streaks"), F.countDistinct("student_id").alias("students"))


def multi_group_absentees(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Students on a current streak in two or more groups at once."""
    per_student = absence_streaks_today(spark, root, as_of).groupBy("student_id").agg(
        F.countDistinct("group_id").alias("groups"),
        F.sum("continuous_missing_count").cast("long").alias("total_missing"),
        F.max("date_attendance").alias("latest"))
    return per_student.where(F.col("groups") >= 2)


def tester_streaks(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Today's streaks of test or unflagged accounts, which the report does not filter out."""
    a, s = _att_sessions(spark, root)
    streaks = build_absence_streaks(a, s, RunClock.at(as_of))
    users = read_table(spark, root, "users").select(F.col("id").alias("student_id"), "is_tester",
                                                    F.lit(True).alias("_known"))
    joined = streaks.join(users, "student_id", "left")
    account = F.when(F.col("_known").isNull(), "missing") \
        .when(F.col("is_tester").isNull(), "unflagged") \
        .when(F.col("is_tester") == 1, "tester")
    return joined.withColumn("account", account).where(F.col("account").isNotNull()) \
        .select(*STREAK_COLUMNS, "account")


# ---------------------------------------------------------------------------------------
# oracle SQL for the default run instant (NOT EXISTS instead of a window)
# ---------------------------------------------------------------------------------------

def absence_streaks_sql(lag_days: int = 0, day: str = "2024-03-15") -> str:
    d = dt.date.fromisoformat(day)
    anchor = f"DATE '{d - dt.timedelta(days=lag_days)}'"
    low = f"DATE '{d - dt.timedelta(days=LOOKBACK_DAYS)}'"
    return f"""
WITH marks AS (
  SELECT a.id, s.group_id, a.student_id, a.status, s.date_attendance AS d
  FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
  WHERE s.date_attendance BETWEEN {low} AND {anchor}
), kept AS (
  SELECT * FROM marks x
  WHERE x.group_id IN (SELECT group_id FROM course_times_tbl
                       WHERE group_id IS NOT NULL AND date_attendance = {anchor})
    AND x.student_id IN (SELECT student_id FROM marks WHERE d = {anchor})
)
SELECT max(d) AS date_attendance, group_id, student_id, count(*) AS continuous_missing_count
FROM kept x
WHERE NOT EXISTS (SELECT 1 FROM kept p WHERE p.group_id = x.group_id
                  AND p.student_id = x.student_id AND p.status = 1 AND p.id >= x.id)
GROUP BY group_id, student_id
HAVING count(*) >= 3
"""


def absence_report_sql(day: str = "2024-03-15", instant: str = "2024-03-15 10:00:00",
                       keep_all: bool = False) -> str:
    from rollbook.plans.care import active_groups_sql
    join = "LEFT JOIN" if keep_all else "JOIN"
    return f"""
WITH a AS ({active_groups_sql(day, instant)}), k AS ({absence_streaks_sql(0, day)})
SELECT k.group_id, a.name, k.date_attendance, k.student_id, k.continuous_missing_count
FROM k {join} a ON a.group_id = k.group_id
"""


ABSENCE_STREAKS_TODAY_SQL = absence_streaks_sql(0)
ABSENCE_STREAKS_YESTERDAY_SQL = absence_streaks_sql(1)
ABSENCE_REPORT_SQL = absence_report_sql()
ABSENCE_REPORT_ALL_SQL = absence_report_sql(keep_all=True)

_MARKS_SQL = """SELECT a.id, a.course_time_id, a.student_id, a.status, s.group_id, s.date_attendance
FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id"""

TRAILING_ABSENCE_RUN_SQL = f"""
WITH m AS ({_MARKS_SQL} WHERE s.group_id IS NOT NULL)
SELECT group_id, student_id, count(*) AS run_length, max(date_attendance) AS last_date,
       min(id) AS first_id
FROM m x
WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.group_id = x.group_id AND p.student_id = x.student_id
                  AND p.status = 1 AND p.id >= x.id)
GROUP BY group_id, student_id HAVING count(*) >= 3
"""

RUNNING_PRESENCE_COUNT_SQL = """
WITH marks AS (
  SELECT a.id, s.group_id, a.student_id, a.status, s.date_attendance
  FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
  WHERE s.date_attendance BETWEEN DATE '2024-02-13' AND DATE '2024-03-15'
), kept AS (
  SELECT * FROM marks x
  WHERE x.group_id IN (SELECT group_id FROM course_times_tbl
                       WHERE group_id IS NOT NULL AND date_attendance = DATE '2024-03-15')
    AND x.student_id IN (SELECT student_id FROM marks WHERE date_attendance = DATE '2024-03-15')
)
SELECT x.id, x.group_id, x.student_id, x.status, x.date_attendance,
       (SELECT count(*) FROM kept p WHERE p.group_id = x.group_id AND p.student_id = x.student_id
          AND p.status = 1 AND p.id >= x.id) AS presences_after
FROM kept x
"""

STUDENTS_MARKED_ON_DAY_SQL = f"""
SELECT DISTINCT student_id FROM ({_MARKS_SQL}) m WHERE date_attendance = DATE '2024-03-15'
"""

STREAK_LENGTH_DISTRIBUTION_SQL = f"""
SELECT continuous_missing_count, count(*) AS streaks, count(DISTINCT student_id) AS students
FROM ({ABSENCE_STREAKS_TODAY_SQL}) k GROUP BY continuous_missing_count
"""

MULTI_GROUP_ABSENTEES_SQL = f"""
SELECT student_id, count(DISTINCT group_id) AS groups, sum(continuous_missing_count) AS total_missing,
       max(date_attendance) AS latest
FROM ({ABSENCE_STREAKS_TODAY_SQL}) k GROUP BY student_id HAVING count(DISTINCT group_id) >= 2
"""

TESTER_STREAKS_SQL = f"""
SELECT k.*, CASE WHEN u.id IS NULL THEN 'missing' WHEN u.is_tester IS NULL THEN 'unflagged'
                 ELSE 'tester' END AS account
FROM ({ABSENCE_STREAKS_TODAY_SQL}) k LEFT JOIN users u ON u.id = k.student_id
WHERE u.id IS NULL OR u.is_tester IS NULL OR u.is_tester = 1
"""


def _inactive_sql() -> str:
    from rollbook.plans.care import ACTIVE_GROUPS_SQL
    return f"""
SELECT k.*, EXISTS (SELECT 1 FROM community_groups g WHERE g.id = k.group_id) AS group_exists
FROM ({ABSENCE_STREAKS_TODAY_SQL}) k
WHERE k.group_id NOT IN (SELECT group_id FROM ({ACTIVE_GROUPS_SQL}) a)
"""


INACTIVE_GROUP_STREAKS_SQL = _inactive_sql()

NEW_ABSENCE_CASES_SQL = f"""
WITH today AS ({ABSENCE_REPORT_SQL}),
     before AS ({absence_report_sql("2024-03-14", "2024-03-14 10:00:00")})
SELECT * FROM today t
WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.group_id = t.group_id AND b.student_id = t.student_id)
"""

CLOSED_ABSENCE_CASES_SQL = f"""
WITH today AS ({ABSENCE_REPORT_SQL}),
     mark AS (SELECT a.id, s.group_id, a.student_id, a.status, s.date_attendance AS day
              FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id),
     met AS (SELECT group_id, max(date_attendance) FILTER (date_attendance < DATE '2024-03-15') AS met FROM course_times_tbl
             WHERE date_attendance BETWEEN DATE '2024-02-13' AND DATE '2024-03-15'
             GROUP BY group_id HAVING max(date_attendance) = DATE '2024-03-15'),
     seen AS (SELECT mark.*, met, max(CASE WHEN status = 1 THEN id END) OVER (PARTITION BY group_id, student_id) AS last_present
              FROM mark JOIN met USING (group_id) WHERE day BETWEEN met - 31 AND met),
     before AS (
         SELECT group_id, name, max(day) AS date_attendance, student_id, count(*) AS continuous_missing_count
         FROM seen JOIN community_groups g ON g.id = group_id
         WHERE (last_present IS NULL OR seen.id > last_present)
           AND start_date BETWEEN DATE '2024-01-01' AND met
           AND expired_at >= TIMESTAMPTZ '2024-03-15 10:00:00+00' - to_days(CAST(DATE '2024-03-15' - met AS INTEGER))
           AND group_id IN (SELECT m.group_id FROM community_group_users m JOIN users u ON u.id = m.user_id WHERE u.is_tester <> 1)
           AND (student_id, met) IN (SELECT student_id, day FROM mark)
         GROUP BY group_id, name, student_id HAVING count(*) >= 3)
SELECT b.*, EXISTS (SELECT 1 FROM mark m WHERE m.group_id = b.group_id AND m.student_id = b.student_id AND m.status = 1
                      AND m.day > b.date_attendance AND m.day <= DATE '2024-03-15') AS came_back
FROM before b WHERE (group_id, student_id) NOT IN (SELECT group_id, student_id FROM today)
"""

GROUP_ABSENCE_SHARE_SQL = f"""
WITH a AS ({ACTIVE_GROUPS_SQL}), r AS ({ABSENCE_REPORT_SQL}),
     n AS (SELECT group_id, count(DISTINCT student_id) AS students_on_streak FROM r
           WHERE (group_id, student_id) IN (SELECT m.group_id, m.user_id FROM community_group_users m
                                            JOIN users u ON u.id = m.user_id WHERE u.is_tester <> 1)
           GROUP BY group_id)
SELECT a.group_id, a.name, a.type, a.count_students, coalesce(n.students_on_streak, 0) AS students_on_streak,
       coalesce(n.students_on_streak, 0) / a.count_students AS streak_share
FROM a LEFT JOIN n USING (group_id)
"""
