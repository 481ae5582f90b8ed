"""The care report and the group-side reports around it.

* ``active_groups``: groups started since 2024-01-01 and not expired at the run instant,
  with their count of counted (non-tester) members; groups without one are left out.
* ``session_counts``: sessions per group dated through the run day, no lower bound.
* ``care_report``: active groups with their session count and care milestone.

Both aggregates are computed before they are joined to the groups, so the joins see one
row per group. All joins are equi-joins; adaptive execution picks broadcast or
sort-merge from runtime sizes, and splits skewed keys (the shared QA account is a member of
many groups).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.casts import strict_long
from rollbook.functions.clock import (DEFAULT_SINCE, RunClock, dated_through, not_expired,
                                      parse_date, started_between, utc_date)
from rollbook.functions.milestones import care_stage
from rollbook.operators.ordering import global_row_number
from rollbook.sources.tables import SchoolTables, read_table

ACTIVE_GROUP_COLUMNS = ("group_id", "name", "type", "vip_level", "vip_session", "shift_type",
                        "shift_time", "start_date", "expired_date", "count_students")
CARE_REPORT_COLUMNS = ACTIVE_GROUP_COLUMNS + ("session_count", "care_stage")


# ---------------------------------------------------------------------------------------
# builders: DataFrames in, DataFrame out
# ---------------------------------------------------------------------------------------

def counted_users(users: DataFrame) -> DataFrame:
    """Accounts that count as members: ``is_tester`` neither 1 nor NULL."""
    return users.where(F.col("is_tester") != 1).select(
        F.col("id").alias("user_id"), "is_tester")


def build_group_headcounts(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """Counted membership rows per group (repeats count; rows without a user count nothing)."""
    members = memberships.select("group_id", "user_id").join(
        counted_users(users).select("user_id"), "user_id", "inner")
    return members.groupBy("group_id").agg(F.count(F.lit(1)).alias("count_students"))


def build_active_groups(groups: DataFrame, users: DataFrame, memberships: DataFrame,
                        clock: RunClock, since: dt.date = DEFAULT_SINCE,
                        headcounts: DataFrame | None = None) -> DataFrame:
    """``headcounts`` are those of :func:`build_group_headcounts`, if they are stored already."""
    live = groups.where(started_between(F.col("start_date"), since, clock)
                        & not_expired(F.col("expired_at"), clock))
    heads = build_group_headcounts(users, memberships) if headcounts is None else headcounts
    joined = live.join(heads, live["id"] == heads["group_id"], "inner")
    return joined.select(
        live["id"].alias("group_id"), "name", "type", "vip_level", "vip_session",
        "shift_type", "shift_time", "start_date",
        utc_date(F.col("expired_at")).alias("expired_date"), "count_students")


def build_session_counts(sessions: DataFrame, clock: RunClock) -> DataFrame:
    rows = sessions.where((F.col("group_id") > 0) & dated_through(F.col("date_attendance"), clock))
    return rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("session_count"))


def build_session_days(sessions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Number of ``sessions`` per group and day through ``last``, all days before ``first`` as one.

    It holds all that the reports of run days from ``first`` through ``last`` need of the sessions,
    in far fewer rows.
    """
    day = F.greatest("date_attendance", F.lit(first - dt.timedelta(days=1))).alias("date_attendance")
    return sessions.where(F.col("group_id").isNotNull() & (F.col("date_attendance") <= F.lit(last))) \
        .groupBy("group_id", day).agg(F.count(F.lit(1)).alias("sessions"))


def session_counts_of_days(session_days: DataFrame, clock: RunClock) -> DataFrame:
    """The counts of :func:`build_session_counts`, added up from :func:`build_session_days`."""
    rows = session_days.where((F.col("group_id") > 0) & dated_through(F.col("date_attendance"), clock))
    return rows.groupBy("group_id").agg(F.sum("sessions").alias("session_count"))


def build_care_report(active: DataFrame, counts: DataFrame) -> DataFrame:
    report = active.join(counts, "group_id", "inner")
    report = report.withColumns({
        "vip_session": strict_long(F.col("vip_session")),
        "count_students": strict_long(F.col("count_students")),
        "session_count": strict_long(F.col("session_count")),
    })
    return report.select(*ACTIVE_GROUP_COLUMNS, "session_count",
                         care_stage("type", "session_count").alias("care_stage"))


def care_report_for(tables: SchoolTables, clock: RunClock) -> DataFrame:
    active = build_active_groups(tables.groups, tables.users, tables.memberships, clock)
    return build_care_report(active, build_session_counts(tables.sessions, clock))


def build_groups_without_sessions(active: DataFrame, counts: DataFrame) -> DataFrame:
    return active.join(counts.select("group_id"), "group_id", "left_anti")


def build_care_stage_counts(report: DataFrame) -> DataFrame:
    return report.groupBy("type", "care_stage").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("count_students").cast("long").alias("students"))


def build_care_stage_entries(today: DataFrame, yesterday: DataFrame) -> DataFrame:
    prev = yesterday.select("group_id", F.col("care_stage").alias("previous_stage"))
    joined = today.where(F.col("care_stage") > 0).join(prev, "group_id", "left")
    changed = F.col("previous_stage").isNull() | (F.col("previous_stage") != F.col("care_stage"))
    return joined.where(changed).select("group_id", "type", "session_count", "care_stage",
                                        "previous_stage")


def build_care_worklist(report: DataFrame, stage: int = 1) -> DataFrame:
    """Rows of one stage numbered by type, level, progress and id (NULLs first).

    Strings compare by code point (binary collation). The numbering is distributed (see
    :func:`rollbook.operators.ordering.global_row_number`), and the result is sorted by it.
    """
    due = report.where(F.col("care_stage") == F.lit(stage))
    order = [F.col("type").asc_nulls_first(), F.col("vip_level").asc_nulls_first(),
             F.col("session_count").asc_nulls_first(), F.col("group_id").asc_nulls_first()]
    return global_row_number(due, order).orderBy("row_no")


def build_report_preview(report: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows by group id; ``orderBy`` + ``limit`` plans as a top-k, not a sort."""
    return report.select("group_id", "name", "type", "session_count", "care_stage") \
        .orderBy("group_id").limit(rows)


def build_milestone_all_groups(groups: DataFrame, counts: DataFrame) -> DataFrame:
    g = groups.select(F.col("id").alias("group_id"), "type")
    return counts.join(g, "group_id", "inner").select(
        "group_id", "type", "session_count", care_stage("type", "session_count").alias("care_stage"))


def build_active_group_members(active: DataFrame, users: DataFrame,
                               memberships: DataFrame) -> DataFrame:
    pairs = memberships.groupBy("group_id", "user_id").agg(F.count(F.lit(1)).alias("copies"))
    pairs = pairs.join(active.select("group_id"), "group_id", "left_semi")
    return pairs.join(counted_users(users), "user_id", "inner").select(
        "group_id", "user_id", "is_tester", "copies")


def build_groups_meeting_on_day(sessions: DataFrame, day: dt.date) -> DataFrame:
    return sessions.where((F.col("date_attendance") == F.lit(day)) & F.col("group_id").isNotNull()) \
        .select("group_id").distinct()


def daily_session_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per (group, day) for groups above 0, with the running total through each day.

    The running total is a window per group over at most one row per day, so its size is
    bounded by the calendar, not by how many rows a group has.
    """
    daily = sessions.where(F.col("group_id") > 0).groupBy("group_id", "date_attendance") \
        .agg(F.count(F.lit(1)).alias("sessions_on_day"))
    w = Window.partitionBy("group_id").orderBy("date_attendance") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("session_count", F.sum("sessions_on_day").over(w).cast("long"))


def build_upcoming_care_milestones(active: DataFrame, sessions: DataFrame,
                                   clock: RunClock) -> DataFrame:
    counts = daily_session_counts(sessions.join(active.select("group_id"), "group_id", "left_semi"))
    later = counts.where(F.col("date_attendance") > clock.date()) \
        .join(active.select("group_id", "type"), "group_id", "inner") \
        .withColumn("care_stage", care_stage("type", "session_count")) \
        .where(F.col("care_stage") > 0)
    first = later.groupBy("group_id", "type").agg(
        F.min(F.struct("date_attendance", "session_count", "care_stage")).alias("m"))
    return first.select("group_id", "type", F.col("m.date_attendance").alias("stage_date"),
                        F.col("m.session_count").alias("session_count"),
                        F.col("m.care_stage").alias("care_stage"))


# ---------------------------------------------------------------------------------------
# jobs: (spark, folder of tables, parameters) -> DataFrame
# ---------------------------------------------------------------------------------------

def group_headcounts(spark: SparkSession, root: str) -> DataFrame:
    """Counted (non-tester) member rows of every group that has any, active or not."""
    return build_group_headcounts(read_table(spark, root, "users"),
                                  read_table(spark, root, "community_group_users"))


def active_groups(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Groups active at the run instant, with their counted headcount."""
    t = SchoolTables.read(spark, root)
    return build_active_groups(t.groups, t.users, t.memberships, RunClock.at(as_of))


def session_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Sessions per valid group dated on or before the run day."""
    return build_session_counts(read_table(spark, root, "course_times_tbl"), RunClock.at(as_of))


def care_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The care report: active groups with session count and customer-care milestone."""
    return care_report_for(SchoolTables.read(spark, root), RunClock.at(as_of))


def groups_without_sessions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active groups left out of the care report because they have no session through the run day."""
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    active = build_active_groups(t.groups, t.users, t.memberships, clock)
    return build_groups_without_sessions(active, build_session_counts(t.sessions, clock))


def care_stage_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Care-report groups per product type and milestone, for a quick look at the team's load."""
    return build_care_stage_counts(care_report(spark, root, as_of))


def care_stage_entries(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Groups whose milestone on the run day differs from the day before: the new calls to make."""
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    return build_care_stage_entries(care_report_for(t, clock), care_report_for(t, clock.minus_days(1)))


def care_worklist(spark: SparkSession, root: str, as_of=None, stage: int = 1) -> DataFrame:
    """The care report numbered in call order within each milestone."""
    return build_care_worklist(care_report(spark, root, as_of), stage)


def report_preview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The first rows of the care report by group id."""
    return build_report_preview(care_report(spark, root, as_of))


def milestone_all_groups(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The milestone of every group with sessions, active or not, from its type and session count."""
    counts = build_session_counts(read_table(spark, root, "course_times_tbl"), RunClock.at(as_of))
    return build_milestone_all_groups(read_table(spark, root, "community_groups"), counts)


def active_group_members(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The counted members of every active group, as the care team's call list."""
    t = SchoolTables.read(spark, root)
    active = build_active_groups(t.groups, t.users, t.memberships, RunClock.at(as_of))
    return build_active_group_members(active, t.users, t.memberships)


def groups_meeting_on_day(spark: SparkSession, root: str, day="2024-03-15") -> DataFrame:
    """Groups with a class session on the run day."""
    return build_groups_meeting_on_day(read_table(spark, root, "course_times_tbl"), parse_date(day))


def upcoming_care_milestones(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per active group, the first scheduled session after the run day at which it reaches a milestone."""
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    active = build_active_groups(t.groups, t.users, t.memberships, clock)
    return build_upcoming_care_milestones(active, t.sessions, clock)


# ---------------------------------------------------------------------------------------
# oracle SQL (DuckDB and Spark SQL) for the default run instant, used as test oracles
# ---------------------------------------------------------------------------------------

GROUP_HEADCOUNTS_SQL = """
SELECT group_id, count(*) AS count_students
FROM community_group_users
WHERE user_id IN (SELECT id FROM users WHERE is_tester <> 1)
GROUP BY group_id
"""

def active_groups_sql(day: str = "2024-03-15", instant: str = "2024-03-15 10:00:00") -> str:
    return f"""
WITH counted AS ({GROUP_HEADCOUNTS_SQL})
SELECT group_id, name, type, vip_level, vip_session, shift_type, shift_time, start_date,
       CAST(expired_at AT TIME ZONE 'UTC' AS DATE) AS expired_date, count_students
FROM counted JOIN community_groups ON id = group_id
WHERE expired_at >= TIMESTAMPTZ '{instant}+00'
  AND start_date >= DATE '2024-01-01' AND start_date <= DATE '{day}'
"""


ACTIVE_GROUPS_SQL = active_groups_sql()

SESSION_COUNTS_SQL = """
SELECT group_id, count(*) AS session_count
FROM course_times_tbl
WHERE group_id > 0 AND date_attendance < DATE '2024-03-16'
GROUP BY group_id
"""

# The stage of a group by its type and session count: course, first and last count, stage.
CARE_STAGE_CASE_SQL = """
coalesce((SELECT max(stage)
          FROM (VALUES ('captoc', 12, 12, 1), ('captoc', 24, 24, 2),
                       ('matgoc', 3, 3, 1), ('matgoc', 8, 8, 2),
                       ('vip1', 6, 6, 1), ('vip1', 22, 22, 2), ('vip1', 40, 40, 3),
                       ('vip15', 6, 6, 1), ('vip15', 28, 34, 2), ('vip15', 40, 50, 3))
               AS milestone(course, low, high, stage)
          WHERE course = type AND session_count BETWEEN low AND high), 0)
"""

CARE_REPORT_SQL = f"""
WITH a AS ({ACTIVE_GROUPS_SQL}), n AS ({SESSION_COUNTS_SQL}),
j AS (SELECT a.*, n.session_count FROM a JOIN n USING (group_id))
SELECT j.*, CAST({CARE_STAGE_CASE_SQL} AS INTEGER) AS care_stage FROM j
"""

def care_report_sql(day: str = "2024-03-15", instant: str = "2024-03-15 10:00:00") -> str:
    """The care report's SQL for another run instant."""
    next_day = dt.date.fromisoformat(day) + dt.timedelta(days=1)
    return f"""
WITH a AS ({active_groups_sql(day, instant)}),
n AS (SELECT group_id, count(*) AS session_count FROM course_times_tbl
      WHERE group_id > 0 AND date_attendance < DATE '{next_day}' GROUP BY group_id),
j AS (SELECT a.*, n.session_count FROM a JOIN n USING (group_id))
SELECT j.*, CAST({CARE_STAGE_CASE_SQL} AS INTEGER) AS care_stage FROM j
"""


CARE_STAGE_ENTRIES_SQL = f"""
WITH t AS ({CARE_REPORT_SQL}), y AS ({care_report_sql("2024-03-14", "2024-03-14 10:00:00")})
SELECT t.group_id, t.type, t.session_count, t.care_stage, y.care_stage AS previous_stage
FROM t LEFT JOIN y ON y.group_id = t.group_id
WHERE t.care_stage > 0 AND (y.group_id IS NULL OR y.care_stage <> t.care_stage)
"""

UPCOMING_CARE_MILESTONES_SQL = f"""
WITH a AS ({ACTIVE_GROUPS_SQL}),
d AS (SELECT group_id, date_attendance AS e, count(*) AS n FROM course_times_tbl
      WHERE group_id > 0 GROUP BY group_id, date_attendance),
c AS (SELECT group_id, e, sum(n) OVER (PARTITION BY group_id ORDER BY e) AS session_count FROM d),
s AS (SELECT c.group_id, a.type, c.e AS stage_date, c.session_count,
             CAST({CARE_STAGE_CASE_SQL} AS INTEGER) AS care_stage
      FROM c JOIN a ON a.group_id = c.group_id WHERE c.e > DATE '2024-03-15'),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY stage_date) AS rn
      FROM s WHERE care_stage > 0)
SELECT group_id, type, stage_date, session_count, care_stage FROM r WHERE rn = 1
"""

GROUPS_WITHOUT_SESSIONS_SQL = f"""
WITH a AS ({ACTIVE_GROUPS_SQL}), n AS ({SESSION_COUNTS_SQL})
SELECT * FROM a WHERE group_id NOT IN (SELECT group_id FROM n)
"""

CARE_STAGE_COUNTS_SQL = f"""
WITH r AS ({CARE_REPORT_SQL})
SELECT type, care_stage, count(*) AS groups, sum(count_students) AS students
FROM r GROUP BY type, care_stage
"""

REPORT_PREVIEW_SQL = f"""
WITH r AS ({CARE_REPORT_SQL})
SELECT group_id, name, type, session_count, care_stage FROM r ORDER BY group_id LIMIT 5
"""

MILESTONE_ALL_GROUPS_SQL = f"""
WITH n AS ({SESSION_COUNTS_SQL}),
j AS (SELECT n.group_id, g.type, n.session_count FROM n JOIN community_groups g ON g.id = n.group_id)
SELECT group_id, type, session_count, CAST({CARE_STAGE_CASE_SQL} AS INTEGER) AS care_stage FROM j
"""

CARE_WORKLIST_SQL = f"""
WITH r AS ({CARE_REPORT_SQL})
SELECT r.*, row_number() OVER (ORDER BY type ASC NULLS FIRST, vip_level ASC NULLS FIRST,
                                        session_count ASC NULLS FIRST, group_id ASC NULLS FIRST) AS row_no
FROM r WHERE care_stage = 1
"""

ACTIVE_GROUP_MEMBERS_SQL = f"""
WITH a AS ({ACTIVE_GROUPS_SQL})
SELECT gu.group_id, gu.user_id, u.is_tester, count(*) AS copies
FROM community_group_users gu JOIN users u ON u.id = gu.user_id
WHERE u.is_tester <> 1 AND gu.group_id IN (SELECT group_id FROM a)
GROUP BY gu.group_id, gu.user_id, u.is_tester
"""

GROUPS_MEETING_ON_DAY_SQL = """
SELECT DISTINCT group_id FROM course_times_tbl
WHERE date_attendance = DATE '2024-03-15' AND group_id IS NOT NULL
"""
