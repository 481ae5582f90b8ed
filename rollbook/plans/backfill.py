"""What the daily runs would have produced over a range of run days, in one job.

Each run day ``R`` (``as_of`` = ``R`` at a fixed time of day) is computed from the tables as
they are now. Instead of running the daily job once per day, the run day becomes one more
key of every join, aggregate and trailing run:

* Absence history: each session in the range's lookback is copied to the at most 32 run
  days whose lookback window contains it, and attendance joins those copies, so each mark
  is paired only with the run days it can affect (never with the whole calendar). The
  anchor-day tests become joins on (run day, group) and, once the streaks are known, on
  (run day, student).
* Care milestones: a group's session count through ``R`` is a step function that changes
  only on its session days. Per group, the running count per session day (a window over at
  most one row per day) gives intervals of constant count; only intervals whose count is a
  milestone are expanded into run days, and only where the group is active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.clock import DEFAULT_SINCE, parse_date, parse_time_of_day, utc_date
from rollbook.functions.milestones import care_stage
from rollbook.operators.streaks import trailing_run
from rollbook.plans.absence import LOOKBACK_DAYS, MIN_STREAK, build_marks, is_presence
from rollbook.plans.care import CARE_REPORT_COLUMNS, build_group_headcounts, daily_session_counts
from rollbook.sinks.storage import fresh_folder
from rollbook.sinks.tables import read_history
from rollbook.sources.tables import SchoolTables

# Calls are judged by the marks of this many days after them.
FOLLOWUP_DAYS = 7

BACKFILL_COLUMNS = ("run_date", "group_id", "name", "date_attendance", "student_id",
                    "continuous_missing_count")


def _micros_of_day(time_of_day) -> int:
    t = parse_time_of_day(time_of_day)
    return ((t.hour * 60 + t.minute) * 60 + t.second) * 1_000_000 + t.microsecond


def active_run_days(groups: DataFrame, users: DataFrame, memberships: DataFrame,
                    first: dt.date, last: dt.date, time_of_day=None,
                    since: dt.date = DEFAULT_SINCE) -> DataFrame:
    """Per group with counted members, the first and last run day of the range it is active on.

    Active on ``R`` means start_date from ``since`` through ``R`` and expired_at at or after
    ``R`` at the time of day, i.e. ``R`` no later than the UTC date of
    ``expired_at - time_of_day``.
    """
    tod = _micros_of_day(time_of_day)
    last_day = utc_date(F.timestamp_micros(F.unix_micros(F.col("expired_at")) - F.lit(tod)))
    # greatest/least skip NULLs, so groups without a start or an expiry are dropped first
    bounds = groups.where((F.col("start_date") >= F.lit(since)) & F.col("expired_at").isNotNull()).select(
        F.col("id").alias("group_id"), "name", "type",
        F.greatest(F.col("start_date"), F.lit(first)).alias("first_active"),
        F.least(last_day, F.lit(last)).alias("last_active"))
    bounds = bounds.where(F.col("first_active") <= F.col("last_active"))
    return bounds.join(build_group_headcounts(users, memberships).select("group_id"),
                       "group_id", "left_semi")


def _run_days_for(date_col: Column, first: dt.date, last: dt.date, span: int) -> Column:
    """The run days in [first, last] whose lookback ([R - span, R]) contains ``date_col``."""
    lo = F.greatest(date_col, F.lit(first))
    hi = F.least(F.date_add(date_col, span), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi))


def build_absence_backfill(tables: SchoolTables, first_day, last_day, time_of_day=None,
                           lookback_days: int = LOOKBACK_DAYS, min_length: int = MIN_STREAK) -> DataFrame:
    first, last = parse_date(first_day), parse_date(last_day)
    sessions = tables.sessions
    window_sessions = sessions.where(F.col("date_attendance").between(
        F.lit(first - dt.timedelta(days=lookback_days)), F.lit(last)))
    # once per run day whose lookback holds the session
    run_date = F.explode(_run_days_for(F.col("date_attendance"), first, last, lookback_days)).alias("run_date")
    in_range = sessions.where(F.col("date_attendance").between(F.lit(first), F.lit(last)))
    if tables.marks is None:
        per_run = window_sessions.select(F.col("id").alias("course_time_id"), "group_id", "date_attendance", run_date)
        marks = tables.attendance.select("id", "course_time_id", "student_id", "status") \
            .join(per_run, "course_time_id", "inner")
        range_marks = build_marks(tables.attendance, in_range)
    else:
        # a stored marks table: only the date partitions of the range and its lookback are read
        stored = tables.marks.where(F.col("date_attendance").between(
            F.lit(first - dt.timedelta(days=lookback_days)), F.lit(last)))
        marks = stored.select("id", "student_id", "status", "group_id", "date_attendance", run_date)
        range_marks = stored.where(F.col("date_attendance").between(F.lit(first), F.lit(last)))

    day_groups = in_range.where(F.col("group_id").isNotNull()).select(
        F.col("date_attendance").alias("run_date"), "group_id").distinct()
    day_students = range_marks.select(
        F.col("date_attendance").alias("run_date"), "student_id").distinct()
    in_groups = marks.join(day_groups, ["run_date", "group_id"], "left_semi")
    streaks = trailing_run(in_groups, ["run_date", "group_id", "student_id"], "id", is_presence(),
                           "date_attendance", min_length=min_length,
                           length_name="continuous_missing_count", date_name="date_attendance") \
        .join(day_students, ["run_date", "student_id"], "inner")

    active = active_run_days(tables.groups, tables.users, tables.memberships, first, last, time_of_day)
    named = streaks.join(active.select("group_id", "name", "first_active", "last_active"),
                         "group_id", "inner") \
        .where(F.col("run_date").between(F.col("first_active"), F.col("last_active")))
    return named.select(*BACKFILL_COLUMNS)


def _count_days(sessions: DataFrame, active: DataFrame, last: dt.date) -> DataFrame:
    """Per group of ``active``, each session count it had on run days on which it was active, with
    the ``first`` and ``last`` of them."""
    counts = daily_session_counts(sessions.where(F.col("date_attendance") <= F.lit(last))
                                  .join(active.select("group_id"), "group_id", "left_semi"))
    following = F.lead("date_attendance").over(Window.partitionBy("group_id").orderBy("date_attendance"))
    steps = counts.withColumn("_next", following).join(active, "group_id", "inner").withColumns({
        "first": F.greatest(F.col("date_attendance"), F.col("first_active")),
        "last": F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.lit(last)), F.col("last_active"))})
    return steps.where(F.col("first") <= F.col("last")).select("group_id", "type", "session_count", "first", "last")


def build_care_report_backfill(tables: SchoolTables, first_day, last_day, time_of_day=None) -> DataFrame:
    first, last = parse_date(first_day), parse_date(last_day)
    active = active_run_days(tables.groups, tables.users, tables.memberships, first, last, time_of_day)
    due = _count_days(tables.sessions, active, last) \
        .withColumn("care_stage", care_stage("type", "session_count")).where(F.col("care_stage") > 0)
    return due.select(F.explode(F.sequence("first", "last")).alias("run_date"), "group_id", "type",
                      "session_count", "care_stage")


def build_care_report_history(tables: SchoolTables, first_day, last_day, time_of_day=None) -> DataFrame:
    """The whole care report of every run day of a range, under its ``run_date``."""
    first, last = parse_date(first_day), parse_date(last_day)
    active = active_run_days(tables.groups, tables.users, tables.memberships, first, last, time_of_day)
    details = tables.groups.withColumnRenamed("id", "group_id") \
        .withColumn("expired_date", utc_date(F.col("expired_at"))) \
        .join(build_group_headcounts(tables.users, tables.memberships), "group_id").drop("type")
    days = _count_days(tables.sessions, active, last).join(details, "group_id") \
        .withColumn("run_date", F.explode(F.sequence("first", "last"))) \
        .withColumn("care_stage", care_stage("type", "session_count"))
    return days.select("run_date", *CARE_REPORT_COLUMNS)


def absence_backfill(spark: SparkSession, root: str, first_day="2024-02-15", last_day="2024-03-15",
                     time_of_day=None, marks_path: str | None = None) -> DataFrame:
    """The absence reports of every run day of a range, computed in one job.

    With ``marks_path`` (a stored marks table) only the range's and its lookback's date
    partitions are read, instead of joining the whole attendance table to the sessions.
    """
    return build_absence_backfill(SchoolTables.read(spark, root, marks_path), first_day, last_day,
                                  time_of_day)


def care_report_backfill(spark: SparkSession, root: str, first_day="2024-01-01",
                         last_day="2024-03-15", time_of_day=None) -> DataFrame:
    """The care reports of every run day of a range, computed in one job."""
    return build_care_report_backfill(SchoolTables.read(spark, root), first_day, last_day, time_of_day)


def care_report_history(spark: SparkSession, root: str, first_day="2024-01-01", last_day="2024-03-15",
                        time_of_day=None, history_path: str | None = None) -> DataFrame:
    """Append the care report of every run day of a range to a history, and return the history.

    All days are computed in one job and written by ``run_date``. Earlier rows stay as they are, so
    a day that is appended again is there twice, as in the absence history.
    """
    history_path = history_path or fresh_folder(spark, "care-history")
    days = build_care_report_history(SchoolTables.read(spark, root), first_day, last_day, time_of_day)
    days.repartitionByRange("run_date", "group_id").write.mode("append").partitionBy("run_date").parquet(history_path)
    return read_history(spark, history_path, ("run_date", *CARE_REPORT_COLUMNS), schema=days.schema)


def build_followup_outcomes(tables: SchoolTables, first_day, last_day, time_of_day=None,
                            days: int = FOLLOWUP_DAYS) -> DataFrame:
    """New absence cases of every run day of a range, and the pair's marks in the ``days`` after it."""
    first, last = parse_date(first_day), parse_date(last_day)
    reports = build_absence_backfill(tables, first - dt.timedelta(days=1), last, time_of_day) \
        .select("run_date", "group_id", "student_id", "continuous_missing_count")
    known = reports.select(F.date_add("run_date", 1).alias("run_date"), "group_id", "student_id")
    cases = reports.where(F.col("run_date") >= F.lit(first)).join(known, ["run_date", "group_id", "student_id"], "left_anti")

    after = F.col("date_attendance").between(F.lit(first + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=days)))
    marks = build_marks(tables.attendance, tables.sessions.where(after)) if tables.marks is None else tables.marks.where(after)
    # one row per pair and day, copied to the at most seven call days before it
    per_day = marks.groupBy("group_id", "student_id", "date_attendance").agg(
        F.count(F.lit(1)).alias("records"), F.max(F.coalesce(is_presence(), F.lit(False))).alias("came"))
    calls = F.sequence(F.date_sub("date_attendance", days), F.date_sub("date_attendance", 1))
    outcomes = per_day.withColumn("run_date", F.explode(calls)).groupBy("run_date", "group_id", "student_id").agg(
        F.sum("records").alias("records"), F.max("came").alias("returned"),
        F.min(F.when(F.col("came"), F.col("date_attendance"))).alias("return_date"))
    return cases.join(outcomes, ["run_date", "group_id", "student_id"], "left").select(
        "run_date", "group_id", "student_id", "continuous_missing_count",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("returned", F.lit(False)).alias("returned"), "return_date")


def absence_followup_outcomes(spark: SparkSession, root: str, first_day="2024-02-15", last_day="2024-03-08",
                              time_of_day=None, marks_path: str | None = None) -> DataFrame:
    """Whether students called as new absence cases came back to their class within a week."""
    return build_followup_outcomes(SchoolTables.read(spark, root, marks_path), first_day, last_day, time_of_day)
