"""The daily job and its publishing steps.

One run, for one ``as_of``:

1. read the five source tables with their declared schemas (one read feeds every report);
2. build the care report and the absence report from the same active groups;
3. check before writing anything: at least one active group, and every count is a strict
   integer (the casts are evaluated while the reports are materialized);
4. replace the care snapshot and the absence snapshot (also when a report is empty);
5. append the absence report to the history under ``run_date = D``.

If a check fails, nothing is written. :func:`replay_daily_runs` runs the job once per day
over a range, in order, recording each completed day so that a restarted replay resumes at
the first incomplete day and never appends a day twice.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock, day_range, parse_date
from rollbook.plans.absence import (LOOKBACK_DAYS, REPORT_COLUMNS, build_absence_report,
                                   build_absence_streaks, build_marks)
from rollbook.plans.care import (CARE_REPORT_COLUMNS, build_active_groups, build_care_report,
                                 build_group_headcounts, build_session_counts, build_session_days,
                                 session_counts_of_days)
from rollbook.plans.sources import write_marks
from rollbook.sinks.storage import fresh_folder, list_children, remove_folder
from rollbook.sinks.tables import (append_history, append_rows, read_history, read_snapshot,
                                   replace_history_day, with_run_date, write_snapshot)
from rollbook.sources.tables import SchoolTables, read_marks_store

CARE_SNAPSHOT = "care_snapshot"
ABSENCE_SNAPSHOT = "absence_snapshot"
HISTORY = "history"
COMPLETED = "completed_days"
HISTORY_COLUMNS = ("run_date",) + REPORT_COLUMNS

#: Days of a replay whose reports are built at the same time.
DAYS_AHEAD = 4


class RunCheckFailed(RuntimeError):
    """A daily run stopped before writing anything."""


@dataclass
class RangeInputs:
    """What the runs of a range of days have in common, stored once for all of them."""

    headcounts: DataFrame
    session_days: DataFrame


def build_reports(tables: SchoolTables, clock: RunClock,
                  common: RangeInputs | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(active groups, care report, absence report) for one run, sharing one active-group plan."""
    active = build_active_groups(tables.groups, tables.users, tables.memberships, clock,
                                 headcounts=common and common.headcounts)
    counts = session_counts_of_days(common.session_days, clock) if common else build_session_counts(tables.sessions, clock)
    care = build_care_report(active, counts)
    absence = build_absence_report(active, build_absence_streaks(
        tables.attendance, common.session_days if common else tables.sessions, clock, marks=tables.marks))
    return active, care, absence


def checked_reports(tables: SchoolTables, clock: RunClock, common: RangeInputs | None = None):
    """Build, materialize and check both reports; nothing is written here.

    The reports are persisted so that the checks and the writes see the same rows and the
    sources are read once. Losing an executor only means recomputing its cached partitions.
    Once the active groups are cached, the two reports are independent, so their jobs are
    submitted from two threads and share the cluster instead of running one after the other.
    """
    active, care, absence = build_reports(tables, clock, common)
    active = active.persist(StorageLevel.MEMORY_AND_DISK)
    care = care.persist(StorageLevel.MEMORY_AND_DISK)
    absence = absence.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if active.isEmpty():
            raise RunCheckFailed(f"no active groups at {clock.as_of.isoformat()}")
        with ThreadPoolExecutor(max_workers=2) as pool:
            care_job = pool.submit(care.count)      # evaluates the strict casts
            absence_job = pool.submit(absence.count)
            care_rows, absence_rows = care_job.result(), absence_job.result()
    except Exception:
        for df in (care, absence, active):
            df.unpersist()
        raise
    return active, care, absence, care_rows, absence_rows


def write_reports(reports, clock: RunClock, out_root: str, history_mode: str = "append") -> None:
    """Publish the result of :func:`checked_reports`; the three outputs are written side by side."""
    active, care, absence, _, _ = reports
    add = replace_history_day if history_mode == "replace" else append_history
    try:
        with ThreadPoolExecutor(max_workers=3) as pool:
            writes = [pool.submit(write_snapshot, care, f"{out_root}/{CARE_SNAPSHOT}"),
                      pool.submit(write_snapshot, absence, f"{out_root}/{ABSENCE_SNAPSHOT}"),
                      pool.submit(add, absence, f"{out_root}/{HISTORY}", clock.day)]
        for write in writes:
            write.result()
    finally:
        for df in (care, absence, active):
            df.unpersist()


def publish(spark: SparkSession, tables: SchoolTables, clock: RunClock, out_root: str,
            history_mode: str = "append") -> DataFrame:
    write_reports(checked_reports(tables, clock), clock, out_root, history_mode)
    appended = read_snapshot(spark, f"{out_root}/{ABSENCE_SNAPSHOT}")
    return with_run_date(appended.select(*REPORT_COLUMNS), clock.day)


def daily_report_run(spark: SparkSession, root: str, as_of=None, out_root: str | None = None,
                     marks_path: str | None = None) -> DataFrame:
    """Run the daily job; returns the rows it appended to the history.

    With ``marks_path`` (a stored marks table), the absence report reads only the lookback's
    date partitions of it instead of joining the whole attendance table to the sessions.
    """
    out_root = out_root or fresh_folder(spark, "daily-run")
    return publish(spark, SchoolTables.read(spark, root, marks_path), RunClock.at(as_of), out_root)


def report_set_publish(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Write both reports under one root; one row per snapshot with its row count."""
    out_root = out_root or fresh_folder(spark, "report-set")
    tables, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    active, care, absence, _, _ = checked_reports(tables, clock)
    try:
        write_snapshot(care, f"{out_root}/{CARE_SNAPSHOT}")
        write_snapshot(absence, f"{out_root}/{ABSENCE_SNAPSHOT}")
    finally:
        for df in (care, absence, active):
            df.unpersist()
    counts = [read_snapshot(spark, f"{out_root}/{name}").agg(
        F.lit(label).alias("report"), F.count(F.lit(1)).alias("row_count"))
        for label, name in (("care", CARE_SNAPSHOT), ("absence", ABSENCE_SNAPSHOT))]
    return counts[0].unionByName(counts[1])


def snapshot_overwrite(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Replace the care snapshot at ``target`` and return what it holds afterwards."""
    from rollbook.plans.care import care_report_for
    target = target or fresh_folder(spark, "care-snapshot")
    report = care_report_for(SchoolTables.read(spark, root), RunClock.at(as_of))
    write_snapshot(report, target)
    return read_snapshot(spark, target).select(*CARE_REPORT_COLUMNS)


def history_replace_day(spark: SparkSession, root: str, as_of=None, out_root: str | None = None) -> DataFrame:
    """Rerun one day so its history partition holds that day's report exactly once."""
    out_root = out_root or fresh_folder(spark, "daily-run")
    clock = RunClock.at(as_of)
    publish(spark, SchoolTables.read(spark, root), clock, out_root, history_mode="replace")
    history = read_history(spark, f"{out_root}/{HISTORY}", HISTORY_COLUMNS)
    return history.where(F.col("run_date") == F.lit(clock.day))


def completed_days(spark: SparkSession, out_root: str):
    return sorted(parse_date(n.split("=", 1)[1]) for n in list_children(spark, f"{out_root}/{COMPLETED}")
                  if n.startswith("run_date="))


def _mark_completed(spark: SparkSession, out_root: str, day) -> None:
    spark.range(1).select(F.lit(parse_date(day)).alias("completed")) \
        .write.mode("overwrite").parquet(f"{out_root}/{COMPLETED}/run_date={parse_date(day).isoformat()}")


def replay_daily_runs(spark: SparkSession, root: str, out_root: str, first_day="2024-02-15",
                      last_day="2024-03-15", time_of_day=None, max_days: int | None = None) -> int:
    """Run the daily job for each day of the range in order; returns the days run now.

    A day's history partition is replaced, not appended, and the day is recorded as
    completed only after its writes, so a replay stopped at any point and started again
    resumes at the first incomplete day and leaves every day in the history exactly once.
    ``max_days`` bounds how many days this call runs.
    """
    done = set(completed_days(spark, out_root))
    todo = [d for d in day_range(first_day, last_day) if d not in done]
    if not todo:
        return 0
    tables = SchoolTables.read(spark, root)
    # Only records of sessions inside the range's lookback can reach any day's report. That
    # slice is joined to its sessions once and written as a date-partitioned marks table in
    # the shared work folder; each day then reads only its own lookback's partitions, and a
    # lost executor costs no recomputation. Headcounts and session counts are stored as well.
    window = tables.sessions.where(F.col("date_attendance").between(
        F.lit(todo[0] - dt.timedelta(days=LOOKBACK_DAYS)), F.lit(todo[-1])))
    stored = {name: fresh_folder(spark, f"replay-{name}") for name in ("marks", "headcounts", "session-days")}
    try:
        with ThreadPoolExecutor(max_workers=3) as pool:
            marks = pool.submit(write_marks, build_marks(tables.attendance, window), stored["marks"])
            headcounts = pool.submit(_stored, build_group_headcounts(tables.users, tables.memberships), stored["headcounts"])
            session_days = pool.submit(_stored, build_session_days(tables.sessions, todo[0], todo[-1]), stored["session-days"])
        marks.result()
        common = RangeInputs(headcounts.result(), session_days.result())
        tables = replace(tables, marks=read_marks_store(spark, stored["marks"]))
        return _replay(spark, tables, common, out_root, todo[:max_days], time_of_day)
    finally:
        for folder in stored.values():
            remove_folder(spark, folder)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _replay(spark, tables, common, out_root, days, time_of_day) -> int:
    """Publish the days in order, while the reports of the next ones are built and checked."""
    clocks = [RunClock.on_day(day, time_of_day) for day in days]
    built = deque()
    with ThreadPoolExecutor(max_workers=DAYS_AHEAD) as pool:
        try:
            for at, clock in enumerate(clocks):
                for later in clocks[at + len(built):at + DAYS_AHEAD]:
                    built.append(pool.submit(checked_reports, tables, later, common))
                write_reports(built.popleft().result(), clock, out_root, history_mode="replace")
                _mark_completed(spark, out_root, clock.day)
        finally:
            for unused in built:    # a day failed: later ones are not published
                if not unused.cancel() and unused.exception() is None:
                    for df in unused.result()[:3]:
                        df.unpersist()
    return len(days)


def daily_run_replay(spark: SparkSession, root: str, first_day="2024-02-15", last_day="2024-03-15",
                     time_of_day=None, out_root: str | None = None) -> DataFrame:
    """Replay the daily job over a range and return the history it built."""
    out_root = out_root or fresh_folder(spark, "daily-replay")
    replay_daily_runs(spark, root, out_root, first_day, last_day, time_of_day)
    return read_history(spark, f"{out_root}/{HISTORY}", HISTORY_COLUMNS)


def append_report_to_log(spark: SparkSession, root: str, log_path: str, as_of=None) -> DataFrame:
    """Append today's absence report to an existing history log, keeping every old row.

    The log is the unpartitioned, five-column layout; rows are appended as new files, so
    existing files are never rewritten.
    """
    from rollbook.plans.absence import absence_report_for
    report = absence_report_for(SchoolTables.read(spark, root), RunClock.at(as_of))
    append_rows(report.select(*REPORT_COLUMNS), log_path)
    return spark.read.parquet(log_path).select(*REPORT_COLUMNS)
