"""Streams equal their batch queries whatever the batching, across a restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.plans import absence, care, quality
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import read_table
from rollbook.streaming.absence_streaks import AbsenceStreakStream, run_ends
from rollbook.streaming.attendance_summary import AttendanceSummaryStream
from rollbook.streaming.session_counts import SessionCountStream
from tests.conftest import folder, rows


def stage(df, source, parts, seed):
    """Write ``df`` as files of random batches in random order (shuffled arrival)."""
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(source)


def run_in_two_phases(spark, df, make_job, parts=4, seed=7):
    source, state = fresh_folder(spark, "test-src"), fresh_folder(spark, "test-state")
    bucket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(2))
    stage(df.where(bucket == 0), source, parts, seed)
    make_job(state).run(source, files_per_trigger=1)
    stage(df.where(bucket == 1), source, parts, seed + 1)       # restart with more input
    job = make_job(state)
    job.run(source, files_per_trigger=2)
    return job


def test_absence_stream_equals_batch(spark):
    root = folder("odd")
    sessions = read_table(spark, root, "course_times_tbl")
    attendance = read_table(spark, root, "course_time_students_tbl")
    job = run_in_two_phases(spark, attendance, lambda st: AbsenceStreakStream(spark, sessions, st))
    for as_of in ("2024-03-15 10:00:00", "2024-03-14 10:00:00", "2024-02-20 10:00:00"):  # one store, any run day
        assert rows(job.current(as_of)) == rows(absence.absence_streaks_today(spark, root, as_of))


def test_session_count_stream_equals_batch(spark):
    root = folder("odd")
    sessions = read_table(spark, root, "course_times_tbl")
    job = run_in_two_phases(spark, sessions, lambda st: SessionCountStream(spark, st))
    for as_of in ("2024-03-15 10:00:00", "2023-12-01 10:00:00"):
        assert rows(job.current(as_of)) == rows(care.session_counts(spark, root, as_of))


def test_summary_stream_equals_batch(spark):
    root = folder("sf0.001")
    sessions = read_table(spark, root, "course_times_tbl")
    attendance = read_table(spark, root, "course_time_students_tbl")
    job = run_in_two_phases(spark, attendance, lambda st: AttendanceSummaryStream(spark, sessions, st))
    assert rows(job.current()) == rows(quality.attendance_daily_summary(spark, root))


def test_replayed_batch_is_not_counted_twice(spark):
    root = folder("sf0.001")
    sessions = read_table(spark, root, "course_times_tbl")
    attendance = read_table(spark, root, "course_time_students_tbl")
    first, second = (attendance.where(F.pmod("id", F.lit(2)) == i) for i in (0, 1))
    job = AttendanceSummaryStream(spark, sessions, fresh_folder(spark, "test-state"))
    for batch_id, batch in ((0, first), (1, second), (1, second), (0, first)):  # as after crashes
        job.process(batch, batch_id)
    assert rows(job.current()) == rows(quality.attendance_daily_summary(spark, root))


def test_run_ends_of_short_id_spans_give_the_same_streaks(spark):
    root = folder("odd")
    sessions = read_table(spark, root, "course_times_tbl")
    marks = absence.build_marks(read_table(spark, root, "course_time_students_tbl"), sessions)
    ends = run_ends(marks, span=50)
    assert ends.count() < marks.count()
    assert rows(absence.build_absence_streaks(None, sessions, RunClock.at(None), marks=ends)) == \
        rows(absence.absence_streaks_today(spark, root))
