"""Current absence streaks, kept current while attendance records arrive as a stream.

The attendance table is the stream; sessions are read whole. A streak is the run of a pair's absences
after its last presence in record-id order, among the marks of a 32-day window. So of the marks that a
pair has on one day, only the last presence and the absences after it can ever matter: whenever an
earlier absence is in the window, so is the presence that ends it.

Each batch stores just these marks, for every (group, student, day) and span of ids. Summaries of
several batches add up by being read together. Reading them applies the run instant, so the same
store gives the streaks of any run day; it reads the days of that window only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.operators.streaks import SPAN
from rollbook.plans.absence import LOOKBACK_DAYS, build_absence_streaks, build_marks, is_presence
from rollbook.sources.tables import SCHEMAS
from rollbook.streaming.batches import SummaryStore, file_stream, run_available


def run_ends(marks: DataFrame, span: int = SPAN) -> DataFrame:
    """The marks that can still be in a run: per pair, day and span of ids, the last presence and
    the absences after it."""
    part = Window.partitionBy("group_id", "student_id", "date_attendance", F.floor(F.col("id") / span))
    last = F.max(F.when(is_presence(), F.col("id"))).over(part)
    kept = F.col("_last").isNull() | (F.col("id") > F.col("_last")) | ((F.col("id") == F.col("_last")) & is_presence())
    return marks.withColumn("_last", last).where(kept).drop("_last")


class AbsenceStreakStream:
    def __init__(self, spark: SparkSession, sessions: DataFrame, state_root: str):
        self.spark, self.sessions, self.state_root = spark, sessions, state_root.rstrip("/")
        self.store = SummaryStore(spark, f"{self.state_root}/run-ends", "id long, student_id long, status int, group_id long")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.add(run_ends(build_marks(batch, self.sessions)), batch_id, spread_by="id")

    def run(self, source_dir: str, files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, source_dir, SCHEMAS["course_time_students_tbl"], files_per_trigger)
        run_available(stream.writeStream.foreachBatch(self.process), f"{self.state_root}/checkpoint")

    def current(self, as_of=None) -> DataFrame:
        """The streaks at a run instant, from all records that have arrived."""
        clock = RunClock.at(as_of)
        marks = self.store.read(clock.day - dt.timedelta(days=LOOKBACK_DAYS), clock.day)
        return build_absence_streaks(None, self.sessions, clock, marks=marks)
