"""Per group and day attendance counts, maintained while attendance records arrive as a stream.

The summary counts distinct students, which counts per batch cannot be added up to. Each batch
therefore stores its counts per (group, day, student). These add up over batches, and the students of
a day are the keys that it has. A record for any past day touches only its own key, and no stored mark
is read again. Reading adds up the days asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import parse_date
from rollbook.operators.spread import spread
from rollbook.plans.absence import build_marks
from rollbook.plans.quality import build_student_days, build_summary_of_days
from rollbook.sources.tables import SCHEMAS
from rollbook.streaming.batches import SummaryStore, file_stream, run_available


class AttendanceSummaryStream:
    def __init__(self, spark: SparkSession, sessions: DataFrame, state_root: str):
        self.spark, self.sessions, self.state_root = spark, sessions, state_root.rstrip("/")
        self.store = SummaryStore(spark, f"{self.state_root}/counts", "group_id long, student_id long, records long, present long")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.count()
        marks = build_marks(spread(batch, records, "course_time_id"), self.sessions)
        counts = build_student_days(marks, records)
        self.store.add(counts, batch_id, spread_by="student_id", expected=records)

    def run(self, source_dir: str, files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, source_dir, SCHEMAS["course_time_students_tbl"], files_per_trigger)
        run_available(stream.writeStream.foreachBatch(self.process), f"{self.state_root}/checkpoint")

    def current(self, first_day=None, last_day=None) -> DataFrame:
        """The summary of all days, or of those from ``first_day`` through ``last_day``."""
        counts = self.store.read(first_day and parse_date(first_day), last_day and parse_date(last_day))
        keys = ["group_id", "date_attendance", "student_id"]
        students = spread(counts, counts.count(), *keys).groupBy(*keys).agg(
            F.sum("records").alias("records"), F.sum("present").alias("present"))
        return build_summary_of_days(students)
