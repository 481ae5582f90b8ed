"""Per-group session counts through a run day, maintained while sessions arrive as a stream.

Each batch stores its number of sessions per group and day. Reading adds up the days through the run
day, so the same store gives the counts of any run day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.sources.tables import SCHEMAS
from rollbook.streaming.batches import SummaryStore, file_stream, run_available


class SessionCountStream:
    def __init__(self, spark: SparkSession, state_root: str):
        self.spark, self.state_root = spark, state_root.rstrip("/")
        self.store = SummaryStore(spark, f"{self.state_root}/counts", "group_id long, sessions long")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("group_id") > 0).groupBy("group_id", "date_attendance") \
            .agg(F.count(F.lit(1)).alias("sessions"))
        self.store.add(counts, batch_id, spread_by="group_id")

    def run(self, source_dir: str, files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, source_dir, SCHEMAS["course_times_tbl"], files_per_trigger)
        run_available(stream.writeStream.foreachBatch(self.process), f"{self.state_root}/checkpoint")

    def current(self, as_of=None) -> DataFrame:
        """Sessions per group dated through the day of a run instant."""
        dated = self.store.read(last_day=RunClock.at(as_of).day)
        return dated.groupBy("group_id").agg(F.sum("sessions").alias("session_count"))
