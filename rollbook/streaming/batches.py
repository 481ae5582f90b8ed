"""Shared pieces of the streaming jobs: file-stream sources and stores that batches add to.

Every streaming job here is a Structured Streaming query whose progress (source offsets and committed
batches) lives in its checkpoint folder. Each micro-batch reduces its rows to summaries that can be
added up, and stores them by month and batch id. Nothing stored depends on a run instant: readers add up
the days they need, so one store answers for any run day. A batch only ever overwrites its own
folders, so when Spark replays one after a restart, no row is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators.spread import tasks_for
from rollbook.sinks.storage import list_children


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops; waits for it."""
    query = query_builder.option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query


class SummaryStore:
    """Dated summaries of all batches, partitioned by month and batch.

    A batch touches few months, so it writes few files; within a month, files hold ranges of days.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.schema = f"{schema}, date_attendance date, month string, batch long"

    def add(self, summaries: DataFrame, batch_id: int, spread_by: str, expected: int = 0) -> None:
        """Store a batch's summaries, replacing what an interrupted attempt may have left. A day's
        rows are written by as many tasks as ranges of ``spread_by`` make them, and more tasks than
        usual write them if very many are ``expected``."""
        tasks = tasks_for(self.spark, expected)
        ranges = ([tasks] if tasks else []) + ["date_attendance", spread_by]
        summaries.withColumns({"month": F.date_format("date_attendance", "yyyy-MM"), "batch": F.lit(batch_id).cast("long")}) \
            .repartitionByRange(*ranges).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(self.root)

    def read(self, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
        """The stored summaries from ``first_day`` through ``last_day``; only their months are read."""
        if not any(n.startswith("month=") for n in list_children(self.spark, self.root)):
            return self.spark.createDataFrame([], self.schema)
        found = self.spark.read.schema(self.schema).parquet(self.root)
        if first_day is not None:
            found = found.where((F.col("month") >= f"{first_day:%Y-%m}") & (F.col("date_attendance") >= F.lit(first_day)))
        if last_day is not None:
            found = found.where((F.col("month") <= f"{last_day:%Y-%m}") & (F.col("date_attendance") <= F.lit(last_day)))
        return found
