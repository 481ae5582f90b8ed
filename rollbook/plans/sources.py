"""Jobs that load, store and query the source tables.

* ``load_school_tables``: check the five sources against their declared schemas, fail before
  writing anything on a missing column or unreadable type, then store typed Parquet copies.
* ``attendance_marks``: attendance records joined to their session, stored partitioned by
  session date, so repeated daily runs read only the days they need.
* ``saved_sql_run``: run a query kept as a text file, with the run's parameters bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.operators.merge import merge_by_key, read_merged
from rollbook.plans.absence import build_marks
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.loading import read_checked
from rollbook.sources.saved_sql import bundled_query, read_query_file, run_params, run_saved_sql
from rollbook.sources.tables import SCHEMAS, SOURCE_TABLES, SchoolTables, read_table

MARK_COLUMNS = ("id", "course_time_id", "student_id", "status", "group_id", "date_attendance")


def load_school_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Store typed copies of the five sources; one row per table with the rows read."""
    out_root = out_root or fresh_folder(spark, "school-tables")
    checked = {name: read_checked(spark, root, name) for name in SOURCE_TABLES}  # all checks first
    for name, df in checked.items():
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    counts = [spark.read.schema(SCHEMAS[name]).parquet(f"{out_root}/{name}").agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in SOURCE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_marks(marks: DataFrame, target: str) -> None:
    """Store marks partitioned by date; range partitioning on (date, id) keeps files per day
    few and tasks even, also when one day holds far more records than the others."""
    marks.repartitionByRange("date_attendance", "id").write.mode("overwrite") \
        .partitionBy("date_attendance").parquet(target)


def read_marks(spark: SparkSession, target: str) -> DataFrame:
    """Read a stored marks table."""
    return read_merged(spark, target, MARK_COLUMNS)


def attendance_marks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Attendance records with their session's group and date, stored partitioned by date."""
    target = target or fresh_folder(spark, "attendance-marks")
    marks = build_marks(read_table(spark, root, "course_time_students_tbl"),
                        read_table(spark, root, "course_times_tbl"))
    write_marks(marks, target)
    return read_marks(spark, target)


def upsert_marks(attendance_batch: DataFrame, sessions: DataFrame, target: str) -> None:
    """Merge one batch of attendance records into the stored marks by record id.

    The store has one row per record, also where the source repeats a row. Streaks count repeated
    rows each time, so the absence reports do not read such a store; it serves jobs that want each
    record once. Records without a session are left out.
    """
    merge_by_key(build_marks(attendance_batch, sessions), target, key="id",
                 partition_col="date_attendance")


def saved_sql_run(spark: SparkSession, root: str, as_of=None, query: str = "absence_streaks.sql",
                  query_path: str | None = None) -> DataFrame:
    """Run a saved query (a bundled one by name, or a file) over the source tables."""
    text = read_query_file(spark, query_path) if query_path else bundled_query(query)
    tables = SchoolTables.read(spark, root).by_name()
    return run_saved_sql(spark, text, tables, run_params(RunClock.at(as_of)))
