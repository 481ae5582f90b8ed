"""Jobs over the accumulated absence history (the log the daily runs append to)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.tables import read_table

LOG_COLUMNS = ("group_id", "name", "date_attendance", "student_id", "continuous_missing_count")


def build_chronic_absentees(log: DataFrame, min_days: int = 5) -> DataFrame:
    """Students seen on at least ``min_days`` distinct streak dates; repeats change nothing."""
    per = log.groupBy("student_id").agg(
        F.countDistinct("date_attendance").alias("days"),
        F.countDistinct("group_id").alias("groups"),
        F.max("continuous_missing_count").alias("longest"),
        F.max("date_attendance").alias("last_date"))
    return per.where(F.col("days") >= F.lit(min_days))


def build_log_rerun_duplicates(log: DataFrame) -> DataFrame:
    """Distinct history rows occurring more than once (grouping treats NULL names as equal)."""
    per = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return per.where(F.col("copies") >= 2)


def chronic_absentees_from_log(spark: SparkSession, root: str, min_days: int = 5) -> DataFrame:
    """Students who keep reappearing in the absence history, for escalation."""
    return build_chronic_absentees(read_table(spark, root, "absence_log"), min_days)


def log_rerun_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """History rows that occur more than once, as left by repeated runs of one day."""
    return build_log_rerun_duplicates(read_table(spark, root, "absence_log"))


CHRONIC_ABSENTEES_FROM_LOG_SQL = """
SELECT student_id, count(DISTINCT date_attendance) AS days, count(DISTINCT group_id) AS groups,
       max(continuous_missing_count) AS longest, max(date_attendance) AS last_date
FROM absence_log GROUP BY student_id HAVING count(DISTINCT date_attendance) >= 5
"""

LOG_RERUN_DUPLICATES_SQL = """
SELECT group_id, name, date_attendance, student_id, continuous_missing_count, count(*) AS copies
FROM absence_log
GROUP BY group_id, name, date_attendance, student_id, continuous_missing_count
HAVING count(*) >= 2
"""
