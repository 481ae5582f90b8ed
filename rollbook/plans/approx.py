"""Cheap summaries over the whole attendance history.

* distinct absent students per session day: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, so each day's sketch is a few KB whatever the
  number of students and the partial sketches merge map side;
* quantiles of students' absence rates: ``percentile_approx`` (a mergeable quantile
  summary) with a rank error of 1/10,000;
* the students with most absence records: a single aggregation (combined map side, so the
  shared QA account costs no single task its whole group) followed by a top-k that keeps
  only k rows per partition; no global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock
from rollbook.plans.absence import all_marks, is_absence
from rollbook.plans.quality import build_student_absence_rates
from rollbook.sources.tables import read_table

DEFAULT_QUANTILES = (0.5, 0.9, 0.99)


def build_approx_absent_students_per_day(marks: DataFrame, rsd: float = 0.01) -> DataFrame:
    return marks.where(is_absence()).groupBy("date_attendance").agg(
        F.approx_count_distinct("student_id", rsd).cast("long").alias("absent_students"))


def build_rate_quantiles(rates: DataFrame, quantiles=DEFAULT_QUANTILES,
                         accuracy: int = 10_000) -> DataFrame:
    qs = [float(q) for q in quantiles]
    summary = rates.agg(F.percentile_approx("absence_rate", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("absence_rate"))
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.absence_rate").cast("double").alias("absence_rate"))


def build_top_absent_students(attendance: DataFrame, k: int = 20) -> DataFrame:
    counts = attendance.where(is_absence()).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("absences"))
    return counts.orderBy(F.col("absences").desc(), F.col("student_id").asc()).limit(k)


def approx_absent_students_per_day(spark: SparkSession, root: str,
                                   marks_path: str | None = None) -> DataFrame:
    """Estimated distinct absent students per session day over the whole history."""
    return build_approx_absent_students_per_day(all_marks(spark, root, marks_path))


def approx_absence_rate_quantiles(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Approximate quantiles of students' lookback absence rates, for alert thresholds."""
    rates = build_student_absence_rates(read_table(spark, root, "course_time_students_tbl"),
                                        read_table(spark, root, "course_times_tbl"),
                                        RunClock.at(as_of))
    return build_rate_quantiles(rates)


def approx_top_absent_students(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Students with the most absence records over the whole history, found approximately."""
    return build_top_absent_students(read_table(spark, root, "course_time_students_tbl"), k)
