"""What the people who call absent students need beside the absence report.

* ``absence_call_sheet``: each report entry with the student's record in that class, the next class and
  earlier reports.
* ``return_rates_by_missed_classes``: how often students come back after one, two, three or more absences
  in a row, to judge from which absence on they should be reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock, dated_through
from rollbook.operators.running import running_sum
from rollbook.operators.streaks import SPAN
from rollbook.plans.absence import (REPORT_COLUMNS, absence_report_for, anchor_day_groups, build_marks, is_absence,
                                    is_presence)
from rollbook.plans.care import counted_users
from rollbook.sources.tables import SchoolTables, read_table

PAIR = ["group_id", "student_id"]


def build_absence_call_sheet(tables: SchoolTables, log: DataFrame, clock: RunClock) -> DataFrame:
    """The absence report with each pair's record, the group's next class and earlier reported dates.

    A pair can only be reported if its group meets on the run day, so the whole history is read for those
    groups alone. It shrinks to one row per pair before it is shuffled.
    """
    held = tables.sessions.where(dated_through(F.col("date_attendance"), clock)) \
        .join(anchor_day_groups(tables.sessions, clock), "group_id", "left_semi")
    record = build_marks(tables.attendance, held).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_presence()).alias("present"),
        F.max(F.when(is_presence(), F.col("date_attendance"))).alias("last_present"))
    upcoming = tables.sessions.where(F.col("date_attendance") > clock.date()) \
        .groupBy("group_id").agg(F.min("date_attendance").alias("next_class"))
    reported = log.where(F.col("date_attendance") < clock.date()) \
        .groupBy("student_id").agg(F.countDistinct("date_attendance").alias("reported_dates"))
    return absence_report_for(tables, clock).join(record, PAIR, "left").join(upcoming, "group_id", "left") \
        .join(reported, "student_id", "left").fillna(0, ["reported_dates"]) \
        .select(*REPORT_COLUMNS, "records", "present", "last_present", "next_class", "reported_dates")


def absence_runs(marks: DataFrame, span: int = SPAN) -> DataFrame:
    """Every unbroken run of absences of each (group, student) pair: its ``length`` and whether it ``ended``.

    The absences of a run have the same number of presences after them, and none only if the run still
    goes on. Under one record id, absences come before presences.
    """
    after = running_sum(marks.select("id", *PAIR, "status"), PAIR, block=-F.floor(F.col("id") / span),
                        order=[F.col("id").desc()], value=F.when(is_presence(), 1).otherwise(0), name="presences_after")
    return after.where(is_absence()).groupBy(*PAIR, "presences_after").agg(F.count(F.lit(1)).alias("length")) \
        .select(*PAIR, "length", (F.col("presences_after") > 0).alias("ended"))


def build_return_rates(tables: SchoolTables, clock: RunClock, span: int = SPAN) -> DataFrame:
    """Per group type and number of absences in a row, how many students came back next time.

    A run of n absences reaches the positions 1 to n, so the runs are counted by length, and each position
    adds up the runs at least as long. Only the few different lengths of a type meet in one task.
    """
    groups = tables.groups.where(F.col("id") > 0).select(F.col("id").alias("group_id"), "type")
    held = tables.sessions.where(dated_through(F.col("date_attendance"), clock)).join(groups, "group_id", "left_semi")
    counted = counted_users(tables.users).select(F.col("user_id").alias("student_id"))
    lengths = absence_runs(build_marks(tables.attendance, held), span).join(counted, "student_id").join(groups, "group_id") \
        .groupBy("type", "length").agg(F.count_if("ended").alias("returned"), F.count_if(~F.col("ended")).alias("pending"))

    by_length = Window.partitionBy("type").orderBy("length")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = F.coalesce(F.lag("length").over(by_length), F.lit(0))
    at_end = F.col("missed") == F.col("length")
    positions = lengths.withColumns({"reached": F.sum(F.col("returned") + F.col("pending")).over(longer), "_from": shorter + 1}) \
        .withColumn("missed", F.explode(F.sequence("_from", "length"))) \
        .withColumns({c: F.when(at_end, F.col(c)).otherwise(0) for c in ("returned", "pending")}) \
        .withColumn("continued", F.col("reached") - F.col("returned") - F.col("pending"))
    followed = F.col("returned") + F.col("continued")
    return positions.select("type", "missed", "reached", "returned", "continued", "pending",
                            F.when(followed > 0, F.col("returned") / followed).alias("return_rate"))


# --- jobs -----------------------------------------------------------------------------------

def absence_call_sheet(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Today's absence report with what a caller should know about each student."""
    return build_absence_call_sheet(SchoolTables.read(spark, root), read_table(spark, root, "absence_log"), RunClock.at(as_of))


def return_rates_by_missed_classes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """How often students come back after each number of absences in a row, by product."""
    return build_return_rates(SchoolTables.read(spark, root), RunClock.at(as_of))


ABSENCE_CALL_SHEET_SQL = """
WITH mark AS (
    SELECT a.id, s.group_id, a.student_id, a.status, s.date_attendance AS day
    FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
    WHERE s.date_attendance <= DATE '2024-03-15'),
meeting AS (SELECT DISTINCT group_id FROM course_times_tbl WHERE date_attendance = DATE '2024-03-15' AND group_id IS NOT NULL),
recent AS (
    SELECT * FROM mark WHERE day >= DATE '2024-02-13'
       AND group_id IN (SELECT group_id FROM meeting) AND student_id IN (SELECT student_id FROM mark WHERE day = DATE '2024-03-15')),
streak AS (
    SELECT group_id, student_id, max(day) AS date_attendance, count(*) AS continuous_missing_count
    FROM recent r
    WHERE id > coalesce((SELECT max(p.id) FROM recent p WHERE p.group_id = r.group_id AND p.student_id = r.student_id AND p.status = 1), -1)
    GROUP BY group_id, student_id HAVING count(*) >= 3)
SELECT k.group_id, g.name, k.date_attendance, k.student_id, k.continuous_missing_count,
       (SELECT count(*) FROM mark m WHERE m.group_id = k.group_id AND m.student_id = k.student_id) AS records,
       (SELECT count(*) FROM mark m WHERE m.group_id = k.group_id AND m.student_id = k.student_id AND m.status = 1) AS present,
       (SELECT max(day) FROM mark m WHERE m.group_id = k.group_id AND m.student_id = k.student_id AND m.status = 1) AS last_present,
       (SELECT min(s.date_attendance) FROM course_times_tbl s
        WHERE s.group_id = k.group_id AND s.date_attendance > DATE '2024-03-15') AS next_class,
       (SELECT count(DISTINCT l.date_attendance) FROM absence_log l
        WHERE l.student_id = k.student_id AND l.date_attendance < DATE '2024-03-15') AS reported_dates
FROM streak k JOIN community_groups g ON g.id = k.group_id
WHERE g.start_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-15' AND g.expired_at >= TIMESTAMPTZ '2024-03-15 10:00:00+00'
  AND EXISTS (SELECT 1 FROM community_group_users m JOIN users u ON u.id = m.user_id WHERE m.group_id = g.id AND u.is_tester <> 1)
"""

RETURN_RATES_SQL = """
WITH mark AS (
    SELECT g.type, s.group_id, a.student_id, a.status IS NOT DISTINCT FROM 1 AS came,
           row_number() OVER (PARTITION BY s.group_id, a.student_id ORDER BY a.id, a.status IS NOT DISTINCT FROM 1) AS place
    FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
    JOIN community_groups g ON g.id = s.group_id JOIN users u ON u.id = a.student_id
    WHERE s.date_attendance <= DATE '2024-03-15' AND g.id > 0 AND u.is_tester <> 1),
seen AS (
    SELECT *, place - coalesce(max(CASE WHEN came THEN place END) OVER w, 0) AS missed,
           lead(came) OVER w AS came_next
    FROM mark WINDOW w AS (PARTITION BY group_id, student_id ORDER BY place))
SELECT type, missed, count(*) AS reached, count(*) FILTER (came_next) AS returned, count(*) FILTER (NOT came_next) AS continued,
       count(*) FILTER (came_next IS NULL) AS pending, count(*) FILTER (came_next) / nullif(count(came_next), 0) AS return_rate
FROM seen WHERE NOT came GROUP BY type, missed
"""
