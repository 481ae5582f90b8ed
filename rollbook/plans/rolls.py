"""Class rolls: where attendance was not taken, and how it changes as a course goes on.

* ``incomplete_class_rolls``: recent sessions with members who have no usable record. An absence that
  nobody entered never reaches the absence report.
* ``attendance_by_session_number``: attendance by product and session number, to judge whether the
  care milestones come before students drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock, dated_through, in_lookback
from rollbook.functions.milestones import care_stage
from rollbook.operators.running import running_sum
from rollbook.plans.absence import LOOKBACK_DAYS, is_presence
from rollbook.plans.care import build_active_group_members, build_active_groups, counted_users
from rollbook.sources.tables import SchoolTables


def build_incomplete_class_rolls(tables: SchoolTables, clock: RunClock, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Sessions of active groups before the run day where fewer members are marked than there are.

    Members without a record are counted as the difference, so the expected rows of a roll are
    never written out. Records are reduced to one row per session and student first, so repeated
    records and second entries change no count.
    """
    active = build_active_groups(tables.groups, tables.users, tables.memberships, clock)
    members = build_active_group_members(active, tables.users, tables.memberships).select("group_id", "user_id")
    sessions = tables.sessions.where(in_lookback(F.col("date_attendance"), clock, lookback_days, 1)) \
        .withColumnRenamed("id", "session_id").join(members.groupBy("group_id").agg(F.count(F.lit(1)).alias("members")), "group_id")

    recorded = tables.attendance.select(F.col("course_time_id").alias("session_id"), F.col("student_id").alias("user_id"), "status") \
        .join(sessions.select("session_id", "group_id"), "session_id") \
        .groupBy("session_id", "group_id", "user_id").agg(F.max(F.col("status").isNotNull()).alias("marked")) \
        .join(members, ["group_id", "user_id"], "left_semi") \
        .groupBy("session_id").agg(F.count_if("marked").alias("marked"), F.count_if(~F.col("marked")).alias("unmarked"))
    rolls = sessions.join(recorded, "session_id", "left").fillna(0, ["marked", "unmarked"])
    return rolls.where(F.col("marked") < F.col("members")).select(
        "session_id", "group_id", "date_attendance", "members", "marked", "unmarked",
        (F.col("members") - F.col("marked") - F.col("unmarked")).alias("no_record"))


def build_attendance_by_session_number(tables: SchoolTables, clock: RunClock) -> DataFrame:
    """Attendance of counted students per group type and session number.

    Sessions are numbered within each group in blocks of a day, so a group with very many sessions
    is no single task's work.
    """
    groups = tables.groups.where(F.col("id") > 0).select(F.col("id").alias("group_id"), "type")
    held = tables.sessions.where(dated_through(F.col("date_attendance"), clock)).join(groups, "group_id")
    numbered = running_sum(held, ["group_id"], block=F.unix_date("date_attendance"),
                           order=[F.col("date_attendance"), F.col("id")], value=F.lit(1), name="session_no")
    records = tables.attendance.select("course_time_id", "student_id", "status") \
        .join(counted_users(tables.users).select(F.col("user_id").alias("student_id")), "student_id") \
        .groupBy(F.col("course_time_id").alias("id")).agg(
            F.count(F.lit(1)).alias("records"), F.count_if(is_presence()).alias("present"))
    # a group has one session of each number
    totals = numbered.join(records, "id").groupBy("type", "session_no").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("records").alias("records"), F.sum("present").alias("present"))
    return totals.select("type", "session_no", "groups", "records", "present",
                         (F.col("present") / F.col("records")).alias("present_rate"),
                         care_stage("type", "session_no").alias("care_stage"))


# --- jobs -----------------------------------------------------------------------------------

def incomplete_class_rolls(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recent class sessions whose attendance was not taken for every counted member."""
    return build_incomplete_class_rolls(SchoolTables.read(spark, root), RunClock.at(as_of))


def attendance_by_session_number(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Attendance per product and session number, beside the care milestone at that number."""
    return build_attendance_by_session_number(SchoolTables.read(spark, root), RunClock.at(as_of))


INCOMPLETE_CLASS_ROLLS_SQL = """
WITH member AS (
    SELECT DISTINCT g.id AS group_id, m.user_id
    FROM community_groups g JOIN community_group_users m ON m.group_id = g.id JOIN users u ON u.id = m.user_id
    WHERE u.is_tester <> 1 AND g.start_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-15'
      AND g.expired_at >= TIMESTAMPTZ '2024-03-15 10:00:00+00'),
expected AS (
    SELECT s.id, s.group_id, s.date_attendance, member.user_id,
           (SELECT count(*) FROM course_time_students_tbl r WHERE r.course_time_id = s.id AND r.student_id = member.user_id) AS records,
           (SELECT count(r.status) FROM course_time_students_tbl r WHERE r.course_time_id = s.id AND r.student_id = member.user_id) AS marks
    FROM course_times_tbl s JOIN member USING (group_id)
    WHERE s.date_attendance BETWEEN DATE '2024-02-13' AND DATE '2024-03-14')
SELECT id AS session_id, group_id, date_attendance, count(*) AS members, count(*) FILTER (marks > 0) AS marked,
       count(*) FILTER (marks = 0 AND records > 0) AS unmarked, count(*) FILTER (records = 0) AS no_record
FROM expected GROUP BY ALL HAVING count(*) FILTER (marks > 0) < count(*)
"""

ATTENDANCE_BY_SESSION_NUMBER_SQL = """
WITH numbered AS (
    SELECT s.id, s.group_id, g.type, row_number() OVER (PARTITION BY s.group_id ORDER BY s.date_attendance, s.id) AS session_no
    FROM course_times_tbl s JOIN community_groups g ON g.id = s.group_id
    WHERE s.group_id > 0 AND s.date_attendance <= DATE '2024-03-15'),
totals AS (
    SELECT n.type, session_no, count(DISTINCT n.group_id) AS groups, count(*) AS records, count(*) FILTER (r.status = 1) AS present
    FROM numbered n JOIN course_time_students_tbl r ON r.course_time_id = n.id JOIN users u ON u.id = r.student_id
    WHERE u.is_tester <> 1 GROUP BY n.type, session_no)
SELECT *, present / records AS present_rate,
       CAST(CASE WHEN (type, session_no) IN (('vip1', 6), ('vip15', 6), ('matgoc', 3), ('captoc', 12)) THEN 1
            WHEN (type, session_no) IN (('vip1', 22), ('matgoc', 8), ('captoc', 24)) OR type = 'vip15' AND session_no BETWEEN 28 AND 34 THEN 2
            WHEN (type, session_no) = ('vip1', 40) OR type = 'vip15' AND session_no BETWEEN 40 AND 50 THEN 3 ELSE 0 END AS INTEGER) AS care_stage
FROM totals
"""
