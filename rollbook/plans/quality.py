"""Data-quality jobs: the rows every report silently drops or counts oddly, made visible.

* orphaned attendance records (no session), sessions with no attributable group;
* duplicate records per session and student, and marks entered out of date order;
* how each group's membership rows split into counted members, testers, repeats and
  missing accounts;
* attendance summaries and rates per group, day and student.

Quarantine jobs write their rows to a table (a fresh folder under the shared checkpoint
folder unless a target is given) and return what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.clock import RunClock, in_lookback
from rollbook.operators.running import running_sum
from rollbook.operators.spread import spread
from rollbook.operators.streaks import SPAN
from rollbook.plans.absence import LOOKBACK_DAYS, all_marks, build_marks, is_absence, is_presence
from rollbook.plans.care import build_active_groups
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import SchoolTables, read_table

# Days since 1970 take this many bits until the year 2149.
DAY_BITS = 16


def _one():
    return F.lit(1)


def build_orphan_attendance_records(attendance: DataFrame, sessions: DataFrame) -> DataFrame:
    return attendance.join(sessions.select(F.col("id").alias("course_time_id")),
                           "course_time_id", "left_anti") \
        .select("id", "course_time_id", "student_id", "status", "absence_count")


def build_invalid_session_groups(sessions: DataFrame, groups: DataFrame) -> DataFrame:
    known = groups.select(F.col("id").alias("group_id"), F.lit(True).alias("_known"))
    joined = sessions.join(known, "group_id", "left")
    reason = (F.when(F.col("group_id").isNull(), "null")
              .when(F.col("group_id") <= 0, "non_positive")
              .when(F.col("_known").isNull(), "unknown_group"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select("id", "group_id", "date_attendance", "reason")


def build_duplicate_attendance_records(attendance: DataFrame) -> DataFrame:
    """Sessions and students with two or more records. Records move once, to the task of their session
    and student, and only repeated ones are looked at further."""
    keys = ["course_time_id", "student_id"]
    pair = Window.partitionBy(*keys)
    repeated = attendance.select(*keys, "id", "status") \
        .withColumn("records", F.count(_one()).over(pair)).where(F.col("records") >= 2)
    ranked = repeated.withColumns({"_id": F.dense_rank().over(pair.orderBy("id")),
                                   "_status": F.dense_rank().over(pair.orderBy("status"))})
    # NULL counts as one status of its own, but not as an id
    return ranked.groupBy(*keys).agg(
        F.max("records").alias("records"),
        (F.max("_id") - F.max(F.col("id").isNull().cast("int"))).cast("long").alias("distinct_ids"),
        F.max("_status").cast("long").alias("statuses"))


def _out_of_place(marks: DataFrame, span: int) -> DataFrame:
    """Distinct marks that have a later-dated mark of their pair entered before them (``late``) or an
    earlier-dated one entered after them (``early``), with their number of ``copies`` and the dates
    furthest off. Blocks of record ids are searched on their own and then against one another."""
    keys = ["group_id", "student_id"]
    cut = marks.where(F.col("group_id").isNotNull()).select(
        "id", *keys, "date_attendance", "status", F.floor(F.col("id") / span).alias("_block")).repartition(*keys, "_block")
    inside, pair = Window.partitionBy(*keys, "_block"), Window.partitionBy(*keys)
    blocks = cut.groupBy(*keys, "_block").agg(F.max("date_attendance").alias("_last"), F.min("date_attendance").alias("_first"))
    blocks = blocks.select(
        *keys, "_block",
        F.max("_last").over(pair.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_last"),
        F.min("_first").over(pair.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)).alias("_first"))
    tagged = cut.withColumns({
        "_last_here": F.max("date_attendance").over(inside.orderBy("id").rangeBetween(Window.unboundedPreceding, -1)),
        "_first_here": F.min("date_attendance").over(inside.orderBy(F.desc("id")).rangeBetween(Window.unboundedPreceding, -1)),
    }).join(blocks, [*keys, "_block"])
    last, first = F.greatest("_last_here", "_last"), F.least("_first_here", "_first")
    late = F.coalesce(last > F.col("date_attendance"), F.lit(False))
    early = F.coalesce(first < F.col("date_attendance"), F.lit(False))
    return tagged.where(late | early).groupBy("id", *keys, "date_attendance", "status").agg(
        F.count(_one()).alias("copies"), F.max(late).alias("late"), F.max(early).alias("early"),
        F.max(F.unix_date(last)).alias("last"), F.min(F.unix_date(first)).alias("first"))


def build_out_of_order_marks(marks: DataFrame, span: int = SPAN) -> DataFrame:
    """Marks with other marks of the same pair dated later but entered earlier (smaller id), and
    how many.

    No two marks are compared. The days are halved again and again: of two neighbouring stretches
    of ``2**level`` days, a mark in the earlier one counts the marks of the later one with smaller
    ids, a running sum in id order. Over all levels this counts every later day once. So each mark
    that is out of place takes at most one row per level, however long its pair's history is, and
    blocks of ids spread a long history over tasks.
    """
    keys = ["group_id", "student_id"]
    day, level = F.unix_date("date_attendance"), F.col("level")
    stretch = F.expr("shiftright(unix_date(date_attendance), level)")
    start = F.expr("shiftleft(shiftright(unix_date(date_attendance), level), level)")
    asks = F.col("late") & (stretch % 2 == 0) & (start + F.expr("shiftleft(1, level)") <= F.col("last"))
    counts = F.col("early") & (stretch % 2 == 1) & (start > F.col("first"))
    rows = _out_of_place(marks, span).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS)))) \
        .where(day.isNotNull() & (asks | counts)) \
        .select("id", *keys, "date_attendance", "status", "copies", level, F.shiftright(stretch, 1).alias("node"), asks.alias("asks"))
    summed = running_sum(rows, [*keys, "level", "node"], block=F.floor(F.col("id") / span),
                         order=[F.col("id"), F.col("asks").desc()],
                         value=F.when(F.col("asks"), 0).otherwise(F.col("copies")), name="later_marks")
    return summed.where(F.col("asks")).groupBy("id", *keys, "date_attendance", "status") \
        .agg(F.sum("later_marks").alias("later_marks")).where(F.col("later_marks") > 0) \
        .select("id", "group_id", "student_id", "date_attendance", "status", "later_marks")


def build_membership_quality(users: DataFrame, memberships: DataFrame) -> DataFrame:
    u = users.select(F.col("id").alias("user_id"), "is_tester", F.lit(True).alias("_known"))
    pairs = memberships.groupBy("group_id", "user_id").agg(F.count(_one()).alias("_rows"))
    j = pairs.join(u, "user_id", "left")
    per = j.groupBy("group_id").agg(
        F.sum("_rows").alias("membership_rows"),
        F.count(_one()).alias("distinct_users"),
        F.sum(F.col("_rows") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_rows")).otherwise(0)).alias("missing_users"),
        F.sum(F.when(F.col("is_tester") == 1, F.col("_rows")).otherwise(0)).alias("testers"),
        F.sum(F.when(F.col("_known") & F.col("is_tester").isNull(), F.col("_rows")).otherwise(0))
        .alias("unknown_flag"),
        F.sum(F.when(F.col("is_tester") != 1, F.col("_rows")).otherwise(0)).alias("counted"))
    return per.select("group_id", *[F.col(c).cast("long") for c in (
        "membership_rows", "distinct_users", "repeated_rows", "missing_users", "testers",
        "unknown_flag", "counted")])


def build_student_days(marks: DataFrame, expected: int = 0) -> DataFrame:
    """Records and presences per group, day and student of about ``expected`` marks."""
    keys = ["group_id", "date_attendance", "student_id"]
    return spread(marks, expected, *keys).groupBy(*keys).agg(
        F.count(_one()).alias("records"), F.count_if(is_presence()).alias("present"))


def build_summary_of_days(student_days: DataFrame) -> DataFrame:
    """Per group and day, the sums of :func:`build_student_days` and the number of students."""
    return student_days.groupBy("group_id", "date_attendance").agg(
        F.sum("records").alias("records"), F.sum("present").alias("present"),
        F.sum(F.col("records") - F.col("present")).alias("absent"), F.count("student_id").alias("students"))


def build_attendance_daily_summary(marks: DataFrame, expected: int = 0) -> DataFrame:
    return build_summary_of_days(build_student_days(marks, expected))


def build_student_absence_rates(attendance: DataFrame, sessions: DataFrame,
                                clock: RunClock, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    window_sessions = sessions.where(in_lookback(F.col("date_attendance"), clock, lookback_days, 0))
    marks = build_marks(attendance, window_sessions)
    per = marks.groupBy("student_id").agg(F.count(_one()).alias("records"),
                                          F.count(F.when(is_absence(), _one())).alias("absences"))
    return per.withColumn("absence_rate", F.col("absences").cast("double") / F.col("records"))


def build_group_attendance_rates(active: DataFrame, attendance: DataFrame, sessions: DataFrame,
                                 clock: RunClock, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    window_sessions = sessions.where(in_lookback(F.col("date_attendance"), clock, lookback_days, 0))
    window_sessions = window_sessions.join(active.select("group_id"), "group_id", "left_semi")
    marks = build_marks(attendance, window_sessions)
    per = marks.groupBy("group_id").agg(F.count(_one()).alias("records"),
                                        F.count(F.when(is_presence(), _one())).alias("present"))
    out = active.select("group_id", "name", "type").join(per, "group_id", "left")
    records = F.coalesce("records", F.lit(0).cast("long"))
    present = F.coalesce("present", F.lit(0).cast("long"))
    return out.select("group_id", "name", "type", records.alias("records"),
                      present.alias("present"),
                      F.when(records > 0, present.cast("double") / records).alias("present_rate"))


# --- jobs -----------------------------------------------------------------------------------

def quarantine(df: DataFrame, target: str) -> DataFrame:
    """Write rows to a quarantine table (replacing it) and return what it holds."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def orphan_attendance_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Quarantine attendance records whose session does not exist; every report drops them silently."""
    rows = build_orphan_attendance_records(read_table(spark, root, "course_time_students_tbl"),
                                           read_table(spark, root, "course_times_tbl"))
    return quarantine(rows, target or fresh_folder(spark, "quarantine-orphan-attendance"))


def invalid_session_groups(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Sessions whose group is NULL, 0, -1 or missing, which the session counts leave out."""
    rows = build_invalid_session_groups(read_table(spark, root, "course_times_tbl"),
                                        read_table(spark, root, "community_groups"))
    return quarantine(rows, target or fresh_folder(spark, "quarantine-session-groups"))


def duplicate_attendance_records(spark: SparkSession, root: str) -> DataFrame:
    """Sessions where one student has more than one record; streaks count each as an absence."""
    return build_duplicate_attendance_records(read_table(spark, root, "course_time_students_tbl"))


def out_of_order_marks(spark: SparkSession, root: str, marks_path: str | None = None) -> DataFrame:
    """Marks entered before an earlier-dated mark of the same pair, which the entry-order streaks misread."""
    return build_out_of_order_marks(all_marks(spark, root, marks_path))


def membership_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per group: membership rows that repeat, point to deleted accounts or to testers, beside the counted rows."""
    return build_membership_quality(read_table(spark, root, "users"),
                                    read_table(spark, root, "community_group_users"))


def attendance_daily_summary(spark: SparkSession, root: str, marks_path: str | None = None) -> DataFrame:
    """Present and absent counts per group and session day."""
    if marks_path:
        marks = all_marks(spark, root, marks_path)
        return build_attendance_daily_summary(marks, marks.count())
    attendance = read_table(spark, root, "course_time_students_tbl")
    records = attendance.count()
    marks = build_marks(spread(attendance, records, "course_time_id"), read_table(spark, root, "course_times_tbl"))
    return build_attendance_daily_summary(marks, records)


def student_absence_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each student's absence rate over the lookback, across all of their groups."""
    return build_student_absence_rates(read_table(spark, root, "course_time_students_tbl"),
                                       read_table(spark, root, "course_times_tbl"),
                                       RunClock.at(as_of))


def group_attendance_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each group's attendance rate over the lookback."""
    t, clock = SchoolTables.read(spark, root), RunClock.at(as_of)
    active = build_active_groups(t.groups, t.users, t.memberships, clock)
    return build_group_attendance_rates(active, t.attendance, t.sessions, clock)


# --- oracle SQL -------------------------------------------------------------------------------

ORPHAN_ATTENDANCE_RECORDS_SQL = """
SELECT a.* FROM course_time_students_tbl a
WHERE NOT EXISTS (SELECT 1 FROM course_times_tbl s WHERE s.id = a.course_time_id)
"""

INVALID_SESSION_GROUPS_SQL = """
SELECT s.id, s.group_id, s.date_attendance,
       CASE WHEN s.group_id IS NULL THEN 'null' WHEN s.group_id <= 0 THEN 'non_positive'
            ELSE 'unknown_group' END AS reason
FROM course_times_tbl s
WHERE s.group_id IS NULL OR s.group_id <= 0
   OR NOT EXISTS (SELECT 1 FROM community_groups g WHERE g.id = s.group_id)
"""

DUPLICATE_ATTENDANCE_RECORDS_SQL = """
SELECT course_time_id, student_id, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT coalesce(CAST(status AS VARCHAR), 'null')) AS statuses
FROM course_time_students_tbl GROUP BY course_time_id, student_id HAVING count(*) >= 2
"""

OUT_OF_ORDER_MARKS_SQL = """
WITH m AS (SELECT a.id, s.group_id, a.student_id, s.date_attendance, a.status
           FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
           WHERE s.group_id IS NOT NULL)
SELECT DISTINCT x.id, x.group_id, x.student_id, x.date_attendance, x.status,
       (SELECT count(*) FROM m y WHERE y.group_id = x.group_id AND y.student_id = x.student_id
          AND y.id < x.id AND y.date_attendance > x.date_attendance) AS later_marks
FROM m x
WHERE EXISTS (SELECT 1 FROM m y WHERE y.group_id = x.group_id AND y.student_id = x.student_id
                AND y.id < x.id AND y.date_attendance > x.date_attendance)
"""

MEMBERSHIP_QUALITY_SQL = """
SELECT gu.group_id, count(*) AS membership_rows, count(DISTINCT gu.user_id) AS distinct_users,
       count(*) - count(DISTINCT gu.user_id) AS repeated_rows,
       count(*) FILTER (WHERE u.id IS NULL) AS missing_users,
       count(*) FILTER (WHERE u.is_tester = 1) AS testers,
       count(*) FILTER (WHERE u.id IS NOT NULL AND u.is_tester IS NULL) AS unknown_flag,
       count(*) FILTER (WHERE u.is_tester <> 1) AS counted
FROM community_group_users gu LEFT JOIN users u ON u.id = gu.user_id
GROUP BY gu.group_id
"""

ATTENDANCE_DAILY_SUMMARY_SQL = """
SELECT s.group_id, s.date_attendance, count(*) AS records,
       count(*) FILTER (WHERE a.status = 1) AS present,
       count(*) FILTER (WHERE a.status IS NULL OR a.status <> 1) AS absent,
       count(DISTINCT a.student_id) AS students
FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
GROUP BY s.group_id, s.date_attendance
"""

STUDENT_ABSENCE_RATES_SQL = """
SELECT a.student_id, count(*) AS records,
       count(*) FILTER (WHERE a.status IS NULL OR a.status <> 1) AS absences,
       CAST(count(*) FILTER (WHERE a.status IS NULL OR a.status <> 1) AS DOUBLE) / count(*) AS absence_rate
FROM course_time_students_tbl a JOIN course_times_tbl s ON s.id = a.course_time_id
WHERE s.date_attendance BETWEEN DATE '2024-02-13' AND DATE '2024-03-15'
GROUP BY a.student_id
"""


def _group_rates_sql() -> str:
    from rollbook.plans.care import ACTIVE_GROUPS_SQL
    return f"""
WITH a AS ({ACTIVE_GROUPS_SQL}),
m AS (SELECT s.group_id, a.status FROM course_time_students_tbl a
      JOIN course_times_tbl s ON s.id = a.course_time_id
      WHERE s.date_attendance BETWEEN DATE '2024-02-13' AND DATE '2024-03-15'),
c AS (SELECT group_id, count(*) AS records, count(*) FILTER (WHERE status = 1) AS present
      FROM m GROUP BY group_id)
SELECT a.group_id, a.name, a.type, coalesce(c.records, 0) AS records,
       coalesce(c.present, 0) AS present,
       CASE WHEN coalesce(c.records, 0) > 0 THEN CAST(c.present AS DOUBLE) / c.records END AS present_rate
FROM a LEFT JOIN c ON c.group_id = a.group_id
"""


GROUP_ATTENDANCE_RATES_SQL = _group_rates_sql()
