"""Groups that the reports should have led to but did not.

* ``missed_care_milestones``: a milestone holds at certain session counts only. A group with two
  sessions on one day can jump over them between two daily runs, and no run ever shows it as due.
* ``unreported_running_groups``: groups whose classes go on although neither report covers them, with
  the condition that shuts them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.clock import DEFAULT_SINCE, RunClock, dated_through, not_expired, started_between
from rollbook.functions.milestones import CARE_MILESTONE_RULES, care_stage
from rollbook.plans.care import (build_active_groups, build_group_headcounts, care_report_for,
                                 daily_session_counts)
from rollbook.sources.tables import SchoolTables


def stage_tops(rules=CARE_MILESTONE_RULES) -> dict[tuple[str, int], int]:
    """The highest session count at which each product type has each stage."""
    tops: dict[tuple[str, int], int] = {}
    for product, _, most, stage in rules:
        tops[product, stage] = max(most, tops.get((product, stage), most))
    return tops


def build_missed_care_milestones(tables: SchoolTables, clock: RunClock) -> DataFrame:
    """Groups of the care report that are past a stage which no earlier daily report gave them.

    A group's session count is a step function of the day. A report showed the stage if one of the
    steps at that stage covers a run day on which the group had started. Memberships and expiry are
    taken as they are now, so they shut out no earlier day.
    """
    report = care_report_for(tables, clock).select("group_id", "name", "type", "start_date",
                                                   F.col("session_count").alias("reached"))
    tops = F.array(*[F.struct(F.lit(product).alias("product"), F.lit(stage).alias("stage"), F.lit(top).cast("long").alias("top"))
                     for (product, stage), top in stage_tops().items()])
    passed = report.withColumn("t", F.explode(tops)) \
        .where((F.col("t.product") == F.col("type")) & (F.col("t.top") < F.col("reached"))) \
        .select(*report.columns, "t.stage", "t.top")

    sessions = tables.sessions.where(dated_through(F.col("date_attendance"), clock)) \
        .join(passed.select("group_id").distinct(), "group_id", "left_semi")
    following = F.lead("date_attendance").over(Window.partitionBy("group_id").orderBy("date_attendance"))
    steps = daily_session_counts(sessions).withColumn(
        "until", F.date_sub(F.coalesce(following, clock.date()), 1)).drop("sessions_on_day")

    shown = (care_stage("type", "session_count") == F.col("stage")) \
        & (F.greatest("date_attendance", "start_date") <= F.col("until"))
    found = passed.join(steps, "group_id").groupBy("group_id", "name", "type", "reached", "stage").agg(
        F.max(shown).alias("shown"), F.min(F.when(F.col("session_count") > F.col("top"), F.col("date_attendance"))).alias("missed_on"))
    return found.where(~F.col("shown")).select("group_id", "name", "type", F.col("reached").alias("session_count"),
                                               F.col("stage").alias("care_stage"), "missed_on")


def build_unreported_running_groups(tables: SchoolTables, clock: RunClock) -> DataFrame:
    """Groups with sessions up to the run day and after it that are not active groups."""
    later = F.col("date_attendance") > clock.date()
    running = tables.sessions.where(F.col("group_id") > 0).groupBy("group_id").agg(
        F.count_if(~later).alias("held"), F.count_if(later).alias("sessions_left"),
        F.min(F.when(later, F.col("date_attendance"))).alias("next_session")) \
        .where((F.col("held") > 0) & (F.col("sessions_left") > 0))
    active = build_active_groups(tables.groups, tables.users, tables.memberships, clock)
    groups = tables.groups.withColumnRenamed("id", "group_id").select(
        "group_id", "name", "type",
        F.coalesce(started_between(F.col("start_date"), DEFAULT_SINCE, clock), F.lit(False)).alias("start_in_range"),
        F.coalesce(not_expired(F.col("expired_at"), clock), F.lit(False)).alias("unexpired"))
    return groups.join(running, "group_id").join(active.select("group_id"), "group_id", "left_anti") \
        .join(build_group_headcounts(tables.users, tables.memberships), "group_id", "left").select(
            "group_id", "name", "type", "start_in_range", "unexpired",
            F.coalesce("count_students", F.lit(0)).cast("long").alias("count_students"), "sessions_left", "next_session")


# --- jobs -----------------------------------------------------------------------------------

def missed_care_milestones(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Active groups whose session count jumped past a care milestone between two daily runs."""
    return build_missed_care_milestones(SchoolTables.read(spark, root), RunClock.at(as_of))


def unreported_running_groups(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Groups whose classes go on although neither report covers them, and why."""
    return build_unreported_running_groups(SchoolTables.read(spark, root), RunClock.at(as_of))


UNREPORTED_RUNNING_GROUPS_SQL = """
SELECT g.id AS group_id, g.name, g.type,
       coalesce(g.start_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-15', FALSE) AS start_in_range,
       coalesce(g.expired_at >= TIMESTAMPTZ '2024-03-15 10:00:00+00', FALSE) AS unexpired,
       (SELECT count(*) FROM community_group_users m JOIN users u ON u.id = m.user_id
        WHERE m.group_id = g.id AND u.is_tester <> 1) AS count_students,
       count(*) FILTER (s.date_attendance > DATE '2024-03-15') AS sessions_left,
       min(s.date_attendance) FILTER (s.date_attendance > DATE '2024-03-15') AS next_session
FROM community_groups g JOIN course_times_tbl s ON s.group_id = g.id
WHERE g.id > 0
GROUP BY g.id, g.name, g.type, g.start_date, g.expired_at
HAVING min(s.date_attendance) <= DATE '2024-03-15' AND max(s.date_attendance) > DATE '2024-03-15'
   AND NOT (start_in_range AND unexpired AND count_students > 0)
"""
