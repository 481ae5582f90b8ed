"""Is the scraper still needed? Scraped care reports against those that the tables give.

Every stored run was fetched at some instant, and its report is compared with the care report for that
instant. All runs are compared in one pass: a group's session count on a run's day and the number of
groups due in a run are running sums over time, so no run is joined with all groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import DAY_MICROS, DEFAULT_SINCE, utc_date
from rollbook.functions.milestones import care_stage
from rollbook.operators.running import running_sum
from rollbook.plans.care import CARE_REPORT_COLUMNS, build_group_headcounts
from rollbook.plans.page_runs import written
from rollbook.plans.pages import build_care_report_from_pages, build_run_scrape_status, parse_pages, spread_pages
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import SchoolTables, read_table

COMPARED = {"same_students": "count_students", "same_sessions": "session_count", "same_stage": "care_stage"}


def _day_start(day: Column) -> Column:
    return F.unix_date(day).cast("long") * DAY_MICROS


def reportable_groups(tables: SchoolTables) -> DataFrame:
    """Groups that the care report shows at some instant, with the microseconds ``since`` and ``until``
    which it shows them: from the later of their start and first session until they expire."""
    first = tables.sessions.where((F.col("group_id") > 0) & F.col("date_attendance").isNotNull()) \
        .groupBy("group_id").agg(F.min("date_attendance").alias("_first"))
    return tables.groups.withColumnRenamed("id", "group_id").where(F.col("start_date") >= F.lit(DEFAULT_SINCE)) \
        .join(first, "group_id").join(build_group_headcounts(tables.users, tables.memberships), "group_id") \
        .withColumns({"since": _day_start(F.greatest("start_date", "_first")), "until": F.unix_micros("expired_at"),
                      "expired_date": utc_date(F.col("expired_at"))}) \
        .where(F.col("since") <= F.col("until")).drop("_first")


def groups_due(runs: DataFrame, groups: DataFrame) -> DataFrame:
    """``run_id`` and ``table_groups``: how many ``groups`` the care report shows at each run's ``as_of``."""
    no_run = F.lit(None).cast("long")
    changes = groups.select(F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("n")),
        F.struct((F.col("until") + 1).alias("at"), F.lit(-1).alias("n")))).alias("c")) \
        .groupBy("c.at").agg(F.sum("c.n").alias("n")).select(no_run.alias("run_id"), "at", "n")
    asked = runs.where(F.col("as_of").isNotNull()).select("run_id", F.unix_micros("as_of").alias("at"), F.lit(0).cast("long").alias("n"))
    return running_sum(changes.unionByName(asked), [], block=F.floor(F.col("at") / DAY_MICROS), order=[F.col("at")],
                       value=F.col("n"), name="table_groups").where(F.col("run_id").isNotNull()).select("run_id", "table_groups")


def sessions_through(sessions: DataFrame, asked: DataFrame) -> DataFrame:
    """``group_id``, ``day`` and ``session_count`` (sessions through that day) for each distinct pair ``asked``."""
    per_day = sessions.where(F.col("date_attendance").isNotNull()).join(asked.select("group_id").distinct(), "group_id", "left_semi") \
        .groupBy("group_id", F.col("date_attendance").alias("day")).agg(F.count(F.lit(1)).alias("n")).withColumn("_asked", F.lit(False))
    both = per_day.unionByName(asked.select("group_id", "day").distinct()
                               .select("group_id", "day", F.lit(0).cast("long").alias("n"), F.lit(True).alias("_asked")))
    return running_sum(both, ["group_id"], block=F.year("day"), order=[F.col("day")], value=F.col("n"),
                       name="session_count").where("_asked").select("group_id", "day", "session_count")


def compare_runs(pages: DataFrame, tables: SchoolTables, differences_path: str) -> DataFrame:
    """One row per run that passed its checks: how far its care report agrees with the tables.

    ``page_groups``, ``table_groups`` and ``shared_groups`` count distinct groups. ``same_students``,
    ``same_sessions`` and ``same_stage`` count the shared groups whose page rows all hold the tables' value.
    Page rows that differ in one of these values, or have no table row, are written to
    ``differences_path`` with both rows (columns ``scraped`` and ``computed``).
    """
    parsed = written(parse_pages(spread_pages(pages)), "parsed-pages")
    fetched = pages.groupBy("run_id").agg(F.min("fetched_at").alias("as_of"))
    runs = written(build_run_scrape_status(parsed).where(F.col("status") == "ok").join(fetched, "run_id"), "cutover-runs")
    groups = reportable_groups(tables)

    scraped = build_care_report_from_pages(parsed, runs).select(
        "run_id", "group_id", F.struct(*CARE_REPORT_COLUMNS).alias("scraped")).join(runs.select("run_id", "as_of"), "run_id")
    shown = scraped.join(groups, "group_id", "left").withColumns({
        "day": utc_date(F.col("as_of")), "_shown": F.coalesce(F.unix_micros("as_of").between(F.col("since"), F.col("until")), F.lit(False))})
    compared = shown.join(sessions_through(tables.sessions, shown.where("_shown")), ["group_id", "day"], "left") \
        .withColumn("care_stage", care_stage("type", "session_count")) \
        .withColumn("computed", F.when(F.col("_shown"), F.struct(*CARE_REPORT_COLUMNS))) \
        .select("run_id", "as_of", "group_id", "scraped", "computed",
                *[F.col(f"scraped.{c}").eqNullSafe(F.col(f"computed.{c}")).alias(name) for name, c in COMPARED.items()])
    compared = written(compared, "compared-reports")
    agrees = F.col("computed").isNotNull()
    for name in COMPARED:
        agrees = agrees & F.col(name)
    compared.where(~agrees).select("run_id", "as_of", "scraped", "computed").write.parquet(differences_path)

    per_group = compared.groupBy("run_id", "group_id").agg(
        F.max(F.col("computed").isNotNull()).alias("_shared"), *[F.min(name).alias(name) for name in COMPARED])
    counts = per_group.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("page_groups"), F.count_if("_shared").alias("shared_groups"),
        *[F.count_if(F.col("_shared") & F.col(name)).alias(name) for name in COMPARED])
    return runs.select("run_id", "as_of").join(counts, "run_id", "left").join(groups_due(runs, groups), "run_id", "left") \
        .fillna(0).select("run_id", "as_of", "page_groups", "table_groups", "shared_groups", *COMPARED)


def scrape_cutover_check(spark: SparkSession, root: str, differences_path: str | None = None) -> DataFrame:
    """Per stored run, how far its scraped care report agrees with the one the tables give for that moment."""
    return compare_runs(read_table(spark, root, "console_pages"), SchoolTables.read(spark, root),
                        differences_path or fresh_folder(spark, "cutover-differences"))
