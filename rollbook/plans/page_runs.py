"""Publishing from stored console pages: the original scrape job end to end.

Each stored run is checked as a whole before it may change an output. A run that passes replaces
both report snapshots, also by empty ones, and adds its absence report to the history. A run that
fails changes nothing and does not stop later runs.

Any number of runs is handled in one pass. Every page is parsed once, into a table that the checks
and all reports read. Runs take effect in the order in which they were fetched, so only the last good
one's snapshots are written, and the history gets the rows of all good ones. The three outputs are
staged and then switched together (see :mod:`rollbook.sinks.publication`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.running import running_sum
from rollbook.plans.pages import (GROUP_HEADERS, GROUP_INTEGER_COLUMNS, build_absence_report_from_pages,
                                  build_care_report_from_pages, build_run_scrape_status, parse_pages, spread_pages)
from rollbook.sinks.publication import Publication
from rollbook.sinks.storage import fresh_folder
from rollbook.sources.tables import read_table

CARE_REPORT, ABSENCE_REPORT, HISTORY = "care_report", "absence_report", "absence_history"

CARE_SCHEMA = ", ".join(f"{c} {'long' if c in GROUP_INTEGER_COLUMNS else 'string'}" for c in GROUP_HEADERS) \
    + ", session_count long, care_stage int"
ABSENCE_SCHEMA = "group_id string, name string, date_attendance string, student_id string, " \
                 "continuous_missing_count string"
HISTORY_SCHEMA = f"run_id long, {ABSENCE_SCHEMA}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, into a new folder, and read back from it."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def publish_page_runs(pages: DataFrame, publication: Publication) -> DataFrame:
    """Publish the reports of all runs in ``pages``; one row per run.

    Columns: ``run_id``, ``status`` (see :func:`rollbook.plans.pages.build_run_scrape_status`),
    ``care_rows`` and ``absence_rows`` (rows the run published, 0 for a failed one) and
    ``history_rows`` (rows in the history after it). Runs are taken by their earliest
    ``fetched_at``, then ``run_id``; each call publishes all runs it is given, also known ones.
    """
    earlier_rows = publication.read(HISTORY, HISTORY_SCHEMA).count()
    parsed = written(parse_pages(spread_pages(pages)), "parsed-pages")
    fetched = pages.groupBy("run_id").agg(F.min("fetched_at").alias("fetched_at"))
    runs = written(build_run_scrape_status(parsed).join(fetched, "run_id"), "page-runs")

    absences = build_absence_report_from_pages(parsed, runs)
    care = build_care_report_from_pages(parsed, runs)
    last = runs.where(F.col("status") == "ok").orderBy(F.desc("fetched_at"), F.desc("run_id")).first()
    if last is not None:
        of_last = F.col("run_id") == F.lit(last["run_id"])
        publication.publish(
            replaced={CARE_REPORT: publication.stage(care.where(of_last).drop("run_id"), CARE_REPORT),
                      ABSENCE_REPORT: publication.stage(absences.where(of_last).drop("run_id"), ABSENCE_REPORT)},
            appended={HISTORY: publication.stage(absences, HISTORY)})

    def rows_of(report: DataFrame, name: str) -> DataFrame:
        return report.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))

    counted = runs.join(rows_of(care, "care_rows"), "run_id", "left") \
        .join(rows_of(absences, "absence_rows"), "run_id", "left").fillna(0, ["care_rows", "absence_rows"])
    summed = running_sum(counted, [], block=F.unix_date(F.to_date("fetched_at")),
                         order=[F.col("fetched_at"), F.col("run_id")], value=F.col("absence_rows"), name="_added")
    return summed.select("run_id", "status", "care_rows", "absence_rows",
                         (F.col("_added") + F.lit(earlier_rows)).alias("history_rows"))


def daily_run_from_pages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish both reports and the absence history from each stored run's pages, and nothing from
    a run that fails its checks; one row per run with what it did."""
    publication = Publication(spark, out_root or fresh_folder(spark, "page-reports"))
    return publish_page_runs(read_table(spark, root, "console_pages"), publication)
