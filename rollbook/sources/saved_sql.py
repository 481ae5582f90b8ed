"""Saved queries: SQL kept in UTF-8 text files, run on Spark with run parameters.

Queries refer to the source tables by their names and to run parameters with named
markers (``:run_date``, ``:lookback_start``, ``:as_of_micros``). The tables are registered as
temporary views of the session first; parameters are bound by Spark, never pasted into the
text.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.clock import RunClock


def bundled_query(name: str) -> str:
    """The text of a query shipped with the package (``rollbook/sql/<name>``)."""
    return resources.files("rollbook.sql").joinpath(name).read_text(encoding="utf-8")


def read_query_file(spark: SparkSession, path: str) -> str:
    """The text of a query file on any file system Spark can read."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise ValueError(f"empty query file: {path}")
    return row[0]


def run_params(clock: RunClock, lookback_days: int = 31) -> dict:
    return {
        "as_of_micros": clock.micros,
        "run_date": clock.day,
        "lookback_start": clock.day - dt.timedelta(days=lookback_days),
    }


def run_saved_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame],
                  params: dict | None = None) -> DataFrame:
    """Register ``tables`` as views and run ``text`` with named parameters bound."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    used = {k: v for k, v in (params or {}).items() if f":{k}" in text}
    return spark.sql(text, args=used)
