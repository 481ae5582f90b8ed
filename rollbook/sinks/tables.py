"""Report sinks: snapshots that are replaced, and histories that grow by run date.

* A **snapshot** holds exactly the latest report: each write replaces all earlier contents,
  also when the report is empty (the table then has no rows but keeps its columns). Parquet
  keeps the header (column names and types) with the data; CSV is written with a header
  line.
* A **history** is appended to, partitioned by ``run_date``. Plain append keeps every
  earlier row, so running a day twice adds its rows twice; :func:`replace_history_day`
  replaces exactly one day's partition instead, emptying it when the report is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import parse_date
from rollbook.sinks.storage import list_children


def write_snapshot(df: DataFrame, target: str, fmt: str = "parquet",
                   rename: dict[str, str] | None = None) -> None:
    """Replace the snapshot at ``target`` with ``df`` (columns renamed per ``rename``)."""
    out = df
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    writer = out.coalesce(1).write.mode("overwrite") if fmt == "csv" else out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("emptyValue", "").csv(target)
    else:
        writer.parquet(target)


def read_snapshot(spark: SparkSession, target: str, schema=None, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        reader = spark.read.option("header", True)
        return (reader.schema(schema) if schema is not None else reader).csv(target)
    return spark.read.parquet(target)


def with_run_date(df: DataFrame, run_date) -> DataFrame:
    return df.select(F.lit(parse_date(run_date)).alias("run_date"), *df.columns)


def append_history(df: DataFrame, target: str, run_date) -> None:
    """Append ``df`` to the history at ``target`` under ``run_date``; nothing is deduplicated."""
    with_run_date(df, run_date).write.mode("append").partitionBy("run_date").parquet(target)


def day_partition(target: str, run_date) -> str:
    return f"{target.rstrip('/')}/run_date={parse_date(run_date).isoformat()}"


def replace_history_day(df: DataFrame, target: str, run_date) -> None:
    """Replace the ``run_date`` partition of the history with ``df``; other days are untouched.

    The day's folder is overwritten directly, so an empty report leaves the day empty
    (dynamic partition overwrite would keep the old rows when there is nothing to write).
    """
    df.write.mode("overwrite").parquet(day_partition(target, run_date))


def append_rows(df: DataFrame, target: str) -> None:
    """Append rows to an unpartitioned table, keeping all existing rows as they are."""
    df.write.mode("append").parquet(target)


def read_history(spark: SparkSession, target: str, columns=None, schema=None) -> DataFrame:
    """The history at ``target``; with ``schema`` given, a missing or empty history reads as no rows."""
    if schema is not None and not any(n.startswith("run_date=") for n in list_children(spark, target)):
        return spark.createDataFrame([], schema).select(*(columns or schema.fieldNames()))
    df = spark.read.option("basePath", target).parquet(target)
    df = df.withColumn("run_date", F.col("run_date").cast("date"))
    return df.select(*(columns or df.columns))
