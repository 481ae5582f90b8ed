"""Trailing runs: the rows after the last breaking row of each key, in a given order.

For every key (for example a student in a group) the trailing run is the set of rows whose
order value is greater than that of every breaking row of the key (all rows when the key
has no breaking row). With attendance marks ordered by record id and presences as breaks,
the trailing run is the student's current run of absences.

The rows are read once. Each key's order values are cut into spans of fixed width, and each
span is summarized on its own: its last breaking row, and the rows after it. So a key that
holds a large share of all rows is spread over as many tasks as it has spans. The summaries
are then combined per key: those from the last span with a breaking row on make up the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 1 << 24


def trailing_run(rows: DataFrame, keys: Sequence[str], order: str, is_break: Column,
                 date_col: str, min_length: int = 1, length_name: str = "run_length",
                 date_name: str = "last_date", first_name: str | None = None,
                 span: int = SPAN) -> DataFrame:
    """One row per key whose trailing run has at least ``min_length`` rows.

    Columns: the keys, ``date_name`` (the latest ``date_col`` in the run), ``length_name``
    (rows in the run; repeated rows count each time) and, when ``first_name`` is given, the
    smallest order value in the run. Rows with a NULL key are left out. ``span`` is the width
    of the order values that one task summarizes for a key; it does not change the result.
    """
    marked = rows.dropna(subset=list(keys)).select(
        *keys, F.col(order).alias("_at"), F.col(date_col).alias("_date"), is_break.alias("_break"),
        F.floor(F.col(order) / span).alias("_span"))
    # dealt out by key and span even where the rows come partitioned by a part of the key
    in_span = marked.repartition(*keys, "_span").withColumn(
        "_last", F.max(F.when(F.col("_break"), F.col("_at"))).over(Window.partitionBy(*keys, "_span")))
    after = F.col("_last").isNull() | (F.col("_at") > F.col("_last"))
    spans = in_span.groupBy(*keys, "_span").agg(
        F.count("_last").alias("_breaks"), F.count_if(after).alias("_length"),
        F.max(F.when(after, F.col("_date"))).alias("_date"), F.min(F.when(after, F.col("_at"))).alias("_first"))
    final = spans.withColumn(
        "_from", F.max(F.when(F.col("_breaks") > 0, F.col("_span"))).over(Window.partitionBy(*keys))) \
        .where(F.col("_from").isNull() | (F.col("_span") >= F.col("_from")))
    aggs = [F.max("_date").alias(date_name), F.sum("_length").alias(length_name)]
    if first_name:
        aggs.append(F.min("_first").alias(first_name))
    return final.groupBy(*keys).agg(*aggs).where(F.col(length_name) >= max(1, min_length))
