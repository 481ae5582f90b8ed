"""Tasks whose memory does not grow with the table.

Joins and aggregates over a whole history deal all rows out to ``spark.sql.shuffle.partitions``
tasks. With a fixed number of them, each task sorts and hashes more rows as the table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_IN_TASK = 1 << 20


def tasks_for(spark: SparkSession, expected: int) -> int | None:
    """Number of tasks for about ``expected`` rows; None if the session's usual number is enough."""
    tasks = -(-expected // ROWS_IN_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def spread(rows: DataFrame, expected: int, *keys: str) -> DataFrame:
    """``rows``, of which about ``expected`` are there, dealt out by ``keys`` to enough tasks for them.

    They stay as they are where the session's number of shuffle partitions is enough.
    """
    tasks = tasks_for(rows.sparkSession, expected)
    return rows.repartition(tasks, *keys) if tasks else rows
