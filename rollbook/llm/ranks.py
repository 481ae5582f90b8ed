"""Positions within large groups, computed without sorting a group in one task.

A window over a hot group sorts all of its rows in one task. Here each group is cut into
slices by a hash of its rows; rows are numbered within their slice, and each slice starts
where the earlier slices of its group end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_count(df: DataFrame) -> int:
    """As many slices as the session has shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def position_in_group(df: DataFrame, group: Sequence[str], row_hash: Column, name: str,
                      order: Sequence[Column] = (), slices: int | None = None) -> DataFrame:
    """``df`` with ``name``: each row's place in its ``group``, gapless from 0.

    ``df`` is read twice (to count the slices, then to number the rows), so callers pass a
    persisted or checkpointed table. Rows are ordered by slice and then by ``order``, which
    defaults to ``row_hash``; rows that tie on both may take each other's places. With an
    empty ``group`` the whole table is one group. Group columns may be null.
    """
    slices = slices or slice_count(df)
    keys = [*group, "_slice"]
    sliced = df.withColumn("_slice", F.pmod(row_hash, F.lit(slices)).cast("int"))
    before = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_start")
    within = Window.partitionBy(*keys).orderBy(*(order or [row_hash]))
    numbered = sliced.withColumn("_row", F.row_number().over(within) - 1)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return numbered.join(starts, same) \
        .withColumn(name, (F.col("_start") + F.col("_row")).cast("long")) \
        .drop("_slice", "_row", "_start", *[f"_of_{k}" for k in keys])
