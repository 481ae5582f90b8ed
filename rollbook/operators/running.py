"""Running sums within keys that may hold a large share of all rows.

A window per key sorts a hot key's rows in one task. Here the rows of a key are cut into blocks
that follow the order. Each block is summed up on its own, and starts with what the earlier blocks
of its key add up to, which takes one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(rows: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column], value: Column,
                name: str, read_once: bool = False) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same key up to each row.

    Rows that tie in ``order`` share their sum. ``block`` must never fall as ``order`` advances, and
    rows that tie must share it; how many blocks there are changes no result. Keys may be null.
    ``read_once`` lets the blocks' sums share the shuffle of the whole rows, for ``rows`` that are
    costly to read; otherwise they are read again with fewer columns.
    """
    cut = rows.withColumns({"_block": block, "_value": value}).repartition(*keys, "_block")
    inside = Window.partitionBy(*keys, "_block").orderBy(*order)
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(*keys, "_block").agg(F.sum("_value").alias("_sum"))
    if read_once:  # a look at all columns keeps Spark from leaving some out of this side's shuffle
        sums = cut.groupBy(*keys, "_block") \
            .agg(F.sum("_value").alias("_sum"), F.max(F.xxhash64(*rows.columns)).alias("_seen")).where("_seen IS NOT NULL")
    starts = sums.select(
        *[F.col(k).alias(f"_of_{k}") for k in (*keys, "_block")],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    same = F.lit(True)
    for k in (*keys, "_block"):
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return cut.withColumn("_inside", F.sum("_value").over(inside)).join(starts, same) \
        .select(*rows.columns, (F.col("_start") + F.col("_inside")).cast("long").alias(name))
