"""Row numbers over a global order, computed without moving all rows into one task.

``row_number()`` over an unpartitioned window sorts every row in a single task. Here the rows
are range-partitioned and sorted within their partitions instead; one small aggregate counts
the rows of each partition (one number per partition reaches the driver), and each row's
number is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` numbering its rows from 1 in ``order``; ties keep one fixed order.

    The result is persisted (it is read twice: to count partitions, then to number rows);
    call ``unpersist()`` on it when done.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id()) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("_pid") + 1) if offsets else F.lit(0)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return ranged.withColumn(name, (offset + local + 1).cast("long")).drop("_pid", "_mid")
