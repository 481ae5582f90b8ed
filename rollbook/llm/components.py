"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for all ends of ``edges``.

    ``edges`` has the columns ``a`` and ``b``. ``known`` may hold the result for edges found earlier,
    which count as well and need not be given again.

    In each round a node takes the smallest label among its neighbours and itself, and then that
    label's own label, so long chains shrink quickly. Labels are checkpointed, and only the number
    of changes reaches the driver. A round is one job of few stages: the driver keeps a record of
    every task, and a graph takes many rounds.
    """
    pairs = edges.select("a", "b")
    if known is not None:
        pairs = pairs.unionByName(known.select(F.col("node").alias("a"), F.col("label").alias("b")))
    ways = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a in "ab" for b in "ab"])
    both = pairs.select(F.inline(ways)).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    while True:
        lower = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")) \
            .agg(F.min("label").alias("new"), F.max(F.when(F.col("a") == F.col("b"), F.col("label"))).alias("label"))
        roots = lower.select(F.col("node").alias("new"), F.col("new").alias("root"))
        changes = Observation()
        labels = lower.join(roots, "new").select("node", F.least("new", "root").alias("new"), "label") \
            .observe(changes, F.count_if(F.col("new") != F.col("label")).alias("n")) \
            .select("node", F.col("new").alias("label")).checkpoint()
        if not changes.get.get("n"):
            return labels
