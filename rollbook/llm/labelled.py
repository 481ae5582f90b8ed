"""Training rows for the text classifiers, and the split that keeps held-out rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_fold(id_column: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    keep: Column | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, drawn by a hash of the id.

    ``keep`` selects the labels that may be learnt from. Labels other than 0 and 1 are left out.
    If an id has several labels, its largest counts.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & (F.lit(True) if keep is None else keep)) \
        .groupBy("doc_id").agg(F.max(label).alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def distinct_labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                             keep: Column | None = None) -> DataFrame:
    """``text_id``, ``text`` and ``label`` of at most ``rows`` labelled texts, each of them once.

    Copies are left out before the texts are drawn, so that a text with many copies takes one
    place of the sample. A text has the label of most of its documents, or 1 if there are as
    many of each. ``keep`` and labels are otherwise used as in :func:`labelled_sample`.
    """
    marked = labels.where(F.col(label).isin(0, 1) & (F.lit(True) if keep is None else keep)) \
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text_id = F.xxhash64("text").alias("text_id")
    chosen = texts.select("doc_id", text_id).join(marked, "doc_id") \
        .groupBy("text_id").agg(F.min("doc_id").alias("doc_id"), (F.avg("label") >= 0.5).cast("int").alias("label")) \
        .orderBy(F.xxhash64("text_id"), "text_id").limit(rows)
    found = texts.select("doc_id", "text", text_id).join(F.broadcast(chosen), ["doc_id", "text_id"])
    return found.groupBy("text_id").agg(F.first("text").alias("text"), F.first("label").alias("label"))
