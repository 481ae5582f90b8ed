"""From raw documents to packed training sequences, one written table per stage.

Run it on a folder that holds the tables ``documents`` and ``labels``::

    from corpus_pipeline import run
    run(spark, folder).write.parquet(target)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.exact_dedup import drop_duplicates
from rollbook.llm.near_dedup import drop_near_duplicates
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality_model import keep_good, train_quality
from rollbook.llm.toxicity import keep_clean, train_toxicity
from rollbook.sinks.storage import fresh_folder


#: Rows that Python functions get at once. Texts are long, and a task holds a batch several times.
TEXTS_IN_BATCH = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out what the quality model rejects.

    As the first stage, it also lowers the session's batch size for Python functions to
    :data:`TEXTS_IN_BATCH`, unless it is lower already.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= TEXTS_IN_BATCH:
        spark.conf.set(_BATCH_SETTING, str(TEXTS_IN_BATCH))
    return keep_good(docs, train_quality(_table(spark, root, "documents"), _table(spark, root, "labels")))


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out what the toxicity model rejects."""
    return keep_clean(docs, train_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their sequence and offset, ready to be gathered by sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", clean_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage reads what the one before has written."""
    docs = _table(spark, root, "documents")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
