"""The whole pipeline on stored documents."""

from __future__ import annotations

import os

import corpus_pipeline


def test_pipeline_packs_distinct_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, root).toPandas()
    texts = {r.doc_id: "".join((r.text or "").split()) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    kept = [texts[i] for i in pieces["doc_id"].unique()]
    assert 0 < len(kept) < len(texts) and len(set(kept)) == len(kept)
    ends = (pieces["offset"] + pieces["length"]).groupby(pieces["sequence_id"]).max()
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert (ends == filled).all() and filled.max() <= 2048
