"""Token ids of a corpus in compressed files, in ascending order of document.

Training jobs read token ids over and over, so they are stored small and quick to decode. Ids
are cut into blocks of a fixed size. Each block is transposed into byte planes (all lowest bytes,
then all second bytes, and so on), which groups similar bytes, and each plane is compressed with
zstandard on its own.

A stored corpus is a folder with two Parquet tables:

* ``ids``: one row per chunk, which holds whole documents of at least ``CHUNK_IDS`` ids together:
  the documents with their lengths, the compressed planes and where each of them ends;
* ``index``: one row per chunk: its first and last document, and how many ids the whole corpus has
  before it. A reader finds a document's chunk here, and Parquet's statistics skip all others.

Documents are dealt out to shards by ranges of their id, so no task sees more than a shard, and
chunks are written as they fill. A document must fit into a task's memory, a shard need not.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.remembered import WORD_VOCABULARY, word_encoder
from rollbook.sinks.storage import fresh_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
END_ID = 1
_TEXT_AT_ONCE = 1 << 22
_WIDTH = 4


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> tuple[bytes, list[int]]:
    """Little-endian 32-bit ``ids`` as compressed byte planes, and where each plane ends."""
    pack, planes, ends = zstandard.ZstdCompressor(level=3).compress, [], [0]
    for first in range(0, len(ids), _WIDTH * block_ids):
        block = np.frombuffer(ids[first:first + _WIDTH * block_ids], np.uint8).reshape(-1, _WIDTH)
        for plane in np.ascontiguousarray(block.T):
            planes.append(pack(plane.tobytes()))
            ends.append(ends[-1] + len(planes[-1]))
    return b"".join(planes), ends[1:]


def from_planes(planes: bytes, ends: list[int]) -> bytes:
    """The ids that :func:`to_planes` was given."""
    unpack, blocks, start = zstandard.ZstdDecompressor().decompress, [], 0
    for first in range(0, len(ends), _WIDTH):
        block = []
        for end in ends[first:first + _WIDTH]:
            block.append(np.frombuffer(unpack(planes[start:end]), np.uint8))
            start = end
        blocks.append(np.stack(block, axis=1).tobytes())
    return b"".join(blocks)


def _sharded(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (id, text) with ``shard``, rising with the id; null ids come last.

    Only the ids are read to find the ranges.
    """
    cuts = docs.approxQuantile("id", [i / shards for i in range(1, shards)], 0.25 / shards) if shards > 1 else []
    edges = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranges = Bucketizer(splits=edges, inputCol="_at", outputCol="_range", handleInvalid="keep")
    return ranges.transform(docs.withColumn("_at", F.coalesce(F.col("id").cast("double"), F.lit(float("nan"))))) \
        .select(F.col("_range").cast("int").alias("shard"), "id", "text") \
        .repartitionById(len(edges), F.col("shard")).sortWithinPartitions("shard", F.col("id").asc_nulls_last(), "text")


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, vocabulary: str | None = None, shards: int | None = None) -> None:
    """Encode all documents and store their ids under ``path``, a new folder.

    Every document ends with ``end_id``, so null and empty texts have one id. ``id_col`` holds
    integers. Rows with the same id are stored one after another, by text, and rows without an id
    come last. Other columns are ignored, whatever their names. An empty table gives empty tables.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    spark, closing = docs.sparkSession, np.array([end_id], "<u4").tobytes()
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = pa.int64()

    def chunk(shard: int, number: int, before: int, ids: list, parts: list[bytes]) -> pa.RecordBatch:
        planes, ends = to_planes(b"".join(parts))
        row = [[shard], [number], [before], [ids], [[len(p) // _WIDTH for p in parts]], [planes], [ends]]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int32()), pa.binary(),
                 pa.list_(pa.int32())]
        names = ["shard", "chunk", "before", "doc_ids", "lengths", "planes", "plane_ends"]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], names)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        shard, number, before, held, ids, parts = None, 0, 0, 0, [], []
        for batch in batches:
            for some in in_slices(batch, "text"):
                texts = encoder.encode(some.column("text").to_pylist())
                for at, doc_id, part in zip(some.column("shard").to_pylist(), some.column("id").to_pylist(), texts):
                    if parts and (at != shard or held >= CHUNK_IDS):
                        yield chunk(shard, number, before, ids, parts)
                        number, before, held, ids, parts = number + 1, before + held, 0, [], []
                    if at != shard:
                        shard, number, before = at, 0, 0
                    ids.append(doc_id)
                    parts.append(part + closing)
                    held += len(parts[-1]) // _WIDTH
        if parts:
            yield chunk(shard, number, before, ids, parts)

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _sharded(source, shards).mapInArrow(
        chunks, "shard int, chunk int, before long, doc_ids array<long>, lengths array<int>, planes binary, "
                "plane_ends array<int>").write.parquet(f"{path}/ids")
    _index(spark.read.parquet(f"{path}/ids")).write.parquet(f"{path}/index")


def in_slices(batch: pa.RecordBatch, column: str, size: int = _TEXT_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes of ``column``, or one longer row."""
    lengths = [n or 0 for n in pa.compute.binary_length(batch.column(column)).to_pylist()]
    first, held = 0, 0
    for at, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(first, at - first)
            first, held = at, 0
        held += n
    if first < len(lengths):
        yield batch.slice(first)


def _index(chunks: DataFrame) -> DataFrame:
    """The chunk index. The window runs over one row per shard, whose number the writer sets."""
    rows = chunks.select("shard", "chunk", "before", F.element_at("doc_ids", 1).alias("first_doc_id"),
                         F.element_at("doc_ids", -1).alias("last_doc_id"),
                         F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n).alias("n_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_ids").alias("_n")).select(
        "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shard_start"))
    return rows.join(shards, "shard").select(
        "shard", "chunk", "first_doc_id", "last_doc_id", "n_ids",
        (F.col("_shard_start") + F.col("before")).alias("start")).sort("start")


def read_token_files(spark: SparkSession, path: str, first_id: int | None = None,
                     last_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit), read from the files; with bounds, only the chunks that may hold such ids."""
    index = spark.read.parquet(f"{path}/index")
    if first_id is not None:
        index = index.where(F.coalesce(F.col("last_doc_id") >= first_id, F.lit(True)))
    if last_id is not None:
        index = index.where(F.col("first_doc_id") <= last_id)
    found = spark.read.parquet(f"{path}/ids").join(index.select("shard", "chunk", "start"), ["shard", "chunk"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, planes, ends = (batch.column(c)[row].as_py() for c in (
                    "start", "doc_ids", "lengths", "planes", "plane_ends"))
                raw, stops = from_planes(planes, ends), np.cumsum(lengths)
                firsts = stops - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(firsts + start, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([raw[_WIDTH * a:_WIDTH * b] for a, b in zip(firsts.tolist(), stops.tolist())], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    docs = found.select("start", "doc_ids", "lengths", "planes", "plane_ends").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary")
    if first_id is not None:
        docs = docs.where(F.col("doc_id") >= first_id)
    return docs if last_id is None else docs.where(F.col("doc_id") <= last_id)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in the corpus's files, with a checksum of what they hold."""
    path = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
