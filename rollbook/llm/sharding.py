"""Shards of even row counts that keep linked documents together.

Balanced label propagation: documents start in shards drawn from a hash of their id. In each
round every linked document asks for the shard where most of its neighbours are, and shards
accept up to their quota. The neighbours of a document are the other rows of its group, so a
group of any size is tallied by counts and its pairs are never listed.

Groups that need a large part of a shard are few. They get their place first, in as few shards
as the room allows. Where the other groups ask for more than a shard can hold, those that do
not fit move on to the free room as a whole. Documents without links then fill the shards up
to quotas that differ by one row at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.ranks import position_in_group
from rollbook.sinks.storage import checkpoint_root

SHARDS = 24
ROUNDS = 5
#: A group larger than this part of a shard is placed before the others, and split if it has to be.
PIECE = 0.5


def _quotas(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def _per_shard(values: list, shard: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), shard + 1)


def _counts(df: DataFrame, by: str, shards: int) -> list[int]:
    """Rows per shard; at most ``shards`` numbers reach the driver."""
    found = {r[by]: r["n"] for r in df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def plan_groups(groups: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int]]:
    """Where the rows of each (group, size) go: (group, end of a span of its rows, shard).

    The largest group comes first. A group goes to the fullest shard that can hold all that is
    left of it, or else fills up the emptiest one. ``room`` is reduced by what is placed.
    """
    spans = []
    for group, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        end = 0
        while end < size:
            whole = [s for s, free in enumerate(room) if free >= size - end]
            shard = min(whole, key=room.__getitem__) if whole else max(range(len(room)), key=room.__getitem__)
            taken = min(room[shard], size - end)
            room[shard] -= taken
            end += taken
            spans.append((group, end, shard))
    return spans


def _by_plan(spans: list[tuple[int, int, int]], place: Column) -> Column:
    """The shard of the row at ``place`` in its group; null for groups that have no span."""
    found = [F.when((F.col("piece") == group) & (place < end), shard) for group, end, shard in spans]
    return F.coalesce(*found, F.lit(None).cast("int"))


def _by_room(room: list[int], place: Column) -> Column:
    """The shard of ``place`` when the free rows of all shards are counted through."""
    return sum((place >= F.lit(end)).cast("int") for end in accumulate(room))


def _dealt_anew() -> Column:
    """``piece`` unchanged, but Spark no longer counts on its partitioning and can split a large piece in a join."""
    return F.col("piece").bitwiseXOR(F.lit(0)).alias("piece")


def _majority(linked: DataFrame, turn: int) -> DataFrame:
    """The shard that holds most of each piece, as ``wanted``."""
    tally = linked.groupBy("piece", "shard").agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct("n", F.xxhash64("piece", "shard", F.lit(turn)), "shard")
    return tally.groupBy("piece").agg(F.max(rank).alias("top")).select(_dealt_anew(), F.col("top.shard").alias("wanted"))


def propagate(linked: DataFrame, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """``linked`` (columns ``piece`` and ``shard`` among others) after the moves of all rounds.

    Ties between shards go to the one that a hash of piece and shard puts first, which spreads
    the groups. If more rows ask for a shard than it has room for, whole pieces are accepted
    by their hash in proportion to the room.
    """
    shards = len(quotas)
    for turn in range(rounds):
        asking = linked.join(_majority(linked, turn), "piece").persist(StorageLevel.MEMORY_AND_DISK)
        moving = asking.where("wanted <> shard")
        arriving = _counts(moving, "wanted", shards)
        if not sum(arriving):
            asking.unpersist()
            return linked
        staying = _counts(asking.where("wanted = shard"), "shard", shards)
        room = [min(1.0, max(0, q - s) / a) if a else 1.0 for q, s, a in zip(quotas, staying, arriving)]
        draw = F.pmod(F.xxhash64("piece", F.lit("draw"), F.lit(turn)), F.lit(1 << 20)) / F.lit(float(1 << 20))
        accepted = draw < _per_shard(room, F.col("wanted"))
        linked = asking.withColumn("shard", F.when(accepted, F.col("wanted")).otherwise(F.col("shard"))) \
            .drop("wanted").checkpoint()
        asking.unpersist()
    return linked


def settle(linked: DataFrame, room: list[int]) -> DataFrame:
    """``linked`` with each piece in one shard, as long as a shard has room for all of it.

    ``room`` is reduced by what is placed. Pieces stay in the shard that holds most of them, up
    to its room. The others are lined up along the free room of all shards. Only those across
    the end of a shard, fewer than there are shards, are placed one by one.
    """
    shards = len(room)
    by_piece = {"row_hash": F.xxhash64("piece"), "order": [F.col("piece"), F.col("draw")]}
    gathered = linked.drop("shard").join(_majority(linked, 0).withColumnRenamed("wanted", "shard"), "piece").checkpoint()
    numbered = position_in_group(gathered, ["shard"], name="place", **by_piece)
    last = numbered.groupBy("piece", "shard").agg(F.max("place").alias("last"))
    staying = last.where(F.col("last") < _per_shard(room, F.col("shard"))).select(_dealt_anew(), F.lit(True).alias("stays"))
    known = gathered.join(staying, "piece", "left").checkpoint()
    placed = known.where("stays").drop("stays")
    room[:] = [free - used for free, used in zip(room, _counts(placed, "shard", shards))]

    moving = known.where("stays IS NULL").drop("stays", "shard")
    lined = position_in_group(moving, [], name="place", **by_piece).checkpoint()
    ends = lined.groupBy("piece").agg(F.min("place").alias("first"), F.max("place").alias("last")) \
        .withColumn("shard", F.when(_by_room(room, F.col("first")) == _by_room(room, F.col("last")),
                                    _by_room(room, F.col("first")))).checkpoint()
    lined = lined.join(ends, "piece").checkpoint()
    room[:] = [free - used for free, used in zip(room, _counts(lined.where("shard IS NOT NULL"), "shard", shards))]
    across = [(r["piece"], r["last"] - r["first"] + 1) for r in ends.where("shard IS NULL").collect()]
    planned = _by_plan(plan_groups(across, room), F.col("place") - F.col("first"))
    return placed.unionByName(lined.withColumn("shard", F.coalesce("shard", planned)).drop("place", "first", "last"))


def assign_shards(docs: DataFrame, group: Column, shards: int = SHARDS, id_col: str = "doc_id",
                  rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows with an equal, non-null ``group`` are linked. Row counts of the shards differ by one
    at most. Repeated rows and rows with null ids count like any others. The result carries
    the columns of ``docs``, so pass only those that are wanted; an empty table gives none.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(row.alias("row"), group.alias("piece"), F.xxhash64(F.col(f"`{id_col}`")).alias("draw"))
    sizes = rows.where("piece IS NOT NULL").groupBy("piece").agg(F.count(F.lit(1)).alias("members")) \
        .where("members > 1")
    rows = rows.join(sizes, "piece", "left").persist(StorageLevel.MEMORY_AND_DISK)
    quotas = _quotas(rows.count(), shards)

    room, most = list(quotas), max(1, int(quotas[0] * PIECE))
    # fewer than 1 / PIECE groups for each shard, or one for each two rows of a tiny table
    large = [(r["piece"], r["members"]) for r in sizes.where(F.col("members") > most).collect()]
    spans = plan_groups(large, room)
    first = position_in_group(rows.where(F.col("members") > most), ["piece"], F.col("draw"), "place") \
        .select("row", "draw", _by_plan(spans, F.col("place")).alias("shard"))

    linked = rows.where(F.col("members") <= most).select(
        "row", "draw", "piece", F.pmod(F.col("draw"), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    settled = settle(propagate(linked, room, rounds), room).select("row", "draw", "shard")

    single = position_in_group(rows.where("members IS NULL"), [], F.col("draw"), "place") \
        .select("row", "draw", _by_room(room, F.col("place")).alias("shard"))
    placed = first.unionByName(settled).unionByName(single).checkpoint()
    return position_in_group(placed, ["shard"], F.col("draw"), "slot").select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents' sizes and checksums with their shard; documents of equal text are linked."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return assign_shards(docs, F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
