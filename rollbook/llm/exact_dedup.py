"""Exact duplicates, found with two passes over a filter so that texts without a copy never move.

Texts are equal when they are identical without their white space (space, tab, line feed,
vertical tab, form feed, carriage return). Of equal texts the one with the most code points
stays, then the one with the smallest id.

The first pass sets a few bits for each text's hash in one word of a filter and keeps the
bits of those patterns that two or more rows have set. To count them, it shuffles a word number
and a pattern for each distinct text of a task, but no text and no id. The second pass looks
every row up in that filter. A row that is not found has no copy and passes straight through. The others are
grouped by their SHA-256, so a false positive costs a shuffled row and never a wrong result.
The filter has a fixed number of words and is therefore safe to broadcast at any input size.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_WORDS = 1 << 20  # 64-bit words: 8 MB of bits, about 50 MB as a broadcast table
BITS_PER_KEY = 4
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """``text`` without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _word(digest: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(words)).cast("int")


def _bits(digest: Column) -> Column:
    """A 64-bit pattern with up to :data:`BITS_PER_KEY` bits set, independent of the word."""
    second = F.xxhash64(digest, F.lit("bits"))
    out = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftright(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return out


def repeat_filter(keys: DataFrame, words: int = FILTER_WORDS) -> DataFrame:
    """Pass one: per filter word, the bits of all patterns that at least two rows have set.

    ``keys`` has the columns ``word`` and ``bits``. The result has at most ``words`` rows.
    """
    twice = keys.groupBy("word", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return twice.groupBy("word").agg(F.bit_or("bits").alias("repeated"))


def _probed(rows: DataFrame, words: int) -> DataFrame:
    """Pass two: ``rows`` with ``maybe``, false only for rows that surely have no copy."""
    seen = F.broadcast(repeat_filter(rows.select("word", "bits"), words))
    hit = F.col("repeated").bitwiseAND(F.col("bits")) == F.col("bits")
    return rows.join(seen, "word", "left").withColumn("maybe", F.coalesce(hit, F.lit(False)))


def _preference(id_column: Column, length: Column) -> Column:
    """Smallest for the row that stays: longest text, then smallest id, rows without id last."""
    return F.struct((-length).alias("length"), id_column.isNull().alias("no_id"), id_column.alias("id"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = FILTER_WORDS) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Null texts count as empty, so they are copies of each other. Rows that repeat both id and
    text are one document: all of them carry the same ``kept``. An empty table gives no rows;
    other columns are ignored, whatever their names.
    """
    digest = F.sha2(squeezed(F.col(text_col)), 256)
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).alias("length"),
                       digest.alias("digest")) \
        .withColumns({"word": _word(F.col("digest"), words), "bits": _bits(F.col("digest"))}) \
        .persist(StorageLevel.MEMORY_AND_DISK)  # a few dozen bytes a row, read by each pass
    probed = _probed(rows, words)
    alone = probed.where(~F.col("maybe")).select(
        F.col("id").alias(id_col), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    maybe = probed.where("maybe").select("id", "length", "digest")
    groups = maybe.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(_preference(F.col("id"), F.col("length"))).alias("first"))
    # The new key makes Spark deal the groups out again, so it may split a large group's rows.
    groups = groups.withColumn("digest", F.concat("digest", F.lit("")))
    shared = maybe.join(groups, "digest").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(F.col("first.id")).alias("kept"), F.col("digest").alias("text_sha256"))
    return alone.unionByName(shared)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = FILTER_WORDS) -> DataFrame:
    """``docs`` with one whole row of each group of equal texts.

    Copies are reduced to the row that stays before they are shuffled, so a group of any size
    costs one row per task. Rows that repeat id and text leave one row. The columns and their
    names stay as they are.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.struct(*columns).alias("row"), F.sha2(squeezed(text), 256).alias("digest"),
                       F.coalesce(F.char_length(text), F.lit(0)).alias("length")) \
        .withColumns({"word": _word(F.col("digest"), words), "bits": _bits(F.col("digest"))})
    probed = _probed(rows, words)
    best = F.min_by("row", _preference(F.col(f"row.`{id_col}`"), F.col("length")))
    alone = probed.where(~F.col("maybe")).select("row")
    first = probed.where("maybe").groupBy("digest").agg(best.alias("row")).select("row")
    return alone.unionByName(first).select("row.*")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of which, and which copy stays."""
    return mark_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


DUPLICATE_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS digest
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY digest) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, digest AS text_sha256
FROM texts
WINDOW best AS (PARTITION BY digest ORDER BY chars DESC, doc_id)
"""
