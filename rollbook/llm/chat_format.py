r"""Conversations written with turn markers, checked by reading them back.

The grammar of a formatted conversation is::

    conversation = { turn }
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

A deterministic parser reads each turn as soon as it is rendered. If it does not get back the
same role and text, the turn is rendered again with its control strings escaped: one
backslash more after ``<|``, and a line end inside a role as ``<|im_nl|>``. The parser takes
that backslash off again, so every conversation reads back exactly as it was. A conversation
that did not would stop the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE_END = "<|im_start|>", "<|im_end|>", "<|im_nl|>"
_CONTROL = r"<\|(\\*)im_(start|end|nl)\|>"
_ESCAPED = r"<\|\\(\\*)im_(start|end|nl)\|>"
_MORE = r"<|\\$1im_$2|>"
_LESS = "<|$1im_$2|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, _MORE)


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, _LESS)


def _escape_role(role: Column) -> Column:
    return F.replace(_escape(role), F.lit("\n"), F.lit(LINE_END))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``, unescaped."""
    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, "\n", 1)
        text = F.substring_index(F.substr(chunk, F.char_length(role) + 2), END, 1)
        return F.struct(_unescape(F.replace(role, F.lit(LINE_END), F.lit("\n"))).alias("role"),
                        _unescape(text).alias("text"))

    chunks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(chunks, F.lit(2), F.greatest(F.size(chunks) - 1, F.lit(0))), turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined in order."""
    return F.array_join(F.transform(loss, lambda span: _unescape(
        F.substr(formatted, span["start"] + 1, span["length"]))), "")


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``loss`` lists the spans of ``formatted`` that are trained on (start from 0 and length, in
    code points): the texts of ``trained_role``. Null roles and texts count as empty. Turns with
    the same number are ordered by role and text, and repeated rows are turns of their own. Rows
    without a conversation id form one conversation. Other columns are ignored, whatever their
    names. A conversation is one value, so it has to fit in memory.
    """
    source = turns.select(F.col(f"`{conv_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"),
                          F.coalesce(F.col(f"`{role_col}`"), F.lit("")).alias("role"),
                          F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    alike = parse_chat(_render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    written = source.withColumn("alike", alike).select(
        "conv", "turn", "role", "text",
        F.when(F.col("alike"), F.col("role")).otherwise(_escape_role(F.col("role"))).alias("header"),
        F.when(F.col("alike"), F.col("text")).otherwise(_escape(F.col("text"))).alias("body"))

    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length(_render(F.col("header"), F.col("body")))).over(before), F.lit(0)) \
        + F.char_length("header") + len(START) + 1
    placed = written.withColumns({"place": F.row_number().over(order), "start": start.cast("int")})
    whole = placed.groupBy("conv").agg(F.sort_array(F.collect_list(
        F.struct("place", "role", "text", "header", "body", "start"))).alias("turns"))

    result = whole.select(
        "conv", "turns",
        F.array_join(F.transform("turns", lambda t: _render(t["header"], t["body"])), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == trained_role), lambda t: F.struct(
            t["start"].alias("start"), F.char_length(t["body"]).alias("length"))).alias("loss"))
    same = parse_chat(F.col("formatted")) == F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(same, F.col("formatted")).otherwise(
        F.raise_error(F.lit("a formatted conversation does not read back as its turns")))
    return result.select(F.col("conv").alias(conv_col), checked.alias("formatted"), "loss")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations read back as, one row per conversation."""
    chats = format_chats(turns).withColumns({
        "read": parse_chat(F.col("formatted")), "trained": loss_text(F.col("formatted"), F.col("loss"))})
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
