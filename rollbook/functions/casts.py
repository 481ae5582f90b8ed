"""Strict integer handling for scraped text and report counts.

A strict integer is optional surrounding spaces, an optional sign and one or more ASCII
digits. Leading zeros are accepted ('007'); '', '1.0', 'n/a' and text with tabs, line ends or
zero-width characters are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def is_strict_integer(text: Column) -> Column:
    """True when ``text`` is a strict integer; False for NULL."""
    return F.coalesce(text.rlike(STRICT_INTEGER_PATTERN), F.lit(False))


def strict_long(col: Column) -> Column:
    """A bigint from a number or a strict-integer text; NULL stays NULL, bad text fails.

    Text is trimmed and cast with ANSI semantics, after a check that raises on anything the
    strict form rejects, so the failure happens when the value is computed.
    """
    return F.when(col.isNull(), F.lit(None).cast("long")).otherwise(
        F.when(is_strict_integer(col.cast("string")),
               F.trim(col.cast("string")).cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("not a strict integer: '"),
                                          col.cast("string"), F.lit("'")))))


def try_strict_long(text: Column) -> Column:
    """A bigint from a strict-integer text, NULL otherwise."""
    return F.when(is_strict_integer(text), F.trim(text).try_cast("long"))
