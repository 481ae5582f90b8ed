"""Customer-care milestones: a rule table folded into one column expression.

A group's care stage depends on its product type and how many sessions it has had. The
first matching rule wins and anything unmatched is stage 0. Types are compared exactly,
so 'VIP1' or 'vip15 ' match nothing. A stage holds only at the listed counts: a vip1 group
is stage 1 at 6 sessions and stage 0 again at 7.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Care milestone rules as (product type, lowest session count, highest session count,
# stage); both bounds are inclusive.
CARE_MILESTONE_RULES: tuple[tuple[str, int, int, int], ...] = (
    ("vip1", 6, 6, 1), ("vip15", 6, 6, 1), ("matgoc", 3, 3, 1), ("captoc", 12, 12, 1),
    ("vip1", 22, 22, 2), ("vip15", 28, 34, 2), ("matgoc", 8, 8, 2), ("captoc", 24, 24, 2),
    ("vip1", 40, 40, 3), ("vip15", 40, 50, 3),
)


def care_stage(type_col: Column | str = "type", count_col: Column | str = "session_count",
               rules: Iterable[tuple[str, int, int, int]] = CARE_MILESTONE_RULES) -> Column:
    """The care stage (int) of each row; 0 when no rule matches, NULLs included."""
    type_col = F.col(type_col) if isinstance(type_col, str) else type_col
    count_col = F.col(count_col) if isinstance(count_col, str) else count_col
    expr = None
    for product, lo, hi, stage in rules:
        test = (type_col == F.lit(product)) & count_col.between(lo, hi)
        expr = F.when(test, F.lit(stage)) if expr is None else expr.when(test, F.lit(stage))
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(0)).cast("int")
