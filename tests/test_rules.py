"""Care milestone rules, strict integer casts and the run clock."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.functions.casts import is_strict_integer, strict_long
from rollbook.functions.clock import RunClock, utc_date
from rollbook.functions.milestones import care_stage

CASES = [
    ("vip1", 6, 1), ("vip1", 7, 0), ("vip1", 22, 2), ("vip1", 40, 3), ("vip1", 41, 0),
    ("vip15", 6, 1), ("vip15", 28, 2), ("vip15", 34, 2), ("vip15", 35, 0), ("vip15", 40, 3),
    ("vip15", 50, 3), ("vip15", 51, 0), ("matgoc", 3, 1), ("matgoc", 8, 2), ("matgoc", 40, 0),
    ("captoc", 12, 1), ("captoc", 24, 2), ("captoc", 40, 0), ("VIP1", 6, 0), ("vip15 ", 6, 0),
    (None, 6, 0), ("kaiwa", 6, 0), ("vip1", None, 0),
]


def test_care_stage_rules(spark):
    df = spark.createDataFrame([(t, n) for t, n, _ in CASES], "type string, session_count long")
    got = [r[0] for r in df.select(care_stage()).collect()]
    assert got == [s for _, _, s in CASES]


def test_strict_integer_form(spark):
    texts = ["007", " 12 ", "-3", "+4", "", "1.0", "n/a", "1​", None, "\t5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_strict_integer(F.col("t"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False]


def test_strict_cast_fails_on_bad_text(spark):
    ok = spark.createDataFrame([("007",), (None,)], "t string").select(strict_long(F.col("t")))
    assert [r[0] for r in ok.collect()] == [7, None]
    bad = spark.createDataFrame([("1.0",)], "t string").select(strict_long(F.col("t")))
    with pytest.raises(Exception):
        bad.collect()


def test_clock_literals_ignore_session_time_zone(spark):
    clock = RunClock.at("2024-03-15 10:00:00")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        row = spark.range(1).select(F.unix_micros(clock.instant()).alias("m"),
                                    utc_date(F.timestamp_micros(F.lit(clock.micros - 11 * 3600 * 10**6)))
                                    .alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.m == clock.micros
    assert row.d == dt.date(2024, 3, 14)
