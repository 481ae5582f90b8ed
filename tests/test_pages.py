"""Page extraction against a plain event-driven HTML parser, on stored and hand-made pages."""

from __future__ import annotations

import html
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from rollbook.functions import casts


class ResultTable(HTMLParser):
    """Collects headers and body rows of the first 'table table-bordered' table."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0          # >0 while inside the result table
        self.done = False
        self.found = False
        self.section = None
        self.tbodies = 0
        self.headers, self.rows = [], []
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if self.depth:
                self.depth += 1
            elif not self.done and dict(attrs).get("class") == "table table-bordered":
                self.depth, self.found = 1, True
            return
        if not self.depth:
            return
        if tag in ("thead", "tbody"):
            self.section = tag
            if tag == "tbody":
                self.tbodies += 1
        elif tag == "tr" and self.section == "tbody" and self.tbodies == 1:
            self.rows.append([])
        elif tag == "th" and self.section in ("thead", "tbody"):
            self.cell = []

    def handle_endtag(self, tag):
        if not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if not self.depth:
                self.done = True
        elif tag in ("thead", "tbody"):
            self.section = None
        elif tag == "th" and self.cell is not None:
            text = "".join(self.cell)
            if self.section == "thead":
                self.headers.append(text)
            elif self.section == "tbody" and self.tbodies == 1 and self.rows:
                self.rows[-1].append(text)
            self.cell = None

    def handle_data(self, data):
        if self.depth and self.cell is not None:
            self.cell.append(data)


def parse(html: str) -> ResultTable:
    p = ResultTable()
    p.feed(html)
    p.close()
    return p
PAGE_SCHEMA = "page_id long, run_id long, url string, query_file string, fetched_at timestamp, html string"


STRICT = re.compile(r"^[ \t\r\n]*[+-]?[0-9]+[ \t\r\n]*$")
# care milestones per product: (type, lowest count, highest count, stage), first match wins
STAGE_RULES = [("vip1", 6, 6, 1), ("vip15", 6, 6, 1), ("matgoc", 3, 3, 1), ("captoc", 12, 12, 1),
               ("vip1", 22, 22, 2), ("vip15", 28, 34, 2), ("matgoc", 8, 8, 2), ("captoc", 24, 24, 2),
               ("vip1", 40, 40, 3), ("vip15", 40, 50, 3)]


def strict(text):
    return int(text.strip(" \t\r\n")) if text is not None and STRICT.match(text) else None


def stage(kind, count):
    for t, lo, hi, s in STAGE_RULES:
        if kind == t and count is not None and lo <= count <= hi:
            return s
    return 0


def cells(row, width):
    return [row[i] if i < len(row) else None for i in range(width)]


def test_strict_integers_allow_spaces_only(spark):
    texts = [" 7 ", "007", "-3", "\t7", "7\n", "", "1.0"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        casts.try_strict_long(F.col("t"))).collect()
    assert [r[0] for r in got] == [7, 7, -3, None, None, None, None]
