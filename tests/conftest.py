"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB helper."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from rollbook.session import build_session

TABLES = ("community_groups", "users", "community_group_users", "course_times_tbl",
          "course_time_students_tbl", "console_pages", "absence_log")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def folder(name: str) -> str:
    return str(data_root() / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return folder("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return folder("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str) -> list[tuple]:
    return sorted((tuple(r) for r in duck(root).execute(sql).fetchall()), key=repr)
