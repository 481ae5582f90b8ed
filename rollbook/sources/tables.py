"""Declared schemas of the source tables and typed readers for them.

The tables live in one folder as ``<folder>/<table>.parquet`` (a file or a folder of
part files). Every read uses the declared schema, so no job infers types from data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollbook.operators.merge import holds_one_row_per_key

L, I, S = T.LongType(), T.IntegerType(), T.StringType()

SCHEMAS: dict[str, T.StructType] = {
    "community_groups": T.StructType([
        T.StructField("id", L), T.StructField("name", S), T.StructField("type", S),
        T.StructField("vip_level", S), T.StructField("vip_session", L),
        T.StructField("shift_type", L), T.StructField("shift_time", S),
        T.StructField("start_date", T.DateType()), T.StructField("expired_at", T.TimestampType()),
    ]),
    "users": T.StructType([T.StructField("id", L), T.StructField("is_tester", I)]),
    "community_group_users": T.StructType([
        T.StructField("group_id", L), T.StructField("user_id", L),
    ]),
    "course_times_tbl": T.StructType([
        T.StructField("id", L), T.StructField("group_id", L),
        T.StructField("date_attendance", T.DateType()),
    ]),
    "course_time_students_tbl": T.StructType([
        T.StructField("id", L), T.StructField("course_time_id", L),
        T.StructField("student_id", L), T.StructField("status", I),
        T.StructField("absence_count", I),
    ]),
    "console_pages": T.StructType([
        T.StructField("page_id", L), T.StructField("run_id", L), T.StructField("url", S),
        T.StructField("query_file", S), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", S),
    ]),
    "absence_log": T.StructType([
        T.StructField("group_id", L), T.StructField("name", S),
        T.StructField("date_attendance", T.DateType()), T.StructField("student_id", L),
        T.StructField("continuous_missing_count", L),
    ]),
}

# Attendance records joined to their session, as stored partitioned by session date.
MARKS_SCHEMA = T.StructType([
    T.StructField("id", L), T.StructField("course_time_id", L), T.StructField("student_id", L),
    T.StructField("status", I), T.StructField("group_id", L),
    T.StructField("date_attendance", T.DateType()),
])

# The five tables copied from the school's operational databases.
SOURCE_TABLES = ("community_groups", "users", "community_group_users",
                 "course_times_tbl", "course_time_students_tbl")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_marks_store(spark: SparkSession, path: str) -> DataFrame:
    """A stored marks table; filters on ``date_attendance`` prune its date partitions.

    A store that was merged by record id is refused: it lacks the repeated rows that streaks count.
    """
    if holds_one_row_per_key(spark, path):
        raise ValueError(f"{path} has one row per record; reports need a store written by attendance_marks")
    return spark.read.schema(MARKS_SCHEMA).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class SchoolTables:
    """The school's tables as lazy DataFrames, read once per job.

    Every report of one run takes its inputs from the same instance, so all of them see
    the same read of the sources.
    """

    groups: DataFrame
    users: DataFrame
    memberships: DataFrame
    sessions: DataFrame
    attendance: DataFrame
    marks: DataFrame | None = None
    _spark: SparkSession | None = field(default=None, repr=False)
    _root: str | None = field(default=None, repr=False)

    @classmethod
    def read(cls, spark: SparkSession, root: str, marks_path: str | None = None) -> "SchoolTables":
        """The five source tables under ``root``; with ``marks_path``, also a stored marks table
        (written by ``attendance_marks``), which the absence reports then read instead of
        joining the whole attendance table to the sessions."""
        return cls(
            groups=read_table(spark, root, "community_groups"),
            users=read_table(spark, root, "users"),
            memberships=read_table(spark, root, "community_group_users"),
            sessions=read_table(spark, root, "course_times_tbl"),
            attendance=read_table(spark, root, "course_time_students_tbl"),
            marks=read_marks_store(spark, marks_path) if marks_path else None,
            _spark=spark, _root=root,
        )

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "community_groups": self.groups,
            "users": self.users,
            "community_group_users": self.memberships,
            "course_times_tbl": self.sessions,
            "course_time_students_tbl": self.attendance,
        }
