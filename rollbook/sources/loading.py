"""Loading the source tables: declared-schema checks, typed copies and parallel JDBC reads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollbook.sources.tables import SCHEMAS, table_path

# File types that read losslessly as a wider declared type.
_WIDENINGS = {
    (T.ByteType(), T.ShortType()), (T.ByteType(), T.IntegerType()), (T.ByteType(), T.LongType()),
    (T.ShortType(), T.IntegerType()), (T.ShortType(), T.LongType()),
    (T.IntegerType(), T.LongType()),
}


_FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds a type that cannot be read as declared."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
            continue
        have = found[field.name]
        if have != field.dataType and (have, field.dataType) not in _WIDENINGS:
            problems.append(f"{field.name} is {have.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, name: str, declared: T.StructType) -> None:
    """Check every part file of a table against its declared schema.

    A column that only one file lacks would otherwise load as NULLs. Each file's footer is read by a
    small Spark job of its own, several at a time, so any store that Spark reads will do. Only
    schemas reach the driver.
    """
    files = [unquote(f) for f in spark.read.schema(declared).parquet(path).inputFiles()]
    with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(f"{name} ({file.rsplit('/', 1)[-1]})", found, declared)


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table after checking the schemas of all its files (footers only)."""
    path = table_path(root, name)
    check_files(spark, path, name, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_in_ranges(spark: SparkSession, url: str, table: str, key: str, ranges: int,
                   properties: dict | None = None) -> DataFrame:
    """Read a database table in ``ranges`` parallel slices of an integer key, unchanged.

    The key's bounds come from one small query; Spark then issues one query per slice. The
    first slice also takes rows whose key is NULL and the last one everything above the upper
    bound, so no row is lost or read twice at slice edges.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None or ranges <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, min(ranges, hi - lo + 1)), properties=props)
