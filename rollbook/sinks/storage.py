"""Where jobs write: the cluster's shared work folder and fresh folders under it.

Jobs that write (snapshots, histories, quarantines, stream state) put their output under a
folder given by the caller, or, when none is given, under a fresh folder inside the shared
folder that the cluster names in ``spark.checkpoint.dir``. Nothing is ever written to a
machine-local temporary folder on a cluster: without that setting a cluster job fails; only
a local-mode session (tests, a laptop) gets a private scratch folder, which is then
registered as its checkpoint folder.

File-system checks go through Hadoop's FileSystem API, so they work the same on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local sessions when unset)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="rollbook-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears with its whole contents; fails if the path exists."""
    fs, p = _fs_path(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{p.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(text.encode())
    out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job made itself with :func:`fresh_folder`."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
