"""Small file-system helpers on the Hadoop FileSystem of the session.

They work for any scheme Spark can write to (local, HDFS, object stores), so
completion markers and existence checks behave the same on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def files_with_suffix(spark: SparkSession, path: str, suffix: str) -> list[str]:
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(hpath)
            if s.getPath().getName().endswith(suffix)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` (a file or a folder tree); 0 when it does not exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def touch(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.create(hpath, True).close()


def mtime(spark: SparkSession, path: str) -> int | None:
    """Modification time in milliseconds, None when the path does not exist."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system; ``target`` must not exist yet."""
    fs, hpath = _path(spark, source)
    _, goal = _path(spark, target)
    if fs.exists(goal) or not fs.rename(hpath, goal):
        raise OSError(f"can't rename {source} to {target}")
