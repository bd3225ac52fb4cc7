"""Versioned table snapshots: each run writes a new version folder and never touches the one it read.

A version folder is complete once Spark's commit protocol has written ``_SUCCESS`` in it; readers take
the highest complete version, so a failed run leaves the previous snapshot current.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, table_root: str) -> list[tuple[int, bool]]:
    fs, root = hadoop_fs(spark, table_root)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), complete))
    return sorted(out)


def current_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete version of table ``name`` under ``root``, or None."""
    complete = [v for v, ok in _versions(spark, f"{root}/{name}") if ok]
    return f"{root}/{name}/version={complete[-1]:06d}" if complete else None


def write_snapshot(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of table ``name`` under ``root``; return its path."""
    spark = df.sparkSession
    taken = [v for v, _ in _versions(spark, f"{root}/{name}")]
    path = f"{root}/{name}/version={(max(taken) + 1 if taken else 1):06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
