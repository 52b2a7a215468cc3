"""File-system questions about output and landing folders, answered through Hadoop's
file system so that local, HDFS and object-store paths behave the same."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with its scheme), as Spark reports file paths."""
    hadoop_path, fs = _filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it does not exist."""
    hadoop_path, fs = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def existing(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of ``paths`` that exist, found by listing each parent folder once."""
    by_parent: dict[str, set[str]] = {}
    for path in paths:
        parent, _, name = path.rstrip("/").rpartition("/")
        by_parent.setdefault(parent, set()).add(name)
    found = set()
    for parent, wanted in by_parent.items():
        present = set(names(spark, parent)) & wanted
        found |= {f"{parent}/{name}" for name in present}
    return found
