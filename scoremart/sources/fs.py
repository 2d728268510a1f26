"""Folder listing and removal through the Hadoop file system Spark is configured with.

Works the same for local paths, HDFS and object stores, unlike ``os``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
