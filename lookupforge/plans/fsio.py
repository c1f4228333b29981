"""Small metadata files through the cluster's Hadoop file system.

Commit-log entries and run records are a few hundred bytes; writing them
with a Spark job would cost a job each. They are written to a temporary
name and renamed into place: the rename fails if the name exists, and it is
atomic on HDFS and local disks, so a reader never sees a partial entry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if it already exists."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read(spark: SparkSession, path: str) -> str:
    fs, target = _fs(spark, path)
    stream = fs.open(target)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def names(spark: SparkSession, folder: str) -> list[str]:
    """File and folder names directly under ``folder`` (empty if it is missing)."""
    fs, target = _fs(spark, folder)
    if not fs.exists(target):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(target))


def exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return bool(fs.exists(target))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders they created in this run."""
    fs, target = _fs(spark, path)
    fs.delete(target, True)
