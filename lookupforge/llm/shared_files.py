"""Files in the cluster's shared folder, from the driver and from tasks alike."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from lookupforge.session import fresh_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Creates a folder of its own for one run; returns its address."""
    address = fresh_folder(spark, purpose)
    filesystem, path = locate(address)
    filesystem.create_dir(path, recursive=True)
    return address


def locate(address: str) -> tuple[fs.FileSystem, str]:
    """The file system that an address names (local, HDFS, S3, ...) and the path in it."""
    return fs.FileSystem.from_uri(address)
