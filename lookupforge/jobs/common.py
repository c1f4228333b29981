"""Shared plumbing for jobs: reading feeds and writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookupforge.sources.feeds import read_feeds
from lookupforge.spec import Division


def division_feeds(spark: SparkSession, feed_dir: str, division: Division):
    return read_feeds(spark, feed_dir, division.feeds)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
