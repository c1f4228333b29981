"""Reads against the live version: by key, by many keys, by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def point_lookup(live: DataFrame, key: str, value) -> DataFrame:
    """The live row whose ``key`` equals ``value`` exactly, or no row.

    An equality on a literal reaches the Parquet reader, which skips row
    groups by their min/max statistics on a key-clustered version.
    """
    return live.where(F.col(key) == F.lit(value))


def batch_lookup(live: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """One live row per distinct probe key found; repeats and misses add nothing.

    A semi join: the live side is never duplicated, and Spark picks a
    broadcast of the probe keys at run time only when they are small.
    """
    return live.join(probes.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def secondary_lookup(live: DataFrame, column: str, value) -> DataFrame:
    """Every live row whose ``column`` equals ``value``; NULL never matches."""
    return live.where(F.col(column) == F.lit(value))
