"""Raw tables: the delivered feeds, loaded unchanged and switched together."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookupforge.plans.store import VersionStore
from lookupforge.sources.feeds import FEED_SCHEMAS, read_feeds


def ingest_raw(spark: SparkSession, feed_root: str, raw_root: str,
               names: Iterable[str] = tuple(FEED_SCHEMAS), run_id: str | None = None) -> DataFrame:
    """Replace the raw tables under ``raw_root`` with their feeds, rows unchanged.

    All feeds are written to new folders first, and one commit then switches every
    table: a feed that is missing, has drifted or turns out damaged halfway leaves
    all tables as they were. Readers take them through ``raw_table``. The tables
    before stay for readers that are still at them. A ``run_id`` loads only once.
    Returns ``(table_name, row_count)`` read back from the written tables.
    """
    names, run_id = list(names), run_id or f"load-{uuid.uuid4().hex[:12]}"
    store = VersionStore(spark, raw_root, backups=1)
    if store.published_run(run_id) is None:
        store.publish(store.stage(read_feeds(spark, feed_root, names), run_id), run_id)
    counts = [raw_table(spark, raw_root, name).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)


def raw_table(spark: SparkSession, raw_root: str, name: str) -> DataFrame:
    """A raw table as last loaded."""
    return VersionStore(spark, raw_root).read_live(table=name)
