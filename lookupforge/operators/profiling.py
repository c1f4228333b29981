"""Raw-feed profiles: key repetition, exact repeats, orphans, quarantine, freshness."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """``keys, multi_row_keys, conflicting_keys, max_rows_per_key`` for one table.

    Whole rows are grouped first (NULL equals NULL and NaN equals NaN in
    Spark's grouping), then per key; both steps combine on the map side, so a
    hot key never gathers its rows in one task.
    """
    variants = (df.where(F.col(key).isNotNull()).groupBy(*df.columns)
                .agg(F.count(F.lit(1)).alias("_rows")))
    per_key = variants.groupBy(key).agg(F.sum("_rows").alias("_rows"),
                                        F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(F.count(F.lit(1)).alias("keys"),
                       F.count_if(F.col("_rows") > 1).alias("multi_row_keys"),
                       F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
                       F.max("_rows").cast("bigint").alias("max_rows_per_key"))


def key_profiles(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    return _union([key_profile(df, key).select(F.lit(name).alias("table_name"), "*")
                   for name, (df, key) in tables.items()])


def exact_duplicates(df: DataFrame) -> DataFrame:
    """``total_rows, distinct_rows, repeated_rows`` comparing whole rows."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.agg(F.sum("_n").cast("bigint").alias("total_rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("total_rows", F.lit(0)).alias("total_rows"), "distinct_rows",
                    (F.coalesce("total_rows", F.lit(0)) - F.col("distinct_rows"))
                    .alias("repeated_rows")))


def exact_duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([exact_duplicates(df).select(F.lit(name).alias("table_name"), "*")
                   for name, df in tables.items()])


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``orphan_rows, orphan_keys``: non-NULL references with no parent row."""
    keys = parent.where(F.col(parent_key).isNotNull()).select(
        F.col(parent_key).alias(column)).distinct()
    missing = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_rows"),
                       F.count_distinct(column).alias("orphan_keys"))


def orphan_report(references: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """One row per ``(name, child, column, parent, parent_key)`` reference."""
    return _union([orphans(child, col, parent, pkey).select(F.lit(name).alias("reference"), "*")
                   for name, child, col, parent, pkey in references])


def quarantine(df: DataFrame, table: str, rules: Sequence[tuple[str, Column]]
               ) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(quarantined, passed)``; the first matching rule names the reason.

    Quarantined rows keep the whole row as JSON with ``table_name`` and
    ``reason``, so rows of different feeds share one table.
    """
    reason = None
    for name, condition in rules:
        reason = (F.when(condition, F.lit(name)) if reason is None
                  else reason.when(condition, F.lit(name)))
    tagged = df.withColumn("_reason", reason)
    held = tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
    passed = tagged.where(F.col("_reason").isNull()).drop("_reason")
    return held, passed


def freshness(df: DataFrame, table: str, change_col: str, as_of: date) -> DataFrame:
    """Latest change time, hours behind ``as_of`` 00:00 and rows at or after it."""
    cutoff = F.lit(as_of.isoformat() + " 00:00:00").cast("timestamp_ntz")
    stats = df.agg(F.max(change_col).alias("latest_at"),
                   F.count_if(F.col(change_col) >= cutoff).alias("rows_after_as_of"))
    lag = F.timestamp_diff("MICROSECOND", F.col("latest_at"), cutoff) / F.lit(3.6e9)
    return stats.select(F.lit(table).alias("table_name"), "latest_at",
                        lag.cast("double").alias("lag_hours"), "rows_after_as_of")
