"""File outputs: Parquet shards, staging import, clustered layout, dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def export_parquet(df: DataFrame, export_root: str, division: str,
                   max_rows_per_file: int = 100_000) -> str:
    """Replace the division's export folder with Parquet shards of at most N rows."""
    path = f"{export_root.rstrip('/')}/{division}"
    df.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file).parquet(path)
    return path


def read_shards(spark: SparkSession, shard_paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read shards by column name and cast to ``schema`` (column order is free)."""
    frames = [spark.read.parquet(p) for p in shard_paths]
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    out = frames[0].select(*columns)
    for frame in frames[1:]:
        out = out.unionByName(frame.select(*columns))
    return out


def import_shards(spark: SparkSession, shard_paths: Sequence[str], staging_path: str,
                  schema: StructType, key: str) -> DataFrame:
    """Recreate staging from the shards; one row ``(rows_imported, staged_keys)``.

    Staging is replaced as a whole, so a retry never adds rows twice.
    """
    read_shards(spark, shard_paths, schema).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    return staged.agg(F.count(F.lit(1)).alias("rows_imported"),
                      F.count_distinct(key).alias("staged_keys"))


def key_layout(df: DataFrame, column: str, key: str, rows: int, rows_per_file: int = 1_000_000) -> DataFrame:
    """``df`` laid out for reading by ``column``: files cover disjoint ranges and are sorted.

    All rows of a value go to one file, NULL being a value like others. Only values
    with more than ``rows_per_file`` rows, such as a shared guest account, fill several
    neighbouring files, split by ``key``. ``rows`` is the number of rows in ``df``.
    """
    files = ceil(rows / rows_per_file) or 1
    within, laid = F.lit(None).cast("string"), df
    if files > 1 and column != key:
        # At most one value in ``rows_per_file`` rows is large, so this side of the join stays small.
        large = (df.groupBy(F.col(column).alias("_value")).count().where(F.col("count") > rows_per_file)
                 .select("_value", F.lit(True).alias("_large")))
        laid = df.join(F.broadcast(large), F.col(column).eqNullSafe(F.col("_value")), "left")
        within = F.when(F.col("_large"), F.col(key))
    return laid.repartitionByRange(files, F.col(column), within).select(df.columns).sortWithinPartitions(column, key)


def write_dated_snapshot(df: DataFrame, root: str, run_date_col: str = "run_date") -> None:
    """Write rows under their run date, replacing only the dates present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(run_date_col).parquet(root))
