"""Erases customers from the raw tables, the live lookup and its backups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookupforge.plans.export import key_layout
from lookupforge.plans.store import VersionStore

#: What is cleared in a table's rows of an erased customer; rows of other tables are deleted.
CLEARED = {
    "order_feed": ("customer_id",),
    "support_tickets": ("customer_id", "subject", "body"),
    "lookup": ("customer_id", "customer_name", "customer_email", "loyalty_tier", "signup_date"),
}


class FilesLeftBehind(RuntimeError):
    """Old files that another process wrote still hold erased values; the message lists them."""


def erase(rows: DataFrame, requests: DataFrame, table: str) -> DataFrame:
    """``rows`` without the customers in ``requests``: cleared, or deleted if the table is about customers."""
    if table not in CLEARED:
        return rows.join(requests, "customer_id", "left_anti").select(rows.columns)
    marked = rows.join(requests.withColumn("_erased", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(name)).alias(name) if name in CLEARED[table]
                           else F.col(name) for name in rows.columns])


def erase_customers(spark: SparkSession, raw: VersionStore, lookups: VersionStore, requests: DataFrame,
                    run_id: str) -> DataFrame:
    """Erases every ``customer_id`` in ``requests`` (ids match exactly) from all stored tables.

    Raw tables switch together, and so do all retained lookup versions: readers see
    each either as it was or erased throughout. Old files are deleted once the new
    ones are current. Returns ``table_name, row_count, erased_rows, customers`` for
    each stored table; a lookup version is named by its run date. Erasing again
    finds nothing to erase and writes nothing. Tables that a refresh leaves between
    its steps aren't touched; the next refresh replaces them.
    """
    requests = requests.select("customer_id").where("customer_id IS NOT NULL").distinct().persist()

    def hits(rows: DataFrame) -> int:
        return rows.join(requests, "customer_id", "left_semi").count()

    names = {table: (raw, table) for table in ("customer_feed", "order_feed", "support_tickets")}
    erased = {name: hits(store.read_live(table=table)) for name, (store, table) in names.items()}
    versions = {f"order_lookup {version.as_of}": version for version in lookups.retained()}
    erased |= {name: hits(lookups.read_version(version.version, "order_id")) for name, version in versions.items()}
    left = []
    if any(erased[name] for name in names):
        left += raw.rewrite(lambda table, rows: erase(rows, requests, table) if table in names else rows, run_id)
    if any(erased[name] for name in versions):
        left += lookups.rewrite(lambda column, rows: key_layout(erase(rows, requests, "lookup"), column, "order_id",
                                                                rows.count()), run_id)
    requests.unpersist()
    if left:
        raise FilesLeftBehind(", ".join(left))
    now = {name: store.read_live(table=table) for name, (store, table) in names.items()}
    now |= {f"order_lookup {version.as_of}": lookups.read_version(version.version, "order_id")
            for version in lookups.retained()}
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("customer_id").alias("customers"))
        .select(F.lit(name).alias("table_name"), "row_count", F.lit(erased[name]).cast("long").alias("erased_rows"),
                "customers") for name, rows in now.items()])
