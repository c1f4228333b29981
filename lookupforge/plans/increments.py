"""Updates of a served order lookup that follow the changes, not the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.operators.assemble import build_lookup
from lookupforge.operators.history import merge_versions
from lookupforge.plans.buckets import BucketedTable, Manifest
from lookupforge.plans.divisions import ORDER_DIVISION, ORDER_LOOKUP_COLUMNS
from lookupforge.spec import Feeds, RunContext

VALUE_COLUMNS = [column for column in ORDER_LOOKUP_COLUMNS if column != "_loaded_at"]


def lookup_rows_of(touched: DataFrame, feeds: Feeds, ctx: RunContext) -> DataFrame:
    """The lookup's rows for the orders in ``touched`` alone; orders out of the window have none.

    Order versions are narrowed to these orders before anything is ranked, and
    each enrichment to what they refer to.
    """
    keys = touched.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orders = feeds["order_feed"].join(keys, "order_id", "left_semi")
    return build_lookup(ORDER_DIVISION, {**feeds, "order_feed": orders}, ctx)


def apply_order_changes(lookup: BucketedTable, changes: DataFrame, feeds: Feeds, ctx: RunContext) -> Manifest:
    """Brings the lookup up to date with a batch of order versions, in one commit.

    ``feeds`` hold all that is known, ``changes`` included. Touched orders are
    stamped with the run's time, others keep theirs. Once per run id.
    """
    return lookup.upsert(lookup_rows_of(changes, feeds, ctx), changes, ctx.id)


def advance_run_date(lookup: BucketedTable, feeds: Feeds, before: RunContext, ctx: RunContext,
                     changed: DataFrame | None = None) -> Manifest:
    """Moves the lookup from one run date to a later one by its changed orders alone.

    These are the orders with a version on a day that leaves the window, and
    those in ``changed`` (``order_id``), such as orders with rows delivered since.
    Rows that come out as they were keep their time stamp.
    """
    left = feeds["order_feed"].where((F.col("order_date") >= F.lit(before.window_start))
                                     & (F.col("order_date") < F.lit(ctx.window_start)))
    parts = [left.select("order_id"), *([changed.select("order_id")] if changed is not None else [])]
    touched = reduce(DataFrame.unionByName, parts).where("order_id IS NOT NULL").distinct()
    old = lookup.read().join(touched, "order_id", "left_semi")
    rows = merge_versions(old, lookup_rows_of(touched, feeds, ctx), "order_id", VALUE_COLUMNS)
    return lookup.upsert(rows, touched, ctx.id)
