"""The order lookup kept current from all five feeds at once, in any order of arrival.

Each feed has a bucketed table with what its domain needs to know per key: the
version that wins so far, or sums. A micro-batch merges its rows into the
buckets they concern, then rebuilds the lookup rows of all orders that any feed
touched. A changed customer profile finds its orders through an index by customer.

Every table takes a micro-batch once, by its number. After a stop, a replayed
batch passes those that have it already and ends with the lookup's single commit,
so no row counts twice and readers never see half a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookupforge.functions.latest import latest_per_key
from lookupforge.operators import domains as d
from lookupforge.operators.assemble import assemble
from lookupforge.plans.buckets import BucketedTable
from lookupforge.plans.divisions import ORDER_DIVISION, ORDER_LOOKUP_SCHEMA
from lookupforge.sources.feeds import CUSTOMER_FEED, FEED_SCHEMAS, ORDER_FEED, SHIPMENT_SCANS
from lookupforge.spec import RunContext
from lookupforge.streaming.state import read_stream, run_to_end


@dataclass(frozen=True)
class DomainState:
    """How a feed's rows become state and how a bucket's states of a key are merged, in any order and grouping."""

    domain: str
    key: str
    schema: StructType | str
    prepare: Callable[[DataFrame, RunContext], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    columns: Mapping[str, str]


def _latest(key: str, *order: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: latest_per_key(rows, ["bucket", key], [F.col(name).desc_nulls_last() for name in order])


def _line_state(lines: DataFrame, ctx: RunContext) -> DataFrame:
    products = F.array_compact(F.array("product_id"))
    return lines.select("order_id", F.lit(1).cast("long").alias("item_count"), F.col("quantity").alias("total_quantity"),
                        products.alias("products"))


def _merge_lines(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "order_id").agg(
        F.sum("item_count").alias("item_count"), F.sum("total_quantity").alias("total_quantity"),
        F.array_distinct(F.flatten(F.collect_set("products"))).alias("products"))


def _ticket_state(tickets: DataFrame, ctx: RunContext) -> DataFrame:
    return tickets.where(d.is_open_ticket()).select(
        "order_id", F.lit(1).cast("long").alias("open_ticket_count"), F.col("created_at").alias("last_ticket_date"))


def _merge_tickets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "order_id").agg(F.sum("open_ticket_count").alias("open_ticket_count"),
                                        F.max("last_ticket_date").alias("last_ticket_date"))


def _as_they_are(rows: DataFrame, ctx: RunContext) -> DataFrame:
    return rows


STATES = {
    "order_feed": DomainState("orders", "order_id", ORDER_FEED, d.window_orders,
                              _latest("order_id", "order_date", "updated_at"), {}),
    "customer_feed": DomainState("customer_attributes", "customer_id", CUSTOMER_FEED, _as_they_are,
                                 _latest("customer_id", "updated_at"), {}),
    "order_lines": DomainState("order_items", "order_id",
                               "order_id string, item_count long, total_quantity long, products array<string>",
                               _line_state, _merge_lines, {"distinct_products": "CAST(size(products) AS LONG)"}),
    "shipment_scans": DomainState("shipment", "order_id", SHIPMENT_SCANS, _as_they_are,
                                  _latest("order_id", "event_timestamp", "event_id"), {}),
    "support_tickets": DomainState("customer_support", "order_id",
                                   "order_id string, open_ticket_count long, last_ticket_date timestamp_ntz",
                                   _ticket_state, _merge_tickets, {}),
}


class LiveLookup:
    """The lookup under ``root`` with the state that keeps it current."""

    def __init__(self, spark: SparkSession, root: str, ctx: RunContext, buckets: int = 64):
        def table(name: str, key: str, schema: StructType | str) -> BucketedTable:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            return BucketedTable(spark, f"{root}/{name}", key, schema, buckets)

        self.ctx = ctx
        self.lookup = table("lookup", "order_id", ORDER_LOOKUP_SCHEMA)
        self.states = {feed: table(state.domain, state.key, state.schema) for feed, state in STATES.items()}
        self.orders_of = table("orders_of_customer", "customer_id", "customer_id string, order_id string")

    def _merge(self, feed: str, rows: DataFrame, run_id: str) -> None:
        state = STATES[feed]
        self.states[feed].merge(state.prepare(rows, self.ctx), state.merge, run_id)

    def _index(self, orders: DataFrame, run_id: str) -> None:
        """Remembers which orders ever named a customer; one that no longer does is harmless."""
        self.orders_of.merge(orders.where("order_id IS NOT NULL"), DataFrame.distinct, run_id)

    def apply(self, feeds: Mapping[str, DataFrame], run_id: str) -> None:
        """Takes in rows of any of the feeds; readers see the result at once."""
        jobs = [lambda feed=feed, rows=rows: self._merge(feed, rows, run_id) for feed, rows in feeds.items()]
        if "order_feed" in feeds:
            jobs.append(lambda: self._index(d.window_orders(feeds["order_feed"], self.ctx), run_id))
        with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
            list(pool.map(lambda job: job(), jobs))
        touched = [rows.select("order_id") for feed, rows in feeds.items() if feed != "customer_feed"]
        if "customer_feed" in feeds:
            customers = feeds["customer_feed"].select("customer_id").where("customer_id IS NOT NULL").distinct()
            touched.append(self.orders_of.rows_of(customers).select("order_id"))
        keys = reduce(DataFrame.unionByName, touched).where("order_id IS NOT NULL").distinct().persist()
        self.lookup.upsert(self._rows_of(keys), keys, run_id)
        keys.unpersist()

    def _rows_of(self, orders: DataFrame) -> DataFrame:
        """The lookup's rows for some orders, from the state alone."""
        driving = self.states["order_feed"].rows_of(orders)
        customers = driving.select("customer_id").where("customer_id IS NOT NULL").distinct()
        tables = {}
        for feed, state in STATES.items():
            rows = driving if feed == "order_feed" else self.states[feed].rows_of(
                customers if state.key == "customer_id" else orders)
            rows = rows.withColumns({name: F.expr(value) for name, value in state.columns.items()})
            tables[state.domain] = rows.withColumn("_loaded_at", self.ctx.loaded_at_col())
        domains = {domain.name: tables[domain.name].select(domain.contract.fieldNames())
                   for domain in ORDER_DIVISION.domains}
        return assemble(ORDER_DIVISION, domains, self.ctx)


def live_lookup(spark: SparkSession, folders: Mapping[str, str], work: str, ctx: RunContext,
                files_per_batch: Mapping[str, int] | None = None, buckets: int = 64, on_batch=None) -> DataFrame:
    """Runs all feeds' streams side by side to the end of their input; returns the lookup.

    ``folders`` names where each feed's files arrive. Started again with the same
    ``work`` folder, it goes on where it stopped.
    """
    live = LiveLookup(spark, f"{work}/live", ctx, buckets)
    streams = [read_stream(spark, folder, FEED_SCHEMAS[feed], (files_per_batch or {}).get(feed))
               .select(F.lit(feed).alias("feed"), F.struct("*").alias(feed)) for feed, folder in folders.items()]

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read once for each feed
        came = {row.feed for row in batch.select("feed").distinct().collect()}
        if came:
            live.apply({feed: batch.where(F.col("feed") == feed).select(f"{feed}.*") for feed in sorted(came)},
                       f"batch-{batch_id:012d}")
        batch.unpersist()
        if on_batch is not None:
            on_batch(batch_id)

    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    run_to_end(together.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work}/checkpoint")
               .trigger(availableNow=True).start())
    return live.lookup.read()
