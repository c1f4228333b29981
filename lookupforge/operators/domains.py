"""Domain builds of the order division: each feed collapsed to one row per key.

Every build drops NULL keys, copies values exactly as delivered (no trimming,
case folding or NaN replacement) and stamps the run's ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from lookupforge.functions.latest import latest_per_key
from lookupforge.spec import Feeds, RunContext


def _contract(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields]
                      + [StructField("_loaded_at", TimestampNTZType(), True)])


ORDERS_CONTRACT = _contract(("order_id", StringType()), ("customer_id", StringType()),
                            ("order_date", DateType()), ("order_status", StringType()),
                            ("total_amount", DoubleType()))
CUSTOMER_ATTRIBUTES_CONTRACT = _contract(("customer_id", StringType()),
                                         ("customer_name", StringType()),
                                         ("customer_email", StringType()),
                                         ("loyalty_tier", StringType()),
                                         ("signup_date", DateType()))
ORDER_ITEMS_CONTRACT = _contract(("order_id", StringType()), ("item_count", LongType()),
                                 ("total_quantity", LongType()),
                                 ("distinct_products", LongType()))
SHIPMENT_CONTRACT = _contract(("order_id", StringType()), ("carrier", StringType()),
                              ("tracking_number", StringType()), ("ship_date", DateType()),
                              ("delivery_status", StringType()))
CUSTOMER_SUPPORT_CONTRACT = _contract(("order_id", StringType()),
                                      ("open_ticket_count", LongType()),
                                      ("last_ticket_date", TimestampNTZType()))


def _stamp(df: DataFrame, contract: StructType, ctx: RunContext) -> DataFrame:
    cols = [c for c in contract.fieldNames() if c != "_loaded_at"]
    return df.select(*cols, ctx.loaded_at_col().alias("_loaded_at"))


def window_orders(order_feed: DataFrame, ctx: RunContext) -> DataFrame:
    """Order versions dated on or after the window's first day.

    No upper bound, so future-dated orders stay; NULL dates are dropped. The
    bound is a literal, so the filter reaches the Parquet scan.
    """
    return order_feed.where(F.col("order_date") >= F.lit(ctx.window_start))


def orders_domain(order_feed: DataFrame, ctx: RunContext) -> DataFrame:
    """Driving domain: in-window versions, latest per order.

    The window applies before versions are chosen. Latest means greatest
    ``order_date``, then greatest ``updated_at``; rows tied on both are copies.
    """
    in_window = window_orders(order_feed, ctx).where(F.col("order_id").isNotNull())
    latest = latest_per_key(in_window, ["order_id"],
                            [F.col("order_date").desc(), F.col("updated_at").desc_nulls_last()])
    return _stamp(latest, ORDERS_CONTRACT, ctx)


def customer_attributes_domain(customer_feed: DataFrame, ctx: RunContext) -> DataFrame:
    """Latest profile version per customer over the whole feed.

    An undated version loses to any dated one.
    """
    latest = latest_per_key(customer_feed.where(F.col("customer_id").isNotNull()),
                            ["customer_id"], [F.col("updated_at").desc_nulls_last()])
    return _stamp(latest, CUSTOMER_ATTRIBUTES_CONTRACT, ctx)


def order_items_domain(order_lines: DataFrame, ctx: RunContext) -> DataFrame:
    """Order lines rolled up per order.

    ``item_count`` counts every line (NULL product or quantity included);
    ``total_quantity`` sums non-NULL quantities (NULL when none);
    ``distinct_products`` counts distinct non-NULL products (0 when none).
    Aggregated before any join so lines never fan out the lookup.
    """
    rolled = (order_lines.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("item_count"),
                   F.sum("quantity").cast("bigint").alias("total_quantity"),
                   F.count_distinct("product_id").alias("distinct_products")))
    return _stamp(rolled, ORDER_ITEMS_CONTRACT, ctx)


def latest_scans(shipment_scans: DataFrame) -> DataFrame:
    """Latest scan per order by event time, ties to the greater ``event_id``.

    An undated scan loses to any dated one. All scan columns are kept.
    """
    return latest_per_key(shipment_scans.where(F.col("order_id").isNotNull()), ["order_id"],
                          [F.col("event_timestamp").desc_nulls_last(),
                           F.col("event_id").desc_nulls_last()])


def shipment_domain(shipment_scans: DataFrame, ctx: RunContext) -> DataFrame:
    """Latest carrier scan per order (by event time, not ship or receipt time)."""
    return _stamp(latest_scans(shipment_scans), SHIPMENT_CONTRACT, ctx)


def is_open_ticket() -> "F.Column":
    """A ticket is open unless its status is NULL or exactly ``'closed'``."""
    return F.col("ticket_status").isNotNull() & (F.col("ticket_status") != F.lit("closed"))


def customer_support_domain(support_tickets: DataFrame, ctx: RunContext) -> DataFrame:
    """Open tickets rolled up per order: count and latest creation time.

    Closed tickets never count; an order with none has no row, so the
    lookup shows NULL rather than 0.
    """
    rolled = (support_tickets.where(F.col("order_id").isNotNull() & is_open_ticket())
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("open_ticket_count"),
                   F.max("created_at").alias("last_ticket_date")))
    return _stamp(rolled, CUSTOMER_SUPPORT_CONTRACT, ctx)


def build_orders(feeds: Feeds, ctx: RunContext) -> DataFrame:
    return orders_domain(feeds["order_feed"], ctx)


def build_customer_attributes(feeds: Feeds, ctx: RunContext) -> DataFrame:
    return customer_attributes_domain(feeds["customer_feed"], ctx)


def build_order_items(feeds: Feeds, ctx: RunContext) -> DataFrame:
    return order_items_domain(feeds["order_lines"], ctx)


def build_shipment(feeds: Feeds, ctx: RunContext) -> DataFrame:
    return shipment_domain(feeds["shipment_scans"], ctx)


def build_customer_support(feeds: Feeds, ctx: RunContext) -> DataFrame:
    return customer_support_domain(feeds["support_tickets"], ctx)


# DuckDB statements computing the same domains for the nightly parameters
# (as_of 2026-09-30, 90 days, loaded_at 2026-09-30 02:00:00); used as test oracles.
ROLLING_WINDOW_SQL = """
SELECT * FROM order_feed WHERE order_date >= DATE '2026-09-30' - 90
"""

ORDERS_DOMAIN_SQL = """
SELECT order_id, customer_id, order_date, order_status, total_amount,
       TIMESTAMP '2026-09-30 02:00:00' AS _loaded_at
FROM order_feed
WHERE order_id IS NOT NULL AND order_date >= DATE '2026-09-30' - 90
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY order_date DESC, updated_at DESC NULLS LAST) = 1
"""

CUSTOMER_ATTRIBUTES_DOMAIN_SQL = """
SELECT customer_id, customer_name, customer_email, loyalty_tier, signup_date,
       TIMESTAMP '2026-09-30 02:00:00' AS _loaded_at
FROM customer_feed
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
"""

ORDER_ITEMS_DOMAIN_SQL = """
SELECT order_id, count(*)::BIGINT AS item_count, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT product_id)::BIGINT AS distinct_products,
       TIMESTAMP '2026-09-30 02:00:00' AS _loaded_at
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
"""

SHIPMENT_DOMAIN_SQL = """
SELECT order_id, carrier, tracking_number, ship_date, delivery_status,
       TIMESTAMP '2026-09-30 02:00:00' AS _loaded_at
FROM shipment_scans WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
"""

CUSTOMER_SUPPORT_DOMAIN_SQL = """
SELECT order_id, count(*)::BIGINT AS open_ticket_count, max(created_at) AS last_ticket_date,
       TIMESTAMP '2026-09-30 02:00:00' AS _loaded_at
FROM support_tickets
WHERE order_id IS NOT NULL AND ticket_status IS NOT NULL AND ticket_status <> 'closed'
GROUP BY order_id
"""
