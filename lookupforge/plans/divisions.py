"""Declared divisions: the order lookup and the customer lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from lookupforge.operators import domains as d
from lookupforge.spec import Division, Domain, Feeds, RunContext

ORDERS = Domain("orders", "order_id", d.ORDERS_CONTRACT, d.build_orders, source="order_feed")
CUSTOMER_ATTRIBUTES = Domain("customer_attributes", "customer_id",
                             d.CUSTOMER_ATTRIBUTES_CONTRACT, d.build_customer_attributes,
                             join_key="customer_id", source="customer_feed")
ORDER_ITEMS = Domain("order_items", "order_id", d.ORDER_ITEMS_CONTRACT, d.build_order_items,
                     source="order_lines")
SHIPMENT = Domain("shipment", "order_id", d.SHIPMENT_CONTRACT, d.build_shipment,
                  source="shipment_scans")
CUSTOMER_SUPPORT = Domain("customer_support", "order_id", d.CUSTOMER_SUPPORT_CONTRACT,
                          d.build_customer_support, source="support_tickets")

ORDER_LOOKUP_COLUMNS = (
    "order_id", "customer_id", "order_date", "order_status", "total_amount",
    "customer_name", "customer_email", "loyalty_tier", "signup_date",
    "item_count", "total_quantity", "distinct_products",
    "carrier", "tracking_number", "ship_date", "delivery_status",
    "open_ticket_count", "last_ticket_date", "_loaded_at",
)

def order_scope(feeds: Feeds, ctx: RunContext, column: str) -> DataFrame:
    """Distinct values of ``column`` over in-window order versions.

    A superset of what the orders domain holds (older in-window versions may
    name another customer), computed with a scan, a filter that reaches the
    Parquet reader and a map-side-combined distinct; no version ranking.
    """
    return (d.window_orders(feeds["order_feed"], ctx)
            .where(F.col("order_id").isNotNull() & F.col(column).isNotNull())
            .select(column).distinct())


ORDER_DIVISION = Division(
    name="ecommerce_orders", key="order_id", driving=ORDERS,
    enrichments=(CUSTOMER_ATTRIBUTES, ORDER_ITEMS, SHIPMENT, CUSTOMER_SUPPORT),
    lookup_columns=ORDER_LOOKUP_COLUMNS, min_rows=10,
    feeds=("order_feed", "customer_feed", "order_lines", "shipment_scans", "support_tickets"),
    scope=order_scope, access=("customer_id",),
)


def _lookup_schema(contracts, columns) -> StructType:
    types = {f.name: f.dataType for c in contracts for f in c.fields}
    return StructType([StructField(c, types[c], True) for c in columns])


ORDER_LOOKUP_SCHEMA = _lookup_schema(
    [d.ORDERS_CONTRACT, d.CUSTOMER_ATTRIBUTES_CONTRACT, d.ORDER_ITEMS_CONTRACT,
     d.SHIPMENT_CONTRACT, d.CUSTOMER_SUPPORT_CONTRACT], ORDER_LOOKUP_COLUMNS)


# Customer division: one row per customer with in-window order figures.
CUSTOMER_ORDERS_CONTRACT = StructType([
    StructField("customer_id", StringType()), StructField("order_count", LongType()),
    StructField("amount_total", DoubleType()), StructField("last_order_date", DateType()),
    StructField("_loaded_at", TimestampNTZType())])
CUSTOMER_TICKETS_CONTRACT = StructType([
    StructField("customer_id", StringType()), StructField("open_ticket_count", LongType()),
    StructField("_loaded_at", TimestampNTZType())])


def customer_orders(feeds: Feeds, ctx: RunContext) -> DataFrame:
    """In-window order figures per customer from the orders domain.

    ``amount_total`` skips NULL and NaN totals and is NULL when none remain.
    """
    amount = F.when(~F.isnan("total_amount"), F.col("total_amount"))
    return (d.orders_domain(feeds["order_feed"], ctx)
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum(amount).alias("amount_total"),
                 F.max("order_date").alias("last_order_date"))
            .withColumn("_loaded_at", ctx.loaded_at_col()))


def customer_open_tickets(feeds: Feeds, ctx: RunContext) -> DataFrame:
    """Open tickets per raising customer, over all dates, repeats included."""
    return (feeds["support_tickets"].where(F.col("customer_id").isNotNull() & d.is_open_ticket())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_ticket_count"))
            .withColumn("_loaded_at", ctx.loaded_at_col()))


CUSTOMER_LOOKUP_COLUMNS = (
    "customer_id", "customer_name", "customer_email", "loyalty_tier", "signup_date",
    "order_count", "amount_total", "last_order_date", "open_ticket_count", "_loaded_at",
)

CUSTOMER_DIVISION = Division(
    name="customers", key="customer_id",
    driving=Domain("customer_attributes", "customer_id", d.CUSTOMER_ATTRIBUTES_CONTRACT,
                   d.build_customer_attributes, source="customer_feed"),
    enrichments=(Domain("customer_orders", "customer_id", CUSTOMER_ORDERS_CONTRACT,
                        customer_orders),
                 Domain("customer_open_tickets", "customer_id", CUSTOMER_TICKETS_CONTRACT,
                        customer_open_tickets)),
    lookup_columns=CUSTOMER_LOOKUP_COLUMNS, min_rows=10,
    feeds=("order_feed", "customer_feed", "support_tickets"),
)

DIVISIONS = {division.name: division for division in (ORDER_DIVISION, CUSTOMER_DIVISION)}


# DuckDB statement for the assembled order lookup with the nightly parameters.
ORDER_LOOKUP_SQL = f"""
WITH o AS ({d.ORDERS_DOMAIN_SQL}), c AS ({d.CUSTOMER_ATTRIBUTES_DOMAIN_SQL}),
     i AS ({d.ORDER_ITEMS_DOMAIN_SQL}), s AS ({d.SHIPMENT_DOMAIN_SQL}),
     t AS ({d.CUSTOMER_SUPPORT_DOMAIN_SQL})
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.total_amount,
       c.customer_name, c.customer_email, c.loyalty_tier, c.signup_date,
       i.item_count, i.total_quantity, i.distinct_products,
       s.carrier, s.tracking_number, s.ship_date, s.delivery_status,
       t.open_ticket_count, t.last_ticket_date, o._loaded_at
FROM o
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN i ON o.order_id = i.order_id
LEFT JOIN s ON o.order_id = s.order_id
LEFT JOIN t ON o.order_id = t.order_id
"""

CUSTOMER_LOOKUP_SQL = f"""
WITH c AS ({d.CUSTOMER_ATTRIBUTES_DOMAIN_SQL}), o AS ({d.ORDERS_DOMAIN_SQL}),
     oc AS (SELECT customer_id, count(*)::BIGINT AS order_count,
                   sum(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END)
                       AS amount_total,
                   max(order_date) AS last_order_date
            FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id),
     tc AS (SELECT customer_id, count(*)::BIGINT AS open_ticket_count FROM support_tickets
            WHERE customer_id IS NOT NULL AND ticket_status IS NOT NULL
              AND ticket_status <> 'closed'
            GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.customer_email, c.loyalty_tier, c.signup_date,
       oc.order_count, oc.amount_total, oc.last_order_date, tc.open_ticket_count, c._loaded_at
FROM c LEFT JOIN oc ON c.customer_id = oc.customer_id
       LEFT JOIN tc ON c.customer_id = tc.customer_id
"""
