"""Jobs that build domains and the assembled lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookupforge.jobs.common import division_feeds, write_table
from lookupforge.operators import domains as d
from lookupforge.operators.assemble import build_lookup
from lookupforge.plans.divisions import (CUSTOMER_DIVISION, CUSTOMER_LOOKUP_SQL,
                                         ORDER_DIVISION, ORDER_LOOKUP_SQL)
from lookupforge.session import fresh_folder
from lookupforge.sources.feeds import read_feed
from lookupforge.spec import NIGHTLY


def _domain_job(spark: SparkSession, feed_dir: str, feed: str, builder, name: str) -> DataFrame:
    table = builder(read_feed(spark, feed_dir, feed), NIGHTLY)
    return write_table(table, f"{fresh_folder(spark, 'domains')}/{name}")


def orders_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the driving orders domain (in-window, latest version per order)."""
    return _domain_job(spark, feed_dir, "order_feed", d.orders_domain, "orders")


def customer_attributes_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the customer domain (latest profile per customer)."""
    return _domain_job(spark, feed_dir, "customer_feed", d.customer_attributes_domain,
                       "customer_attributes")


def order_items_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the per-order line roll-up."""
    return _domain_job(spark, feed_dir, "order_lines", d.order_items_domain, "order_items")


def shipment_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the latest carrier scan per order."""
    return _domain_job(spark, feed_dir, "shipment_scans", d.shipment_domain, "shipment")


def customer_support_domain(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the open-ticket roll-up per order."""
    return _domain_job(spark, feed_dir, "support_tickets", d.customer_support_domain,
                       "customer_support")


def rolling_window_filter(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw order versions inside the rolling window, before deduplication."""
    return d.window_orders(read_feed(spark, feed_dir, "order_feed"), NIGHTLY)


def order_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The wide order lookup: one row per in-scope order."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    return build_lookup(ORDER_DIVISION, feeds, NIGHTLY)


def customer_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The customer division's lookup: one row per customer."""
    feeds = division_feeds(spark, feed_dir, CUSTOMER_DIVISION)
    return build_lookup(CUSTOMER_DIVISION, feeds, NIGHTLY, scope_prune=False)


def union_all_limit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The orders domain followed by a second copy of its five smallest keys."""
    orders = d.orders_domain(read_feed(spark, feed_dir, "order_feed"), NIGHTLY)
    return orders.unionByName(orders.orderBy("order_id").limit(5))


# DuckDB statements stating what the jobs above return, for the nightly
# parameters; tests compare each job with its statement.
ROLLING_WINDOW_FILTER_SQL = d.ROLLING_WINDOW_SQL
ORDERS_DOMAIN_SQL = d.ORDERS_DOMAIN_SQL
CUSTOMER_ATTRIBUTES_DOMAIN_SQL = d.CUSTOMER_ATTRIBUTES_DOMAIN_SQL
ORDER_ITEMS_DOMAIN_SQL = d.ORDER_ITEMS_DOMAIN_SQL
SHIPMENT_DOMAIN_SQL = d.SHIPMENT_DOMAIN_SQL
CUSTOMER_SUPPORT_DOMAIN_SQL = d.CUSTOMER_SUPPORT_DOMAIN_SQL

UNION_ALL_LIMIT_SQL = f"""
WITH o AS ({d.ORDERS_DOMAIN_SQL})
SELECT * FROM o UNION ALL (SELECT * FROM o ORDER BY order_id LIMIT 5)
"""
