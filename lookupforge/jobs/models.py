"""Jobs that learn and score from the feeds (nightly parameters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookupforge.jobs.common import division_feeds
from lookupforge.operators import models as m
from lookupforge.operators.assemble import build_lookup
from lookupforge.operators.domains import customer_attributes_domain, latest_scans, orders_domain
from lookupforge.plans.divisions import CUSTOMER_DIVISION, ORDER_DIVISION
from lookupforge.session import checkpointed
from lookupforge.spec import NIGHTLY


def _facts(feeds) -> DataFrame:
    customers = customer_attributes_domain(feeds["customer_feed"], NIGHTLY)
    return m.order_facts(feeds["order_feed"], feeds["order_lines"], customers)


def delivery_time_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predicted versus actual days to deliver for held-out orders."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    scans = latest_scans(feeds["shipment_scans"])
    known = {**feeds, "order_feed": m.versions_at_hand_over(feeds["order_feed"], scans)}
    return m.delivery_time_model(scans, checkpointed(_facts(known)))


def ticket_risk_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ticket risk of held-out shipped orders."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    tickets = feeds["support_tickets"].where(F.col("order_id").isNotNull())
    return m.ticket_risk_model(m.scan_features(feeds["shipment_scans"]), checkpointed(_facts(feeds)), tickets)


def order_amount_anomaly(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Anomaly scores of in-scope order totals."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    return m.amount_anomalies(orders_domain(feeds["order_feed"], NIGHTLY), _facts(feeds))


def customer_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Behaviour segments of every customer in the customer lookup."""
    feeds = division_feeds(spark, feed_dir, CUSTOMER_DIVISION)
    lookup = build_lookup(CUSTOMER_DIVISION, feeds, NIGHTLY, scope_prune=False)
    return m.customer_segments(lookup)
