"""Jobs for support and the shop: ticket context, order histories, related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookupforge.operators import timeline
from lookupforge.operators.asof import ticket_context
from lookupforge.operators.domains import ORDERS_DOMAIN_SQL, orders_domain
from lookupforge.sources.feeds import read_feed, read_feeds
from lookupforge.spec import NIGHTLY, RunContext


def ticket_context_at_creation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each ticket with what was known of its order and customer when it was raised."""
    feeds = read_feeds(spark, feed_dir, ["support_tickets", "order_feed", "customer_feed", "shipment_scans"])
    return ticket_context(*feeds.values())


def order_timeline(spark: SparkSession, feed_dir: str, ctx: RunContext = NIGHTLY) -> DataFrame:
    """The history of every order that the lookup holds."""
    feeds = read_feeds(spark, feed_dir, ["order_feed", "shipment_scans", "support_tickets"])
    return timeline.order_timelines(orders_domain(feeds["order_feed"], ctx), *feeds.values())


def bought_together(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Up to five related products for each product."""
    return timeline.bought_together(read_feed(spark, feed_dir, "order_lines"))


TICKET_CONTEXT_AT_CREATION_SQL = """
WITH t AS (SELECT DISTINCT ON (ticket_id) ticket_id, order_id, customer_id, created_at FROM support_tickets),
     o AS (SELECT t.ticket_id, arg_max({'s': order_status, 'a': total_amount}, updated_at) AS v
           FROM t JOIN order_feed f ON f.order_id = t.order_id AND f.updated_at <= t.created_at GROUP BY 1),
     c AS (SELECT t.ticket_id, arg_max({'tier': loyalty_tier}, updated_at) AS v
           FROM t JOIN customer_feed f ON f.customer_id = t.customer_id AND f.updated_at <= t.created_at GROUP BY 1),
     s AS (SELECT t.ticket_id, carrier, delivery_status
           FROM t JOIN shipment_scans f ON f.order_id = t.order_id AND f.received_at <= t.created_at
           QUALIFY row_number() OVER (PARTITION BY t.ticket_id
                                      ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1)
SELECT t.ticket_id, t.order_id, t.customer_id, t.created_at, o.v.s AS order_status, o.v.a AS total_amount,
       c.v.tier AS loyalty_tier, s.carrier, s.delivery_status,
       (SELECT count(*) FROM t e WHERE e.order_id = t.order_id AND e.created_at < t.created_at) AS earlier_tickets
FROM t LEFT JOIN o USING (ticket_id) LEFT JOIN c USING (ticket_id) LEFT JOIN s USING (ticket_id)
"""

ORDER_TIMELINE_SQL = f"""
WITH e AS (SELECT DISTINCT order_id, updated_at AS event_time, 'order' AS source, order_status AS event, NULL AS id
           FROM order_feed
           UNION ALL
           SELECT DISTINCT order_id, coalesce(event_timestamp, received_at), 'scan', delivery_status, event_id::VARCHAR
           FROM shipment_scans
           UNION ALL
           SELECT DISTINCT order_id, created_at, 'ticket', subject, ticket_id FROM support_tickets)
SELECT order_id, count(*) AS event_count,
       list({{'event_time': event_time, 'source': source, 'event': event}}
            ORDER BY event_time, source, event NULLS FIRST) AS events
FROM e WHERE order_id IN (SELECT order_id FROM ({ORDERS_DOMAIN_SQL})) GROUP BY order_id
"""

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY 1),
     p AS (SELECT a.product_id, b.product_id AS related_product_id, count(*) AS orders_together
           FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
     s AS (SELECT p.*, orders_together / (x.orders + y.orders - orders_together) AS score
           FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.related_product_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id
                                      ORDER BY score DESC, orders_together DESC, related_product_id)::INTEGER AS rank,
       related_product_id, orders_together, score
FROM s QUALIFY rank <= 5
"""
