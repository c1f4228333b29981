"""One chronological history per order, and products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_timelines(scope: DataFrame, orders: DataFrame, scans: DataFrame, tickets: DataFrame) -> DataFrame:
    """Everything recorded for each ``order_id`` in ``scope``, oldest first: ``order_id, event_count, events``.

    An entry has ``event_time, source, event``: an order version's status, a scan's
    delivery status (at its receipt if the scan has no time) or a ticket's subject.
    Copies of a version, scan or ticket give one entry. Equal times are ordered by
    source, then event, NULL first.
    """
    recorded = (
        orders.select("order_id", F.col("updated_at").alias("event_time"), F.lit("order").alias("source"),
                      F.col("order_status").alias("event"), F.lit(None).cast("string").alias("id"))
        .unionByName(scans.select("order_id", F.coalesce("event_timestamp", "received_at").alias("event_time"),
                                  F.lit("scan").alias("source"), F.col("delivery_status").alias("event"),
                                  F.col("event_id").cast("string").alias("id")))
        .unionByName(tickets.select("order_id", F.col("created_at").alias("event_time"), F.lit("ticket").alias("source"),
                                    F.col("subject").alias("event"), F.col("ticket_id").alias("id"))))
    entries = recorded.join(scope.select("order_id"), "order_id", "left_semi").distinct()
    return (entries.groupBy("order_id")
            .agg(F.array_sort(F.collect_list(F.struct("event_time", "source", "event"))).alias("events"))
            .select("order_id", F.size("events").cast("long").alias("event_count"), "events"))


def bought_together(lines: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` products most closely tied to each product by shared orders.

    ``score`` is the number of orders with both products over those with either.
    Ties go to more shared orders, then to the smaller id. An order's products are
    paired within that order; counts of pairs are added up before they are shuffled
    by pair, so a product on very many lines is spread over all tasks.
    """
    held = lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id").distinct()
    other = held.select("order_id", F.col("product_id").alias("other_id"))
    pairs = (held.join(other, "order_id").where(F.col("product_id") < F.col("other_id"))
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    either = F.col("orders") + F.col("other_orders") - F.col("orders_together")
    scored = (pairs.join(orders, "product_id")
              .join(orders.select(F.col("product_id").alias("other_id"), F.col("orders").alias("other_orders")), "other_id")
              .withColumn("score", F.col("orders_together") / either))
    ways = F.array(F.struct(F.col("product_id").alias("product_id"), F.col("other_id").alias("related_product_id")),
                   F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("related_product_id")))
    both = scored.select(F.explode(ways).alias("way"), "orders_together", "score").select(
        "way.*", "orders_together", "score")
    closest = Window.partitionBy("product_id").orderBy(F.desc("score"), F.desc("orders_together"), "related_product_id")
    return (both.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= most)
            .select("product_id", "rank", "related_product_id", "orders_together", "score"))
