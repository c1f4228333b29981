"""What was known of a key at a given time, by one sorted pass over probes and events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_known(probes: DataFrame, events: DataFrame, key: str, at: str, known_from: str,
                 rank: Sequence[Column], take: Sequence[str], rows_per_task: int = 1_000_000) -> DataFrame:
    """``probes`` with the columns ``take`` of the best event known at each probe's time.

    Events count from ``known_from`` on (inclusive, NULL: never) for probes with the
    same ``key``; the greatest ``rank`` wins, NULL being the least. Without such an
    event the columns are NULL; no probe is lost or repeated.

    Both sides are sorted by time together, and the best event so far runs along,
    so nothing is compared pair by pair. The probes of a very frequent key are dealt
    to several tasks, each with that key's events.
    """
    # A key with more rows than a task should have: there can't be many of those.
    large = (probes.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).count()
             .where(F.col("count") > rows_per_task)
             .select("_key", F.ceil(F.col("count") / rows_per_task).cast("int").alias("_parts")))
    spread = F.xxhash64(F.struct("_probe"))
    part = F.when(F.col("_key").isNull(), spread).otherwise(F.pmod(spread, F.coalesce("_parts", F.lit(1))))
    left = (probes.select(F.struct("*").alias("_probe"), F.col(key).alias("_key"), F.col(at).alias("_time"))
            .join(F.broadcast(large), "_key", "left").select("_key", part.alias("_part"), "_time", "_probe"))
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)).cast("long") - 1)
    right = (events.where(F.col(key).isNotNull() & F.col(known_from).isNotNull())
             .select(F.col(key).alias("_key"), F.col(known_from).alias("_time"),
                     F.struct(F.struct(*rank).alias("rank"), F.struct(*take).alias("take")).alias("_event"))
             .join(F.broadcast(large), "_key", "left")
             .select("_key", F.explode(parts).alias("_part"), "_time", "_event"))
    so_far = (Window.partitionBy("_key", "_part").orderBy("_time", F.col("_probe").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (left.unionByName(right, allowMissingColumns=True)
            .withColumn("_best", F.max("_event").over(so_far)).where(F.col("_probe").isNotNull())
            .select("_probe.*", *[F.col(f"_best.take.{name}").alias(name) for name in take]))


def ticket_context(tickets: DataFrame, orders: DataFrame, customers: DataFrame, scans: DataFrame) -> DataFrame:
    """What was known of a ticket's order and customer when it was raised; one row per ``ticket_id``.

    Order and customer versions are known from ``updated_at`` on, scans from
    ``received_at``. ``earlier_tickets`` counts the order's tickets raised before.
    """
    distinct = tickets.select("ticket_id", "order_id", "customer_id", "created_at").dropDuplicates(["ticket_id"])
    # Tickets without an order have nothing in common, so each is a group of its own.
    of_order = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("ticket_id")))
    numbered = distinct.withColumn("earlier_tickets", F.rank().over(of_order.orderBy("created_at")).cast("long") - 1)
    known = latest_known(numbered, orders, "order_id", "created_at", "updated_at",
                         [F.col("updated_at")], ["order_status", "total_amount"])
    known = latest_known(known, scans, "order_id", "created_at", "received_at",
                         [F.col("event_timestamp"), F.col("event_id")], ["carrier", "delivery_status"])
    known = latest_known(known, customers, "customer_id", "created_at", "updated_at",
                         [F.col("updated_at")], ["loyalty_tier"])
    return known.select("ticket_id", "order_id", "customer_id", "created_at", "order_status", "total_amount",
                        "loyalty_tier", "carrier", "delivery_status", "earlier_tickets")
