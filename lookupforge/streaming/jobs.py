"""Streaming jobs over a folder of feed files arriving in order.

Each job takes the folder the feed's files arrive in, runs the stream to
the end of its input with a checkpoint under ``work``, and returns the
resulting table read back in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookupforge.operators.assemble import assemble
from lookupforge.plans.buckets import BucketedTable
from lookupforge.plans.divisions import ORDER_DIVISION, ORDER_LOOKUP_SCHEMA
from lookupforge.sources.feeds import CUSTOMER_FEED, ORDER_FEED, SHIPMENT_SCANS, SUPPORT_TICKETS
from lookupforge.spec import Feeds, RunContext
from lookupforge.streaming import state as st


def latest_order_state(spark: SparkSession, folder: str, work: str,
                       files_per_batch: int | None = 1, on_batch=None) -> DataFrame:
    """Current version of every order (greatest ``updated_at``)."""
    stream = st.read_stream(spark, folder, ORDER_FEED, files_per_batch)
    updates = st.latest_version_updates(stream, "order_id", [F.col("updated_at")],
                                        ORDER_FEED.fieldNames())
    log = st.ChangeLog(f"{work}/state", ["order_id"])
    st.run_to_end(st.start_updates(updates, log, f"{work}/checkpoint", on_batch))
    return log.current(spark, ORDER_FEED)


def folded_order_state(spark: SparkSession, folder: str, work: str, files_per_batch: int | None = 1,
                       fold_every: int = 5) -> DataFrame:
    """The same table without a state store: batches log the versions they bring, and the log is folded.

    Folding also settles which version wins, so an older one that arrives later
    still loses.
    """
    stream = st.read_stream(spark, folder, ORDER_FEED, files_per_batch).where(F.col("order_id").isNotNull())
    log = st.ChangeLog(f"{work}/state", ["order_id"], order=["updated_at"])
    query = st.run_to_end(st.start_updates(stream, log, f"{work}/checkpoint", fold_every=fold_every))
    if query.lastProgress is not None:
        log.fold(spark, query.lastProgress.batchId)
    return log.current(spark, ORDER_FEED)


SHIPMENT_STATUS_COLUMNS = ["order_id", "carrier", "tracking_number", "ship_date",
                           "delivery_status", "event_id", "event_timestamp"]


def shipment_status(spark: SparkSession, folder: str, work: str,
                    files_per_batch: int | None = 1) -> DataFrame:
    """Latest scan per order by event time, ties to the greater ``event_id``."""
    stream = st.read_stream(spark, folder, SHIPMENT_SCANS, files_per_batch)
    updates = st.latest_version_updates(stream, "order_id",
                                        [F.col("event_timestamp"), F.col("event_id")],
                                        SHIPMENT_STATUS_COLUMNS)
    log = st.ChangeLog(f"{work}/state", ["order_id"])
    st.run_to_end(st.start_updates(updates, log, f"{work}/checkpoint"))
    schema = StructType([SHIPMENT_SCANS[c] for c in SHIPMENT_STATUS_COLUMNS])
    return log.current(spark, schema)


def customer_upserts(spark: SparkSession, folder: str, work: str,
                     files_per_batch: int | None = 1) -> DataFrame:
    """Newest profile per customer; undated versions lose to dated ones."""
    stream = st.read_stream(spark, folder, CUSTOMER_FEED, files_per_batch)
    updates = st.latest_version_updates(stream, "customer_id", [F.col("updated_at")],
                                        CUSTOMER_FEED.fieldNames())
    log = st.ChangeLog(f"{work}/state", ["customer_id"])
    st.run_to_end(st.start_updates(updates, log, f"{work}/checkpoint"))
    return log.current(spark, CUSTOMER_FEED)


def open_ticket_counts(spark: SparkSession, folder: str, work: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    stream = st.read_stream(spark, folder, SUPPORT_TICKETS, files_per_batch)
    updates = st.open_ticket_updates(stream)
    log = st.ChangeLog(f"{work}/state", ["order_id"])
    st.run_to_end(st.start_updates(updates, log, f"{work}/checkpoint"))
    return log.current(spark, updates.schema)


def scan_dedup(spark: SparkSession, folder: str, work: str,
               files_per_batch: int | None = 1) -> DataFrame:
    """Each scan once, appended to a Parquet sink table with exactly-once commits."""
    stream = st.read_stream(spark, folder, SHIPMENT_SCANS, files_per_batch)
    query = (st.unique_scans(stream).writeStream.outputMode("append").format("parquet")
             .option("path", f"{work}/scans").option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    st.run_to_end(query)
    return spark.read.schema(SHIPMENT_SCANS).parquet(f"{work}/scans")


def hourly_scan_counts(spark: SparkSession, folder: str, work: str,
                       files_per_batch: int | None = 1) -> DataFrame:
    stream = st.read_stream(spark, folder, SHIPMENT_SCANS, files_per_batch)
    updates = st.hourly_scan_updates(stream)
    log = st.ChangeLog(f"{work}/state", ["window_start", "delivery_status"])
    st.run_to_end(st.start_updates(updates, log, f"{work}/checkpoint"))
    return log.current(spark, updates.schema)


def late_scan_report(spark: SparkSession, folder: str, work: str,
                     files_per_batch: int | None = 1) -> DataFrame:
    stream = st.read_stream(spark, folder, SHIPMENT_SCANS, files_per_batch)
    updates = st.late_scan_updates(stream)
    log = st.ChangeLog(f"{work}/state", ["event_day"])
    st.run_to_end(st.start_updates(updates, log, f"{work}/checkpoint"))
    return log.current(spark, updates.schema)


def lookup_upserts(spark: SparkSession, folder: str, work: str, feeds: Feeds,
                   ctx: RunContext, files_per_batch: int | None = 1) -> DataFrame:
    """Keep a published lookup current from the order stream.

    The enrichment domains are built once in batch and written. The stream
    keeps, per order, its latest in-window version; each micro-batch
    assembles lookup rows for the orders it touched and rewrites the buckets
    that hold them, in one commit, so readers never see a half-applied batch.
    A replayed batch is recognized by its run id.
    """
    enrich = {}
    for domain in ORDER_DIVISION.enrichments:
        path = f"{work}/domains/{domain.name}"
        domain.build(feeds, ctx).write.mode("overwrite").parquet(path)
        enrich[domain.name] = spark.read.parquet(path)
    lookup = BucketedTable(spark, f"{work}/live", "order_id", ORDER_LOOKUP_SCHEMA)
    orders_cols = ORDER_DIVISION.driving.contract.fieldNames()[:-1]
    stream = st.read_stream(spark, folder, ORDER_FEED, files_per_batch)
    in_window = stream.where(F.col("order_date") >= F.lit(ctx.window_start))
    updates = st.latest_version_updates(in_window, "order_id",
                                        [F.col("order_date"), F.col("updated_at")],
                                        ORDER_FEED.fieldNames())

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # used by several jobs
        orders = batch.select(*orders_cols, ctx.loaded_at_col().alias("_loaded_at"))
        fresh = assemble(ORDER_DIVISION, {ORDER_DIVISION.driving.name: orders, **enrich}, ctx)
        lookup.upsert(fresh, batch, f"batch-{batch_id:012d}")
        batch.unpersist()

    query = (updates.writeStream.outputMode("update").foreachBatch(apply)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    st.run_to_end(query)
    return lookup.read()
