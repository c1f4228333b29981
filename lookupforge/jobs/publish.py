"""Jobs that export, publish, roll back and serve the order lookup."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from lookupforge.functions.serving import rows_as_json as render_json
from lookupforge.functions.serving import serving_cast as cast_for_serving
from lookupforge.jobs.common import division_feeds
from lookupforge.operators import quality as q
from lookupforge.operators.assemble import build_lookup
from lookupforge.operators.domains import orders_domain
from lookupforge.plans import export as ex
from lookupforge.plans import refresh as rf
from lookupforge.plans.backfill import order_lookups_by_run_date
from lookupforge.operators.domains import ORDERS_DOMAIN_SQL
from lookupforge.plans.divisions import (CUSTOMER_LOOKUP_SQL, DIVISIONS, ORDER_DIVISION,
                                         ORDER_LOOKUP_SQL)
from lookupforge.plans.serve import point_lookup as probe_one
from lookupforge.plans.serve import secondary_lookup
from lookupforge.plans.store import VersionStore
from lookupforge.session import fresh_folder, separate_session
from lookupforge.sources.feeds import Delivery, read_feed
from lookupforge.spec import NIGHTLY, RefreshRefused, nightly_for


def _refresh(spark, feed_dir, root, as_of: date = NIGHTLY.as_of, **options):
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    return rf.gated_refresh(spark, ORDER_DIVISION, feeds, nightly_for(as_of), root, **options)


def published_live(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the nightly refresh into a fresh root and return the live version."""
    root = fresh_folder(spark, "refresh")
    _refresh(spark, feed_dir, root)
    return rf.live_lookup(spark, ORDER_DIVISION, root)


def gated_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Nightly full refresh; returns the live lookup after the run."""
    return published_live(spark, feed_dir)


def atomic_publish(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish 2026-09-29, then make 2026-09-30 live in one commit; returns live rows."""
    root = fresh_folder(spark, "publish")
    _refresh(spark, feed_dir, root, NIGHTLY.as_of - timedelta(days=1))
    _refresh(spark, feed_dir, root)
    return rf.live_lookup(spark, ORDER_DIVISION, root)


NIGHT_REPORT = ("run_date date, status string, reason string, live_as_of date, live_rows bigint, "
                "retained_versions bigint, oldest_as_of date")


def nightly_refresh(spark: SparkSession, delivery: Delivery, root: str, as_of: date) -> DataFrame:
    """One night's refresh of the order lookup; one row with its outcome and what is served after it.

    A failed check gives ``refused`` and its ``reason``: ``missing_feed``,
    ``schema_drift``, ``min_rows``, ``duplicate_keys`` or ``volume_drop``. Readers then
    keep the last good version. Other errors are raised.
    """
    status, reason = "published", None
    try:
        _refresh(spark, delivery, root, as_of)
    except RefreshRefused as refusal:
        status, reason = "refused", refusal.reason
    versions = VersionStore(spark, rf.Paths(root, ORDER_DIVISION).live).retained()
    dates = [date.fromisoformat(version.as_of) for version in versions]
    served = (dates[0], versions[0].row_count, len(versions), min(dates)) if versions else (None, 0, 0, None)
    return spark.createDataFrame([(as_of, status, reason, *served)], NIGHT_REPORT)


RETENTION_REPORT = StructType([StructField("version_rank", IntegerType()),
                               StructField("as_of", DateType()),
                               StructField("row_count", LongType())])


def version_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Four nightly runs; report the live version and the two retained backups."""
    root = fresh_folder(spark, "retention")
    for days_back in (3, 2, 1, 0):
        _refresh(spark, feed_dir, root, NIGHTLY.as_of - timedelta(days=days_back))
    store = VersionStore(spark, rf.Paths(root, ORDER_DIVISION).live)
    rows = [(rank, date.fromisoformat(c.as_of), c.row_count)
            for rank, c in enumerate(store.retained())]
    return spark.createDataFrame(rows, RETENTION_REPORT)


def rollback(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish 2026-09-29 and 2026-09-30, roll back once; returns the live rows."""
    root = fresh_folder(spark, "rollback")
    _refresh(spark, feed_dir, root, NIGHTLY.as_of - timedelta(days=1))
    _refresh(spark, feed_dir, root)
    VersionStore(spark, rf.Paths(root, ORDER_DIVISION).live).rollback()
    return rf.live_lookup(spark, ORDER_DIVISION, root)


def parquet_export(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the lookup as shards of at most 100,000 rows; returns rows read back."""
    lookup = build_lookup(ORDER_DIVISION, division_feeds(spark, feed_dir, ORDER_DIVISION), NIGHTLY)
    path = ex.export_parquet(lookup, fresh_folder(spark, "export"), ORDER_DIVISION.name, 100_000)
    return spark.read.parquet(path)


def key_clustered_layout(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the lookup with a copy by order and one by customer; returns the order-keyed rows."""
    return published_live(spark, feed_dir)


SNAPSHOT_REPORT = "run_date date, row_count bigint, distinct_keys bigint"


def dated_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Snapshots for 2026-09-24..30 under their run dates, then 09-27 rewritten."""
    root = fresh_folder(spark, "snapshots")
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    first = NIGHTLY.as_of - timedelta(days=6)
    ex.write_dated_snapshot(order_lookups_by_run_date(feeds, NIGHTLY, first, NIGHTLY.as_of), root)
    redo = date(2026, 9, 27)
    ex.write_dated_snapshot(order_lookups_by_run_date(feeds, NIGHTLY, redo, redo), root)
    return (spark.read.parquet(root).groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("order_id").alias("distinct_keys")))


def history_backfill_snapshots(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Backfill a snapshot per day of September 2026 and summarize each day."""
    root = fresh_folder(spark, "backfill")
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    ex.write_dated_snapshot(order_lookups_by_run_date(feeds, NIGHTLY, date(2026, 9, 1),
                                                      date(2026, 9, 30)), root)
    return (spark.read.parquet(root).groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count("open_ticket_count").alias("open_ticket_orders"),
                 F.count_if(F.col("carrier").isNull()).alias("unshipped_orders")))


def phase_entry_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Preflight, build and serve, each in a session of its own; serve twice.

    The phases share only the run id and the paths.
    """
    paths = rf.Paths(fresh_folder(spark, "phases"), ORDER_DIVISION)
    session = separate_session(spark)
    rf.preflight(session, ORDER_DIVISION, division_feeds(session, feed_dir, ORDER_DIVISION), NIGHTLY)
    session = separate_session(spark)
    built = rf.build(session, ORDER_DIVISION, division_feeds(session, feed_dir, ORDER_DIVISION), NIGHTLY, paths)
    served = rf.serve(separate_session(spark), ORDER_DIVISION, NIGHTLY, paths)
    again = rf.serve(separate_session(spark), ORDER_DIVISION, NIGHTLY, paths)
    if again.version != served.version:
        raise RuntimeError("serve published twice for one run id")
    rows = [("preflight", "ok", None), ("build", "ok", built.built_rows),
            ("serve", "ok", served.served_rows)]
    return spark.createDataFrame(rows, rf.PHASE_REPORT)


def multi_division_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh the order and customer divisions, each on its own root."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    return rf.refresh_divisions(spark, DIVISIONS, feeds, NIGHTLY, fresh_folder(spark, "divisions"))


class _Stop(RuntimeError):
    pass


def refresh_restart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop a refresh between staging and commit, rerun it, return the live rows."""
    root = fresh_folder(spark, "restart")

    def stop_after_staging(step: str) -> None:
        if step == "staged":
            raise _Stop(step)

    try:
        _refresh(spark, feed_dir, root, hook=stop_after_staging)
    except _Stop:
        pass
    _refresh(spark, feed_dir, root)
    return rf.live_lookup(spark, ORDER_DIVISION, root)


MISSING_ORDER = "ORD-99999999999"


def point_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Look up the smallest live order id and an absent id against the live version."""
    live = published_live(spark, feed_dir)
    smallest = live.agg(F.min("order_id")).first()[0]
    return probe_one(live, "order_id", smallest).unionByName(
        probe_one(live, "order_id", MISSING_ORDER))


def secondary_key_lookup(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All live rows of the guest account, then of the smallest order's customer."""
    root = fresh_folder(spark, "refresh")
    _refresh(spark, feed_dir, root)
    first = rf.live_lookup(spark, ORDER_DIVISION, root).agg(F.min_by("customer_id", "order_id")).first()
    live = rf.live_lookup(spark, ORDER_DIVISION, root, by="customer_id")
    out = secondary_lookup(live, "customer_id", "CUST-0000000000")
    if first[0] is not None and first[0] != "CUST-0000000000":
        out = out.unionByName(secondary_lookup(live, "customer_id", first[0]))
    return out


def serving_cast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The lookup with serving-safe values."""
    lookup = build_lookup(ORDER_DIVISION, division_feeds(spark, feed_dir, ORDER_DIVISION), NIGHTLY)
    return cast_for_serving(lookup)


def rows_as_json(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every live row as a JSON document keyed by order id."""
    return render_json(cast_for_serving(published_live(spark, feed_dir)), "order_id")


def row_count_reconcile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Served rows of the live version against the driving domain's rows."""
    root = fresh_folder(spark, "reconcile")
    report = _refresh(spark, feed_dir, root)
    return q.reconcile_report(spark, report.built_rows, report.served_rows,
                              ORDER_DIVISION.tolerance)


def volume_drop_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row drop from the 2026-09-29 version to the 2026-09-30 candidate."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    first = NIGHTLY.as_of - timedelta(days=1)
    both = (order_lookups_by_run_date(feeds, NIGHTLY, first, NIGHTLY.as_of)
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("rows")).collect())
    counts = {r.run_date: r.rows for r in both}
    return q.volume_drop_report(spark, counts.get(first, 0), counts.get(NIGHTLY.as_of, 0))


def driving_domain_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gate report of the driving orders domain."""
    orders = orders_domain(read_feed(spark, feed_dir, "order_feed"), NIGHTLY)
    return q.gate_report(orders, "order_id", ORDER_DIVISION.min_rows,
                         ORDER_DIVISION.allow_duplicate_keys)


def dq_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One-row quality outcome for the driving orders domain."""
    orders = orders_domain(read_feed(spark, feed_dir, "order_feed"), NIGHTLY)
    return q.dq_status(orders, "order_id", ORDER_DIVISION.min_rows)


# DuckDB statements stating what the jobs above return (nightly parameters).
def _lookup_sql(day: date) -> str:
    """The order lookup for another run date, stamped at 02:00 of that day."""
    return ORDER_LOOKUP_SQL.replace("2026-09-30", day.isoformat())


def _orders_sql(day: date) -> str:
    return ORDERS_DOMAIN_SQL.replace("2026-09-30", day.isoformat())


GATED_REFRESH_SQL = ORDER_LOOKUP_SQL
ATOMIC_PUBLISH_SQL = ORDER_LOOKUP_SQL
REFRESH_RESTART_SQL = ORDER_LOOKUP_SQL
PARQUET_EXPORT_SQL = ORDER_LOOKUP_SQL
KEY_CLUSTERED_LAYOUT_SQL = ORDER_LOOKUP_SQL
ROLLBACK_SQL = _lookup_sql(date(2026, 9, 29))

VERSION_RETENTION_SQL = "\nUNION ALL\n".join(
    f"SELECT {rank}::INTEGER AS version_rank, DATE '{day}' AS as_of, "
    f"(SELECT count(*) FROM ({_orders_sql(day)})) AS row_count"
    for rank, day in enumerate([date(2026, 9, 30), date(2026, 9, 29), date(2026, 9, 28)]))

DATED_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{day}' AS run_date, count(*) AS row_count, "
    f"count(DISTINCT order_id) AS distinct_keys FROM ({_orders_sql(day)})"
    for day in [date(2026, 9, 24) + timedelta(days=i) for i in range(7)])

HISTORY_BACKFILL_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{day}' AS run_date, count(*) AS row_count, "
    f"count(open_ticket_count) AS open_ticket_orders, "
    f"count(*) FILTER (WHERE carrier IS NULL) AS unshipped_orders FROM ({_lookup_sql(day)})"
    for day in [date(2026, 9, 1) + timedelta(days=i) for i in range(30)])

PHASE_ENTRY_POINTS_SQL = f"""
SELECT * FROM (VALUES ('preflight', 'ok', NULL::BIGINT),
  ('build', 'ok', (SELECT count(*) FROM ({ORDERS_DOMAIN_SQL}))),
  ('serve', 'ok', (SELECT count(*) FROM ({ORDERS_DOMAIN_SQL})))) AS r(phase, status, rows)
"""

MULTI_DIVISION_REFRESH_SQL = f"""
SELECT 'ecommerce_orders' AS division, 'published' AS status, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_keys FROM ({ORDER_LOOKUP_SQL})
UNION ALL
SELECT 'customers', 'published', count(*), count(DISTINCT customer_id)
FROM ({CUSTOMER_LOOKUP_SQL})
"""

POINT_LOOKUP_SQL = f"""
WITH lk AS ({ORDER_LOOKUP_SQL})
SELECT * FROM lk WHERE order_id = (SELECT min(order_id) FROM lk) OR order_id = '{MISSING_ORDER}'
"""

SECONDARY_KEY_LOOKUP_SQL = f"""
WITH lk AS ({ORDER_LOOKUP_SQL})
SELECT * FROM lk WHERE customer_id = 'CUST-0000000000'
   OR customer_id = (SELECT customer_id FROM lk ORDER BY order_id LIMIT 1)
"""

SERVING_CAST_SQL = f"""
WITH lk AS ({ORDER_LOOKUP_SQL})
SELECT order_id, customer_id, strftime(order_date, '%Y-%m-%d') AS order_date, order_status,
       CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
       customer_name, customer_email, loyalty_tier,
       strftime(signup_date, '%Y-%m-%d') AS signup_date,
       item_count, total_quantity, distinct_products, carrier, tracking_number,
       strftime(ship_date, '%Y-%m-%d') AS ship_date, delivery_status, open_ticket_count,
       CASE WHEN microsecond(last_ticket_date) % 1000000 = 0
            THEN strftime(last_ticket_date, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(last_ticket_date, '%Y-%m-%dT%H:%M:%S.%f') END AS last_ticket_date,
       strftime(_loaded_at, '%Y-%m-%dT%H:%M:%S') AS _loaded_at
FROM lk
"""

ROW_COUNT_RECONCILE_SQL = f"""
SELECT count(*) AS built_rows, count(*) AS served_rows, 0.0::DOUBLE AS relative_diff,
       'ok' AS status FROM ({ORDERS_DOMAIN_SQL})
"""

VOLUME_DROP_CHECK_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM ({_orders_sql(date(2026, 9, 29))})) AS previous_rows,
                  (SELECT count(*) FROM ({ORDERS_DOMAIN_SQL})) AS candidate_rows)
SELECT previous_rows, candidate_rows,
       (previous_rows - candidate_rows) / previous_rows AS drop_ratio,
       (previous_rows - candidate_rows) / previous_rows >= 0.9 AS flagged
FROM c
"""

DRIVING_DOMAIN_GATE_SQL = f"""
WITH c AS (SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
           FROM ({ORDERS_DOMAIN_SQL}))
SELECT row_count, distinct_keys, row_count >= 10 AND row_count = distinct_keys AS passed,
       CASE WHEN row_count < 10 THEN 'min_rows'
            WHEN row_count <> distinct_keys THEN 'duplicate_keys' END AS reason
FROM c
"""

DQ_STATUS_SQL = f"""
WITH c AS (SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys
           FROM ({ORDERS_DOMAIN_SQL}))
SELECT CASE WHEN row_count < 10 THEN 'FAIL: driving domain has fewer than min_rows'
            WHEN row_count <> distinct_keys THEN 'FAIL: duplicate order_id detected'
            ELSE 'PASS' END AS dq_status, row_count, distinct_keys
FROM c
"""


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def database_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bulk-load the serving-ready lookup into an embedded in-memory database.

    The database lives inside this session's JVM, so only this process sees
    it; returns the staging table read back through the connection.
    """
    from lookupforge.sources.jdbc import load_staging, read_table
    import uuid
    lookup = build_lookup(ORDER_DIVISION, division_feeds(spark, feed_dir, ORDER_DIVISION), NIGHTLY)
    served = cast_for_serving(lookup)
    url = f"jdbc:derby:memory:lookup_{uuid.uuid4().hex[:10]};create=true"
    load_staging(served, url, "LOOKUP_STAGING", "order_id", max_writers=2, driver=DERBY_DRIVER,
                 column_types="order_id VARCHAR(64)")
    staged = read_table(spark, url, "LOOKUP_STAGING", driver=DERBY_DRIVER)
    return staged.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in served.schema.fields])


DATABASE_LOAD_SQL = SERVING_CAST_SQL
