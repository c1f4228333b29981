"""Jobs that check, profile and report on the feeds and the lookup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookupforge.jobs.common import division_feeds
from lookupforge.operators import analytics as an
from lookupforge.operators import profiling as pr
from lookupforge.operators import quality as q
from lookupforge.operators.assemble import assemble, build_domains, build_lookup, in_scope_keys, prune_to_scope
from lookupforge.operators import domains as dsql
from lookupforge.operators.domains import customer_attributes_domain, latest_scans, orders_domain
from lookupforge.operators.history import linked_clusters, validity_history, version_diff
from lookupforge.plans.backfill import order_lookups_by_run_date
from lookupforge.plans.buckets import BucketedTable
from lookupforge.plans.divisions import ORDER_DIVISION, ORDER_LOOKUP_SCHEMA, ORDER_LOOKUP_SQL
from lookupforge.plans.increments import VALUE_COLUMNS, advance_run_date
from lookupforge.plans.ingest import ingest_raw
from lookupforge.session import checkpointed, fresh_folder
from lookupforge.sources.feeds import FEED_CHANGE_TIME, FEED_SCHEMAS, delivered_feed, read_feed, read_feeds, schema_drift
from lookupforge.spec import NIGHTLY, nightly_for

KEY_COLUMNS = [("order_feed", "order_id"), ("order_feed", "customer_id"),
               ("customer_feed", "customer_id"), ("order_lines", "order_id"),
               ("order_lines", "product_id"), ("shipment_scans", "order_id"),
               ("shipment_scans", "event_id"), ("support_tickets", "ticket_id"),
               ("support_tickets", "order_id")]


def distinct_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact row, distinct and NULL counts of each feed's key columns."""
    return q.column_profile(read_feeds(spark, feed_dir), KEY_COLUMNS)


def raw_key_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How each feed repeats its key: versions, repeats and conflicts."""
    feeds = read_feeds(spark, feed_dir)
    return pr.key_profiles({"order_feed": (feeds["order_feed"], "order_id"),
                            "customer_feed": (feeds["customer_feed"], "customer_id"),
                            "shipment_scans": (feeds["shipment_scans"], "event_id"),
                            "support_tickets": (feeds["support_tickets"], "ticket_id")})


def exact_duplicate_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact repeated rows per feed."""
    return pr.exact_duplicate_report(read_feeds(spark, feed_dir))


def orphan_reference_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """References to customers or orders that no feed row defines."""
    f = read_feeds(spark, feed_dir)
    return pr.orphan_report([
        ("order_feed.customer_id", f["order_feed"], "customer_id", f["customer_feed"], "customer_id"),
        ("support_tickets.customer_id", f["support_tickets"], "customer_id",
         f["customer_feed"], "customer_id"),
        ("order_lines.order_id", f["order_lines"], "order_id", f["order_feed"], "order_id"),
        ("shipment_scans.order_id", f["shipment_scans"], "order_id", f["order_feed"], "order_id"),
        ("support_tickets.order_id", f["support_tickets"], "order_id", f["order_feed"], "order_id"),
    ])


# Per feed, (reason, column): a NULL in the column quarantines the row; first match wins.
QUARANTINE_RULES = {
    "order_feed": [("null_key", "order_id"), ("null_order_date", "order_date")],
    "customer_feed": [("null_key", "customer_id")],
    "order_lines": [("null_key", "order_id")],
    "shipment_scans": [("null_key", "order_id"), ("null_event_time", "event_timestamp")],
}


def raw_row_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write rows the domain builds would drop, with reasons; count them."""
    root = fresh_folder(spark, "quarantine")
    held_parts = []
    for table, rules in QUARANTINE_RULES.items():
        conditions = [(reason, F.col(column).isNull()) for reason, column in rules]
        held, passed = pr.quarantine(read_feed(spark, feed_dir, table), table, conditions)
        passed.write.mode("overwrite").parquet(f"{root}/passed/{table}")
        held_parts.append(held)
    held = held_parts[0]
    for part in held_parts[1:]:
        held = held.unionByName(part)
    held.write.mode("overwrite").parquet(f"{root}/quarantine")
    return (spark.read.parquet(f"{root}/quarantine").groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


def lookup_freshness_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How far each feed's latest change is behind the run date."""
    parts = [pr.freshness(read_feed(spark, feed_dir, t), t, c, NIGHTLY.as_of)
             for t, c in FEED_CHANGE_TIME.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _lookup_with_flags(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    domains = build_domains(ORDER_DIVISION, feeds, NIGHTLY, scope_prune=True)
    return assemble(ORDER_DIVISION, domains, NIGHTLY, match_flags=True)


def enrichment_miss_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lookup rows each enrichment failed to match."""
    return q.enrichment_misses(_lookup_with_flags(spark, feed_dir), ORDER_DIVISION)


def column_coverage_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whether each domain column reaches the lookup and how often it is filled."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    domains = build_domains(ORDER_DIVISION, feeds, NIGHTLY, scope_prune=True)
    return q.column_coverage(assemble(ORDER_DIVISION, domains, NIGHTLY), ORDER_DIVISION)


def schema_contract_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each domain's columns against its contract, and its feed's own schema against the declared one.

    Reads file footers but no data rows. A column that the delivered feed lacks
    or has with another type is reported under the domain that reads the feed.
    """
    delivered = {name: delivered_feed(spark, feed_dir, name) for name in ORDER_DIVISION.feeds}
    feeds = {name: spark.createDataFrame([], FEED_SCHEMAS[name]) for name in delivered}
    domains = build_domains(ORDER_DIVISION, feeds, NIGHTLY)
    rows = []
    for domain in ORDER_DIVISION.domains:
        found = {row[1]: row for row in
                 q.schema_contract_rows(domain.name, domain.contract, domains[domain.name].schema)}
        for column, declared, actual in schema_drift(delivered[domain.source].schema, domain.source):
            status = "missing" if actual is None else "type_mismatch"
            found[column] = (domain.name, column, status, declared, actual)
        rows += found.values()
    return spark.createDataFrame(rows, q.SCHEMA_REPORT)


def enrichment_scope_pruning(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows of each enrichment domain built only for keys the orders domain holds."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    orders = checkpointed(orders_domain(feeds["order_feed"], NIGHTLY))
    parts = []
    for domain in ORDER_DIVISION.enrichments:
        keys = in_scope_keys(orders, domain.attach_on, domain.key)
        pruned = domain.build({**feeds, domain.source: prune_to_scope(feeds[domain.source], keys,
                                                                      domain.key)}, NIGHTLY)
        parts.append(pruned.agg(F.count(F.lit(1)).alias("pruned_rows"))
                     .select(F.lit(domain.name).alias("domain"), "pruned_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _two_days(spark: SparkSession, feed_dir: str):
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    first = NIGHTLY.as_of - timedelta(days=1)
    both = checkpointed(order_lookups_by_run_date(feeds, NIGHTLY, first, NIGHTLY.as_of))
    previous = both.where(F.col("run_date") == F.lit(first)).drop("run_date")
    current = both.where(F.col("run_date") == F.lit(NIGHTLY.as_of)).drop("run_date")
    return previous, current


def lookup_version_diff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders added, removed or changed from the 2026-09-29 to the 2026-09-30 lookup."""
    previous, current = _two_days(spark, feed_dir)
    return version_diff(previous, current, "order_id", VALUE_COLUMNS)


def incremental_lookup_merge(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bring the 2026-09-29 lookup to 2026-09-30 by its changed orders, keeping unchanged rows' stamps."""
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    before = nightly_for(NIGHTLY.as_of - timedelta(days=1))
    lookup = BucketedTable(spark, fresh_folder(spark, "merge"), "order_id", ORDER_LOOKUP_SCHEMA)
    lookup.replace(build_lookup(ORDER_DIVISION, feeds, before), before.id)
    advance_run_date(lookup, feeds, before, NIGHTLY)
    return lookup.read()


def customer_tier_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Validity ranges of customer profile versions."""
    return validity_history(read_feed(spark, feed_dir, "customer_feed"), "customer_id",
                            "updated_at", ["loyalty_tier", "customer_email", "customer_name"])


def customer_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer ids linked by a shared normalized e-mail, transitively."""
    feed = read_feed(spark, feed_dir, "customer_feed").where(F.col("customer_id").isNotNull())
    links = feed.select("customer_id", F.lower(F.trim("customer_email")).alias("email"))
    return linked_clusters(links, "customer_id", "email", feed.select("customer_id"))


def _orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orders_domain(read_feed(spark, feed_dir, "order_feed"), NIGHTLY)


def order_line_detail(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines of in-scope orders with order date and customer."""
    return an.order_line_detail(read_feed(spark, feed_dir, "order_lines"), _orders(spark, feed_dir))


def product_daily_demand(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily lines, units and revenue per product over in-scope orders."""
    return an.product_daily_demand(order_line_detail(spark, feed_dir))


def carrier_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivery outcomes and days to deliver per carrier."""
    return an.carrier_performance(latest_scans(read_feed(spark, feed_dir, "shipment_scans")))


def daily_order_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, buyers and revenue per order day."""
    return an.daily_order_kpis(_orders(spark, feed_dir))


def top_customers_by_spend(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten customers with the greatest in-scope spend."""
    return an.top_customers_by_spend(_orders(spark, feed_dir), 10)


def approx_amount_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of in-scope order totals."""
    return an.amount_quantiles(_orders(spark, feed_dir))


def approx_distinct_customers_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimated distinct buyers per order day."""
    return an.approx_distinct_customers_daily(_orders(spark, feed_dir))


def approx_top_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products on at least one percent of all order lines."""
    lines = read_feed(spark, feed_dir, "order_lines")
    return an.frequent_values(lines, "product_id", 0.01)


def sample_lookup_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A repeatable one-percent sample of the lookup per loyalty tier.

    The lookup has a row for each order in scope, so orders and customers suffice.
    """
    feeds = division_feeds(spark, feed_dir, ORDER_DIVISION)
    tiers = customer_attributes_domain(feeds["customer_feed"], NIGHTLY).select("customer_id", "loyalty_tier")
    orders = orders_domain(feeds["order_feed"], NIGHTLY).select("order_id", "customer_id")
    lookup = checkpointed(orders.join(tiers, "customer_id", "left").select("order_id", "loyalty_tier"))
    return an.stratified_sample(lookup, "loyalty_tier", "order_id", 0.01, seed=20260930)


def raw_ingest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the five feeds into raw tables and report rows per table."""
    return ingest_raw(spark, feed_dir, fresh_folder(spark, "raw"), FEED_SCHEMAS)


# DuckDB statements stating what the jobs above return (nightly parameters).
def _cols(table: str) -> str:
    return ", ".join(FEED_SCHEMAS[table].fieldNames())


DISTINCT_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(DISTINCT {c}) AS distinct_values, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM {t}" for t, c in KEY_COLUMNS)

RAW_KEY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS keys,
       count(*) FILTER (WHERE n > 1) AS multi_row_keys,
       count(*) FILTER (WHERE v > 1) AS conflicting_keys, max(n)::BIGINT AS max_rows_per_key
FROM (SELECT {k}, sum(c) AS n, count(*) AS v
      FROM (SELECT {_cols(t)}, count(*) AS c FROM {t} WHERE {k} IS NOT NULL
            GROUP BY {_cols(t)}) GROUP BY {k})"""
    for t, k in [("order_feed", "order_id"), ("customer_feed", "customer_id"),
                 ("shipment_scans", "event_id"), ("support_tickets", "ticket_id")])

EXACT_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
           AS repeated_rows""" for t in FEED_SCHEMAS)

ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS reference, count(*) AS orphan_rows,
       count(DISTINCT {col}) AS orphan_keys
FROM {child} WHERE {col} IS NOT NULL
  AND {col} NOT IN (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL)"""
    for child, col, parent in [("order_feed", "customer_id", "customer_feed"),
                               ("support_tickets", "customer_id", "customer_feed"),
                               ("order_lines", "order_id", "order_feed"),
                               ("shipment_scans", "order_id", "order_feed"),
                               ("support_tickets", "order_id", "order_feed")])

RAW_ROW_QUARANTINE_SQL = """
SELECT table_name, reason, count(*) AS rows FROM (
  SELECT 'order_feed' AS table_name,
         CASE WHEN order_id IS NULL THEN 'null_key'
              WHEN order_date IS NULL THEN 'null_order_date' END AS reason FROM order_feed
  UNION ALL SELECT 'customer_feed', CASE WHEN customer_id IS NULL THEN 'null_key' END
  FROM customer_feed
  UNION ALL SELECT 'order_lines', CASE WHEN order_id IS NULL THEN 'null_key' END FROM order_lines
  UNION ALL SELECT 'shipment_scans',
         CASE WHEN order_id IS NULL THEN 'null_key'
              WHEN event_timestamp IS NULL THEN 'null_event_time' END FROM shipment_scans)
WHERE reason IS NOT NULL GROUP BY table_name, reason
"""

LOOKUP_FRESHNESS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max({c}) AS latest_at,
       date_diff('microsecond', max({c}), TIMESTAMP '2026-09-30 00:00:00') / 3.6e9 AS lag_hours,
       count(*) FILTER (WHERE {c} >= TIMESTAMP '2026-09-30 00:00:00') AS rows_after_as_of
FROM {t}""" for t, c in FEED_CHANGE_TIME.items())

_LOOKUP = f"lk AS ({ORDER_LOOKUP_SQL})"
_ORDERS = f"o AS ({dsql.ORDERS_DOMAIN_SQL})"

ENRICHMENT_MISS_COUNT_SQL = f"""
WITH {_LOOKUP}
SELECT 'customer_attributes' AS domain,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
           (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL)) AS missed_rows,
       count(*) AS total_rows FROM lk
UNION ALL SELECT 'order_items', count(*) FILTER (WHERE order_id NOT IN
           (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)), count(*) FROM lk
UNION ALL SELECT 'shipment', count(*) FILTER (WHERE order_id NOT IN
           (SELECT order_id FROM shipment_scans WHERE order_id IS NOT NULL)), count(*) FROM lk
UNION ALL SELECT 'customer_support', count(*) FILTER (WHERE order_id NOT IN
           (SELECT order_id FROM support_tickets WHERE order_id IS NOT NULL
              AND ticket_status IS NOT NULL AND ticket_status <> 'closed')), count(*) FROM lk
"""

_COVERED = [("orders", "customer_id"), ("orders", "order_date"), ("orders", "order_status"),
            ("orders", "total_amount"), ("customer_attributes", "customer_name"),
            ("customer_attributes", "customer_email"), ("customer_attributes", "loyalty_tier"),
            ("customer_attributes", "signup_date"), ("order_items", "item_count"),
            ("order_items", "total_quantity"), ("order_items", "distinct_products"),
            ("shipment", "carrier"), ("shipment", "tracking_number"), ("shipment", "ship_date"),
            ("shipment", "delivery_status"), ("customer_support", "open_ticket_count"),
            ("customer_support", "last_ticket_date")]

COLUMN_COVERAGE_CHECK_SQL = f"WITH {_LOOKUP}\n" + "\nUNION ALL\n".join(
    f"SELECT '{dom}' AS domain, '{col}' AS column_name, true AS carried, "
    f"count({col}) AS non_null_rows FROM lk" for dom, col in _COVERED)

_CONTRACT_ROWS = [
    ("orders", "order_id", "string"), ("orders", "customer_id", "string"),
    ("orders", "order_date", "date"), ("orders", "order_status", "string"),
    ("orders", "total_amount", "double"), ("orders", "_loaded_at", "timestamp_ntz"),
    ("customer_attributes", "customer_id", "string"),
    ("customer_attributes", "customer_name", "string"),
    ("customer_attributes", "customer_email", "string"),
    ("customer_attributes", "loyalty_tier", "string"),
    ("customer_attributes", "signup_date", "date"),
    ("customer_attributes", "_loaded_at", "timestamp_ntz"),
    ("order_items", "order_id", "string"), ("order_items", "item_count", "bigint"),
    ("order_items", "total_quantity", "bigint"), ("order_items", "distinct_products", "bigint"),
    ("order_items", "_loaded_at", "timestamp_ntz"),
    ("shipment", "order_id", "string"), ("shipment", "carrier", "string"),
    ("shipment", "tracking_number", "string"), ("shipment", "ship_date", "date"),
    ("shipment", "delivery_status", "string"), ("shipment", "_loaded_at", "timestamp_ntz"),
    ("customer_support", "order_id", "string"),
    ("customer_support", "open_ticket_count", "bigint"),
    ("customer_support", "last_ticket_date", "timestamp_ntz"),
    ("customer_support", "_loaded_at", "timestamp_ntz")]

SCHEMA_CONTRACT_CHECK_SQL = (
    "SELECT * FROM (VALUES " + ", ".join(f"('{d}', '{c}', 'ok', '{t}', '{t}')"
                                          for d, c, t in _CONTRACT_ROWS)
    + ") AS r(domain, column_name, status, expected_type, actual_type)")

ENRICHMENT_SCOPE_PRUNING_SQL = f"""
WITH {_ORDERS}
SELECT 'customer_attributes' AS domain, count(DISTINCT customer_id) AS pruned_rows FROM o
WHERE customer_id IN (SELECT customer_id FROM customer_feed)
UNION ALL SELECT 'order_items', count(*) FROM o
WHERE order_id IN (SELECT order_id FROM order_lines)
UNION ALL SELECT 'shipment', count(*) FROM o
WHERE order_id IN (SELECT order_id FROM shipment_scans)
UNION ALL SELECT 'customer_support', count(*) FROM o
WHERE order_id IN (SELECT order_id FROM support_tickets
                   WHERE ticket_status IS NOT NULL AND ticket_status <> 'closed')
"""

CUSTOMER_TIER_HISTORY_SQL = """
SELECT customer_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) IS NULL AS is_current,
       loyalty_tier, customer_email, customer_name
FROM (SELECT DISTINCT ON (customer_id, updated_at) * FROM customer_feed
      WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL)
"""

ORDER_LINE_DETAIL_SQL = f"""
WITH {_ORDERS}
SELECT l.order_id, l.line_no, l.product_id, l.quantity, l.unit_price,
       l.quantity * l.unit_price AS line_amount, o.order_date, o.customer_id
FROM order_lines l JOIN o ON l.order_id = o.order_id
"""

PRODUCT_DAILY_DEMAND_SQL = f"""
WITH d AS ({ORDER_LINE_DETAIL_SQL})
SELECT product_id, order_date, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(line_amount) AS revenue
FROM d WHERE product_id IS NOT NULL GROUP BY product_id, order_date
"""

CARRIER_PERFORMANCE_SQL = """
WITH s AS (SELECT * FROM shipment_scans WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id
                   ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1)
SELECT lower(trim(carrier)) AS carrier, count(*) AS orders,
       count(*) FILTER (WHERE delivery_status = 'delivered') AS delivered,
       count(*) FILTER (WHERE delivery_status IN ('exception', 'returned_to_sender')) AS failed,
       count(*) FILTER (WHERE delivery_status = 'delivered') / count(*) AS delivered_share,
       avg(CASE WHEN delivery_status = 'delivered'
                THEN date_diff('day', ship_date, CAST(event_timestamp AS DATE)) END)
           AS mean_days_to_deliver
FROM s GROUP BY lower(trim(carrier))
"""

DAILY_ORDER_KPIS_SQL = f"""
WITH {_ORDERS}
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS revenue
FROM o GROUP BY order_date
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {_ORDERS},
s AS (SELECT customer_id,
             sum(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) AS spend,
             count(*) AS orders
      FROM o WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank,
       customer_id, spend, orders
FROM s WHERE spend IS NOT NULL ORDER BY spend DESC, customer_id LIMIT 10
"""

RAW_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in FEED_SCHEMAS)

_TWO_DAYS = f"""
p AS ({ORDER_LOOKUP_SQL.replace("2026-09-30", "2026-09-29")}),
n AS ({ORDER_LOOKUP_SQL})"""

_DIFFERS = " OR ".join(f"p.{c} IS DISTINCT FROM n.{c}" for c in VALUE_COLUMNS)

LOOKUP_VERSION_DIFF_SQL = f"""
WITH {_TWO_DAYS}
SELECT coalesce(n.order_id, p.order_id) AS order_id,
       CASE WHEN p.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       CASE WHEN p.order_id IS NULL OR n.order_id IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{", ".join(
                f"CASE WHEN p.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in VALUE_COLUMNS)}],
                lambda x: x IS NOT NULL) END AS changed_columns
FROM p FULL OUTER JOIN n ON p.order_id = n.order_id
WHERE p.order_id IS NULL OR n.order_id IS NULL OR ({_DIFFERS})
"""

INCREMENTAL_LOOKUP_MERGE_SQL = f"""
WITH {_TWO_DAYS}
SELECT n.* REPLACE (CASE WHEN p.order_id IS NOT NULL AND NOT ({_DIFFERS})
                         THEN p._loaded_at ELSE n._loaded_at END AS _loaded_at)
FROM n LEFT JOIN p ON p.order_id = n.order_id
"""
