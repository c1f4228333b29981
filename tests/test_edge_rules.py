"""Row-level rules of the domains and the lookup on hand-written rows."""

from datetime import date, datetime

import pytest

from lookupforge.operators import domains as dm
from lookupforge.operators import quality as q
from lookupforge.operators.assemble import build_lookup
from lookupforge.plans.divisions import ORDER_DIVISION
from lookupforge.spec import RunContext
from tests.fixtures import d, edge_feeds, ts

CTX = RunContext(as_of=date(2024, 4, 30), loaded_at=datetime(2024, 4, 30, 2, 0), window_days=90)


@pytest.fixture(scope="module")
def feeds(spark):
    return edge_feeds(spark)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("prune", [True, False])
def test_lookup_rows_and_values(feeds, prune):
    rows = by_key(build_lookup(ORDER_DIVISION, feeds, CTX, scope_prune=prune), "order_id")
    assert set(rows) == {"A", "B", "D", "E"}
    a, b, dd, e = rows["A"], rows["B"], rows["D"], rows["E"]
    assert (a["order_status"], a["loyalty_tier"], a["item_count"], a["total_quantity"],
            a["distinct_products"], a["delivery_status"], a["open_ticket_count"],
            a["last_ticket_date"]) == ("paid", "gold", 3, 5, 2, "delivered", 2, ts(4, 8))
    assert (b["loyalty_tier"], b["item_count"], b["total_quantity"], b["distinct_products"],
            b["carrier"], b["open_ticket_count"]) == (None, 1, None, 0, "Kestrel", None)
    assert dd["customer_name"] is None and dd["item_count"] is None
    assert dd["open_ticket_count"] == 1 and dd["last_ticket_date"] == ts(5, 16)
    assert dd["total_amount"] != dd["total_amount"]  # NaN is kept, not replaced
    assert e["customer_id"] is None and e["customer_name"] is None
    assert all(r["_loaded_at"] == datetime(2024, 4, 30, 2, 0) for r in rows.values())


def test_window_keeps_first_day_and_future_dates(feeds):
    kept = {r.order_id for r in dm.window_orders(feeds["order_feed"], CTX).collect()}
    assert "B" in kept and "D" in kept and "C" not in kept and "F" not in kept


def test_undated_customer_version_loses(feeds):
    rows = by_key(dm.customer_attributes_domain(feeds["customer_feed"], CTX), "customer_id")
    assert rows["c1"]["loyalty_tier"] == "gold"
    assert rows["c2"]["loyalty_tier"] is None and rows["c2"]["customer_email"] is None
    assert None not in rows


def test_gate_boundaries(feeds, spark):
    orders = dm.orders_domain(feeds["order_feed"], CTX)
    assert q.gate_report(orders, "order_id", 4).first()["passed"]
    failed = q.gate_report(orders, "order_id", 5).first()
    assert (failed["passed"], failed["reason"]) == (False, "min_rows")
    with pytest.raises(q.DataQualityError):
        q.enforce_gate(q.gate_report(orders, "order_id", 5))
    assert q.gate_report(orders.limit(0), "order_id", None).first()["passed"]
    doubled = orders.unionByName(orders.limit(1))
    assert q.gate_report(doubled, "order_id", 1).first()["reason"] == "duplicate_keys"
    assert q.gate_report(doubled, "order_id", 1, allow_duplicate_keys=True).first()["passed"]


def test_null_key_fails_uniqueness(spark):
    df = spark.createDataFrame([("a",), (None,)], "order_id string")
    assert q.gate_report(df, "order_id", 0).first()["reason"] == "duplicate_keys"


@pytest.mark.parametrize("built,served,status", [(100, 99, "ok"), (100, 101, "ok"),
                                                 (100, 98, "warn"), (0, 5, "skipped")])
def test_reconcile_tolerance(spark, built, served, status):
    assert q.reconcile_report(spark, built, served, 0.01).first()["status"] == status


def test_volume_drop(spark):
    assert q.volume_drop_report(spark, 100, 10).first()["flagged"]
    assert not q.volume_drop_report(spark, 100, 11).first()["flagged"]
    assert not q.volume_drop_report(spark, 0, 0).first()["flagged"]


def test_duplicate_keys_reports_null_key(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "order_id string")
    found = {r.order_id: r.copies for r in q.duplicate_keys(df, "order_id").collect()}
    assert found == {"a": 2, None: 2}
    with pytest.raises(q.DuplicateKeyError):
        q.refuse_duplicates(df, "order_id")


def test_schema_drift_is_reported(spark, feeds):
    narrow = feeds["order_feed"].select("order_id", "customer_id")
    report = q.schema_contract_report(spark, {"orders": (dm.ORDERS_CONTRACT, narrow.schema)})
    status = {r.column_name: r.status for r in report.collect()}
    assert status["order_date"] == "missing" and status["order_id"] == "ok"
    with pytest.raises(q.PreflightError, match="Schema drift"):
        q.raise_on_schema_drift(report)


def test_enrichment_misses_count_match_not_values(feeds):
    from lookupforge.operators.assemble import assemble, build_domains
    lookup = assemble(ORDER_DIVISION, build_domains(ORDER_DIVISION, feeds, CTX), CTX,
                      match_flags=True)
    misses = {r.domain: r.missed_rows for r in q.enrichment_misses(lookup, ORDER_DIVISION).collect()}
    assert misses == {"customer_attributes": 2, "order_items": 2, "shipment": 2,
                      "customer_support": 2}
