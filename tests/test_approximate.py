"""Queries without an exact result, checked against brute force or stated bounds."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lookupforge.jobs import audit, build, models
from lookupforge.operators import analytics
from lookupforge.operators.models import versions_at_hand_over
from lookupforge.plans.divisions import ORDER_LOOKUP_SQL
from lookupforge.operators.domains import ORDERS_DOMAIN_SQL
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_amount_quantiles_rank_error(spark, sf001, con):
    values = sorted(v for (v,) in con.execute(
        f"SELECT total_amount FROM ({ORDERS_DOMAIN_SQL}) "
        "WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)").fetchall())
    n = len(values)
    rows = sorted(audit.approx_amount_quantiles(spark, sf001).collect())
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    amounts = [r.amount for r in rows]
    assert amounts == sorted(amounts)
    for r in rows:
        assert r.amount in values
        below = sum(v < r.amount for v in values)
        at_or_below = sum(v <= r.amount for v in values)
        assert below <= (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_distinct_customers_within_error(spark, sf001, con):
    exact = dict(con.execute(f"SELECT order_date, count(DISTINCT customer_id) "
                             f"FROM ({ORDERS_DOMAIN_SQL}) GROUP BY 1").fetchall())
    got = {r.order_date: r.approx_customers
           for r in audit.approx_distinct_customers_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, true in exact.items():
        assert abs(got[day] - true) <= 0.05 * true + 1


def test_top_products(spark, sf001, con):
    counts = dict(con.execute("SELECT product_id, count(*) FROM order_lines "
                              "WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.product_id: r for r in audit.approx_top_products(spark, sf001).collect()}
    for product, c in counts.items():
        share = c / total
        if share >= 0.01:
            assert product in got
        if share < 0.005:
            assert product not in got
    for product, r in got.items():
        assert abs(r.share - counts[product] / total) <= 0.001
        assert r.approx_lines == round(r.share * total)
    assert abs(got["SKU-100001"].share - 0.1) < 0.02


def test_stratified_sample_bounds(spark, sf001, con):
    strata = dict(con.execute(f"SELECT loyalty_tier, count(*) FROM ({ORDER_LOOKUP_SQL}) "
                              "GROUP BY 1").fetchall())
    first = audit.sample_lookup_audit(spark, sf001).collect()
    again = audit.sample_lookup_audit(spark, sf001).collect()
    assert sorted(first) == sorted(again)
    assert len({r.order_id for r in first}) == len(first)
    for tier, n in strata.items():
        k = sum(1 for r in first if r.loyalty_tier == tier)
        assert k == max(1, round(0.01 * n))


def test_stratified_sample_is_exact_and_even(spark):
    rows = spark.range(20_000).selectExpr("id", "CASE WHEN id % 4 < 2 THEN 'big' WHEN id % 4 = 2 THEN 'mid' END AS tier",
                                          "1 AS _draws").where("tier IS NOT NULL OR id < 40")
    sample = analytics.stratified_sample(rows, "tier", "id", 0.05, seed=1)
    assert sample.columns == rows.columns
    drawn = {row.tier: row for row in sample.groupBy("tier").agg(F.count("*").alias("n"), F.avg("id").alias("mean")).collect()}
    assert {tier: row.n for tier, row in drawn.items()} == {"big": 500, "mid": 250, None: 1}
    assert abs(drawn["big"].mean - 10_000) < 1_200
    assert analytics.stratified_sample(rows.limit(0), "tier", "id", 0.05, seed=1).count() == 0


def test_later_order_versions_are_unknown_at_hand_over(spark):
    day = date(2026, 5, 4)
    orders = spark.createDataFrame(
        [("a", 1.0, datetime(2026, 5, 4, 23, 59)), ("a", 2.0, datetime(2026, 5, 5)), ("a", 3.0, None),
         ("b", 4.0, datetime(2026, 5, 1)), (None, 5.0, datetime(2026, 5, 1))],
        "order_id string, total_amount double, updated_at timestamp_ntz")
    scans = spark.createDataFrame([("a", day), ("b", None), (None, day)], "order_id string, ship_date date")
    known = versions_at_hand_over(orders, scans)
    assert known.columns == orders.columns and [row.total_amount for row in known.collect()] == [1.0]


def test_identity_clusters_match_union_find(spark, sf001, con):
    pairs = con.execute("SELECT customer_id, lower(trim(customer_email)) FROM customer_feed "
                        "WHERE customer_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in pairs:
        find(cid)
        if email is not None:
            by_email.setdefault(email, []).append(cid)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for cid in parent:
        members.setdefault(find(cid), []).append(cid)
    expected = {cid: (min(ms), len(ms)) for ms in members.values() for cid in ms}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in audit.customer_identity_clusters(spark, sf001).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_window_scope_lookup_is_unchanged_by_pruning(spark, sf001):
    from lookupforge.jobs.common import division_feeds
    from lookupforge.operators.assemble import build_lookup
    from lookupforge.plans.divisions import ORDER_DIVISION
    from lookupforge.spec import NIGHTLY
    from tests.compare import rows
    feeds = division_feeds(spark, sf001, ORDER_DIVISION)
    assert rows(build_lookup(ORDER_DIVISION, feeds, NIGHTLY, True).collect()) == \
        rows(build_lookup(ORDER_DIVISION, feeds, NIGHTLY, False).collect())


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_models_meet_quality_bars(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    scored = models.delivery_time_model(spark, folder).toPandas()
    assert (scored.predicted_days >= 0).all()
    assert len(scored) >= 2000
    con = duck(folder)
    train_mean = con.execute("""
        WITH l AS (SELECT * FROM shipment_scans WHERE order_id IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1)
        SELECT avg(date_diff('day', ship_date, CAST(event_timestamp AS DATE))) FROM l
        WHERE delivery_status = 'delivered' AND ship_date IS NOT NULL
          AND event_timestamp IS NOT NULL AND NOT order_id LIKE '%0'""").fetchall()[0][0]
    mse = ((scored.predicted_days - scored.actual_days) ** 2).mean()
    base = ((scored.actual_days - train_mean) ** 2).mean()
    assert mse <= 0.9 * base
    risk = models.ticket_risk_model(spark, folder).toPandas()
    assert risk.risk.between(0, 1).all() and len(risk) >= 2000
    ranks = risk.risk.rank()
    pos = risk.has_ticket.astype(bool)
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.60
