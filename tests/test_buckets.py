"""Bucketed tables: untouched files stay, each batch counts once, readers see whole commits."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookupforge.operators.assemble import build_lookup
from lookupforge.plans import fsio
from lookupforge.plans.buckets import BucketedTable
from lookupforge.plans.divisions import ORDER_DIVISION, ORDER_LOOKUP_SCHEMA
from lookupforge.plans.increments import VALUE_COLUMNS, advance_run_date, apply_order_changes
from lookupforge.session import fresh_folder
from lookupforge.sources.feeds import ORDER_FEED
from lookupforge.spec import RunContext
from lookupforge.streaming.live import STATES
from tests.compare import rows
from tests.fixtures import d, edge_feeds, ts

SCHEMA = "id string, value long"


@pytest.fixture()
def table(spark):
    table = BucketedTable(spark, fresh_folder(spark, "test-buckets"), "id",
                          spark.createDataFrame([], SCHEMA).schema, buckets=8)
    table.replace(spark.createDataFrame([(f"k{i}", i) for i in range(200)], SCHEMA), "first")
    return table


def test_only_touched_buckets_are_rewritten(spark, table):
    before = table.manifest()
    touched = spark.createDataFrame([("k3",), ("k5",), ("new",), (None,), ("k3",)], "id string")
    after = table.upsert(spark.createDataFrame([("k3", -3), ("new", 7)], SCHEMA), touched, "second")
    expected = {f"k{i}": i for i in range(200) if i != 5} | {"k3": -3, "new": 7}
    assert {row.id: row.value for row in table.read().collect()} == expected
    changed = {bucket for bucket in before.held_by if after.held_by.get(bucket) != before.held_by[bucket]}
    hashed = {str(row[0]) for row in touched.where("id IS NOT NULL").select(table.bucket(before)).collect()}
    assert changed == hashed and 0 < len(changed) < 8
    assert table.read(before).count() == 200  # readers that began before go on
    assert table.upsert(touched.selectExpr("id", "0L AS value"), touched, "second") == after
    table.upsert(spark.createDataFrame([("k3", -4)], SCHEMA), touched.limit(1), "third")
    files = sum(len(fsio.names(spark, f"{table.root}/data/{write}")) for write in fsio.names(spark, f"{table.root}/data"))
    assert files < 8 + 2 * len(changed) + 8  # what neither of the last two versions uses is gone


def test_a_write_that_fails_changes_nothing(spark, table):
    bad = spark.range(1).selectExpr("'k1' AS id", "CAST(raise_error('stop') AS LONG) AS value")
    with pytest.raises(Exception, match="stop"):
        table.upsert(bad, bad.select("id"), "bad")
    assert table.read().count() == 200 and not table.applied("bad")
    table.upsert(spark.createDataFrame([], SCHEMA), table.read(), "emptied")
    assert table.read().count() == 0 and table.manifest().held_by == {}


def run(day, hour=2):
    return RunContext(as_of=date(2024, 4, day), loaded_at=datetime(2024, 4, day, hour), run_id=f"run-{day}-{hour}")


@pytest.fixture()
def lookup(spark):
    table = BucketedTable(spark, fresh_folder(spark, "test-lookup"), "order_id", ORDER_LOOKUP_SCHEMA)
    table.replace(build_lookup(ORDER_DIVISION, edge_feeds(spark), run(29)), "run-29-2")
    return table


def values(frame):
    return rows(frame.select(VALUE_COLUMNS).collect())


def test_changed_orders_are_stamped_anew(spark, lookup):
    feeds = edge_feeds(spark)
    changes = spark.createDataFrame([("A", "c2", d(4, 6), "shipped", 13.0, ts(4, 29)), ("G", None, d(4, 2), "new", 1.0, ts(4, 29)),
                                     ("H", "c1", d(1, 1), "new", 1.0, ts(4, 29)), (None, "c1", d(4, 2), "new", 1.0, ts(4, 29))],
                                    ORDER_FEED)
    known = {**feeds, "order_feed": feeds["order_feed"].unionByName(changes)}
    for _ in range(2):
        apply_order_changes(lookup, changes, known, run(29, 5))
        assert values(lookup.read()) == values(build_lookup(ORDER_DIVISION, known, run(29)))
        hours = {row.order_id: row._loaded_at.hour for row in lookup.read().collect()}
        assert hours == {"A": 5, "B": 2, "C": 2, "D": 2, "E": 2, "G": 5}


def test_advancing_the_run_date_drops_what_left_the_window(spark, lookup):
    feeds = edge_feeds(spark)
    before = lookup.manifest()
    late = spark.createDataFrame([("D", 1, "p9", 4, 1.0)], feeds["order_lines"].schema)
    feeds["order_lines"] = feeds["order_lines"].unionByName(late)
    after = advance_run_date(lookup, feeds, run(29), run(30), changed=late)
    assert values(lookup.read()) == values(build_lookup(ORDER_DIVISION, feeds, run(30)))
    stamps = {row.order_id: row._loaded_at.day for row in lookup.read().collect()}
    assert stamps == {"A": 29, "B": 29, "D": 30, "E": 29}
    assert sum(after.held_by.get(bucket) != write for bucket, write in before.held_by.items()) <= 2


def test_merging_adds_up_per_key_once_per_run(spark):
    table = BucketedTable(spark, fresh_folder(spark, "test-merge"), "id", StructType.fromDDL(SCHEMA), buckets=4)

    def summed(rows):
        return rows.groupBy("bucket", "id").agg(F.sum("value").alias("value"))

    for run_id, rows in (("a", [("k1", 1), ("k2", 2), ("k1", 3)]), ("b", [("k1", 10), (None, 5)]), ("b", [("k2", 99)])):
        table.merge(spark.createDataFrame(rows, SCHEMA), summed, run_id)
    assert sorted(map(tuple, table.read().collect())) == [("k1", 14), ("k2", 2)]


@pytest.mark.parametrize("feed", sorted(STATES))
def test_live_state_is_shuffled_once_to_take_in_new_rows(spark, feed, monkeypatch):
    state, plans = STATES[feed], []
    schema = StructType.fromDDL(state.schema) if isinstance(state.schema, str) else state.schema
    table = BucketedTable(spark, fresh_folder(spark, "test-merge"), state.key, schema)
    monkeypatch.setattr(table, "_commit", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    table.merge(spark.createDataFrame([], schema), state.merge, "a")
    assert plans[0].count("Exchange ") == 1
