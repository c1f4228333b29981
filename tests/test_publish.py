"""Versioned publishing: atomic commits, retention, rollback, restart."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lookupforge.plans import fsio
from lookupforge.plans import refresh as rf
from lookupforge.plans.divisions import ORDER_DIVISION
from lookupforge.plans.export import key_layout
from lookupforge.plans.ingest import ingest_raw, raw_table
from lookupforge.plans.store import RollbackError, VersionStore
from lookupforge.sources.feeds import FEED_SCHEMAS
from lookupforge.session import fresh_folder
from lookupforge.spec import RunContext
from lookupforge.operators.quality import DataQualityError, VolumeDropError
from tests.compare import rows
from tests.fixtures import edge_feeds


def ctx(day: int) -> RunContext:
    return RunContext(as_of=date(2024, 4, day), loaded_at=datetime(2024, 4, day, 2, 0),
                      window_days=90, run_id=f"run-{day}")


@pytest.fixture()
def root(spark):
    return fresh_folder(spark, "test-publish")


@pytest.fixture(scope="module")
def feeds(spark):
    return edge_feeds(spark)


def small_division(min_rows=1):
    return replace(ORDER_DIVISION, min_rows=min_rows)


def test_first_publish_starts_from_empty(spark, root):
    store = VersionStore(spark, f"{root}/t")
    assert store.live() is None
    schema = "k string"
    assert store.read_live(spark.createDataFrame([], schema).schema).count() == 0
    with pytest.raises(RollbackError):
        store.rollback()


def test_retention_keeps_live_and_two_backups(spark, root):
    store = VersionStore(spark, f"{root}/t", backups=2)
    for i in range(4):
        version = store.stage(spark.range(i + 1), f"r{i}")
        store.publish(version, f"r{i}", row_count=i + 1)
    assert [c.run_id for c in store.retained()] == ["r3", "r2", "r1"]
    assert store.read_live().count() == 4
    assert fsio.names(spark, f"{root}/t/versions/r0") == [] and fsio.names(spark, f"{root}/t/versions/r1")
    store.rollback()
    assert store.read_live().count() == 3
    assert [c.run_id for c in store.retained()] == ["r2", "r1"]


def test_publish_is_idempotent_per_run(spark, root):
    store = VersionStore(spark, f"{root}/t")
    first = store.publish(store.stage(spark.range(3), "r"), "r")
    again = store.publish(store.stage(spark.range(5), "r"), "r")
    assert first.version == again.version and len(store.history()) == 1
    assert store.read_live().count() == 3


def test_failed_gate_leaves_live_unchanged(spark, root, feeds):
    division = small_division(min_rows=1)
    rf.gated_refresh(spark, division, feeds, ctx(30), root)
    before = rows(rf.live_lookup(spark, division, root).collect())
    empty = {**feeds, "order_feed": feeds["order_feed"].limit(0)}
    with pytest.raises(DataQualityError):
        rf.gated_refresh(spark, division, empty, ctx(29), root)
    assert rows(rf.live_lookup(spark, division, root).collect()) == before


@pytest.mark.parametrize("stop", ["domain:orders", "gate", "domain:shipment", "staged",
                                  "recorded", "checked", "published"])
def test_restart_after_stop_equals_one_run(spark, root, feeds, stop):
    division = small_division()

    def halt(step):
        if step == stop:
            raise KeyboardInterrupt(step)

    with pytest.raises(KeyboardInterrupt):
        rf.gated_refresh(spark, division, feeds, ctx(30), root, hook=halt)
    report = rf.gated_refresh(spark, division, feeds, ctx(30), root)
    store = VersionStore(spark, rf.Paths(root, division).live)
    assert [c.run_id for c in store.history()] == ["run-30"]
    assert report.served_rows == report.built_rows == 4
    assert rf.live_lookup(spark, division, root).count() == 4


def test_expired_versions_are_gone_from_the_disk(spark, root, feeds):
    for day in (10, 11, 12, 13):
        rf.gated_refresh(spark, small_division(), feeds, ctx(day), root)
    versions = f"{rf.Paths(root, ORDER_DIVISION).live}/versions"
    assert [len(fsio.names(spark, f"{versions}/run-{day}")) for day in (10, 11, 12, 13)] == [0, 1, 1, 1]


def test_large_drop_in_rows_is_refused(spark, root, feeds):
    division = small_division()
    rf.gated_refresh(spark, division, feeds, ctx(29), root)
    one = {**feeds, "order_feed": feeds["order_feed"].where("order_id = 'A'")}
    kept = replace(division, max_drop=None)
    with pytest.raises(VolumeDropError):
        rf.gated_refresh(spark, replace(division, max_drop=0.5), one, ctx(30), root)
    assert rf.live_lookup(spark, division, root).count() == 5
    rf.gated_refresh(spark, kept, one, ctx(30), root)
    assert rf.live_lookup(spark, division, root).count() == 1


def file_ranges(frame, column):
    """``(least, greatest)`` value of every file, in order; NULL counts as an empty text."""
    value = F.coalesce(F.col(column), F.lit(""))
    by_file = frame.groupBy(F.input_file_name()).agg(F.min(value).alias("low"), F.max(value).alias("high"))
    return sorted((row.low, row.high) for row in by_file.collect())


def test_only_a_value_too_large_for_one_file_spans_files(spark, root):
    customers = ["guest"] * 500 + [None] * 40 + [f"c{i // 3:03}" for i in range(460)]
    rows = [(f"o{i:04}", customer) for i, customer in enumerate(customers)]
    table = spark.createDataFrame(rows, "order_id string, customer_id string").repartition(7)
    store = VersionStore(spark, f"{root}/t")
    store.publish(store.stage({column: key_layout(table, column, "order_id", 1000, rows_per_file=100)
                               for column in ("order_id", "customer_id")}, "r"), "r")
    orders, by_customer = store.read_live(table="order_id"), store.read_live(table="customer_id")
    assert sorted(orders.collect()) == sorted(table.collect(), key=lambda row: row.order_id)
    assert sorted(by_customer.collect(), key=lambda row: row.order_id) == sorted(orders.collect())
    ranges = file_ranges(orders, "order_id")
    assert len(ranges) > 5 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    ranges = file_ranges(by_customer, "customer_id")
    touching = {b[0] for a, b in zip(ranges, ranges[1:]) if a[1] >= b[0]}
    assert len(ranges) > 5 and touching == {"guest"}
    for path in by_customer.inputFiles():
        part = [(row.customer_id or "", row.order_id) for row in spark.read.parquet(path).collect()]
        assert part == sorted(part)


def test_a_feed_damaged_halfway_leaves_all_raw_tables(spark, root, tmp_path):
    rows = [(f"o{i}", 1, "p", 1, 1.0) for i in range(3)]
    for name, schema in FEED_SCHEMAS.items():
        spark.createDataFrame(rows if name == "order_lines" else [], schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet")
    first = {row.table_name: row.row_count for row in ingest_raw(spark, str(tmp_path), root).collect()}
    assert first == dict.fromkeys(FEED_SCHEMAS, 0) | {"order_lines": 3}
    more = spark.createDataFrame(rows * 2, FEED_SCHEMAS["order_lines"]).coalesce(1)
    more.write.mode("overwrite").parquet(f"{tmp_path}/order_lines.parquet")
    good, = (tmp_path / "order_lines.parquet").glob("part-*.parquet")
    content = good.read_bytes()
    (tmp_path / "order_lines.parquet" / f".{good.name}.crc").unlink()
    good.write_bytes(content[:4] + b"\0" * 60 + content[64:])  # the footer still reads well
    with pytest.raises(Exception):
        ingest_raw(spark, str(tmp_path), root)
    assert raw_table(spark, root, "order_lines").count() == 3
    good.write_bytes(content)
    ingest_raw(spark, str(tmp_path), root)
    assert raw_table(spark, root, "order_lines").count() == 6
