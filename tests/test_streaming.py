"""Streaming state over several micro-batches of hand-written rows."""

import random
from datetime import date, datetime

import pytest

from lookupforge.plans import fsio
from lookupforge.session import fresh_folder
from lookupforge.operators.assemble import build_lookup
from lookupforge.plans.divisions import ORDER_DIVISION
from lookupforge.sources.feeds import CUSTOMER_FEED, FEED_SCHEMAS, ORDER_FEED, SHIPMENT_SCANS
from lookupforge.spec import RunContext
from lookupforge.streaming import jobs as sj
from lookupforge.streaming import state as st
from lookupforge.streaming.live import live_lookup
from tests.compare import rows as compared
from tests.fixtures import edge_feeds


def t(day, hour=12):
    return datetime(2026, 9, day, hour, 0, 0)


def write_batches(spark, schema, batches):
    folder = fresh_folder(spark, "test-stream-input")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i:04d}")
    return folder


def test_order_state_ignores_late_older_versions(spark):
    batches = [[("A", "c1", date(2026, 9, 1), "new", 1.0, t(1))],
               [("A", "c1", date(2026, 9, 1), "paid", 1.0, t(3)), ("B", None, None, None, None, t(2))],
               [("A", "c1", date(2026, 9, 1), "pending", 1.0, t(2)),
                ("A", "c1", date(2026, 9, 1), "paid", 1.0, t(3)),
                (None, "c1", date(2026, 9, 1), "x", 1.0, t(4))]]
    src = write_batches(spark, ORDER_FEED, batches)
    state = {r.order_id: r for r in
             sj.latest_order_state(spark, src, fresh_folder(spark, "test-stream")).collect()}
    assert set(state) == {"A", "B"}
    assert state["A"].order_status == "paid" and state["A"].updated_at == t(3)


def test_undated_customer_version_is_held_until_a_dated_one(spark):
    batches = [[("c1", "Ann", None, None, date(2020, 1, 1), None)],
               [("c2", "Bo", None, None, date(2020, 1, 1), None)],
               [("c1", "Ann", "a@x.test", "gold", date(2020, 1, 1), t(5))],
               [("c1", "Ann", "old@x.test", "bronze", date(2020, 1, 1), t(1)),
                ("c1", "Ann", None, "silver", date(2020, 1, 1), None)]]
    src = write_batches(spark, CUSTOMER_FEED, batches)
    state = {r.customer_id: r for r in
             sj.customer_upserts(spark, src, fresh_folder(spark, "test-cdc")).collect()}
    assert state["c1"].loyalty_tier == "gold" and state["c2"].customer_name == "Bo"


def test_scan_dedup_and_hourly_grace(spark):
    scan = ("O1", "K", "T", date(2026, 9, 1), "in_transit")
    batches = [[(1, *scan, t(1, 10), t(1, 10))],
               [(2, *scan, t(1, 10), t(2, 10)), (1, *scan, t(1, 10), t(1, 10))],
               [(3, *scan, t(1, 10), t(2, 12)), (4, *scan, None, t(2, 12))]]
    src = write_batches(spark, SHIPMENT_SCANS, batches)
    unique = sj.scan_dedup(spark, src, fresh_folder(spark, "test-dedup"))
    assert sorted(r.event_id for r in unique.collect()) == [1, 2, 3, 4]
    hourly = sj.hourly_scan_counts(spark, src, fresh_folder(spark, "test-hourly")).collect()
    # Hour 10:00-11:00 on day 1 closes at 11:00; arrivals up to day 2 11:00 count.
    assert [(r.window_start, r.scans) for r in hourly] == [(t(1, 10), 2)]
    late = {r.event_day: r for r in
            sj.late_scan_report(spark, src, fresh_folder(spark, "test-late")).collect()}
    # Scan 2 is exactly 24 hours late, which is not more than a day.
    assert late[date(2026, 9, 1)].scans == 3 and late[date(2026, 9, 1)].late_scans == 1
    assert late[date(2026, 9, 1)].max_delay_hours == 26.0


def test_folding_a_log_changes_no_row(spark, monkeypatch):
    schema = "k string, v long, at long"
    log = st.ChangeLog(fresh_folder(spark, "test-log"), ["k"], order=["at"])
    types = spark.createDataFrame([], schema).schema
    assert log.current(spark, types).count() == 0

    def state():
        return {row.k: row.v for row in log.current(spark, types).collect()}

    log.write(spark.createDataFrame([("a", 1, 10), ("b", 1, None), ("c", 1, 5)], schema), 0)
    log.write(spark.createDataFrame([("a", 2, 7), ("b", 2, 1)], schema), 1)
    before = {"a": 1, "b": 2, "c": 1}
    assert state() == before
    with monkeypatch.context() as broken:
        broken.setattr(st.VersionStore, "publish", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.fold(spark, 1)
    assert state() == before
    log.fold(spark, 1)
    assert state() == before and len(fsio.names(spark, f"{log.path}/log")) == 2
    log.write(spark.createDataFrame([("a", 3, 9), ("c", 3, 6)], schema), 2)  # a's version is older than the folded one
    assert state() == {"a": 1, "b": 2, "c": 3}
    log.write(spark.createDataFrame([("a", 0, 99)], schema), 1)  # a replay of what is folded isn't read
    for _ in range(2):
        log.fold(spark, 2)
        assert state() == {"a": 1, "b": 2, "c": 3}
    assert fsio.names(spark, f"{log.path}/log") == []


def test_a_damaged_log_is_an_error_not_an_empty_table(spark):
    log = st.ChangeLog(fresh_folder(spark, "test-log"), ["k"])
    log.write(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    fsio.write_new(spark, f"{log.path}/log/batch_id=0/part-bad.parquet", "no parquet file")
    with pytest.raises(Exception):
        log.current(spark, spark.createDataFrame([], "k string, v long").schema).collect()


@pytest.mark.parametrize("seed", [1, 2])
def test_live_lookup_equals_the_batch_build_in_any_order(spark, seed):
    """Rows of all feeds arrive shuffled over three batches, and one batch stops after its commit."""
    feeds = edge_feeds(spark)
    ctx = RunContext(as_of=date(2024, 4, 30), loaded_at=t(1))
    folders = {}
    for number, (name, feed) in enumerate(feeds.items()):
        rows = feed.collect()
        random.Random(seed + number).shuffle(rows)
        cut = [rows[i::3] for i in range(3)]
        folders[name] = write_batches(spark, FEED_SCHEMAS[name], cut)
    work, one_file = fresh_folder(spark, "test-live"), dict.fromkeys(folders, 1)

    def stop(batch_id):
        if batch_id == 1:
            raise InterruptedError("stopped before the batch was noted as done")

    with pytest.raises(Exception, match="stopped"):
        live_lookup(spark, folders, work, ctx, one_file, buckets=4, on_batch=stop)
    lookup = live_lookup(spark, folders, work, ctx, one_file, buckets=4)
    assert compared(lookup.collect()) == compared(build_lookup(ORDER_DIVISION, feeds, ctx).collect())
