"""Delivered feeds that depart from their schemas, and rules that hold at every size."""

import pytest

from lookupforge.jobs import audit, models, publish
from lookupforge.operators.history import linked_clusters
from lookupforge.sources.feeds import FEED_SCHEMAS, FeedDriftError, feed_path, read_feed


@pytest.fixture
def drifted(spark, sf001, tmp_path):
    """The feeds with one column lost and one retyped."""
    for name in FEED_SCHEMAS:
        feed = spark.read.parquet(feed_path(sf001, name))
        if name == "order_feed":
            feed = feed.drop("total_amount")
        if name == "order_lines":
            feed = feed.withColumn("quantity", feed.quantity.cast("string"))
        feed.write.parquet(feed_path(str(tmp_path), name))
    return str(tmp_path)


def test_drift_in_a_delivered_feed_is_reported(spark, drifted):
    bad = audit.schema_contract_check(spark, drifted).where("status != 'ok'").collect()
    assert sorted((row.column_name, row.status) for row in bad) == [
        ("quantity", "type_mismatch"), ("total_amount", "missing")]


def test_drift_stops_a_refresh_and_an_ingest(spark, drifted):
    for job in (publish.gated_refresh, audit.raw_ingest):
        with pytest.raises(FeedDriftError, match="total_amount is missing"):
            job(spark, drifted)
    with pytest.raises(FeedDriftError, match="quantity is string, not bigint"):
        read_feed(spark, drifted, "order_lines")


def test_a_long_chain_is_one_cluster(spark):
    links = spark.createDataFrame([(f"c{i + k:04}", f"mail{i}") for i in range(150) for k in (0, 1)], "id string, mail string")
    clusters = linked_clusters(links, "id", "mail", links.select("id")).collect()
    assert len(clusters) == 151
    assert {(row.cluster_id, row.cluster_size) for row in clusters} == {("c0000", 151)}


def test_every_customer_is_scored_by_one_rule(spark, sf001):
    scored = models.order_amount_anomaly(spark, sf001).where("customer_id is not null and total_amount is not null "
                                                             "and not isnan(total_amount)")
    assert scored.where("customer_z is null").count() == 0
    few = scored.groupBy("customer_id").count().where("count = 2").join(scored, "customer_id")
    assert few.where("customer_z > 0").count() > 0
