"""As-of context, histories and related products on small rows made up for the test."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lookupforge.operators.asof import latest_known
from lookupforge.operators.timeline import bought_together
from tests.compare import rows

START = datetime(2026, 9, 1)


def test_hot_keys_are_split_without_changing_a_row(spark):
    def hour(n):
        return None if n is None else START + timedelta(hours=n)

    probes = [(f"p{i}", "hot" if i % 3 else f"k{i % 4}", hour(i % 50)) for i in range(200)]
    probes += [("null", None, hour(3)), ("null", None, hour(3)), ("never", "hot", None), ("hot", "hot", hour(0))]
    events = [("hot", hour(i * 7 % 48), i * 5 % 11, f"e{i}") for i in range(40)]
    events += [("k1", hour(5), None, "undated"), ("k1", None, 99, "unknown"), (None, hour(0), 99, "lost"), ("k2", hour(9), 1, None)]
    p = spark.createDataFrame(probes, "id string, key string, at timestamp_ntz")
    e = spark.createDataFrame(events, "key string, since timestamp_ntz, rank long, found string")

    def found(rows_per_task):
        return rows(latest_known(p, e, "key", "at", "since", [F.col("rank"), F.col("found")], ["found"],
                                 rows_per_task).collect())

    def best(key, at):
        known = [(rank is not None, rank or 0, name or "", name) for of, since, rank, name in events
                 if key is not None and of == key and since is not None and at is not None and since <= at]
        return max(known)[-1] if known else None

    assert found(10) == found(1_000_000) == rows((*probe, best(*probe[1:])) for probe in probes)


def test_related_products(spark):
    baskets = {"o1": "abc", "o2": "ab", "o3": "a", "o4": "ghijklm", "o5": "z"}
    lines = [(order, product) for order, products in baskets.items() for product in products] * 2 + [(None, "a"), ("o1", None)]
    found = bought_together(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    related = {}
    for row in sorted(found, key=lambda row: (row.product_id, row.rank)):
        related.setdefault(row.product_id, []).append((row.related_product_id, row.orders_together, row.score))
    assert related["a"] == [("b", 2, 2 / 3), ("c", 1, 1 / 3)] and related["c"] == [("b", 1, 0.5), ("a", 1, 1 / 3)]
    assert [name for name, *_ in related["m"]] == list("ghijk") and "z" not in related
