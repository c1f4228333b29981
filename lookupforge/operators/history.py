"""Version histories: validity ranges, identity clusters, version diffs and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookupforge.functions.compare import same
from lookupforge.operators.components import connected_components


def validity_history(versions: DataFrame, key: str, valid_from: str,
                     attributes: Sequence[str]) -> DataFrame:
    """One row per ``(key, valid_from)`` with ``valid_to`` = the next version's time.

    Undated versions are left out; versions equal on key and time are copies
    and give one row. The latest version has ``valid_to`` NULL and is current.
    """
    dated = (versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
             .dropDuplicates([key, valid_from]))
    nxt = F.lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    return (dated.select(key, F.col(valid_from).alias("valid_from"), nxt.alias("valid_to"),
                         *attributes)
            .select(key, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *attributes))


def linked_clusters(links: DataFrame, node: str, via: str, nodes: DataFrame) -> DataFrame:
    """Groups of nodes that share a ``via`` value, transitively and without a limit on length.

    Each node is linked to the smallest one with the same ``via`` value, so a
    value shared by many nodes needs one link for each of them. Returns
    ``(node, cluster_id, cluster_size)`` for every distinct row of ``nodes`` (a
    one-column DataFrame); ``cluster_id`` is the smallest node of the cluster.
    """
    shared = links.where(F.col(node).isNotNull() & F.col(via).isNotNull()).select(node, via)
    smallest = shared.groupBy(via).agg(F.min(node).alias("_smallest"))
    parts = connected_components(shared.join(smallest, via), node, "_smallest")
    labels = (nodes.select(node).distinct()
              .join(parts.select(F.col("node").alias(node), "component"), node, "left")
              .select(node, F.coalesce("component", node).alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(node, "cluster_id", "cluster_size")


def _paired(previous: DataFrame, current: DataFrame, key: str,
            columns: Sequence[str]) -> DataFrame:
    """Per key, the previous and the current row as structs (NULL when absent).

    One aggregation over the union of both versions instead of a full
    outer join: each key has at most two rows, combined map-side.
    """
    cols = [key, *[c for c in columns if c != key]]
    both = (previous.select(F.lit(0).alias("_side"), F.struct(*cols).alias("_row"))
            .unionByName(current.select(F.lit(1).alias("_side"), F.struct(*cols).alias("_row"))))
    return (both.groupBy(F.col("_row")[key].alias(key))
            .agg(F.min_by("_row", "_side").alias("_first"), F.max_by("_row", "_side").alias("_last"),
                 F.min("_side").alias("_lo"), F.max("_side").alias("_hi"))
            .select(key,
                    F.when(F.col("_lo") == 0, F.col("_first")).alias("p"),
                    F.when(F.col("_hi") == 1, F.col("_last")).alias("n")))


def _differing(columns: Sequence[str]) -> Column:
    flags = [F.when(~same(F.col(f"p.{c}"), F.col(f"n.{c}")), F.lit(c)) for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def version_diff(previous: DataFrame, current: DataFrame, key: str,
                 compared: Sequence[str]) -> DataFrame:
    """Keys added, removed or changed between two versions, with changed columns.

    NULL equals NULL and NaN equals NaN; ``changed_columns`` keeps the order
    of ``compared`` and is empty for added and removed keys.
    """
    pairs = _paired(previous, current, key, compared)
    diff = _differing(compared)
    change = (F.when(F.col("p").isNull(), "added").when(F.col("n").isNull(), "removed")
              .when(F.size(diff) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (pairs.select(key, change.alias("change"),
                         F.when(F.col("p").isNotNull() & F.col("n").isNotNull(), diff)
                         .otherwise(empty).alias("changed_columns"))
            .where(F.col("change").isNotNull()))


def merge_versions(previous: DataFrame, current: DataFrame, key: str,
                   compared: Sequence[str]) -> DataFrame:
    """Merge ``current`` into ``previous`` by key.

    Keys only in ``current`` are inserted, keys only in ``previous`` deleted;
    a key in both keeps the previous row when ``compared`` columns are all
    equal (so its stamp is unchanged) and takes the current row otherwise.
    """
    columns = current.columns
    pairs = _paired(previous, current, key, columns)
    unchanged = F.size(_differing(compared)) == 0
    pick = F.when(F.col("p").isNotNull() & unchanged, F.col("p")).otherwise(F.col("n"))
    return (pairs.where(F.col("n").isNotNull()).select(pick.alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in columns]))
