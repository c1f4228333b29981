"""Near-duplicate texts by MinHash with tensored banding, verified exactly.

Banding needs many tables to find every similar pair, and a key for each costs
several minhashes. Here two small collections of keys are computed, and every
pair of one key from each forms a table's key: 12 + 12 keys give 144 tables.

Texts that meet in a table are only candidates. Those of a bucket are gathered
around leaders by their estimated similarity, and within each such group whole
shingle sets are compared. Two texts above the threshold lie near a common
leader by the triangle inequality of Jaccard distances, so no link is lost
although the pairs of a bucket are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lookupforge.llm.shingles import minhashes, shingle_set
from lookupforge.llm.words import lower_spaced_words
from lookupforge.operators.components import connected_components
from lookupforge.session import fresh_folder

SIDE = 12   # keys in each of the two collections
BAND = 3    # minhashes in a key
NEAR, JOIN = 0.6, 0.4   # estimates: a leader this near makes a new one needless; groups reach this far
GROUP_SHINGLES = 500_000   # larger groups are compared in blocks


def _written(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame as a table in the shared folder, so that later steps don't repeat its work."""
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _sketch(texts: pd.Series, size: int) -> pd.DataFrame:
    """A digest of the word sequence, the set's size, 2 x SIDE keys, and a byte of each minhash."""
    rows = []
    for text in texts:
        shingles = shingle_set(text, size)
        if not len(shingles):
            rows.append((None, 0, None, None))
            continue
        least = minhashes(shingles, 2 * SIDE * BAND).reshape(2 * SIDE, BAND)
        keys = np.zeros(2 * SIDE, dtype=np.uint64)
        for column in least.T:
            keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        digest = hashlib.blake2b(b" ".join(lower_spaced_words(text)), digest_size=16).digest()
        rows.append((digest, len(shingles), keys.view(np.int64), least.astype(np.uint8).tobytes()))
    return pd.DataFrame(rows, columns=["words", "n_shingles", "keys", "signature"])


_SKETCH = "words binary, n_shingles long, keys array<long>, signature binary"


def _table_keys(keys: Column) -> Column:
    """One key for each pair from the two collections."""
    second = F.slice(keys, SIDE + 1, SIDE)
    return F.flatten(F.transform(F.slice(keys, 1, SIDE),
                                 lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))


def _around_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(leader, node)`` for rows sorted by bucket; holds the leaders of one bucket at a time."""
    bucket, leaders, signatures = None, [], None
    for batch in batches:
        pairs = set()
        stacked = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint8).reshape(len(batch), -1)
        for key, node, signature in zip(batch["key"], batch["node"], stacked):
            if key != bucket:
                bucket, leaders, signatures = key, [], np.empty((0, stacked.shape[1]), dtype=np.uint8)
            alike = (signatures == signature).mean(axis=1)
            pairs.update((leaders[i], node) for i in np.flatnonzero(alike >= JOIN))
            if not (alike >= NEAR).any():
                leaders.append(node)
                signatures = np.vstack([signatures, signature])
        yield pd.DataFrame(pairs, columns=["leader", "node"])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which a chain of similar sets joins; exact.

    An index from shingles to sets gives a set's overlap with all others at once.
    """
    sizes = np.array(list(map(len, sets)))
    owners = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    part, links, open_sets = np.arange(len(sets)), [], np.ones(len(sets), dtype=bool)
    while True:
        # A link between parts shows from either end, so one part, the largest, needn't be looked at.
        waiting = np.bincount(part[open_sets], minlength=len(sets))
        rest = np.flatnonzero(open_sets & (part != waiting.argmax()))
        if not len(rest):
            return links
        i = int(rest[0])
        open_sets[i] = False
        first, last = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], side="right")
        counts = last - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        common = np.bincount(owners[places], minlength=len(sets))
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for other in np.unique(part[similar]):
            if other != part[i]:
                links.append((i, int(np.flatnonzero(similar & (part == other))[0])))
                part[part == other] = part[i]


def _verified_links(documents: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """``(a, b)``: links between the nodes of ``texts``, enough to join all that belong together."""
    keys = texts.select("node", F.explode(_table_keys(F.col("keys"))).alias("key"))
    shared = (keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key")))
              .where("n > 1").select("key", "node"))
    # Texts with many neighbours lead, so that the buckets of a group agree on a few leaders.
    neighbours = F.count(F.lit(1)).over(Window.partitionBy("node"))
    around = _written(shared.join(texts.select("node", "signature"), "node").withColumn("neighbours", neighbours)
                      .repartition("key").sortWithinPartitions("key", F.desc("neighbours"), "node")
                      .mapInPandas(_around_leaders, "leader long, node long").distinct(), "near-groups")
    groups = around.unionByName(around.select("leader", F.col("leader").alias("node")).distinct())

    # Each block meets every other one, so the blocks of a large group cover all its pairs.
    sizes = (groups.join(texts.select("node", "n_shingles"), "node").groupBy("leader")
             .agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    blocks = (groups.join(sizes, "leader").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("leader", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    wanted = (texts.join(groups.select("node").distinct(), "node", "left_semi")
              .select("node", F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("hash")))
    found = (documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
             .join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
             .select("node", "text"))
    found = _written(found, "near-texts").dropDuplicates(["node"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        links = spanning_links([shingle_set(text, size) for text in group["text"]], percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"])

    return blocks.join(found, "node").groupBy("leader", "i", "j").applyInPandas(compare, "a long, b long")


def find_near_duplicates(documents: DataFrame, percent: int = 80, size: int = 2) -> DataFrame:
    """Groups of documents that links of near-equal texts join.

    Two texts are linked if their sets of shingles of ``size`` words share
    ``percent`` % of their union; longer shingles link fewer edited copies. Returns for each row ``doc_id, n_shingles, component_id`` (the
    smallest ``doc_id`` of its group), ``kept`` (whether it is that one),
    ``text_hash``, which tells rows with the same ``doc_id`` apart, and
    ``component``, a number of the group (NULL for texts without words).
    Texts that are NULL, empty or without words are linked with nothing. Rows
    that share a ``doc_id`` are judged each by its own text; a row without one
    belongs to its group but is kept only if the whole group has none.
    """
    @F.pandas_udf(_SKETCH)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        return _sketch(texts, size)

    rows = _written(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s"))
                    .select("doc_id", "text_hash", "s.*"), "near-rows")
    texts = _written(rows.where(F.col("words").isNotNull()).groupBy("words")
                     .agg(F.min("doc_id").alias("smallest"), F.min(F.struct("doc_id", "text_hash")).alias("first"),
                          *(F.first(c).alias(c) for c in ("n_shingles", "keys", "signature")))
                     .withColumn("node", F.monotonically_increasing_id()), "near-distinct")
    parts = connected_components(_verified_links(documents, texts, percent, size), "a", "b")
    joined = texts.select("words", "node", "smallest").join(parts, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = joined.join(smallest, "component").select("words", "component", "component_id")
    return (rows.select("doc_id", "text_hash", "n_shingles", "words").join(named, "words", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), "text_hash", "component")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(documents: DataFrame, percent: int = 80, size: int = 2) -> DataFrame:
    """The documents with one row left of each group of near-duplicates, all columns kept."""
    row = F.struct("doc_id", "text_hash")
    kept = (find_near_duplicates(documents, percent, size).where("kept")
            .groupBy("component", F.when(F.col("component").isNull(), row).alias("wordless"))
            .agg(F.min(row).alias("row")).select(F.col("row.doc_id").alias("_id"), F.col("row.text_hash").alias("_hash")))
    return (documents.withColumn("_text_hash", F.xxhash64("text"))
            .join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash"))
