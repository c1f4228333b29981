"""A keyed table in hash buckets, updated by rewriting only the buckets that change.

A key's hash names its bucket. Every write goes to a folder of its own, and a
manifest says which write holds each bucket now::

    root/data/write=<id>/bucket=<n>/part-*.parquet
    root/_log/<seq>.json     one manifest per commit; a number can be taken only once

One version therefore mixes old and new files, and a commit adds one small file,
so readers see all of an update or none of it. The version before stays readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookupforge.plans import fsio

#: Bucket folders that this process wrote, the only ones that it may delete.
_WRITTEN_HERE: set[str] = set()


@dataclass(frozen=True)
class Manifest:
    """``held_by`` names the write that holds each bucket; buckets without rows have none."""

    seq: int
    run_id: str
    buckets: int
    held_by: dict[str, str]


class BucketedTable:
    """A table whose rows are found and replaced by ``key``. ``buckets`` holds for its first write."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: StructType, buckets: int = 64):
        self.spark, self.root, self.key, self.schema, self.buckets = spark, root.rstrip("/"), key, schema, buckets

    def _manifests(self) -> list[str]:
        return [name for name in fsio.names(self.spark, f"{self.root}/_log") if name.endswith(".json")]

    def _load(self, name: str) -> Manifest:
        return Manifest(**json.loads(fsio.read(self.spark, f"{self.root}/_log/{name}")))

    def manifest(self) -> Manifest:
        """What the newest commit says; before the first one, an empty table."""
        names = self._manifests()
        return self._load(names[-1]) if names else Manifest(0, "", self.buckets, {})

    def applied(self, run_id: str) -> bool:
        """Whether ``run_id`` is committed; the newest commits are read first."""
        return any(self._load(name).run_id == run_id for name in reversed(self._manifests()))

    def bucket(self, manifest: Manifest) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(manifest.buckets)).cast("int")

    def folder(self, write: str, bucket: str) -> str:
        return f"{self.root}/data/write={write}/bucket={bucket}"

    def read(self, manifest: Manifest | None = None, only: set[str] | None = None) -> DataFrame:
        """The rows of a version (the newest unless given), or of some of its buckets."""
        manifest = manifest or self.manifest()
        paths = [self.folder(write, bucket) for bucket, write in manifest.held_by.items()
                 if only is None or bucket in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _buckets_of(self, keys: DataFrame, manifest: Manifest) -> set[str]:
        return {str(row[0]) for row in keys.select(self.bucket(manifest)).distinct().collect()}

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows of some keys; only their buckets are read."""
        manifest = self.manifest()
        return self.read(manifest, self._buckets_of(keys, manifest)).join(keys.select(self.key), self.key, "left_semi")

    def _dealt(self, rows: DataFrame, manifest: Manifest) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in one partition."""
        return rows.select(*self.schema.fieldNames(), self.bucket(manifest).alias("bucket")).repartition("bucket")

    def _commit(self, dealt: DataFrame, run_id: str, before: Manifest, rewritten: set[str]) -> Manifest:
        """Writes ``dealt`` as the new content of the ``rewritten`` buckets and makes them current together."""
        write = uuid.uuid4().hex[:12]
        (dealt.select(*self.schema.fieldNames(), "bucket").sortWithinPartitions("bucket", self.key)
         .write.partitionBy("bucket").parquet(f"{self.root}/data/write={write}"))
        written = [name.partition("=")[2] for name in fsio.names(self.spark, f"{self.root}/data/write={write}")
                   if name.startswith("bucket=")]
        _WRITTEN_HERE.update(self.folder(write, bucket) for bucket in written)
        kept = {bucket: held for bucket, held in before.held_by.items() if bucket not in rewritten}
        after = Manifest(before.seq + 1, run_id, before.buckets, kept | dict.fromkeys(written, write))
        fsio.write_new(self.spark, f"{self.root}/_log/{after.seq:012d}.json", json.dumps(asdict(after)))
        self._drop_expired(after, before)
        return after

    def _drop_expired(self, *kept: Manifest) -> None:
        """Deletes this process's bucket folders that neither of the last two versions uses."""
        used = {self.folder(write, bucket) for manifest in kept for bucket, write in manifest.held_by.items()}
        for path in [path for path in _WRITTEN_HERE if path.startswith(f"{self.root}/data/") and path not in used]:
            fsio.delete_tree(self.spark, path)
            _WRITTEN_HERE.discard(path)

    def replace(self, rows: DataFrame, run_id: str) -> Manifest:
        """Replaces the whole table, once per ``run_id``."""
        before = self.manifest()
        return before if self.applied(run_id) else self._commit(self._dealt(rows, before), run_id, before,
                                                                     set(before.held_by))

    def upsert(self, rows: DataFrame, touched: DataFrame, run_id: str) -> Manifest:
        """Replaces the rows of all ``touched`` keys by ``rows``, once per ``run_id``.

        A touched key without a new row is deleted; NULL keys and repeated ones do no
        harm. Only buckets with a touched key are read and written again, so the
        work follows the change, not the table.
        """
        before = self.manifest()
        if self.applied(run_id):
            return before
        keys = touched.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        rewritten = self._buckets_of(keys, before)
        kept = self.read(before, rewritten).join(keys, self.key, "left_anti")
        rows = kept.unionByName(rows.select(self.schema.fieldNames()))
        return self._commit(self._dealt(rows, before), run_id, before, rewritten)

    def merge(self, rows: DataFrame, merged: Callable[[DataFrame], DataFrame], run_id: str) -> Manifest:
        """Adds ``rows`` to those there and lets ``merged`` make each key's rows one state, once per ``run_id``.

        ``merged`` gets whole buckets, so it must leave alone what is merged already. If it
        groups by ``bucket`` and the key, old and new rows are shuffled only once.
        Rows without a key are left out.
        """
        before = self.manifest()
        if self.applied(run_id):
            return before
        rows = rows.select(self.schema.fieldNames()).where(F.col(self.key).isNotNull())
        rewritten = self._buckets_of(rows, before)
        together = self.read(before, rewritten).unionByName(rows)
        return self._commit(merged(self._dealt(together, before)), run_id, before, rewritten)
