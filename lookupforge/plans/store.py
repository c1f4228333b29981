"""Versioned tables: immutable version folders and an append-only commit log.

A table lives under ``root``::

    root/versions/<run_id>/<attempt>/<table>/part-*.parquet   one folder per staged attempt
    root/_log/<seq>.json   one entry per commit; a number can be taken only once

A version holds one table (then without a folder of its own) or several, such as
copies laid out for different keys, which go live together.

Staging writes a new attempt folder and never touches live data. A commit
adds one small log entry (temporary file renamed into place) naming the live
version and the retained backups, so its cost does not depend on the
table's size, and a reader sees either the previous entry or the new one.
Rolling back adds an entry that makes the previous version live again.
Retention keeps the live version and ``backups`` predecessors; versions that
fall out are unreachable at once, and their folders are deleted if this process
wrote them. Folders of earlier processes are left to the storage's own rules.

Assumes one writer per table at a time, as a scheduler provides.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lookupforge.plans import fsio


class RollbackError(RuntimeError):
    """No earlier published version to return to."""


@dataclass(frozen=True)
class Commit:
    seq: int
    action: str
    version: str
    run_id: str
    as_of: str | None
    row_count: int | None
    committed_at: str
    retained: tuple[str, ...]
    #: After a rewrite: each new version with the one that it replaces.
    replaces: dict[str, str] = field(default_factory=dict)


#: Version folders that this process wrote, the only ones that it may delete.
_WRITTEN_HERE: set[str] = set()


class VersionStore:
    """Publish, read, roll back and retain versions of one or several tables."""

    def __init__(self, spark: SparkSession, root: str, backups: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.backups = backups

    # -- reading -------------------------------------------------------------
    def _entries(self) -> list[str]:
        return [n for n in fsio.names(self.spark, f"{self.root}/_log") if n.endswith(".json")]

    def _load(self, name: str) -> Commit:
        data = json.loads(fsio.read(self.spark, f"{self.root}/_log/{name}"))
        return Commit(**{**data, "retained": tuple(data["retained"])})

    def history(self) -> list[Commit]:
        """All commits, oldest first."""
        return [self._load(n) for n in self._entries()]

    def live(self) -> Commit | None:
        """The newest commit; reads one small file."""
        entries = self._entries()
        return self._load(entries[-1]) if entries else None

    def version_path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def read_version(self, version: str, table: str = "") -> DataFrame:
        return self.spark.read.parquet(f"{self.version_path(version)}/{table}".rstrip("/"))

    def read_live(self, schema: StructType | None = None, table: str = "") -> DataFrame:
        """The live rows; an empty table of ``schema`` before the first publish."""
        commit = self.live()
        if commit is None:
            if schema is None:
                raise RuntimeError(f"nothing published under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.read_version(commit.version, table)

    def retained(self) -> list[Commit]:
        """The publish commits of the live version and its retained backups."""
        live = self.live()
        if live is None:
            return []
        published = self._published(self.history())
        return [published[version] for version in live.retained]

    @staticmethod
    def _published(commits: list[Commit]) -> dict[str, Commit]:
        """Each version's publish commit; a rewritten version has that of the one it replaces."""
        found: dict[str, Commit] = {}
        for commit in commits:
            if commit.action == "publish":
                found[commit.version] = commit
            found |= {new: replace(found[old], version=new) for new, old in commit.replaces.items()}
        return found

    def published_run(self, run_id: str) -> Commit | None:
        """The commit that published ``run_id``; the newest entries are read first."""
        newest_first = map(self._load, reversed(self._entries()))
        return next((c for c in newest_first if c.action == "publish" and c.run_id == run_id), None)

    # -- writing -------------------------------------------------------------
    def stage(self, tables: DataFrame | Mapping[str, DataFrame], run_id: str) -> str:
        """Write a new, not yet live attempt; returns its version name.

        ``tables`` is one table or several by name, which are written side by side.
        """
        version = f"{run_id}/{uuid.uuid4().hex[:12]}"
        path = self.version_path(version)
        _WRITTEN_HERE.add(path)
        if isinstance(tables, DataFrame):
            tables.write.mode("errorifexists").parquet(path)
            return version
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(lambda name: tables[name].write.mode("errorifexists").parquet(f"{path}/{name}"), tables))
        return version

    def _append(self, action: str, version: str, run_id: str, as_of: str | None,
                row_count: int | None, retained: list[str], current: Commit | None,
                replaces: Mapping[str, str] = {}) -> Commit:
        seq = current.seq + 1 if current else 1
        commit = Commit(seq, action, version, run_id, as_of, row_count,
                        datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
                        tuple(retained), dict(replaces))
        body = json.dumps({**asdict(commit), "retained": list(retained)})
        fsio.write_new(self.spark, f"{self.root}/_log/{seq:012d}.json", body)
        return commit

    def publish(self, version: str, run_id: str, as_of: str | None = None,
                row_count: int | None = None) -> Commit:
        """Make a staged version live in one step and apply retention.

        Idempotent per ``run_id``: a run already published is not published
        again, and the staged attempt is dropped instead.
        """
        commits = self.history()
        done = next((c for c in commits if c.action == "publish" and c.run_id == run_id), None)
        if done is not None:
            if version != done.version:
                self._drop_own(version)
            return done
        current = commits[-1] if commits else None
        previous = list(current.retained) if current else []
        retained = [version, *previous][: self.backups + 1]
        commit = self._append("publish", version, run_id, as_of, row_count, retained, current)
        for stale in previous:
            if stale not in retained:
                self._drop_own(stale)
        return commit

    def rollback(self, run_id: str = "rollback") -> Commit:
        """Serve the previous retained version again, atomically.

        Refuses when no earlier published version exists; live is unchanged.
        """
        commits = self.history()
        current = commits[-1] if commits else None
        if current is None or len(current.retained) < 2:
            raise RollbackError(f"no earlier published version under {self.root}")
        target = current.retained[1]
        source = self._published(commits)[target]
        return self._append("rollback", target, run_id, source.as_of, source.row_count,
                            list(current.retained[1:]), current)

    def rewrite(self, change: Callable[[str, DataFrame], DataFrame], run_id: str) -> list[str]:
        """Replace every retained version by what ``change(table, rows)`` makes of its tables.

        All versions switch in one commit, and their old folders are deleted then.
        Returns the folders that stay because another process wrote them.
        """
        live = self.live()
        if live is None:
            return []
        replaces = {}
        for version in live.retained:
            names = [name for name in fsio.names(self.spark, self.version_path(version))
                     if not name.startswith(("_", ".", "part-"))]
            tables = {name: change(name, self.read_version(version, name)) for name in names or [""]}
            replaces[self.stage(tables if names else tables[""], run_id)] = version
        source = self._published(self.history())[live.retained[0]]
        self._append("rewrite", next(iter(replaces)), run_id, source.as_of, source.row_count, list(replaces), live, replaces)
        for version in live.retained:
            self._drop_own(version)
        return [path for path in map(self.version_path, live.retained) if fsio.exists(self.spark, path)]

    def discard_unpublished(self, run_id: str) -> None:
        """Delete this process's attempts of ``run_id`` that were staged but never committed."""
        published = {c.version for c in self.history()}
        for attempt in fsio.names(self.spark, self.version_path(run_id)):
            if f"{run_id}/{attempt}" not in published:
                self._drop_own(f"{run_id}/{attempt}")

    def _drop_own(self, version: str) -> None:
        """Delete a version folder only if this process wrote it."""
        path = self.version_path(version)
        if path in _WRITTEN_HERE:
            fsio.delete_tree(self.spark, path)
            _WRITTEN_HERE.discard(path)
