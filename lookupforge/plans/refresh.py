"""Whole refreshes: preflight, build, gate, assemble, publish, reconcile.

Three phases share only a run id and paths, so a scheduler can run them as
separate invocations:

* ``preflight`` resolves every domain's plan and compares its schema with the
  contract, reading no data and writing nothing;
* ``build`` writes the domain tables, gates the written driving domain, then
  assembles the lookup from the written domains (so the gate and the join
  see the same rows), writes it once as a staged, uncommitted version (the
  Parquet export) and records the built row count under the run id;
* ``serve`` refuses duplicate keys in the staged version and a large drop in rows
  since the live one, commits it (once per run id) and reconciles served rows with
  the recorded count.

A failure anywhere before the commit leaves the live version untouched.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lookupforge.operators import quality as q
from lookupforge.operators.assemble import assemble, build_domains
from lookupforge.plans import fsio
from lookupforge.plans.export import key_layout
from lookupforge.plans.store import VersionStore
from lookupforge.spec import Division, Feeds, RunContext

Hook = Callable[[str], None]


@dataclass
class RefreshReport:
    division: str
    run_id: str
    steps: list[str] = field(default_factory=list)
    built_rows: int | None = None
    served_rows: int | None = None
    reconcile_status: str | None = None
    version: str | None = None
    status: str = "running"
    error: str | None = None


class Paths:
    """Where a division's run writes: domain tables, built lookup, versions."""

    def __init__(self, root: str, division: Division):
        self.root = f"{root.rstrip('/')}/{division.name}"

    def domain(self, name: str) -> str:
        return f"{self.root}/domains/{name}"

    @property
    def lookup(self) -> str:
        return f"{self.root}/lookup"

    def run(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def build_record(self, run_id: str) -> str:
        return f"{self.run(run_id)}/build_record"

    @property
    def live(self) -> str:
        return f"{self.root}/live"


def _step(report: RefreshReport, name: str, hook: Hook | None) -> None:
    report.steps.append(name)
    if hook is not None:
        hook(name)


def preflight(spark: SparkSession, division: Division, feeds: Feeds,
              ctx: RunContext) -> DataFrame:
    """Schema report for every domain plus lookup coverage; raises on drift.

    Only analysis runs: plans are resolved against the feeds' schemas, so no
    data row is read and nothing is written.
    """
    domains = build_domains(division, feeds, ctx)
    produced = {d.name: (d.contract, domains[d.name].schema) for d in division.domains}
    report = q.schema_contract_report(spark, produced)
    q.raise_on_schema_drift(report)
    stand_ins = {d.name: spark.createDataFrame([], d.contract) for d in division.domains}
    lookup_columns = set(assemble(division, stand_ins, ctx).columns)
    missing = [f"{d}.{c}" for d, c in q.coverage_columns(division) if c not in lookup_columns]
    if missing:
        raise q.PreflightError(f"columns never reach the lookup: {missing}")
    return report


def build(spark: SparkSession, division: Division, feeds: Feeds, ctx: RunContext,
          paths: Paths, report: RefreshReport | None = None, hook: Hook | None = None,
          rows_per_file: int = 1_000_000) -> RefreshReport:
    """Write domains, gate the driving domain, stage the lookup, record the run.

    The assembled lookup is written once. From there, copies laid out for each of
    the columns that readers look up by become an uncommitted version of this run.
    """
    report = report or RefreshReport(division.name, ctx.id)
    driving_path = paths.domain(division.driving.name)
    division.driving.build(feeds, ctx).write.mode("overwrite").parquet(driving_path)
    driving = spark.read.parquet(driving_path)
    _step(report, f"domain:{division.driving.name}", hook)
    gate = q.enforce_gate(q.gate_report(driving, division.key, division.min_rows,
                                        division.allow_duplicate_keys))
    report.built_rows = gate["row_count"]
    _step(report, "gate", hook)
    built = build_domains(division, feeds, ctx, scope_prune=True, driving=driving)

    def write(domain) -> None:
        built[domain.name].write.mode("overwrite").parquet(paths.domain(domain.name))

    # Independent jobs: submitted together, their tasks share the cluster.
    with ThreadPoolExecutor(max_workers=len(division.enrichments) or 1) as pool:
        list(pool.map(write, division.enrichments))
    written = {division.driving.name: driving}
    for domain in division.enrichments:
        written[domain.name] = spark.read.parquet(paths.domain(domain.name))
        _step(report, f"domain:{domain.name}", hook)
    store = VersionStore(spark, paths.live, backups=division.backups)
    store.discard_unpublished(ctx.id)
    assemble(division, written, ctx).write.mode("overwrite").parquet(paths.lookup)
    lookup = spark.read.parquet(paths.lookup)
    version = store.stage({column: key_layout(lookup, column, division.key, report.built_rows, rows_per_file)
                           for column in (division.key, *division.access)}, ctx.id)
    report.version = version
    _step(report, "staged", hook)
    record = {"run_id": ctx.id, "built_rows": report.built_rows,
              "as_of": ctx.as_of.isoformat(), "version": version}
    fsio.write_new(spark, f"{paths.build_record(ctx.id)}/{version.replace('/', '-')}.json",
                   json.dumps(record))
    _step(report, "recorded", hook)
    return report


def recorded_build(spark: SparkSession, paths: Paths, run_id: str) -> dict:
    """The newest build record of ``run_id``."""
    folder = paths.build_record(run_id)
    names = [n for n in fsio.names(spark, folder) if n.endswith(".json")]
    if not names:
        raise RuntimeError(f"run {run_id} has no recorded build")
    records = [json.loads(fsio.read(spark, f"{folder}/{n}")) for n in names]
    staged = [r for r in records if fsio.exists(spark, f"{paths.live}/versions/{r['version']}")]
    return (staged or records)[-1]


def serve(spark: SparkSession, division: Division, ctx: RunContext, paths: Paths,
          report: RefreshReport | None = None, hook: Hook | None = None) -> RefreshReport:
    """Check the staged version, commit it (at most once per run id), reconcile.

    Duplicate keys and the row count come from one aggregation over the
    staged files; only when keys repeat does a second pass list them.
    """
    report = report or RefreshReport(division.name, ctx.id)
    store = VersionStore(spark, paths.live, backups=division.backups)
    record = recorded_build(spark, paths, ctx.id)
    report.built_rows = record["built_rows"]
    done = store.published_run(ctx.id)
    if done is None:
        version = record["version"]
        staged = store.read_version(version, division.key)
        counts = q.key_counts(staged, division.key).first()
        if not division.allow_duplicate_keys and counts["row_count"] != counts["distinct_keys"]:
            q.refuse_duplicates(staged, division.key)
        live = store.live()
        if division.max_drop is not None and live is not None:
            q.refuse_volume_drop(spark, live.row_count, counts["row_count"], division.max_drop)
        _step(report, "checked", hook)
        done = store.publish(version, ctx.id, ctx.as_of.isoformat(), counts["row_count"])
        _step(report, "published", hook)
    live = store.live()
    report.version = live.version
    report.served_rows = store.read_version(live.version, division.key).count()  # as readers see it now
    rec = q.reconcile_report(spark, report.built_rows, report.served_rows,
                             division.tolerance).first()
    report.reconcile_status = rec["status"]
    _step(report, "reconciled", hook)
    # A run that was rolled back isn't published again; a new run id is needed for that.
    report.status = "published" if store.retained()[0].run_id == done.run_id else "rolled_back"
    return report


def gated_refresh(spark: SparkSession, division: Division, feeds: Feeds, ctx: RunContext,
                  root: str, hook: Hook | None = None, **write_options) -> RefreshReport:
    """All three phases in order; a failed check raises before the commit.

    Rerunning a run id that already committed only reconciles again, so a
    retry after a stop at any point ends as one uninterrupted run would.
    """
    report = RefreshReport(division.name, ctx.id)
    paths = Paths(root, division)
    if VersionStore(spark, paths.live).published_run(ctx.id) is None:
        preflight(spark, division, feeds, ctx)
        _step(report, "preflight", hook)
        build(spark, division, feeds, ctx, paths, report, hook, **write_options)
    return serve(spark, division, ctx, paths, report, hook)


def live_lookup(spark: SparkSession, division: Division, root: str, by: str | None = None) -> DataFrame:
    """The live lookup, from the copy laid out for reading by a column (the key unless named)."""
    return VersionStore(spark, Paths(root, division).live).read_live(table=by or division.key)


PHASE_REPORT = StructType([StructField("phase", StringType()), StructField("status", StringType()),
                           StructField("rows", LongType())])

DIVISION_REPORT = StructType([StructField("division", StringType()),
                              StructField("status", StringType()),
                              StructField("row_count", LongType()),
                              StructField("distinct_keys", LongType())])


def refresh_divisions(spark: SparkSession, divisions: Mapping[str, Division], feeds: Feeds,
                      ctx: RunContext, root: str) -> DataFrame:
    """Refresh each division on its own root; a failure stops only that division.

    One row per division: its status and the live table's row and key counts.
    """
    parts = []
    for name, division in divisions.items():
        status = "published"
        try:
            gated_refresh(spark, division, feeds, ctx, root)
        except Exception as exc:  # a failed division leaves the others published
            status = f"failed: {type(exc).__name__}"
        store = VersionStore(spark, Paths(root, division).live)
        if store.live() is None:
            parts.append(spark.createDataFrame([(name, status, 0, 0)], DIVISION_REPORT))
            continue
        counts = q.key_counts(store.read_live(table=division.key), division.key)
        parts.append(counts.select(F.lit(name).alias("division"), F.lit(status).alias("status"),
                                   F.col("row_count"), F.col("distinct_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
