"""Assemble a lookup: left-join enrichment domains onto the driving domain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.spec import Division, Domain, Feeds, RunContext


def in_scope_keys(driving: DataFrame, column: str, key: str) -> DataFrame:
    """Distinct non-NULL values of a driving column, renamed to ``key``.

    The distinct is a partial aggregate, so a hot value (one customer holding
    a large share of orders) collapses on the map side before any shuffle.
    """
    return (driving.where(F.col(column).isNotNull())
            .select(F.col(column).alias(key)).distinct())


def prune_to_scope(source: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep only source rows whose ``key`` occurs in ``keys``."""
    return source.join(keys, key, "left_semi")


def scope_keys(division: Division, feeds: Feeds, ctx: RunContext, driving: DataFrame,
               domain: Domain, written: bool) -> DataFrame:
    """Keys of ``domain`` that the driving domain may reference.

    Uses the driving domain if it is ``written``, so that nothing is built twice,
    or else the division's cheap superset when declared. A superset prunes less but
    never changes the lookup.
    """
    if division.scope is not None and not written:
        keys = division.scope(feeds, ctx, domain.attach_on)
    else:
        keys = in_scope_keys(driving, domain.attach_on, domain.attach_on)
    return keys.withColumnRenamed(domain.attach_on, domain.key)


def build_domains(division: Division, feeds: Feeds, ctx: RunContext,
                  scope_prune: bool = False, driving: DataFrame | None = None
                  ) -> dict[str, DataFrame]:
    """Build every domain of a division (lazily).

    With ``scope_prune`` each enrichment's source feed is first narrowed to
    keys in scope, so enrichment builds read and shuffle only in-scope
    history; the assembled lookup is identical. ``driving`` may pass an
    already materialized driving domain.
    """
    written = driving is not None
    if driving is None:
        driving = division.driving.build(feeds, ctx)
    domains = {division.driving.name: driving}
    for domain in division.enrichments:
        inputs = feeds
        if scope_prune and domain.source:
            keys = scope_keys(division, feeds, ctx, driving, domain, written)
            inputs = {**feeds, domain.source: prune_to_scope(feeds[domain.source], keys,
                                                             domain.key)}
        domains[domain.name] = domain.build(inputs, ctx)
    return domains


def match_flag(domain: Domain) -> str:
    return f"_matched_{domain.name}"


def assemble(division: Division, domains: Mapping[str, DataFrame], ctx: RunContext,
             match_flags: bool = False) -> DataFrame:
    """Left-join every enrichment onto the driving domain.

    One output row per driving row: enrichments are unique on their key, and
    a miss gives NULLs. Joins on the entity key run first, so they share the
    driving domain's partitioning; joins on a foreign key run last. With
    ``match_flags`` a boolean ``_matched_<domain>`` column per enrichment
    tells a miss from a matched row whose values are NULL.
    """
    out = domains[division.driving.name]
    ordered = sorted(division.enrichments, key=lambda d: d.attach_on != division.key)
    for domain in ordered:
        right = domains[domain.name].drop("_loaded_at")
        if domain.attach_on != domain.key:
            right = right.withColumnRenamed(domain.key, domain.attach_on)
        if match_flags:
            right = right.withColumn(match_flag(domain), F.lit(True))
        out = out.join(right, domain.attach_on, "left")
    columns = [c for c in division.lookup_columns if c != "_loaded_at"]
    flags = ([F.coalesce(F.col(match_flag(d)), F.lit(False)).alias(match_flag(d))
              for d in division.enrichments] if match_flags else [])
    return out.select(*columns, ctx.loaded_at_col().alias("_loaded_at"), *flags)


def build_lookup(division: Division, feeds: Feeds, ctx: RunContext,
                 scope_prune: bool = True) -> DataFrame:
    """Domains then assembly, as one lazy plan."""
    return assemble(division, build_domains(division, feeds, ctx, scope_prune), ctx)
