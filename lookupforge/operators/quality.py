"""Schema contracts and data-quality gates.

Each check returns a small report DataFrame; ``raise_on_failure`` style
helpers turn a failing report into an exception so no later step runs.
Counts are exact: a gate compares them for equality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType)

from lookupforge.sources.feeds import type_name
from lookupforge.spec import Division, RefreshRefused


class PreflightError(RefreshRefused):
    """A domain's produced columns do not match its contract."""

    reason = "schema_drift"


class DataQualityError(RefreshRefused):
    """The driving domain failed its gate."""

    def __init__(self, message: str, reason: str):
        super().__init__(message)
        self.reason = reason


class VolumeDropError(RefreshRefused):
    """The candidate lost too many of the live version's rows."""

    reason = "volume_drop"


class DuplicateKeyError(RefreshRefused):
    """A staged table repeats a key."""

    reason = "duplicate_keys"


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: ``row_count`` and ``distinct_keys`` (non-NULL), in one pass."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count_distinct(key).alias("distinct_keys"))


def gate_report(df: DataFrame, key: str, min_rows: int | None = None,
                allow_duplicate_keys: bool = False) -> DataFrame:
    """``(row_count, distinct_keys, passed, reason)`` for a driving domain.

    Fails with reason ``min_rows`` below ``min_rows`` rows (an unset minimum
    is 0), else ``duplicate_keys`` when keys repeat or are NULL, unless
    duplicates are allowed.
    """
    minimum = F.lit(min_rows or 0)
    few = F.col("row_count") < minimum
    dup = F.lit(not allow_duplicate_keys) & (F.col("row_count") != F.col("distinct_keys"))
    reason = F.when(few, "min_rows").when(dup, "duplicate_keys")
    return (key_counts(df, key)
            .select("row_count", "distinct_keys", reason.isNull().alias("passed"),
                    reason.cast("string").alias("reason")))


def enforce_gate(report: DataFrame) -> dict:
    """Run the gate report and raise ``DataQualityError`` when it failed."""
    row = report.first().asDict()
    if not row["passed"]:
        raise DataQualityError(f"driving domain failed its gate: {row['reason']} "
                               f"(rows={row['row_count']}, distinct keys={row['distinct_keys']})", row["reason"])
    return row


def dq_status(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """One-row outcome; too few rows is reported ahead of duplicates."""
    status = (F.when(F.col("row_count") < min_rows,
                     F.lit("FAIL: driving domain has fewer than min_rows"))
              .when(F.col("row_count") != F.col("distinct_keys"),
                    F.lit(f"FAIL: duplicate {key} detected"))
              .otherwise(F.lit("PASS")))
    return key_counts(df, key).select(status.alias("dq_status"), "row_count", "distinct_keys")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Every key occurring more than once, with its number of rows.

    A repeated NULL key is reported as one row with a NULL key. The count is
    a partial aggregate, so a hot key is combined before the shuffle.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") > 1))


def refuse_duplicates(df: DataFrame, key: str) -> None:
    """Raise ``DuplicateKeyError`` when any key repeats."""
    found = duplicate_keys(df, key).limit(5).collect()
    if found:
        sample = ", ".join(str(r[key]) for r in found)
        raise DuplicateKeyError(f"staged table repeats {key}: {sample}")


def _one_row(spark: SparkSession, **columns) -> DataFrame:
    return spark.range(1).select(*[col.alias(name) for name, col in columns.items()])


def reconcile_report(spark: SparkSession, built_rows: int, served_rows: int,
                     tolerance: float = 0.01) -> DataFrame:
    """Compare served with built rows; warn beyond ``tolerance``.

    ``relative_diff = |served - built| / built``, NULL with nothing built
    (status ``skipped``); a difference equal to the tolerance is ``ok``.
    """
    built, served = F.lit(built_rows).cast("bigint"), F.lit(served_rows).cast("bigint")
    diff = F.try_divide(F.abs(served - built).cast("double"), built.cast("double"))
    status = (F.when(built == 0, "skipped").when(diff > F.lit(tolerance), "warn")
              .otherwise("ok"))
    return _one_row(spark, built_rows=built, served_rows=served,
                    relative_diff=F.when(built != 0, diff), status=status)


def volume_drop_report(spark: SparkSession, previous_rows: int, candidate_rows: int,
                       threshold: float = 0.9) -> DataFrame:
    """Flag a candidate that lost ``threshold`` or more of the live rows."""
    prev, cand = F.lit(previous_rows).cast("bigint"), F.lit(candidate_rows).cast("bigint")
    ratio = F.when(prev != 0, (prev - cand).cast("double") / prev.cast("double"))
    return _one_row(spark, previous_rows=prev, candidate_rows=cand, drop_ratio=ratio,
                    flagged=F.coalesce(ratio >= F.lit(threshold), F.lit(False)))


def refuse_volume_drop(spark: SparkSession, previous_rows: int, candidate_rows: int, threshold: float) -> None:
    """Raise ``VolumeDropError`` when a candidate lost ``threshold`` or more of the live rows."""
    row = volume_drop_report(spark, previous_rows, candidate_rows, threshold).first()
    if row.flagged:
        raise VolumeDropError(f"{candidate_rows} rows after {previous_rows} in the live version")


def unpivot_one_row(df: DataFrame, ids: Sequence[str], name: str, value: str) -> DataFrame:
    return df.unpivot(list(ids), [c for c in df.columns if c not in ids], name, value)


def enrichment_misses(lookup_with_flags: DataFrame, division: Division) -> DataFrame:
    """Per enrichment, lookup rows it failed to match, in one pass.

    Needs the ``_matched_<domain>`` flags from ``assemble(match_flags=True)``,
    so a matched row whose values are NULL is not a miss.
    """
    aggs = [F.count_if(~F.col(f"_matched_{d.name}")).alias(d.name) for d in division.enrichments]
    counts = lookup_with_flags.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    return (unpivot_one_row(counts, ["total_rows"], "domain", "missed_rows")
            .select("domain", "missed_rows", "total_rows"))


def column_profile(tables: Mapping[str, DataFrame],
                   columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Exact ``row_count``, ``distinct_values`` and ``null_rows`` per column.

    One aggregation per table covers all of its listed columns.
    """
    parts = []
    for table, df in tables.items():
        cols = [c for t, c in columns if t == table]
        if not cols:
            continue
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for i, c in enumerate(cols):
            aggs += [F.count_distinct(c).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"n{i}")]
        counts = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values"),
                     F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(cols)]))
        parts.append(counts.select(F.lit(table).alias("table_name"), "row_count",
                                   stacked.alias("s"))
                     .select("table_name", "s.column_name", "row_count",
                             "s.distinct_values", "s.null_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


SCHEMA_REPORT = StructType([StructField("domain", StringType()),
                            StructField("column_name", StringType()),
                            StructField("status", StringType()),
                            StructField("expected_type", StringType()),
                            StructField("actual_type", StringType())])


def schema_contract_rows(domain: str, contract: StructType, produced: StructType) -> list[tuple]:
    """Compare a produced schema with a contract, ignoring column order."""
    expected = {f.name: type_name(f.dataType) for f in contract.fields}
    actual = {f.name: type_name(f.dataType) for f in produced.fields}
    rows = []
    for name in [*expected, *[n for n in actual if n not in expected]]:
        exp, act = expected.get(name), actual.get(name)
        status = ("missing" if act is None else "extra" if exp is None
                  else "ok" if exp == act else "type_mismatch")
        rows.append((domain, name, status, exp, act))
    return rows


def schema_contract_report(spark: SparkSession,
                           produced: Mapping[str, tuple[StructType, StructType]]) -> DataFrame:
    """Report rows for every domain: ``produced[name] = (contract, schema)``.

    Works on resolved schemas only, so no data row is read.
    """
    rows = [r for name, (contract, schema) in produced.items()
            for r in schema_contract_rows(name, contract, schema)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def raise_on_schema_drift(report: DataFrame) -> None:
    bad = report.where(F.col("status") != "ok").collect()
    if bad:
        detail = "; ".join(f"{r.domain}.{r.column_name}: {r.status}" for r in bad)
        raise PreflightError(f"Schema drift: {detail}")


COVERAGE_REPORT = StructType([StructField("domain", StringType()),
                              StructField("column_name", StringType()),
                              StructField("carried", BooleanType())])


def coverage_columns(division: Division) -> list[tuple[str, str]]:
    """``(domain, column)`` for every non-key, non-stamp domain column."""
    out = []
    for domain in division.domains:
        for name in domain.contract.fieldNames():
            if name not in (domain.key, "_loaded_at"):
                out.append((domain.name, name))
    names = [c for _, c in out]
    clashes = {c for c in names if names.count(c) > 1}
    if clashes:
        raise PreflightError(f"columns from several domains share names: {sorted(clashes)}")
    return out


def column_coverage(lookup: DataFrame, division: Division) -> DataFrame:
    """Whether each domain column reaches the lookup, and how often it is filled.

    ``non_null_rows`` counts non-NULL values (NaN counts as a value), one
    aggregation for all columns; NULL for columns that are not carried.
    """
    pairs = coverage_columns(division)
    present = set(lookup.columns)
    carried = [c for _, c in pairs if c in present]
    counts = lookup.agg(*[F.count(c).alias(c) for c in carried]) if carried else None
    entries = []
    for domain, column in pairs:
        value = (F.col(column).cast("bigint") if column in present
                 else F.lit(None).cast("bigint"))
        entries.append(F.struct(F.lit(domain).alias("domain"), F.lit(column).alias("column_name"),
                                F.lit(column in present).alias("carried"),
                                value.alias("non_null_rows")))
    base = counts if counts is not None else lookup.sparkSession.range(1)
    return base.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def raise_on_uncovered(report: DataFrame) -> None:
    missing = report.where(~F.col("carried")).collect()
    if missing:
        raise PreflightError("columns never reach the lookup: "
                             + ", ".join(f"{r.domain}.{r.column_name}" for r in missing))
