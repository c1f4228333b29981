"""Comparisons where NULL equals NULL and NaN equals NaN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(left: Column, right: Column) -> Column:
    """NULL-safe equality; Spark already treats NaN as equal to NaN."""
    return left.eqNullSafe(right)


def differing_columns(columns: Sequence[str], left: str, right: str) -> Column:
    """Array of the names in ``columns`` whose values differ between two aliases.

    Names keep the order of ``columns``.
    """
    flags = [F.when(~same(F.col(f"{left}.{c}"), F.col(f"{right}.{c}")), F.lit(c))
             for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
