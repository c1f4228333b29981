"""Keep one row per key: the latest version by a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Return, for each key, the first row under ``order_by``.

    ``order_by`` should be a total order within a key (append tie-break
    columns), so the pick is repeatable. The ``row_number() == 1`` filter lets
    Catalyst insert a partial top-1 per key before the shuffle
    (``WindowGroupLimit``), so a key with many versions, however hot, sends
    at most one row per input partition across the network.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_version_rank", F.row_number().over(window))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
