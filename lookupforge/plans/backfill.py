"""Order lookups for a range of run dates in one pass.

The orders domain picks, per order, the version with the greatest
``order_date`` (then ``updated_at``) among versions inside the window, and
the window only bounds ``order_date`` from below. So the pick for a later run
date is the pick for the earliest run date, kept while its ``order_date`` is
still inside that later window: window and pick commute. Enrichment domains
do not depend on the run date. One build over the widest window, with each
row repeated for the run dates whose window still holds it, therefore equals
one separate build per run date, at the cost of a single build.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.operators.assemble import build_lookup
from lookupforge.plans.divisions import ORDER_DIVISION
from lookupforge.spec import Feeds, RunContext


def order_lookups_by_run_date(feeds: Feeds, ctx: RunContext, first_day: date,
                              last_day: date) -> DataFrame:
    """Lookup rows for every run date in ``[first_day, last_day]``, with ``run_date``.

    ``_loaded_at`` of each run date is its date at ``ctx.loaded_at``'s time of day.
    """
    widest = ctx.shifted(first_day)
    lookup = build_lookup(ORDER_DIVISION, feeds, widest)
    last_in_window = F.date_add(F.col("order_date"), ctx.window_days)
    run_dates = F.sequence(F.lit(first_day),
                           F.least(F.lit(last_day), last_in_window), F.expr("INTERVAL 1 DAY"))
    time_of_day = ctx.loaded_at.strftime("%H:%M:%S.%f")
    loaded = F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit(" " + time_of_day))
    return (lookup.withColumn("run_date", F.explode(run_dates))
                  .withColumn("_loaded_at", loaded.cast("timestamp_ntz")))


def run_dates(first_day: date, last_day: date) -> list[date]:
    return [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
