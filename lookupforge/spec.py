"""Declarations: run parameters, domains and divisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class RefreshRefused(RuntimeError):
    """A check failed, so nothing is published; ``reason`` names the check."""

    reason = "error"


@dataclass(frozen=True)
class RunContext:
    """Parameters fixed once per run so every step sees the same values.

    ``as_of`` is the run date, ``window_days`` the length of the rolling
    window on the driving domain, ``loaded_at`` the build timestamp stamped on
    every row and ``run_id`` names the run's published version.
    """

    as_of: date
    loaded_at: datetime
    window_days: int = 90
    run_id: str | None = None

    @property
    def window_start(self) -> date:
        """First day inside the window; the window has no upper bound."""
        return self.as_of - timedelta(days=self.window_days)

    @property
    def id(self) -> str:
        return self.run_id or f"run-{self.as_of.isoformat()}"

    def loaded_at_col(self) -> Column:
        """The build time as a TIMESTAMP_NTZ literal, independent of time zone."""
        return F.lit(self.loaded_at.isoformat(sep=" ")).cast("timestamp_ntz")

    def shifted(self, as_of: date, **changes) -> "RunContext":
        """Same run settings for another run date."""
        return replace(self, as_of=as_of, **changes)


# The feeds' natural run date: the nightly refresh for 2026-09-30 at 02:00.
NIGHTLY = RunContext(as_of=date(2026, 9, 30), loaded_at=datetime(2026, 9, 30, 2, 0, 0),
                     window_days=90, run_id="nightly-2026-09-30")

def nightly_for(as_of: date) -> RunContext:
    """The nightly run settings for another run date (02:00 of that day)."""
    return NIGHTLY.shifted(as_of, loaded_at=datetime.combine(as_of, NIGHTLY.loaded_at.time()),
                           run_id=f"nightly-{as_of.isoformat()}")


Feeds = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Domain:
    """A source collapsed to one row per key.

    ``build`` maps the raw feeds and the run context to the domain table;
    ``contract`` declares its columns and types (``_loaded_at`` included);
    ``join_key`` is the driving-domain column it attaches on (default: its own
    key); ``source`` names the feed keyed by ``key`` that scope pruning may
    narrow to in-scope keys before the build.
    """

    name: str
    key: str
    contract: StructType
    build: Callable[[Feeds, RunContext], DataFrame]
    join_key: str | None = None
    source: str | None = None

    @property
    def attach_on(self) -> str:
        return self.join_key or self.key


@dataclass(frozen=True)
class Division:
    """One entity type: its driving domain, enrichments, key and thresholds.

    ``access`` names further columns that readers look rows up by; each published
    version holds a copy laid out for each. A candidate that lost ``max_drop`` or
    more of the live version's rows isn't published (None: no such check).
    ``scope`` optionally returns, for a driving column, a cheap superset of
    the values the driving domain can hold; scope pruning uses it instead of
    building the driving domain a second time.
    """

    name: str
    key: str
    driving: Domain
    enrichments: tuple[Domain, ...]
    lookup_columns: tuple[str, ...]
    assemble: Callable[["Division", Mapping[str, DataFrame], RunContext], DataFrame] | None = None
    min_rows: int = 0
    allow_duplicate_keys: bool = False
    tolerance: float = 0.01
    backups: int = 2
    access: tuple[str, ...] = ()
    max_drop: float | None = 0.9
    feeds: tuple[str, ...] = field(default=())
    scope: Callable[[Feeds, RunContext, str], DataFrame] | None = None

    @property
    def domains(self) -> tuple[Domain, ...]:
        return (self.driving, *self.enrichments)
