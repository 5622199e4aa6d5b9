"""Maintain each market's last ticks incrementally from the change feed, without scanning the tick history.

A baseline can be arbitrarily old, so a run cannot simply prune old date partitions. However, it needs only
each market's last tick before the baseline's cutoff date and its last tick after that date, plus the date itself.
Those last ticks are materialised in a separate table. The feed propagates merges to it, however old the corrected
ticks are. Tick partitions are read only if the cutoff has moved through them or a bulk load has changed them.
"""

from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial
from operator import gt, lt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.derived import LAST_TICK, LATEST_MARKET_TICK
from oddspulse.functions.time import as_utc, is_on_dates, utc_date
from oddspulse.operators.scoring import LOOKBACK, latest_quote_aggregates
from oddspulse.plans.changes import (
    Purge,
    read_changes_since,
    get_feed_position,
    get_purge_count,
)
from oddspulse.plans.writes import remove_markets
from oddspulse.schemas import MEASURES, PRICE_TICK
from oddspulse.sources.store import Store, restarts_after_deletion
from oddspulse.sources.table import Revision, Table

# Sentinel split value that sorts after every ISO date.
NO_SPLIT = "none"


@dataclass(frozen=True)
class Coverage:
    """The tick table state that the materialised last ticks reflect. They cover the dates on either side of `split`."""

    position: int
    purges: int
    stamps: dict[str, str | int]
    split: str

    def born_since(self, previous: "Coverage") -> dict[str, int]:
        """Map each date partition created by a merge since `previous` to that merge's feed position."""
        return {
            day: stamp
            for day, stamp in self.stamps.items()
            if isinstance(stamp, int) and stamp > previous.position
        }

    def reusable_dates(self, previous: "Coverage") -> set[date]:
        """Return the dates that can be refreshed from the previous last ticks and the change feed alone.

        A date that was reloaded, was dropped or left its side of the split may have masked the ticks of any older date.
        """
        reusable = set()
        for is_on_side in (lt, gt):
            covered = {
                day for day in previous.stamps if is_on_side(day, previous.split)
            }
            required = {day for day in self.stamps if is_on_side(day, self.split)}
            unchanged = {
                day
                for day in covered & required
                if previous.stamps[day] == self.stamps[day]
            }
            latest_invalidated = max(covered - unchanged, default="")
            reusable |= {
                day
                for day in unchanged | required & set(self.born_since(previous))
                if day > latest_invalidated
            }
        return set(map(date.fromisoformat, reusable))


def read_ticks_for_run(store: Store, now: datetime) -> DataFrame:
    """Return a small subset of ticks that produces exactly the same run at `now` as the full history."""
    cutoff_date = (as_utc(now) - LOOKBACK).date()
    last_ticks, ticks = store.table(LAST_TICK).revise(
        partial(_refresh_last_ticks, source=store.ticks, split=cutoff_date.isoformat())
    )
    return last_ticks.union(ticks.read([cutoff_date]).select(*PRICE_TICK.columns))


@restarts_after_deletion
def refresh_quotes(store: Store) -> DataFrame:
    """Refresh and return the table of each market's latest tick."""
    return store.table(LATEST_MARKET_TICK).revise(
        partial(_refresh_last_ticks, source=store.ticks, split=NO_SPLIT)
    )[0]


def propagate_market_deletion(store: Store, markets: DataFrame, purge: Purge) -> None:
    """Apply a market deletion to the last-tick tables. A table that misses a deletion is rebuilt on next use."""

    def apply_deletion(kept: Revision) -> None:
        remove_markets(kept, markets)
        if kept.note().get("purges") == purge.number - 1:
            stamps = {
                day: stamp
                for day, stamp in kept.note()["stamps"].items()
                if day not in purge.emptied
            }
            kept.set_note(purges=purge.number, stamps=stamps)

    for spec in (LAST_TICK, LATEST_MARKET_TICK):
        store.table(spec).revise(apply_deletion)


def _refresh_last_ticks(
    kept: Revision, source: Table, split: str
) -> tuple[DataFrame, Revision]:
    """Return the refreshed last ticks and their source snapshot. Their `Coverage` is committed with them."""
    previous = Coverage(**kept.note()) if kept.note() else None
    ticks = source.snapshot()
    coverage = Coverage(
        get_feed_position(ticks), get_purge_count(ticks), ticks.stamps(), split
    )
    if coverage != previous:
        kept.overwrite(_compute_last_ticks(kept, ticks, previous, coverage))
        kept.set_note(**asdict(coverage))
    return kept.read_paths(kept.revised_paths()), ticks


def _compute_last_ticks(
    kept: Revision, ticks: Revision, previous: Coverage | None, coverage: Coverage
) -> DataFrame:
    changes = (
        read_changes_since(ticks, previous.position)
        if previous and previous.purges == coverage.purges
        else None
    )
    reusable = set() if changes is None else coverage.reusable_dates(previous)
    dates_to_scan = [
        day
        for day in ticks.dates()
        if day not in reusable and day.isoformat() != coverage.split
    ]
    is_before_split = (
        F.lit(True)
        if coverage.split == NO_SPLIT
        else utc_date("ts") < F.lit(coverage.split).cast("date")
    )
    group_keys = ["market_uid", is_before_split.alias("side")]
    candidates = ticks.read(dates_to_scan).select(*PRICE_TICK.columns)
    if reusable:
        versions = kept.read().unionByName(
            _drop_expired_changes(changes, coverage.born_since(previous)), True
        )
        latest_tick = F.max(F.struct("ts", "merged_at", *MEASURES)).alias("tick")
        incremental = (
            versions.filter(is_on_dates("ts", reusable))
            .groupBy(*group_keys)
            .agg(latest_tick)
        )
        candidates = candidates.union(
            incremental.select("market_uid", "tick.*").drop("merged_at")
        )
    return (
        candidates.groupBy(*group_keys)
        .agg(*latest_quote_aggregates("last"))
        .drop("side")
        .toDF(*PRICE_TICK.columns)
    )


def _drop_expired_changes(
    changes: DataFrame, creation_positions: dict[str, int]
) -> DataFrame:
    """Drop changes that predate their partition's creation, as they apply to earlier data that retention removed."""
    if not creation_positions:
        return changes
    creation_position = F.map_from_arrays(
        F.lit(list(creation_positions)).cast("array<date>"),
        F.lit(list(creation_positions.values())),
    )[utc_date("ts")]
    return changes.filter(
        creation_position.isNull() | (F.unix_micros("merged_at") >= creation_position)
    )
