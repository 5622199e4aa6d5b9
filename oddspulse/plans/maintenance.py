"""Retention, compaction and market deletion. These jobs can run concurrently with ingestion and scoring.

Rows are logically deleted as soon as the table's pointer is updated. Their files are also removed if the same
`Store` object wrote them. This library never removes files written by earlier jobs, so each job here returns the
folders and files that the store's owner can now delete to reclaim space.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from oddspulse import derived
from oddspulse.functions.time import DAY, as_utc
from oddspulse.plans.changes import expire_feed, expire_ticks, fold_confirmations
from oddspulse.plans.deletion import cascade_delete
from oddspulse.plans.feed import list_expired_notifications
from oddspulse.plans.ingest import RESPONSE_RECEIPT, RESPONSE_REJECT
from oddspulse.plans.listings import fold_listings, gather_markets
from oddspulse.plans.loading import MARKET_UPDATE_REJECT, TICK_UPDATE_REJECT
from oddspulse.plans.progress import HANDLED_FILE, build_handled_updates_spec
from oddspulse.plans.rollups import refresh_rollups
from oddspulse.schemas import MARKET_UPDATE, TICK_UPDATE
from oddspulse.session import run_concurrently
from oddspulse.sources.store import Store
from oddspulse.sources.table import Table


@dataclass(frozen=True)
class RetentionPolicy:
    """A table's compaction age and retention period, in whole UTC days."""

    compact_after: timedelta
    keep: timedelta


TICK_POLICY = RetentionPolicy(compact_after=7 * DAY, keep=90 * DAY)
SCORE_POLICY = RetentionPolicy(compact_after=14 * DAY, keep=180 * DAY)
CHANGE_FEED_RETENTION = 7 * DAY

# Tables that record input processing outcomes. They never expire, but each batch adds a small folder to them.
INPUT_AUDIT_TABLES = (
    RESPONSE_REJECT,
    RESPONSE_RECEIPT,
    MARKET_UPDATE_REJECT,
    TICK_UPDATE_REJECT,
    HANDLED_FILE,
    build_handled_updates_spec(MARKET_UPDATE),
    build_handled_updates_spec(TICK_UPDATE),
)


def apply_retention(
    store: Store,
    now: datetime,
    ticks: RetentionPolicy = TICK_POLICY,
    scores: RetentionPolicy = SCORE_POLICY,
) -> list[str]:
    """Drop expired tick, change feed and score partitions without reading rows or touching retained partitions."""
    _expire(store, now, ticks, scores)
    return _list_paths_for_cleanup(store)


def compact_old_partitions(
    store: Store,
    now: datetime,
    ticks: RetentionPolicy = TICK_POLICY,
    scores: RetentionPolicy = SCORE_POLICY,
) -> list[str]:
    """Compact old date partitions, clustering by market and time. A partition is recompacted only if it has changed.

    Signals never expire, but are compacted under the score policy so that small per-run folders do not accumulate.
    Tick confirmations and `INPUT_AUDIT_TABLES` are compacted under the tick policy. Market confirmations are compacted
    once their day has ended, and the market table when it spans too many folders.
    """
    _compact(store, now, ticks, scores)
    return _list_paths_for_cleanup(store)


def run_maintenance(
    store: Store,
    now: datetime,
    ticks: RetentionPolicy = TICK_POLICY,
    scores: RetentionPolicy = SCORE_POLICY,
) -> list[str]:
    """Refresh rollups, apply retention and compact, in that order, so scores are rolled up before they expire."""
    refresh_rollups(store, now)
    _expire(store, now, ticks, scores)
    _compact(store, now, ticks, scores)
    return _list_paths_for_cleanup(store)


def delete_markets(store: Store, removals: DataFrame) -> list[str]:
    """Delete the markets in `removals.market_uid` and cascade to their dependent records.

    This covers ticks and their changes, signals, scores, quotes, alerts and alert states, so a relisted market has
    no history. Category aggregates and quarantine tables are unchanged. Only the markets' buckets are scanned, and
    only files with matching rows are rewritten. Neither an interruption nor a concurrent job leaves orphaned rows.
    """
    cascade_delete(store, removals)
    return _list_paths_for_cleanup(store)


def obsolete_locations(store: Store) -> list[str]:
    """List the paths that the store's owner can delete: superseded files and notifications for expired runs."""
    return store.obsolete_locations() + list_expired_notifications(store)


def _expire(
    store: Store, now: datetime, ticks: RetentionPolicy, scores: RetentionPolicy
) -> None:
    expire_ticks(store.ticks, _cutoff_date(now, ticks.keep))
    for table, policy in (
        (store.table(derived.PENDING_TICK), ticks),
        (store.scores, scores),
    ):
        table.drop_dates(_dates_older_than(table, now, policy.keep))
    for table in (store.ticks, store.table(derived.TICK_VERSION)):
        expire_feed(table, _cutoff_date(now, CHANGE_FEED_RETENTION))


def _compact(
    store: Store, now: datetime, ticks: RetentionPolicy, scores: RetentionPolicy
) -> None:
    tick_tables = [store.ticks, store.table(derived.TICK_VERSION)]
    policies = dict.fromkeys(
        [*tick_tables, *map(store.table, INPUT_AUDIT_TABLES)], ticks
    )
    policies |= {store.scores: scores, store.signals: scores}
    dates_to_compact = {
        table: _dates_older_than(table, now, policy.compact_after)
        for table, policy in policies.items()
    }
    extra_compactions = [
        partial(fold_confirmations, table, dates_to_compact[table])
        for table in tick_tables
    ]
    extra_compactions += [
        partial(fold_listings, store.markets, as_utc(now).date()),
        partial(gather_markets, store.markets),
    ]
    run_concurrently(
        store.spark,
        *(
            partial(table.compact, dates)
            for table, dates in dates_to_compact.items()
            if dates
        ),
        *extra_compactions
    )


def _list_paths_for_cleanup(store: Store) -> list[str]:
    store.reclaim()
    return obsolete_locations(store)


def _cutoff_date(now: datetime, age: timedelta) -> date:
    return (as_utc(now) - age).date()


def _dates_older_than(table: Table, now: datetime, age: timedelta) -> set[date]:
    return {day for day in table.dates() if day < _cutoff_date(now, age)}
