"""Cascading deletion of markets and their dependent rows while other jobs write concurrently.

Dependent rows are deleted first and markets last, so an interruption leaves no orphans. However, a job that read
the markets earlier may still write ticks or scores for them. The deletion therefore forces all such jobs to
restart (see `restarts_after_deletion`), then scans the files that were committed while it ran.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse import derived
from oddspulse.operators.integrity import orphans
from oddspulse.plans.changes import purge_ticks
from oddspulse.plans.listings import purge_markets
from oddspulse.plans.lookback import propagate_market_deletion
from oddspulse.plans.writes import delete_rows_of
from oddspulse.schemas import STORED_TICK, TREND_SCORE, TREND_SIGNAL
from oddspulse.session import run_concurrently
from oddspulse.sources.layout import prune_paths_by_slots, market_slot
from oddspulse.sources.scratch import materialize_observed, scratch_scope
from oddspulse.sources.store import Store
from oddspulse.sources.table import Table, while_unchanged

# Tables where a market's rows can be deleted without special handling.
PER_MARKET_TABLES = (
    TREND_SCORE,
    TREND_SIGNAL,
    derived.PENDING_TICK,
    derived.CURRENT_QUOTE,
    derived.SCORE_ALERT,
    derived.ALERT_STATE,
    derived.POLL_EVENT,
    derived.FETCH_COVERAGE,
)
DEPENDENT_TABLES = (
    *PER_MARKET_TABLES,
    STORED_TICK,
    derived.TICK_VERSION,
    derived.LAST_TICK,
    derived.LATEST_MARKET_TICK,
)
# One scan per dependency level: ticks and scores depend on markets, and quotes and alerts depend on those.
MAX_LATE_ROW_SCANS = 2

FilesByTable = dict[Table, set[str]]


def cascade_delete(store: Store, removals: DataFrame) -> None:
    """Delete the markets in `removals.market_uid` from all tables. Safe to rerun after an interruption."""
    with scratch_scope():
        target_markets, slots = _materialize_with_slots(
            removals.select("market_uid").dropna().distinct()
        )
        scanned_paths = {
            table: set(table.paths()) for table in map(store.table, DEPENDENT_TABLES)
        }
        _delete_dependent_rows(store, target_markets, slots)
        purge_markets(store.markets, target_markets, slots)
        for _ in range(MAX_LATE_ROW_SCANS):
            store.announce_deletion()
            current_paths = {
                table: set(table.settled_paths()) for table in scanned_paths
            }
            new_paths = {
                table: set(
                    prune_paths_by_slots(
                        current_paths[table] - scanned_paths[table], slots
                    )
                )
                for table in scanned_paths
            }
            # A market that is relisted concurrently must keep its new ticks, which are committed after the market.
            if not while_unchanged(
                store.markets.paths,
                partial(_delete_late_rows, store, target_markets, new_paths),
            ):
                break
            scanned_paths = current_paths


def _delete_dependent_rows(
    store: Store, markets: DataFrame, slots: Collection[int]
) -> None:
    def delete_ticks() -> None:
        propagate_market_deletion(
            store, markets, purge_ticks(store.ticks, markets, slots)
        )
        if store.table(derived.TICK_VERSION).exists():
            purge_ticks(store.table(derived.TICK_VERSION), markets, slots)

    delete_jobs = (
        partial(delete_rows_of, store.table(spec), markets, slots)
        for spec in PER_MARKET_TABLES
    )
    run_concurrently(store.spark, delete_ticks, *delete_jobs)


def _delete_late_rows(store: Store, doomed: DataFrame, added: FilesByTable) -> bool:
    """Repeat the cascade for still-deleted markets with rows in the `added` files. Return whether any were found."""
    market_id_dfs = [
        table.read_paths(paths).select("market_uid")
        for table, paths in added.items()
        if paths
    ]
    if not market_id_dfs:
        return False
    referenced_markets = (
        reduce(DataFrame.union, market_id_dfs)
        .distinct()
        .join(doomed, "market_uid", "semi")
    )
    orphaned_ids, slots = _materialize_with_slots(
        orphans(referenced_markets, store.markets.read())
    )
    if slots:
        _delete_dependent_rows(store, orphaned_ids, slots)
    return bool(slots)


def _materialize_with_slots(markets: DataFrame) -> tuple[DataFrame, list[int]]:
    materialized, metrics = materialize_observed(
        markets, slots=F.collect_set(market_slot())
    )
    return materialized, metrics.slots
