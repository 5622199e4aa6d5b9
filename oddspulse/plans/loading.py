"""Initialise a store and apply updates delivered by external loaders."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from oddspulse.operators.integrity import (
    UNKNOWN_MARKET,
    flag_unknown_markets,
    check_required_columns,
    count_violations,
)
from oddspulse.operators.merge import with_update_arrival
from oddspulse.operators.payloads import accepted, filter_rejected
from oddspulse.plans.changes import upsert_ticks
from oddspulse.plans.deliveries import Delivery, stage_delivery
from oddspulse.plans.feed import publish_run_notifications, collect_run_times
from oddspulse.plans.listings import upsert_markets
from oddspulse.plans.lookback import refresh_quotes
from oddspulse.plans.progress import handle_new_files, handle_new_updates
from oddspulse.plans.writes import insert_absent
from oddspulse.schemas import (
    CORE_TABLES,
    MARKET,
    MARKET_UPDATE,
    TICK_UPDATE,
    TREND_SCORE,
    ConstraintError,
    TableSpec,
)
from oddspulse.session import run_concurrently
from oddspulse.sources.files import read_files
from oddspulse.sources.layout import plan_buckets
from oddspulse.sources.scratch import scratch_scope
from oddspulse.sources.store import Store, restarts_after_deletion
from oddspulse.sources.table import Table, distinct_dates


def _build_quarantine_spec(updates: TableSpec) -> TableSpec:
    return replace(
        updates.plus(reason="string"),
        name=f"{updates.name}_reject",
        key=("received_at", "update_id"),
        required=(),
        time="received_at",
        partitioned=True,
    )


MARKET_UPDATE_REJECT = _build_quarantine_spec(MARKET_UPDATE)
TICK_UPDATE_REJECT = _build_quarantine_spec(TICK_UPDATE)


def create_store(store: Store, sources: Mapping[str, DataFrame] | None = None) -> None:
    """Create the four core tables if they do not exist, and load `sources`, keyed by table name.

    All sources are validated before any is loaded. Rows whose key already exists are skipped.
    """
    sources = sources or {}
    loads = [(spec, sources[spec.name]) for spec in CORE_TABLES if spec.name in sources]
    for spec, rows in loads:
        spec.require_columns(rows.columns)
    if loads:
        checks = (
            count_violations(rows, spec).select("table_name", "rule", "market_uid")
            for spec, rows in loads
        )
        violation = reduce(DataFrame.union, checks).first()
        if violation:
            raise ConstraintError(
                f"{violation.table_name} breaks {violation.rule} for market {violation.market_uid!r}"
            )
    for spec in CORE_TABLES:
        store.table(spec).create()
    run_concurrently(
        store.spark, *(partial(_load, store.table(spec), rows) for spec, rows in loads)
    )
    if TREND_SCORE.name in sources:
        publish_run_notifications(store, collect_run_times(sources[TREND_SCORE.name]))


def load_markets(store: Store, delivery: DataFrame) -> None:
    """Load a batch of markets by column name. A missing `status` column defaults to 'open', but nulls are preserved."""
    create_store(store, {MARKET.name: delivery})


def apply_market_updates(store: Store, updates: DataFrame) -> Counter[str]:
    """Upsert unprocessed market updates, quarantining rows with a null in a required column.

    Returns the accepted count under `markets` and the rejected row count for each reason.
    """

    def process_batch(new_updates: DataFrame) -> Counter[str]:
        delivery = _stage(
            new_updates.withColumn("reason", check_required_columns(MARKET_UPDATE)),
            MARKET_UPDATE,
            "received_at",
        )
        merge = partial(
            upsert_markets, store.markets, with_update_arrival(accepted(delivery.rows))
        )
        run_concurrently(
            store.spark,
            merge,
            partial(_quarantine, store.table(MARKET_UPDATE_REJECT), delivery),
        )
        return delivery.counts("markets")

    with scratch_scope():
        return handle_new_updates(store, MARKET_UPDATE, updates, process_batch)


@restarts_after_deletion
def apply_tick_updates(store: Store, updates: DataFrame) -> Counter[str]:
    """Upsert unprocessed late and corrected ticks, regardless of when they were received.

    Rows with a null key or an unknown market are quarantined and not retried. Returns the accepted
    count under `ticks` and the rejected row count for each reason.
    """

    def process_batch(new_updates: DataFrame) -> Counter[str]:
        flagged = new_updates.withColumn("reason", check_required_columns(TICK_UPDATE))
        delivery = _stage(
            flag_unknown_markets(flagged, store.markets.read()), TICK_UPDATE, "ts"
        )
        merge = partial(
            upsert_ticks,
            store.ticks,
            with_update_arrival(accepted(delivery.rows)),
            delivery.accepted,
        )
        run_concurrently(
            store.spark,
            merge,
            partial(_quarantine, store.table(TICK_UPDATE_REJECT), delivery),
        )
        return delivery.counts("ticks")

    with scratch_scope():
        return handle_new_updates(store, TICK_UPDATE, updates, process_batch)


def apply_landed_markets(
    store: Store, landing: str, rescan: bool = False
) -> Counter[str]:
    """Apply new market update files from `landing`. See `handle_new_files` for file discovery."""

    def process_files(files: list[str]) -> Counter[str]:
        return apply_market_updates(
            store, read_files(store.spark, files, MARKET_UPDATE)
        )

    return (
        handle_new_files(
            store, MARKET_UPDATE.name, landing, process_files, rescan=rescan
        )
        or Counter()
    )


def apply_landed_ticks(
    store: Store, landing: str, rescan: bool = False
) -> Counter[str]:
    """Apply new tick update files from `landing`, then refresh the latest tick of each market."""

    def process_files(files: list[str]) -> Counter[str]:
        return apply_tick_updates(store, read_files(store.spark, files, TICK_UPDATE))

    counts = handle_new_files(
        store, TICK_UPDATE.name, landing, process_files, rescan=rescan
    )
    refresh_quotes(store)
    return counts or Counter()


def _load(table: Table, rows: DataFrame) -> None:
    has_partitions = table.spec.partitioned and table.paths()
    dates = distinct_dates(rows, table.spec.time) if has_partitions else None
    insert_absent(table, rows, dates, plan_buckets(rows, table.spec))


def _stage(flagged: DataFrame, spec: TableSpec, time_column: str) -> Delivery:
    return stage_delivery(
        flagged,
        [*(f"null_{name}" for name in spec.required), UNKNOWN_MARKET],
        time_column,
        "received_at",
    )


def _quarantine(table: Table, delivery: Delivery) -> None:
    insert_absent(
        table, filter_rejected(delivery.rows).distinct(), delivery.reject_dates
    )
