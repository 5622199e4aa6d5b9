"""Market upserts that avoid rewriting markets that are relisted unchanged.

Every poll lists all markets, nearly all unchanged. As with ticks (see `changes`), their IDs and arrivals are appended
to a narrow confirmations table, which shares the market table's pointer and is read only for late-arriving versions.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from oddspulse.functions.time import from_micros
from oddspulse.operators.confirmations import with_latest_arrival
from oddspulse.operators.merge import CONFIRM, UPDATE, detect_market_changes
from oddspulse.plans.writes import remove_markets
from oddspulse.schemas import ARRIVAL_TYPE, MARKET, TableSpec
from oddspulse.session import run_concurrently
from oddspulse.sources.scratch import materialize_observed, scratch_scope
from oddspulse.sources.table import FILE_COLUMN, Revision, Table

MARKET_CONFIRMATION = TableSpec(
    "market_confirmation",
    {"market_uid": "string", "arrival": ARRIVAL_TYPE},
    key=("market_uid", "arrival"),
    time="arrival.time",
    partitioned=True,
    bucketed=True,
)
# Compaction threshold. Half-hourly polls that each add a new market reach it in four days.
MAX_WRITES = 192


def upsert_markets(table: Table, incoming: DataFrame) -> None:
    """Upsert market rows with an `arrival` column into the table.

    New markets are appended, and only files containing updated markets are rewritten. Repeating a merge
    writes nothing.
    """
    with scratch_scope():
        table.revise(partial(_merge_markets, incoming=incoming))


def fold_listings(table: Table, before: date) -> None:
    """Compact confirmations older than `before` to the latest per market, which makes the earlier ones redundant."""

    def compact_confirmations(confirmations: Revision) -> None:
        past_dates = {day for day in confirmations.dates() if day < before}
        if past_dates - set(confirmations.compact_dates()):
            latest = (
                confirmations.read(past_dates)
                .groupBy("market_uid")
                .agg(F.max("arrival").alias("arrival"))
            )
            confirmations.drop_dates(past_dates)
            confirmations.add(latest, compact=True)

    table.companion(MARKET_CONFIRMATION).revise(compact_confirmations)


def gather_markets(table: Table, most_writes: int = MAX_WRITES) -> None:
    """Compact the market table's small files once they span more than `most_writes` writes."""

    def compact_files(markets: Revision) -> None:
        if len({path.partition("/")[0] for path in markets.paths()}) > most_writes:
            markets.replace_files(markets.paths(), markets.read_paths(markets.paths()))

    table.revise(compact_files)


def purge_markets(table: Table, markets: DataFrame, slots: Collection[int]) -> None:
    """Atomically delete the given markets and their confirmations."""

    def purge(target: Revision) -> None:
        revisions = [target, target.companion(MARKET_CONFIRMATION)]
        run_concurrently(
            target.spark,
            *(
                partial(remove_markets, revision, markets, slots)
                for revision in revisions
            )
        )
        _check_write_conflict(target)

    table.revise(purge)


def _merge_markets(markets: Revision, incoming: DataFrame) -> None:
    confirmations = markets.companion(MARKET_CONFIRMATION)
    stored = markets.read(with_files=True)
    confirmed_until = markets.note().get("confirmed_until")
    change_type = F.col("change_type")
    versions, metrics = _materialize_versions(stored, incoming, confirmed_until)
    if metrics.late_since is not None:
        recent_confirmations = confirmations.read_range(
            from_micros(metrics.late_since), from_micros(confirmed_until + 1)
        )
        versions, metrics = _materialize_versions(
            with_latest_arrival(stored, recent_confirmations, MARKET.key),
            incoming,
            confirmed_until,
        )
    writes = []
    if metrics.files:
        unchanged = markets.read_paths(metrics.files).join(
            versions.filter(change_type == UPDATE), "market_uid", "anti"
        )
        writes.append(partial(markets.replace_files, metrics.files, unchanged))
    if metrics.changes:
        # New and updated markets are the most likely to change again, so keep them in separate files from stable ones.
        writes.append(
            partial(
                markets.add, versions.filter(change_type != CONFIRM).hint("rebalance")
            )
        )
    if metrics.newest_confirmation is not None:
        writes.append(
            partial(confirmations.add, versions.filter(change_type == CONFIRM))
        )
        if confirmed_until is None or confirmed_until < metrics.newest_confirmation:
            markets.set_note(confirmed_until=metrics.newest_confirmation)
    if writes:
        run_concurrently(markets.spark, *writes)
        _check_write_conflict(markets)


def _materialize_versions(
    stored: DataFrame, incoming: DataFrame, confirmed_until: int | None
) -> tuple[DataFrame, Row]:
    """Materialise the result of `detect_market_changes` and return it with its observed metrics."""
    change_type = F.col("change_type")
    arrival_micros = F.unix_micros("arrival.time")
    return materialize_observed(
        detect_market_changes(stored, incoming),
        changes=F.count_if(change_type != CONFIRM),
        files=F.collect_set(F.when(change_type == UPDATE, F.col(FILE_COLUMN))),
        newest_confirmation=F.max(F.when(change_type == CONFIRM, arrival_micros)),
        late_since=F.min(
            F.when(
                F.col("supersedes") & (arrival_micros <= F.lit(confirmed_until)),
                arrival_micros,
            )
        ),
    )


def _check_write_conflict(markets: Revision) -> None:
    """Bump a version counter so the second of two concurrent jobs retries, even if the first only confirmed markets."""
    markets.set_note(turn=markets.note().get("turn", 0) + 1)
