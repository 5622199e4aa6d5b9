"""Tick upserts that write only changed rows and publish them to a change feed.

Each poll resends 48 hours of candles, nearly all unchanged. Unchanged rows do not rewrite any tick file, but they
must still supersede older versions that arrive late. Their keys and arrivals are therefore appended to a narrow
*confirmations* table, with one row per market and day. Only versions no newer than the latest confirmation are
looked up in that table.

Inserted and updated ticks are also appended to the *change feed*, with their old values and the merge timestamp.
Downstream jobs can consume the feed instead of rescanning the ticks. The ticks, feed and confirmations share one
pointer and commit atomically, so every change appears in the feed exactly once, even if a job is interrupted.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from oddspulse.functions.time import from_micros, timestamp_literal, midnight, to_micros
from oddspulse.operators.confirmations import pack_hours, unpack_hours
from oddspulse.operators.joins import BROADCAST_KEYS, split_by_bloom_filter
from oddspulse.operators.merge import (
    CONFIRM,
    INSERT,
    UPDATE,
    select_newer_versions,
    drop_superseded_versions,
)
from oddspulse.plans.deliveries import Footprint
from oddspulse.plans.writes import remove_markets
from oddspulse.schemas import ARRIVAL_TYPE, TableSpec
from oddspulse.session import rewrite_settings, run_concurrently
from oddspulse.sources.layout import date_of, plan_buckets
from oddspulse.sources.scratch import materialize_observed, scratch_scope
from oddspulse.sources.table import FILE_COLUMN, Revision, Table

# Target number of incoming rows per task in a large merge. Each task also sorts the matching stored ticks.
ROWS_PER_TASK = 200_000
# Maximum number of updated keys to broadcast. Broadcasting avoids a second scan of the affected files.
BROADCAST_CORRECTIONS = 500_000


@dataclass(frozen=True)
class Purge:
    """Result of deleting markets from the ticks: the new `get_purge_count` value and the ISO dates left empty."""

    number: int
    emptied: set[str]


def feed_spec(ticks: TableSpec) -> TableSpec:
    """Build a tick table's change feed spec. `merged_at` increases with every merge; inserts have null old values."""
    value_types = {name: ticks.types[name] for name in _value_columns(ticks)}
    old_value_types = {
        f"old_{name}": sql_type for name, sql_type in value_types.items()
    }
    types = {
        "merged_at": "timestamp",
        **_key_types(ticks),
        "change_type": "string",
        **value_types,
        **old_value_types,
    }
    return TableSpec(
        f"{ticks.name}_change",
        types,
        key=("merged_at", *ticks.key),
        time="merged_at",
        partitioned=True,
    )


def confirmation_spec(ticks: TableSpec) -> TableSpec:
    """Build the confirmations table spec (see `pack_hours`), partitioned and bucketed like the ticks."""
    types = {**_key_types(ticks), "arrival": ARRIVAL_TYPE, "hours": "int"}
    return replace(ticks, name=f"{ticks.name}_confirmation", types=types)


def get_change_feed(ticks: Table) -> Table:
    """Return the table of all unexpired changes merged into `ticks`."""
    return ticks.companion(feed_spec(ticks.spec))


def get_confirmations_table(ticks: Table) -> Table:
    """Return the table that records unchanged redeliveries of rows in `ticks`."""
    return ticks.companion(confirmation_spec(ticks.spec))


def get_feed_position(ticks: Table | Revision) -> int:
    """Return the latest merge's `merged_at` in epoch microseconds, or 0 before the first merge."""
    return ticks.note().get("merged_at", 0)


def get_purge_count(ticks: Table | Revision) -> int:
    """Return how many times markets were deleted from the ticks. The feed does not record which markets."""
    return ticks.note().get("purges", 0)


def read_changes_since(ticks: Revision, position: int) -> DataFrame | None:
    """Return the changes between an earlier `get_feed_position` and this snapshot, or None if any have expired."""
    feed = ticks.companion(feed_spec(ticks.spec))
    if position == get_feed_position(ticks):
        return feed.read_paths([])
    if position < feed.note().get("complete_from", 0):
        return None
    return feed.read_range(
        from_micros(position + 1), from_micros(get_feed_position(ticks) + 1)
    )


def upsert_ticks(
    table: Table,
    incoming: DataFrame,
    footprint: Footprint | None = None,
    *first: Callable,
) -> int:
    """Upsert ticks, keeping the version with the latest `arrival` per key, and return the incoming row count.

    Only the dates and buckets in `footprint` are read, and only files containing updated ticks are rewritten.
    Repeating a merge writes nothing. The `first` jobs run concurrently with the merge and must succeed before
    it commits. They are rerun if the merge is retried.
    """

    def merge(ticks: Revision) -> None:
        run_concurrently(
            table.spark, partial(_upsert, ticks, incoming, footprint), *first
        )

    with scratch_scope():
        if footprint is None:
            incoming, metrics = materialize_observed(
                incoming, all=Footprint.aggregate(table.spec.time, F.lit(True))
            )
            footprint = Footprint.of(metrics.all)
        table.revise(merge)
    return footprint.row_count


def expire_ticks(table: Table, before: date) -> None:
    """Drop tick and confirmation partitions older than `before`."""

    def drop_expired_partitions(ticks: Revision) -> None:
        for revision in (ticks, ticks.companion(confirmation_spec(ticks.spec))):
            revision.drop_dates([day for day in revision.dates() if day < before])

    table.revise(drop_expired_partitions)


def expire_feed(table: Table, before: date) -> None:
    """Drop change feed partitions older than `before`. Consumers that still need them rebuild from the ticks."""

    def drop_expired_partitions(feed: Revision) -> None:
        if expired_dates := [day for day in feed.dates() if day < before]:
            feed.drop_dates(expired_dates)
            feed.set_note(
                complete_from=min(to_micros(midnight(before)), get_feed_position(table))
            )

    get_change_feed(table).revise(drop_expired_partitions)


def fold_confirmations(table: Table, dates: Collection[date]) -> None:
    """Compact the given dates to the latest confirmation per tick, which makes the earlier ones redundant."""

    def keep_latest(packed: DataFrame) -> DataFrame:
        return pack_hours(
            unpack_hours(packed)
            .groupBy(*table.spec.key)
            .agg(F.max("arrival").alias("arrival"))
        )

    get_confirmations_table(table).compact(dates, keep_latest)


def purge_ticks(table: Table, markets: DataFrame, slots: Collection[int]) -> Purge:
    """Atomically delete the given markets from the ticks, the change feed and the confirmations."""

    def purge(ticks: Revision) -> Purge:
        revisions = [
            ticks,
            ticks.companion(feed_spec(ticks.spec)),
            ticks.companion(confirmation_spec(ticks.spec)),
        ]
        run_concurrently(
            ticks.spark,
            *(
                partial(remove_markets, revision, markets, slots)
                for revision in revisions
            ),
        )
        ticks.keep_stamps()
        ticks.set_note(purges=get_purge_count(ticks) + 1)
        emptied_dates = set(ticks.dates()) - set(map(date_of, ticks.revised_paths()))
        return Purge(
            get_purge_count(ticks) + 1, {day.isoformat() for day in emptied_dates}
        )

    return table.revise(purge)


def _upsert(ticks: Revision, incoming: DataFrame, footprint: Footprint) -> None:
    if not footprint.row_count:
        return
    key = list(ticks.spec.key)
    change_type = F.col("change_type")
    feed = ticks.companion(feed_spec(ticks.spec))
    confirmations = ticks.companion(confirmation_spec(ticks.spec))
    # Without these settings, Spark packs the files of all the largest date partitions into the first scan task.
    with rewrite_settings(ticks.spark):
        versions, metrics = _resolve_latest_versions(
            ticks, confirmations, incoming, footprint
        )
    merged_at = max(get_feed_position(ticks) + 1, to_micros(datetime.now(UTC)))
    writes = []
    rows_to_append = changes = versions.filter(change_type != CONFIRM)
    updates = versions.filter(change_type == UPDATE).withColumnRenamed(
        f"old_{FILE_COLUMN}", FILE_COLUMN
    )
    if metrics.files and ticks.can_drop_keys(metrics.files):
        writes.append(partial(ticks.drop_keys, metrics.files, updates))
    elif metrics.files:
        stored = ticks.read_paths(metrics.files)
        updated_keys = updates.select(*key)
        if metrics.corrections <= BROADCAST_CORRECTIONS:
            unchanged = stored.join(F.broadcast(updated_keys), key, "anti")
        else:
            # The few Bloom filter false positives are written, unchanged, to the same files as the changed rows.
            candidates, unchanged = split_by_bloom_filter(
                stored, updated_keys, key, metrics.corrections
            )
            # Use a left join: Spark would push an anti-join below the filter and shuffle all stored ticks.
            flagged = candidates.join(
                updated_keys.withColumn("is_corrected", F.lit(True)), key, "left"
            )
            false_positives = flagged.filter(F.col("is_corrected").isNull()).drop(
                "is_corrected"
            )
            rows_to_append = changes.unionByName(
                false_positives, allowMissingColumns=True
            )
        writes.append(
            partial(ticks.replace_files, metrics.files, unchanged, laid_out=True)
        )
    if metrics.changes:
        # The next poll is likely to update these same ticks, so keep them in separate files from the stable ones.
        writes.append(
            partial(
                _append_rows,
                ticks,
                rows_to_append,
                sized_like=changes,
                row_count=metrics.changes,
            )
        )
        writes.append(
            partial(
                feed.add,
                changes.withColumn(
                    "merged_at", timestamp_literal(from_micros(merged_at))
                ),
            )
        )
    if metrics.newest_confirmation is not None:
        confirmed = versions.filter(change_type == CONFIRM)
        writes.append(
            partial(
                _append_rows,
                confirmations,
                pack_hours(confirmed),
                sized_like=confirmed,
                row_count=metrics.equal,
            )
        )
        previous_confirmed_until = ticks.note().get(
            "confirmed_until", metrics.newest_confirmation
        )
        ticks.set_note(
            confirmed_until=max(previous_confirmed_until, metrics.newest_confirmation)
        )
    if writes:
        run_concurrently(ticks.spark, *writes)
        ticks.keep_stamps(for_new_dates=merged_at)
        ticks.set_note(merged_at=merged_at)


def _append_rows(
    revision: Revision, rows: DataFrame, sized_like: DataFrame, row_count: int
) -> None:
    """Append rows, planning buckets from the materialised `sized_like` rows, which are cheaper to count by date."""
    revision.add(rows, buckets=plan_buckets(sized_like, revision.spec, row_count))


def _resolve_latest_versions(
    ticks: Revision, confirmations: Revision, incoming: DataFrame, footprint: Footprint
) -> tuple[DataFrame, Row]:
    """Materialise the `select_newer_versions` rows that no confirmation supersedes; return them with their metrics."""
    key = list(ticks.spec.key)
    change_type = F.col("change_type")
    arrival_micros = F.unix_micros("arrival.time")
    is_late = (change_type != INSERT) & (
        arrival_micros <= F.lit(ticks.note().get("confirmed_until"))
    )
    aggregates = {
        "changes": F.count_if(change_type != CONFIRM),
        "equal": F.count_if(change_type == CONFIRM),
        "corrections": F.count_if(change_type == UPDATE),
        "files": F.collect_set(
            F.when(change_type == UPDATE, F.col(f"old_{FILE_COLUMN}"))
        ),
        "newest_confirmation": F.max(F.when(change_type == CONFIRM, arrival_micros)),
    }
    stored = _prefilter_by_keys(
        ticks.read(footprint.dates, footprint.slots, with_files=True),
        incoming,
        key,
        footprint,
    )
    versions, metrics = materialize_observed(
        select_newer_versions(
            _repartition_by_size(stored, key, footprint),
            _repartition_by_size(incoming, key, footprint),
            key,
            _value_columns(ticks.spec),
        ),
        late=Footprint.aggregate(ticks.spec.time, is_late),
        late_since=F.min(F.when(is_late, arrival_micros)),
        **aggregates,
    )
    late_footprint = Footprint.of(metrics.late)
    if not late_footprint.row_count:
        return versions, metrics
    is_recent = F.col("arrival.time") >= timestamp_literal(
        from_micros(metrics.late_since)
    )
    recent_confirmations = unpack_hours(
        confirmations.read(late_footprint.dates, late_footprint.slots).filter(is_recent)
    )
    candidates = _repartition_by_size(
        _prefilter_by_keys(
            recent_confirmations, versions.filter(is_late), key, late_footprint
        ),
        key,
        footprint,
    )
    return materialize_observed(
        drop_superseded_versions(
            _repartition_by_size(versions, key, footprint), candidates, key
        ),
        **aggregates,
    )


def _prefilter_by_keys(
    stored: DataFrame, lookup_rows: DataFrame, key: list[str], footprint: Footprint
) -> DataFrame:
    """Prefilter stored rows for a join with `lookup_rows`, dropping nearly all unmatched rows before the shuffle."""
    if footprint.row_count <= BROADCAST_KEYS:
        stored = stored.join(F.broadcast(lookup_rows.select(*key)), key, "semi")
    else:
        stored, _ = split_by_bloom_filter(stored, lookup_rows, key, footprint.row_count)
    return stored.hint("merge")


def _repartition_by_size(
    rows: DataFrame, key: list[str], footprint: Footprint
) -> DataFrame:
    """Repartition large deliveries by row count. Spark would use shuffle bytes, which understate the sort size."""
    if footprint.row_count <= BROADCAST_KEYS:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, footprint.row_count // ROWS_PER_TASK + 1), *key
    )


def _key_types(ticks: TableSpec) -> dict[str, str]:
    return {name: ticks.types[name] for name in ticks.key}


def _value_columns(ticks: TableSpec) -> list[str]:
    return [name for name in ticks.columns if name not in (*ticks.key, "arrival")]
