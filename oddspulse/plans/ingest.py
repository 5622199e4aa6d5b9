"""Ingestion of landed vendor responses into the market and tick tables.

The jobs return the counts of accepted `markets` and `ticks`, and of rejected rows by reason.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.operators.integrity import UNKNOWN_MARKET, orphans
from oddspulse.operators.joins import with_hash_join_hint
from oddspulse.operators.merge import with_response_arrival
from oddspulse.operators.monitoring import RECEIPT_TYPES, build_receipts
from oddspulse.operators.payloads import (
    DEFAULT_VENDOR,
    REJECT_REASONS,
    Vendor,
    accepted,
    checked_candles,
    checked_listings,
    filter_rejected,
)
from oddspulse.plans.changes import upsert_ticks
from oddspulse.plans.deliveries import Delivery, stage_delivery
from oddspulse.plans.listings import upsert_markets
from oddspulse.plans.progress import handle_new_files
from oddspulse.plans.writes import insert_absent
from oddspulse.schemas import API_RESPONSE, TableSpec
from oddspulse.session import run_concurrently
from oddspulse.sources.files import read_files
from oddspulse.sources.raw import FETCH_LOG_NAME, read_raw_responses
from oddspulse.sources.scratch import materialize, materialize_observed, scratch_scope
from oddspulse.sources.store import Store, restarts_after_deletion
from oddspulse.sources.table import distinct_dates

# Each reject references its response and, unless the whole response was rejected, the position of its entry.
RESPONSE_REJECT = TableSpec(
    "response_reject",
    {
        "response_id": "bigint",
        "pos": "int",
        "kind": "string",
        "reason": "string",
        "fetched_at": "timestamp",
    },
    key=("fetched_at", "response_id", "pos"),
    time="fetched_at",
    partitioned=True,
)
RESPONSE_RECEIPT = TableSpec(
    "response_receipt",
    RECEIPT_TYPES,
    key=("fetched_at", "response_id"),
    time="fetched_at",
    partitioned=True,
)


def ingest(
    store: Store, responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> Counter[str]:
    """Store listings, then candles. Candles whose market is neither stored nor listed are rejected."""
    with scratch_scope():
        return _count_outcomes(
            *store_parsed(store, *parse_responses(responses, vendor))
        )


def ingest_landed(
    store: Store, landing: str, vendor: Vendor = DEFAULT_VENDOR, rescan: bool = False
) -> Counter[str]:
    """Ingest the new Parquet response files that `handle_new_files` discovers in `landing`."""

    def ingest_files(paths: list[str]) -> Counter[str]:
        return ingest(store, read_files(store.spark, paths, API_RESPONSE), vendor)

    return (
        handle_new_files(
            store, f"responses_{vendor.name}", landing, ingest_files, rescan=rescan
        )
        or Counter()
    )


def ingest_raw(
    store: Store, landing: str, vendor: Vendor = DEFAULT_VENDOR, rescan: bool = False
) -> Counter[str]:
    """Ingest raw response bodies from new polls in `landing` (see `sources.raw`), writing a receipt per response.

    Each receipt is written once, and its `final_rows` is computed relative to the responses in the same batch.
    """

    def ingest_polls(log_paths: list[str]) -> Counter[str]:
        with scratch_scope():
            # Materialise so that the many small files are opened only once.
            responses = materialize(read_raw_responses(store.spark, log_paths))
            listings, candles = store_parsed(store, *parse_responses(responses, vendor))
            receipts = build_receipts(responses, listings.rows, candles.rows)
            insert_absent(
                store.table(RESPONSE_RECEIPT),
                receipts,
                distinct_dates(responses, "fetched_at"),
            )
            return _count_outcomes(listings, candles)

    return (
        handle_new_files(
            store, f"raw_{vendor.name}", landing, ingest_polls, FETCH_LOG_NAME, rescan
        )
        or Counter()
    )


def ingest_listings(
    store: Store, responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> Counter[str]:
    """Upsert the markets in the listing responses."""
    with scratch_scope():
        listings = _stage_listings(responses, vendor)
        store_listings(store, listings)
        return listings.counts("markets")


def quarantine_invalid_responses(
    store: Store,
    responses: DataFrame,
    markets: DataFrame,
    vendor: Vendor = DEFAULT_VENDOR,
) -> Counter[str]:
    """Quarantine everything `ingest` would reject given these markets, without modifying any other table."""
    with scratch_scope():
        listings, candles = parse_responses(responses, vendor)
        unknown_markets = _find_unknown_markets(
            candles, _get_known_markets(markets, listings)
        )
        rejected = _stage_rejected_candles(candles, unknown_markets).with_rejects_of(
            listings
        )
        quarantine(store, rejected)
        return rejected.rejects


def parse_responses(responses: DataFrame, vendor: Vendor) -> list[Delivery]:
    """Parse, validate and stage listings and candles concurrently, returning them in that order."""
    return run_concurrently(
        responses.sparkSession,
        lambda: _stage_listings(responses, vendor),
        lambda: _stage(checked_candles(responses, vendor).drop("vendor_id")),
    )


def store_listings(store: Store, listings: Delivery) -> None:
    """Upsert the accepted listing entries and quarantine the rejected ones."""
    run_concurrently(
        store.spark,
        partial(_upsert_listed_markets, store, listings),
        partial(quarantine, store, listings),
    )


def store_candles(
    store: Store,
    candles: Delivery,
    markets: DataFrame,
    reject_handler: Callable[[Delivery], None],
    *first: Callable,
) -> Delivery:
    """Upsert accepted candles of `markets`, pass the rest to `reject_handler`, and return all with any reject reasons.

    The `first` jobs run concurrently and must succeed before the ticks are committed.
    """
    unknown_markets = _find_unknown_markets(candles, markets)
    valid_candles = accepted(candles.rows).join(unknown_markets, "market_uid", "anti")

    def process_rejects() -> Delivery:
        rejected = _stage_rejected_candles(candles, unknown_markets)
        reject_handler(rejected)
        return rejected

    upsert_job = partial(
        upsert_ticks,
        store.ticks,
        with_response_arrival(valid_candles),
        candles.accepted,
        *first,
    )
    rejected, _ = run_concurrently(store.spark, process_rejects, upsert_job)
    footprint = replace(
        candles.accepted,
        row_count=candles.accepted.row_count - rejected.rejects[UNKNOWN_MARKET],
    )
    return replace(
        rejected, rows=valid_candles.unionByName(rejected.rows), accepted=footprint
    )


def quarantine(store: Store, delivery: Delivery) -> None:
    """Record each rejected response and entry once, with its reject reason."""
    if delivery.rejects:
        insert_absent(
            store.table(RESPONSE_REJECT),
            filter_rejected(delivery.rows),
            delivery.reject_dates,
        )


@restarts_after_deletion
def store_parsed(
    store: Store, listings: Delivery, candles: Delivery
) -> tuple[Delivery, Delivery]:
    """Store what `parse_responses` gave, and return it with the candles of unknown markets refused.

    The candles are merged while the markets are written, since that small write would leave the cluster idle.
    """

    def quarantine_all_rejects(rejected_candles: Delivery) -> None:
        quarantine(store, rejected_candles.with_rejects_of(listings))

    known_markets = _get_known_markets(store.markets.read(), listings)
    return listings, store_candles(
        store,
        candles,
        known_markets,
        quarantine_all_rejects,
        partial(_upsert_listed_markets, store, listings),
    )


def _upsert_listed_markets(store: Store, listings: Delivery) -> None:
    upsert_markets(store.markets, with_response_arrival(accepted(listings.rows)))


def _get_known_markets(markets: DataFrame, listings: Delivery) -> DataFrame:
    """Return stored and listed market IDs. An ID may appear twice, which does not affect semi- or anti-joins."""
    return markets.select("market_uid").union(
        accepted(listings.rows).select("market_uid").distinct()
    )


def _find_unknown_markets(candles: Delivery, markets: DataFrame) -> DataFrame:
    """Return the market IDs referenced by accepted candles but missing from `markets`.

    There are usually few. Joining the candles to all markets would be skewed, sorting the busiest market in one task.
    """
    referenced_markets = accepted(candles.rows).select("market_uid").distinct()
    unknown_markets, metrics = materialize_observed(
        orphans(referenced_markets, markets), markets=F.count("*")
    )
    return with_hash_join_hint(unknown_markets, metrics.markets)


def _stage_rejected_candles(candles: Delivery, unknown_markets: DataFrame) -> Delivery:
    orphaned = (
        accepted(candles.rows)
        .join(unknown_markets, "market_uid", "semi")
        .withColumn("reason", F.lit(UNKNOWN_MARKET))
    )
    return _stage(filter_rejected(candles.rows).unionByName(orphaned))


def _stage_listings(responses: DataFrame, vendor: Vendor) -> Delivery:
    return _stage(checked_listings(responses, vendor), "fetched_at")


def _stage(validated: DataFrame, time: str = "ts") -> Delivery:
    return stage_delivery(
        validated, (*REJECT_REASONS, UNKNOWN_MARKET), time, "fetched_at"
    )


def _count_outcomes(listings: Delivery, candles: Delivery) -> Counter[str]:
    return listings.counts("markets") + candles.counts("ticks")
