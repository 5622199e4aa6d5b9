"""Streaming jobs that update markets, ticks and scores from vendor responses.

State is kept in the tables. Each row records its fetch time, so out-of-order, duplicate and arbitrarily late
responses are all handled correctly.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddspulse.derived import PENDING_TICK
from oddspulse.functions.score import STANDARD, ScoreProfile
from oddspulse.functions.time import from_micros
from oddspulse.operators.integrity import UNKNOWN_MARKET
from oddspulse.operators.merge import with_response_arrival
from oddspulse.operators.payloads import DEFAULT_VENDOR, Vendor
from oddspulse.plans.changes import upsert_ticks
from oddspulse.plans.deliveries import Delivery
from oddspulse.plans.ingest import (
    ingest_listings,
    parse_responses,
    quarantine,
    store_candles,
    store_listings,
)
from oddspulse.plans.scoring import compute_run, replace_run
from oddspulse.plans.writes import delete_rows_of
from oddspulse.sources.scratch import staged
from oddspulse.sources.store import Store
from oddspulse.streaming.runner import build_store_writer


def stream_markets(
    responses: DataFrame, store: Store, vendor: Vendor = DEFAULT_VENDOR
) -> DataStreamWriter:
    """Update the market table from the listings in a stream of responses."""
    return build_store_writer(
        responses,
        store,
        "markets",
        lambda batch_df, _: ingest_listings(store, batch_df, vendor),
    )


def stream_ticks(
    responses: DataFrame, store: Store, vendor: Vendor = DEFAULT_VENDOR
) -> DataStreamWriter:
    """Update the market and tick tables from a stream of responses."""
    return build_store_writer(
        responses,
        store,
        "ticks",
        lambda batch_df, _: _ingest_batch(store, batch_df, vendor),
    )


def stream_scores(
    responses: DataFrame,
    store: Store,
    vendor: Vendor = DEFAULT_VENDOR,
    profile: ScoreProfile = STANDARD,
) -> DataStreamWriter:
    """Ingest each micro-batch, then score and rank all open markets as of the latest fetch time seen so far.

    Markets with no new data are rescored too, since their freshness and baseline depend on the as-of time. That time
    is derived from the data, so a retried batch overwrites its own run instead of creating a duplicate.
    """
    bookmark = store.bookmark("scores_clock")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_micros = batch_df.agg(
            F.greatest(F.unix_micros(F.max("fetched_at")), F.lit(bookmark.get()))
        ).first()[0]
        if latest_micros is None:
            return
        bookmark.set(latest_micros)
        _ingest_batch(store, batch_df, vendor)
        as_of = from_micros(latest_micros)
        with staged(compute_run(store, as_of, profile)) as run_df:
            replace_run(store, run_df, as_of)

    return build_store_writer(responses, store, "scores", process_batch)


def _ingest_batch(store: Store, responses: DataFrame, vendor: Vendor) -> None:
    listings, candles = parse_responses(responses, vendor)
    store_listings(store, listings)
    _store_buffered_candles(store)
    store_candles(
        store, candles, store.markets.read(), partial(_quarantine_or_buffer, store)
    )


def _quarantine_or_buffer(store: Store, refused: Delivery) -> None:
    quarantine(store, refused.without(UNKNOWN_MARKET))
    if refused.rejects[UNKNOWN_MARKET]:
        store.table(PENDING_TICK).append(
            with_response_arrival(
                refused.rows.filter(F.col("reason") == UNKNOWN_MARKET)
            )
        )


def _store_buffered_candles(store: Store) -> None:
    """Upsert buffered candles whose market is now known. The buffer is only read if the set of markets has changed."""
    pending_table = store.table(PENDING_TICK)
    bookmark = store.bookmark(PENDING_TICK.name)
    markets_df = store.markets.read().select("market_uid")
    fingerprint = list(
        markets_df.agg(F.count("*"), F.bit_xor(F.xxhash64("market_uid"))).first()
    )
    if fingerprint != bookmark.get() and pending_table.paths():
        with staged(
            pending_table.read().join(markets_df, "market_uid", "semi")
        ) as matched_df:
            # Delete from the buffer only after the upsert, so a failure in between loses no candles.
            if upsert_ticks(store.ticks, matched_df):
                delete_rows_of(
                    pending_table, matched_df.select("market_uid").distinct()
                )
    bookmark.set(fingerprint)
