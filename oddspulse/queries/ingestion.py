"""Queries over landed vendor responses and updates delivered by external loaders."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.functions.time import DAY, timestamp_literal
from oddspulse.operators import monitoring, payloads
from oddspulse.operators.confirmations import unpack_hours
from oddspulse.operators.payloads import DEFAULT_VENDOR, Vendor
from oddspulse.plans import changes, exports, ingest, loading, lookback, refetch
from oddspulse.queries import AS_OF
from oddspulse.schemas import (
    API_RESPONSE,
    MARKET,
    MARKET_UPDATE,
    PRICE_TICK,
    TICK_UPDATE,
)
from oddspulse.session import run_concurrently
from oddspulse.sources.files import read_table
from oddspulse.sources.scratch import scratch_scope
from oddspulse.sources.store import Store, scratch_copy, scratch_store


def scan_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every entry of the valid listing and candle responses, with its field count."""
    entries = payloads.entries(read_table(spark, sf_dir, API_RESPONSE))
    field_count = F.array_size(F.map_keys("entry")).alias("field_count")
    return entries.select(
        "response_id", "pos", "kind", "vendor_id", "fetched_at", field_count
    )


def normalize_markets(
    spark: SparkSession, sf_dir: str, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Parse accepted listing entries into market rows."""
    return payloads.parse_listed_markets(
        read_table(spark, sf_dir, API_RESPONSE), vendor
    )


def normalize_ticks(
    spark: SparkSession, sf_dir: str, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Parse accepted candles into tick rows."""
    return payloads.parse_candle_ticks(read_table(spark, sf_dir, API_RESPONSE), vendor)


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate all responses and return the quarantined records with their rejection reasons."""
    store = scratch_store(spark)
    ingest.quarantine_invalid_responses(
        store,
        read_table(spark, sf_dir, API_RESPONSE),
        read_table(spark, sf_dir, MARKET),
    )
    return store.table(ingest.RESPONSE_REJECT).read().drop("fetched_at")


def candle_requests(
    spark: SparkSession, sf_dir: str, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Export and return the candle URLs for an external fetcher to request."""
    responses = read_table(spark, sf_dir, API_RESPONSE)
    return exports.export_candle_requests(
        scratch_store(spark), responses, vendor
    ).read()


def ingest_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market table after ingesting all landed listings."""
    store = scratch_copy(spark, sf_dir, MARKET)
    ingest.ingest_listings(store, read_table(spark, sf_dir, API_RESPONSE))
    return store.markets.read().select(*MARKET.columns)


def ingest_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tick table after ingesting all landed listings and candles."""
    load = partial(scratch_copy, spark, sf_dir, MARKET, PRICE_TICK)
    parse = partial(
        ingest.parse_responses, read_table(spark, sf_dir, API_RESPONSE), DEFAULT_VENDOR
    )
    with scratch_scope():
        store, parsed = run_concurrently(spark, load, parse)
        ingest.store_parsed(store, *parsed)
    return store.ticks.read().select(*PRICE_TICK.columns)


def upsert_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market table after upserting the market updates."""
    store = scratch_copy(spark, sf_dir, MARKET)
    loading.apply_market_updates(store, read_table(spark, sf_dir, MARKET_UPDATE))
    return store.markets.read().select(*MARKET.columns)


def upsert_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tick table after upserting the late and corrected ticks."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    loading.apply_tick_updates(store, read_table(spark, sf_dir, TICK_UPDATE))
    return store.ticks.read().select(*PRICE_TICK.columns)


def update_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply market updates, then tick updates, and return the accepted and rejected counts observed while writing."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    outcome_counts = [
        (spec.name, outcome if outcome != accepted_key else "accepted", row_count)
        for spec, apply_updates, accepted_key in (
            (MARKET_UPDATE, loading.apply_market_updates, "markets"),
            (TICK_UPDATE, loading.apply_tick_updates, "ticks"),
        )
        for outcome, row_count in apply_updates(
            store, read_table(spark, sf_dir, spec)
        ).items()
    ]
    return spark.createDataFrame(
        outcome_counts, "table_name string, outcome string, row_count bigint"
    )


def quotes_after_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's latest tick after propagating late and corrected ticks through the change feed alone."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    lookback.refresh_quotes(store)
    loading.apply_tick_updates(store, read_table(spark, sf_dir, TICK_UPDATE))
    return lookback.refresh_quotes(store)


def poll_effects(spark: SparkSession, sf_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Count inserted, corrected and confirmed-only ticks per date over two batches, the second for the last day."""
    store = _build_two_pass_store(spark, sf_dir, now)
    feed = changes.get_change_feed(store.ticks)
    confirmations = changes.get_confirmations_table(store.ticks)
    return monitoring.summarise_merges(feed.read(), unpack_hours(confirmations.read()))


def provisional_ticks(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the last week's ticks that were fetched before their hour ended and never corrected or confirmed."""
    return refetch.provisional_ticks(_build_two_pass_store(spark, sf_dir, now), now)


def unlisted_markets(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the polled vendor's open markets that the last day's listings neither updated nor confirmed."""
    store = scratch_copy(spark, sf_dir, MARKET)
    responses = read_table(spark, sf_dir, API_RESPONSE)
    is_recent = F.col("fetched_at") >= timestamp_literal(now - DAY)
    for batch_filter in (~is_recent, is_recent):
        ingest.ingest_listings(store, responses.filter(batch_filter))
    return refetch.unlisted_markets(store, now)


def candle_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise how often and how late overlapping polls revised each market's candles."""
    return monitoring.summarise_candle_revisions(
        read_table(spark, sf_dir, API_RESPONSE)
    )


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and JSON types in vendor payloads to detect schema drift."""
    return monitoring.profile_fields(read_table(spark, sf_dir, API_RESPONSE))


def _build_two_pass_store(spark: SparkSession, sf_dir: str, now: datetime) -> Store:
    """Ingest all responses into a scratch copy of the tables, with the last day's candles in a second pass."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    responses = read_table(spark, sf_dir, API_RESPONSE)
    in_first_pass = (F.col("kind") == payloads.LISTING) | (
        F.col("fetched_at") < timestamp_literal(now - DAY)
    )
    for batch_filter in (in_first_pass, ~in_first_pass):
        ingest.ingest(store, responses.filter(batch_filter))
    return store
