"""Queries on markets and their questions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddspulse.operators import catalog, matching, monitoring
from oddspulse.queries import AS_OF
from oddspulse.schemas import API_RESPONSE, MARKET, MARKET_UPDATE, PRICE_TICK
from oddspulse.sources.files import read_table, read_tables


def stale_open_markets(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find markets still marked open that are past their close time, inactive or no longer listed."""
    return monitoring.find_stale_open_markets(
        *read_tables(spark, sf_dir, MARKET, PRICE_TICK, API_RESPONSE), now
    )


def market_change_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each market's SCD Type 2 history, including the versions that an upsert overwrites."""
    return catalog.build_market_versions(read_table(spark, sf_dir, MARKET_UPDATE))


def cross_vendor_spreads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the current price spread for questions listed by multiple vendors."""
    return catalog.vendor_spreads(*read_tables(spark, sf_dir, MARKET, PRICE_TICK))


def category_vendor_summary(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Aggregate market counts, volume and liquidity by category and vendor, with subtotals."""
    return catalog.summarise_by_category_and_vendor(
        *read_tables(spark, sf_dir, MARKET, PRICE_TICK), now
    )


def approx_active_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of traded markets per category, daily and over the trailing week."""
    return catalog.estimate_active_markets(
        *read_tables(spark, sf_dir, PRICE_TICK, MARKET)
    )


def similar_questions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of markets with near-duplicate questions, within and across vendors."""
    return matching.find_similar_questions(read_table(spark, sf_dir, MARKET))


def related_market_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group markets into connected components of near-duplicate questions, to deduplicate lists by event."""
    return matching.group_related_markets(read_table(spark, sf_dir, MARKET))
