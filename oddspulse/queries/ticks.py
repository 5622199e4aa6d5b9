"""Queries on the tick time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddspulse.operators import comovement, monitoring, series
from oddspulse.plans.maintenance import TICK_POLICY
from oddspulse.queries import AS_OF
from oddspulse.schemas import MARKET, PRICE_TICK
from oddspulse.sources.files import read_table, read_tables


def rolling_volume_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each tick's single-candle volume with a rolling 24-hour sum."""
    return series.with_rolling_volume(read_table(spark, sf_dir, PRICE_TICK))


def tick_changes_24h(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tick's volume, price and liquidity changes against the latest tick as of 24 hours earlier."""
    return series.compute_tick_changes(read_table(spark, sf_dir, PRICE_TICK))


def daily_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate ticks into one OHLC candle per market and day, for history beyond tick retention."""
    return series.daily_candles(read_table(spark, sf_dir, PRICE_TICK))


def hourly_price_grid(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Resample each market's price hourly over the retention period, forward-filling gaps."""
    return series.resample_hourly_prices(
        read_table(spark, sf_dir, PRICE_TICK), now - TICK_POLICY.keep, now
    )


def tick_gaps(spark: SparkSession, sf_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Find gaps in the hourly series and flag those the next poll can still backfill."""
    return series.find_tick_gaps(read_table(spark, sf_dir, PRICE_TICK), now)


def volume_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find candles whose volume is far enough above the daily median to saturate the score."""
    return series.find_volume_spikes(read_table(spark, sf_dir, PRICE_TICK))


def tick_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing and invalid price, volume and liquidity values per vendor and day."""
    return monitoring.summarise_tick_quality(
        *read_tables(spark, sf_dir, PRICE_TICK, MARKET)
    )


def comoving_markets(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find pairs of markets whose prices moved together over the last week."""
    return comovement.find_comoving_markets(read_table(spark, sf_dir, PRICE_TICK), now)
