"""Queries for evaluating the trend score and tuning its parameters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from oddspulse.operators import scoring, tuning
from oddspulse.queries import AS_OF
from oddspulse.schemas import (
    MARKET,
    PRICE_TICK,
    SCORE_PROFILE,
    TICK_UPDATE,
    TREND_SCORE,
    TREND_SIGNAL,
)
from oddspulse.sources.files import read_table, read_tables


def score_profile_sweep(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Score and rank all open markets under each stored profile of weights, caps, decay and minimum liquidity."""
    markets, ticks, profiles = read_tables(
        spark, sf_dir, MARKET, PRICE_TICK, SCORE_PROFILE
    )
    return scoring.sweep_profiles(markets, ticks, now, profiles)


def score_with_rolling_volume(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare each market's score using rolling 24-hour volume with its score using single-candle volume."""
    return scoring.rolling_volume_scores(
        *read_tables(spark, sf_dir, MARKET, PRICE_TICK), now
    )


def rescore_after_corrections(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compare scores and ranks before and after applying late and corrected ticks."""
    return tuning.compute_correction_impact(
        *read_tables(spark, sf_dir, MARKET, PRICE_TICK, TICK_UPDATE), now
    )


def baseline_spans(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarise scores by vendor and baseline span to show how many use a true 24-hour comparison."""
    return tuning.summarise_baseline_spans(
        *read_tables(spark, sf_dir, MARKET, PRICE_TICK), now
    )


def score_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each signal's contribution to the score and how often it is capped, per day."""
    return tuning.compute_score_attribution(read_table(spark, sf_dir, TREND_SIGNAL))


def score_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest whether high stored scores were followed by larger price moves in the next 24 hours."""
    return tuning.backtest_scores(*read_tables(spark, sf_dir, TREND_SCORE, PRICE_TICK))


def approx_signal_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of each raw signal per category."""
    return tuning.compute_signal_quantiles(
        *read_tables(spark, sf_dir, TREND_SIGNAL, MARKET)
    )


def clipped_signal_caps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive caps for each signal and category, removing outliers by iterative sigma clipping."""
    return tuning.compute_sigma_clipped_caps(
        *read_tables(spark, sf_dir, TREND_SIGNAL, MARKET)
    )
