"""Queries on the history of stored scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from oddspulse.operators import matching, trends
from oddspulse.schemas import MARKET, TREND_SCORE
from oddspulse.sources.files import read_table, read_tables


def category_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten markets per category in each stored run."""
    return trends.get_category_leaders(*read_tables(spark, sf_dir, TREND_SCORE, MARKET))


def rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rank changes between the two latest runs, including markets that entered or left the ranking."""
    return trends.compute_rank_changes(read_table(spark, sf_dir, TREND_SCORE))


def run_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run with the previous one to detect outages, interrupted runs and rank churn."""
    return trends.compute_run_stability(read_table(spark, sf_dir, TREND_SCORE))


def top_trending_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten trending events, treating markets with near-duplicate questions as one event."""
    scores, markets = read_tables(spark, sf_dir, TREND_SCORE, MARKET)
    return trends.get_top_events(
        scores, markets, matching.group_related_markets(markets)
    )


def trending_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find streaks of consecutive runs in which a market was trending."""
    return trends.find_trending_streaks(read_table(spark, sf_dir, TREND_SCORE))


def trending_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find terms in market questions that are associated with high scores in the latest run."""
    return trends.find_trending_terms(*read_tables(spark, sf_dir, TREND_SCORE, MARKET))


def approx_score_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each score's approximate percentile within its run."""
    return trends.compute_score_percentiles(read_table(spark, sf_dir, TREND_SCORE))


def smoothed_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth each market's scores using an exponential moving average with a 24-hour time constant."""
    return trends.smooth_scores(read_table(spark, sf_dir, TREND_SCORE))
