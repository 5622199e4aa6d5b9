"""Queries that train a model and return its results."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from oddspulse.functions.time import DAY
from oddspulse.models import categories, patterns, topics, trending, volume, weights
from oddspulse.queries import AS_OF
from oddspulse.schemas import MARKET, PRICE_TICK, TREND_SCORE, TREND_SIGNAL
from oddspulse.sources.files import read_table, read_tables

TRAINING_CUTOFF = AS_OF - 3 * DAY
LAST_FULL_DAY = AS_OF.date() - DAY


def fit_score_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit weights for the four score features to predict the magnitude of the next day's price change."""
    return weights.fit_score_weights(read_table(spark, sf_dir, TREND_SIGNAL))


def predict_missing_category(
    spark: SparkSession, sf_dir: str, trained_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict categories from question text for uncategorised and newly created markets."""
    return categories.predict_categories(
        read_table(spark, sf_dir, MARKET), trained_before
    )


def predict_next_trending(
    spark: SparkSession, sf_dir: str, trained_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict, for each recent score, the probability that its market is trending in the next run."""
    return trending.predict_trending(
        read_table(spark, sf_dir, TREND_SCORE), trained_before
    )


def cluster_trading_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster markets by their hour-of-day trading activity."""
    return patterns.cluster_trading_patterns(read_table(spark, sf_dir, PRICE_TICK))


def forecast_market_volume(
    spark: SparkSession, sf_dir: str, day: date = LAST_FULL_DAY
) -> DataFrame:
    """Return each market's forecast, previous and actual volume levels for the given day."""
    return volume.forecast_volume(read_table(spark, sf_dir, PRICE_TICK), day)


def question_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract question topics, more granular than vendor categories, and compute their daily momentum."""
    return topics.compute_topic_momentum(
        *read_tables(spark, sf_dir, MARKET, TREND_SCORE)
    )
