"""Queries that serve read requests, individually or in batch from a request log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.functions.time import timestamp_literal, midnight
from oddspulse.operators import requests, rollups, serving
from oddspulse.plans import exports
from oddspulse.plans.rollups import CATEGORY_DAILY, CATEGORY_INDEX
from oddspulse.queries import AS_OF
from oddspulse.schemas import MARKET, READ_REQUEST, TREND_SCORE
from oddspulse.sources.files import read_table, read_tables
from oddspulse.sources.store import scratch_store

TODAY = AS_OF.date()


def top_trends(
    spark: SparkSession,
    sf_dir: str,
    n: int = serving.DEFAULT_TOP,
    category: str | None = None,
) -> DataFrame:
    """Return the top `n` trending markets in the latest stored run."""
    return serving.top_trends(
        *read_tables(spark, sf_dir, TREND_SCORE, MARKET), n, category
    )


def top_trends_in_category(
    spark: SparkSession,
    sf_dir: str,
    n: int = serving.MAX_TOP,
    category: str = "politics",
) -> DataFrame:
    """Return the top trending markets in one category, with their overall ranks."""
    return top_trends(spark, sf_dir, n, category)


def category_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back the daily rollup of mean score, volume change and price change per category."""
    table = scratch_store(spark).table(CATEGORY_DAILY)
    table.overwrite(
        rollups.category_daily(*read_tables(spark, sf_dir, TREND_SCORE, MARKET))
    )
    return table.read()


def category_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and read back the seven-day momentum index per category over the full history."""
    table = scratch_store(spark).table(CATEGORY_INDEX)
    table.overwrite(_index(*read_tables(spark, sf_dir, TREND_SCORE, MARKET)))
    return table.read()


def category_momentum(
    spark: SparkSession,
    sf_dir: str,
    days: int = serving.DEFAULT_DAYS,
    today: date = TODAY,
) -> DataFrame:
    """Return each category's momentum over the last `days` days, newest first, reading only the required scores."""
    scores, markets = read_tables(spark, sf_dir, TREND_SCORE, MARKET)
    lookback_start = midnight(rollups.momentum_start_date(today, days))
    momentum_index = _index(
        scores.filter(F.col("run_at") >= timestamp_literal(lookback_start)), markets
    )
    return serving.get_category_momentum(momentum_index, today, days)


def market_timeline(
    spark: SparkSession, sf_dir: str, market_uid: str = "poly_100000"
) -> DataFrame:
    """Return one market's full score history, oldest first."""
    return serving.timeline(read_table(spark, sf_dir, TREND_SCORE), market_uid)


def search_markets(
    spark: SparkSession, sf_dir: str, search_text: str = "Win_the"
) -> DataFrame:
    """Return the 50 most recently created markets whose question matches `search_text`."""
    return serving.search_markets(read_table(spark, sf_dir, MARKET), search_text)


def export_json_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the latest run's full ranking as JSON records and read the files back."""
    records = exports.export_ranking(
        scratch_store(spark), *read_tables(spark, sf_dir, TREND_SCORE, MARKET)
    )
    return exports.read_records(records, exports.RANKING)


def validate_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logged request's effective limit (after defaults) and validation result."""
    validated_requests = requests.checked_requests(
        read_table(spark, sf_dir, READ_REQUEST)
    )
    return validated_requests.select(
        "request_id", "route", "effective_limit", "verdict"
    )


def answer_top_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return results for every logged top-trends request, using the latest run as of the request time."""
    return requests.answer_top(
        *read_tables(spark, sf_dir, READ_REQUEST, TREND_SCORE, MARKET)
    )


def answer_momentum_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return results for every logged category-momentum request."""
    request_log, scores, markets = read_tables(
        spark, sf_dir, READ_REQUEST, TREND_SCORE, MARKET
    )
    return requests.answer_momentum(request_log, _index(scores, markets))


def answer_timeline_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return results for every logged timeline request, using the score history as of the request time."""
    return requests.answer_timeline(
        *read_tables(spark, sf_dir, READ_REQUEST, TREND_SCORE)
    )


def answer_search_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return results for every logged search request, using the current market table."""
    return requests.answer_search(*read_tables(spark, sf_dir, READ_REQUEST, MARKET))


def _index(scores: DataFrame, markets: DataFrame) -> DataFrame:
    return rollups.category_index(rollups.category_daily(scores, markets))
