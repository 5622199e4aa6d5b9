"""Serving queries: top trends, category momentum, market timeline and market search."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.text import wildcard_to_regex, build_search_pattern
from oddspulse.functions.time import DAY
from oddspulse.operators.ranking import rank_sort_keys, ensure_rank, get_latest_run
from oddspulse.schemas import DELTAS

DEFAULT_TOP, MAX_TOP = 10, 100
DEFAULT_DAYS, MAX_DAYS = 7, 90
SEARCH_LIMIT = 50

TREND_TYPES = {
    "rank": "int",
    "market": "string",
    **dict.fromkeys(
        ("trend_score", *DELTAS, "price_now", "volume_24h_now", "liquidity_now"),
        "double",
    ),
    **dict.fromkeys(("category", "vendor", "url"), "string"),
    "created_at": "timestamp",
    "market_uid": "string",
}


def current_ranking(scores: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the full latest run with current market details. Unknown markets leave gaps in the ranks."""
    return _with_market_details(ensure_rank(get_latest_run(scores)), markets)


def top_trends(
    scores: DataFrame,
    markets: DataFrame,
    n: int = DEFAULT_TOP,
    category: str | None = None,
) -> DataFrame:
    """Return the top `n` markets of the latest run in rank order, optionally filtered by current category.

    Ranks are global, so filtering by category leaves gaps. A top-N query avoids sorting the full run.
    If no ranks are stored, only the rows up to the last selected market are ranked.
    """
    require_range("n", n, MAX_TOP)
    latest_run = get_latest_run(scores)
    eligible_markets = (
        markets if category is None else markets.filter(F.col("category") == category)
    )
    sort_keys = rank_sort_keys(F.col("trend_score"), F.col("market_uid"))
    top_rows = (
        latest_run.select("trend_score", "market_uid")
        .join(eligible_markets, "market_uid", "semi")
        .orderBy(*sort_keys)
        .take(n)
    )
    if top_rows:
        cutoff_keys = rank_sort_keys(
            F.lit(top_rows[-1].trend_score), F.lit(top_rows[-1].market_uid)
        )
        scores_to_rank = latest_run.filter(
            F.struct(*sort_keys) <= F.struct(*cutoff_keys)
        )
    else:
        scores_to_rank = latest_run.limit(0)
    details = markets.filter(
        F.col("market_uid").isin([row.market_uid for row in top_rows])
    ).limit(n)
    return (
        _with_market_details(ensure_rank(scores_to_rank), F.broadcast(details))
        .orderBy("rank")
        .limit(n)
    )


def get_category_momentum(
    index: DataFrame, today: date, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return index rows from `days` days before `today` onwards, ordered by date descending, then category."""
    require_range("days", days, MAX_DAYS)
    return index.filter(F.col("date") >= today - days * DAY).orderBy(
        F.desc("date"), "category"
    )


def timeline(scores: DataFrame, market_uid: str) -> DataFrame:
    """Return a market's full score history, oldest first. An unknown ID returns no rows."""
    if market_uid is None:
        raise ValueError("a timeline needs a market id")
    history = scores.filter(F.col("market_uid") == market_uid)
    return history.select(
        F.col("run_at").alias("timestamp"), "trend_score", *DELTAS
    ).orderBy("timestamp")


def search_markets(markets: DataFrame, search_text: str) -> DataFrame:
    """Return the 50 newest markets of any status whose question contains `search_text`, ignoring case.

    `%` and `_` in the text are wildcards unless escaped with a backslash.
    """
    if search_text is None:
        raise ValueError("a search needs a text")
    matches = markets.filter(
        F.regexp_like(
            F.lower("question"),
            wildcard_to_regex(build_search_pattern(F.lit(search_text))),
        )
    )
    return (
        matches.withColumnRenamed("question", "market")
        .select(
            "market_uid", "vendor", "market", "category", "url", "created_at", "status"
        )
        .orderBy(F.desc("created_at"), "market_uid")
        .limit(SEARCH_LIMIT)
    )


def _with_market_details(ranked: DataFrame, markets: DataFrame) -> DataFrame:
    details = markets.withColumnRenamed("question", "market")
    return (
        ranked.drop("category", "vendor")
        .join(details, "market_uid")
        .select(*TREND_TYPES)
    )


def require_range(name: str, value: int, max_value: int) -> None:
    """Raise ValueError unless `value` is between 1 and `max_value`, inclusive."""
    if not 1 <= value <= max_value:
        raise ValueError(f"{name} must be between 1 and {max_value}, not {value}")
