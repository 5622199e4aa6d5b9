"""DuckDB SQL equivalents of the serving queries."""

from oddspulse.queries.common_sql import utc_date, utc_midnight
from oddspulse.queries.scoring_sql import LATEST_RUN_RANKED, STORED_RANKS

DAILY_MEANS = "avg(trend_score) AS avg_trend_score, avg(dvol_24h) AS avg_dvol_24h, avg(dprice_24h) AS avg_dprice_24h"


def build_daily_rollup_sql(agg_exprs: str) -> str:
    """Build SQL that aggregates the stored scores by UTC day and current category."""
    return f"""
    SELECT {utc_midnight("run_at")} AS day, m.category, {agg_exprs}
    FROM trend_score JOIN market m USING (market_uid) GROUP BY 1, 2"""


def build_momentum_index_sql(daily_rollup: str) -> str:
    """Build SQL that computes the seven-day momentum for each row of a daily rollup."""
    return f"""
    WITH daily AS (SELECT *, {utc_date("day")} AS date FROM ({daily_rollup}))
    SELECT category, d.date, avg(week.avg_trend_score) AS momentum_7d, d.avg_dvol_24h, d.avg_dprice_24h
    FROM daily d JOIN daily week USING (category) WHERE week.date BETWEEN d.date - 6 AND d.date
    GROUP BY ALL"""


def build_last_week_sql(momentum_index: str) -> str:
    return f"SELECT * FROM ({momentum_index}) WHERE date >= DATE '2024-01-24' ORDER BY date DESC, category"


_CURRENT_RANKING = f"""
SELECT rank, question AS market, trend_score, dvol_24h, dprice_24h, dliq_24h, price_now, volume_24h_now,
       liquidity_now, m.category, m.vendor, url, created_at, market_uid
FROM ({LATEST_RUN_RANKED}) JOIN market m USING (market_uid)"""

TOP_TRENDS = f"{_CURRENT_RANKING} ORDER BY rank LIMIT 10"

TOP_POLITICS_TRENDS = (
    f"{_CURRENT_RANKING} WHERE m.category = 'politics' ORDER BY rank LIMIT 100"
)

RANKING_RECORDS = f"SELECT *, 14 AS key_count FROM ({_CURRENT_RANKING})"

CATEGORY_DAILY = build_daily_rollup_sql(DAILY_MEANS)

CATEGORY_INDEX = build_momentum_index_sql(CATEGORY_DAILY)

CATEGORY_MOMENTUM = build_last_week_sql(CATEGORY_INDEX)

MARKET_TIMELINE = """
SELECT run_at AS timestamp, trend_score, dvol_24h, dprice_24h, dliq_24h
FROM trend_score WHERE market_uid = 'poly_100000' ORDER BY run_at"""

MARKET_SEARCH = """
SELECT market_uid, vendor, question AS market, category, url, created_at, status
FROM market WHERE lower(question) LIKE '%win_the%' ORDER BY created_at DESC, market_uid LIMIT 50"""

_REQUESTS = """
SELECT DISTINCT *,
       CASE route WHEN 'top' THEN coalesce(top_n, 10) WHEN 'momentum' THEN coalesce(day_count, 7)
                  WHEN 'search' THEN 50 END AS effective_limit
FROM read_request"""

REQUEST_VERDICTS = f"""
SELECT request_id, route, effective_limit,
       CASE route WHEN 'top' THEN if(effective_limit BETWEEN 1 AND 100, 'ok', 'out_of_range')
                  WHEN 'momentum' THEN if(effective_limit BETWEEN 1 AND 90, 'ok', 'out_of_range')
                  WHEN 'timeline' THEN if(market_uid IS NULL, 'missing_parameter', 'ok')
                  WHEN 'search' THEN if(search_text IS NULL, 'missing_parameter', 'ok')
                  WHEN 'health' THEN 'ok' ELSE 'unknown_route' END AS verdict
FROM ({_REQUESTS})"""

TOP_ANSWERS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY rank)::INT AS pos,
       s.run_at, s.market_uid, rank, trend_score
FROM ({_REQUESTS} WHERE route = 'top') r
ASOF JOIN (SELECT DISTINCT run_at FROM trend_score) runs ON runs.run_at <= requested_at
JOIN ({STORED_RANKS}) s ON s.run_at = runs.run_at
JOIN market m ON m.market_uid = s.market_uid
WHERE effective_limit <= 100 AND (r.category IS NULL OR r.category = m.category)
QUALIFY pos <= effective_limit"""

MOMENTUM_ANSWERS = f"""
SELECT request_id, i.*
FROM (SELECT *, {utc_date("requested_at")} AS today FROM ({_REQUESTS} WHERE route = 'momentum')
      WHERE effective_limit BETWEEN 1 AND 90)
JOIN ({CATEGORY_INDEX}) i ON i.date BETWEEN today - effective_limit AND today"""

TIMELINE_ANSWERS = f"""
SELECT request_id, market_uid, run_at AS timestamp, trend_score, dvol_24h, dprice_24h, dliq_24h
FROM ({_REQUESTS} WHERE route = 'timeline') JOIN trend_score USING (market_uid) WHERE run_at <= requested_at"""

SEARCH_ANSWERS = rf"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, m.market_uid)::INT AS pos,
       m.market_uid, created_at
FROM ({_REQUESTS} WHERE route = 'search')
JOIN market m ON regexp_full_match(lower(question), '(?s)' || array_to_string(list_transform(
    regexp_extract_all(lower('%' || search_text || '%'), '(?s)\\?.'),
    lambda part: CASE part WHEN '%' THEN '.*' WHEN '_' THEN '.' ELSE regexp_escape(part[-1]) END), ''))
QUALIFY pos <= 50"""
