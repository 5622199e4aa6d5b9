"""DuckDB reference SQL for the output of the streaming queries once all input is processed."""

from oddspulse.queries.common_sql import NOW, finite_or_null
from oddspulse.queries.ingestion_sql import (
    INGESTED_MARKETS,
    INGESTED_TICKS,
    LISTED_MARKETS,
)
from oddspulse.queries.scoring_sql import (
    RUN_AT_NOW,
    build_rank_sql,
    build_score_sql,
    build_snapshot_sql,
)
from oddspulse.queries.serving_sql import DAILY_MEANS, build_daily_rollup_sql

_LAST_FETCH = "SELECT max(fetched_at) AS run_at FROM api_response"

RUN_AT_LAST_FETCH = build_rank_sql(
    build_score_sql(build_snapshot_sql(_LAST_FETCH, INGESTED_MARKETS, INGESTED_TICKS))
)

COUNTED_CATEGORY_DAILY = build_daily_rollup_sql(
    f"count(*) AS score_count, {DAILY_MEANS}"
)

SCORE_ALERTS = """
SELECT market_uid, run_at, trend_score, row_number() OVER (PARTITION BY market_uid ORDER BY run_at)::INT AS alert_number
FROM (SELECT DISTINCT ON (market_uid, coolings) *
      FROM (SELECT *, count(*) FILTER (trend_score < 55) OVER (PARTITION BY market_uid ORDER BY run_at) AS coolings
            FROM trend_score WHERE isfinite(trend_score))
      WHERE trend_score >= 70 ORDER BY run_at)"""

_STREAMED_RUNS = " UNION ALL ".join(
    f"SELECT * FROM ({build_snapshot_sql(runs, INGESTED_MARKETS, ticks)})"
    for runs, ticks in (
        (f"{RUN_AT_NOW} UNION ALL SELECT {NOW} + INTERVAL 30 MINUTE", INGESTED_TICKS),
        (
            f"SELECT {NOW} + INTERVAL 1 HOUR AS run_at",
            f"FROM ({INGESTED_TICKS}) WHERE ts >= {NOW} - to_hours(90 * 24)",
        ),
    )
)

STREAMED_ROLLUP = f"""
WITH all_scores AS MATERIALIZED (FROM trend_score WHERE run_at < {NOW} UNION ALL BY NAME {build_score_sql(_STREAMED_RUNS)}),
     alerts AS (WITH trend_score AS (FROM all_scores) SELECT market_uid, run_at, alert_number FROM ({SCORE_ALERTS})),
     current_markets AS MATERIALIZED ({INGESTED_MARKETS})
FROM (
    WITH trend_score AS (FROM all_scores LEFT JOIN alerts USING (market_uid, run_at)), market AS (FROM current_markets)
    {build_daily_rollup_sql(f"count(*) AS score_count, {DAILY_MEANS}, count(alert_number) AS alert_count")})"""

_NOT_DELETED = "market_uid NOT IN (SELECT market_uid FROM market_removal WHERE market_uid IS NOT NULL)"
_NEXT_RUN_TIME = f"SELECT {NOW} + INTERVAL 30 MINUTE AS run_at"


def _build_post_deletion_sql(query: str) -> str:
    return f"WITH market AS (FROM surviving_markets), price_tick AS (FROM surviving_ticks) FROM ({query})"


def _build_row_count_sql(rows: str) -> str:
    return (
        f"(SELECT count(*) FROM {rows} counted WHERE counted.market_uid = m.market_uid)"
    )


MARKETS_AFTER_RELISTING = f"""
WITH surviving_markets AS (FROM market WHERE {_NOT_DELETED}),
     surviving_ticks AS (FROM price_tick WHERE {_NOT_DELETED}),
     final_markets AS MATERIALIZED ({_build_post_deletion_sql(INGESTED_MARKETS)}),
     final_ticks AS MATERIALIZED ({_build_post_deletion_sql(INGESTED_TICKS)}),
     last_run AS MATERIALIZED ({build_rank_sql(build_score_sql(build_snapshot_sql(_NEXT_RUN_TIME, "FROM final_markets", "FROM final_ticks")))}),
     new_runs AS MATERIALIZED (FROM ({build_rank_sql(build_score_sql(build_snapshot_sql()))}) WHERE {_NOT_DELETED} UNION ALL FROM last_run),
     all_signals AS (FROM trend_signal WHERE run_at < {NOW} AND {_NOT_DELETED} UNION ALL BY NAME FROM new_runs),
     all_scores AS (FROM trend_score WHERE run_at < {NOW} AND {_NOT_DELETED} UNION ALL BY NAME FROM new_runs),
     alerts AS MATERIALIZED (WITH trend_score AS (FROM all_scores) FROM ({SCORE_ALERTS}))
SELECT market_uid, NOT ({_NOT_DELETED}) AS relisted, created_at, {_build_row_count_sql("final_ticks")} AS tick_count,
       {_build_row_count_sql("all_signals")} AS signal_count, {_build_row_count_sql("all_scores")} AS score_count,
       {_build_row_count_sql("alerts")} AS alert_count, trend_score, rank
FROM final_markets m LEFT JOIN last_run USING (market_uid)"""

CURRENT_QUOTES = """
SELECT DISTINCT ON (market_uid) market_uid, ts, price, volume_24h, liquidity, received_at
FROM tick_update WHERE market_uid IS NOT NULL AND ts IS NOT NULL
ORDER BY market_uid, ts DESC, received_at DESC, update_id DESC"""

SLIDING_CATEGORY_VOLUME = f"""
SELECT window_start, category, count(*) AS tick_count, coalesce(sum({finite_or_null("volume_24h")}), 0) AS volume
FROM (SELECT category, volume_24h,
             time_bucket(INTERVAL 6 HOUR, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' - to_hours(unnest([0, 6, 12, 18]))
                 AS window_start
      FROM (SELECT DISTINCT ON (market_uid, ts) * FROM tick_update WHERE ts IS NOT NULL
            ORDER BY received_at DESC, update_id DESC)
      JOIN market USING (market_uid))
GROUP BY 1, 2"""

POLL_HEALTH = """
SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, kind,
       count(*) AS responses, count(*) FILTER (status_code = 200) AS ok,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status_code >= 500) AS server_errors, count(*) - count(status_code) AS timeouts
FROM (SELECT DISTINCT * FROM api_response) GROUP BY 1, 2"""

FETCH_COVERAGE = f"""
SELECT market_uid, listed_at, count(DISTINCT response_id) AS fetches, min(fetched_at) AS first_fetched_at
FROM (SELECT DISTINCT market_uid, fetched_at AS listed_at FROM ({LISTED_MARKETS}))
LEFT JOIN (FROM api_response WHERE kind = 'candles' AND status_code = 200)
  ON 'poly_' || vendor_id = market_uid AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL 30 MINUTE
GROUP BY 1, 2"""
