"""DuckDB reference SQL for the storage queries."""

from oddspulse.queries.common_sql import NOW, finite_or_null, utc_date
from oddspulse.queries.serving_sql import DAILY_MEANS, build_daily_rollup_sql

_STORED_ROWS = """
SELECT 'market' AS table_name, market_uid, created_at AS event_time, NULL::DOUBLE AS value FROM market
UNION ALL SELECT 'price_tick', market_uid, ts, price FROM price_tick
UNION ALL SELECT 'trend_signal', market_uid, run_at, NULL FROM trend_signal
UNION ALL SELECT 'trend_score', market_uid, run_at, trend_score FROM trend_score"""

_AGEING_ROWS = f"""
SELECT *, event_time >= {NOW} - to_hours(24 * if(table_name = 'price_tick', 90, 180)) AS kept,
          event_time < {NOW} - to_hours(24 * if(table_name = 'price_tick', 7, 14)) AS aged
FROM ({_STORED_ROWS}) WHERE table_name IN ('price_tick', 'trend_score')"""

STORE_INVENTORY = f"""
SELECT table_name, {utc_date("event_time")} AS event_date, count(*) AS row_count,
       count(DISTINCT market_uid) AS market_count, min(event_time) AS first_at, max(event_time) AS last_at
FROM ({_STORED_ROWS}) GROUP BY 1, 2"""

TICKS_IN_RANGE = """
SELECT * FROM price_tick
WHERE ts >= TIMESTAMPTZ '2024-01-20 06:00:00+00' AND ts < TIMESTAMPTZ '2024-01-23 18:00:00+00'"""

RETENTION_BALANCE = f"""
SELECT table_name, market_uid, count(*) FILTER (NOT kept) AS rows_expired, count(*) FILTER (kept) AS rows_kept,
       min(event_time) FILTER (kept) AS oldest_kept
FROM ({_AGEING_ROWS}) GROUP BY 1, 2"""

COMPACTED_INVENTORY = f"""
SELECT table_name, {utc_date("event_time")} AS event_date, aged AS compacted, count(*) AS row_count,
       count(DISTINCT market_uid) AS market_count, sum({finite_or_null("value")}) AS value_sum
FROM ({_AGEING_ROWS}) GROUP BY 1, 2, 3"""

_SCORES_LEFT = (
    "count(*) FILTER (run_at >= TIMESTAMPTZ '2023-08-04 00:00:00+00') AS scores_left"
)

MAINTAINED_ROLLUP = f"""
SELECT * FROM ({build_daily_rollup_sql(f"{DAILY_MEANS}, {_SCORES_LEFT}")})
WHERE day < TIMESTAMPTZ '2024-01-30 00:00:00+00'"""

DELETION_BALANCE = f"""
SELECT table_name, market_uid, count(*) AS rows_before,
       if(market_uid IN (SELECT market_uid FROM market_removal), 0, count(*)) AS rows_after
FROM ({_STORED_ROWS}) GROUP BY 1, 2"""

CONSTRAINT_VIOLATIONS = """
SELECT table_name, rule, market_uid, ts, count(*) AS row_count
FROM (
    SELECT 'market_update' AS table_name, market_uid, NULL::TIMESTAMPTZ AS ts, unnest(rules) AS rule
    FROM (SELECT market_uid, [
              if(market_uid IS NULL, 'null_market_uid', NULL), if(vendor IS NULL, 'null_vendor', NULL),
              if(question IS NULL, 'null_question', NULL), if(created_at IS NULL, 'null_created_at', NULL),
              if(url IS NULL, 'null_url', NULL),
              if(count(market_uid) OVER (PARTITION BY market_uid) > 1, 'duplicate_key', NULL)] AS rules
          FROM market_update)
    UNION ALL
    SELECT 'tick_update', market_uid, ts, unnest(rules)
    FROM (SELECT market_uid, ts, [
              if(market_uid IS NULL, 'null_market_uid', NULL), if(ts IS NULL, 'null_ts', NULL),
              if(market_uid IS NOT NULL AND count(ts) OVER (PARTITION BY market_uid, ts) > 1, 'duplicate_key', NULL)
          ] AS rules FROM tick_update)
) WHERE rule IS NOT NULL GROUP BY 1, 2, 3, 4"""

ORPHAN_ROWS = f"""
SELECT table_name, market_uid, event_time FROM ({_STORED_ROWS})
WHERE market_uid NOT IN (SELECT market_uid FROM market)"""

SIGNAL_SCORE_MISMATCHES = """
SELECT market_uid, run_at, 'signal_only' AS problem, NULL::VARCHAR AS differing
FROM trend_signal ANTI JOIN trend_score USING (market_uid, run_at)
UNION ALL
SELECT market_uid, run_at, 'score_only', NULL FROM trend_score ANTI JOIN trend_signal USING (market_uid, run_at)
UNION ALL
SELECT market_uid, run_at, 'differs', concat_ws(',',
           if(a.dvol_24h IS DISTINCT FROM b.dvol_24h, 'dvol_24h', NULL),
           if(a.dprice_24h IS DISTINCT FROM b.dprice_24h, 'dprice_24h', NULL),
           if(a.dliq_24h IS DISTINCT FROM b.dliq_24h, 'dliq_24h', NULL)) AS differing
FROM trend_signal a JOIN trend_score b USING (market_uid, run_at) WHERE differing <> ''"""
