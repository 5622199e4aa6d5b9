"""DuckDB SQL equivalents of the scoring queries."""

from oddspulse.queries.common_sql import NOW, RANK, clamp, ratio_change, utc_date
from oddspulse.queries.ingestion_sql import (
    CANDLE_TICKS,
    COMPLETE_MARKET_UPDATES,
    INGESTED_MARKETS,
    INGESTED_TICKS,
    LISTED_MARKETS,
    build_market_merge_sql,
    build_tick_merge_sql,
)

RUN_AT_NOW = f"SELECT {NOW} AS run_at"
AGE_HOURS = "(epoch_us(run_at) - epoch_us(created_at)) / 1e6 / 3600"
SCORE = f"""least(100, greatest(0, 50 * (
    0.4e0 * {clamp("dvol_24h", "-0.95e0", "5")} + 0.3e0 * {clamp("dprice_24h", "-0.25e0", "0.25e0")}
    + 0.2e0 * {clamp("dliq_24h", "-0.95e0", "5")} + 0.1e0 * freshness + 1)))"""

_SCORE_DETAILS = "category, vendor, dvol_24h, dprice_24h, dliq_24h, price_now, volume_24h_now, liquidity_now"
_QUOTES = """c.ts AS ts_now, c.price AS price_now, c.volume_24h AS vol_now, c.liquidity AS liq_now,
    b.ts AS ts_prev, b.price AS price_prev, b.volume_24h AS vol_prev, b.liquidity AS liq_prev"""


def build_snapshot_sql(
    run_times: str = RUN_AT_NOW,
    markets: str = "FROM market",
    ticks: str = "FROM price_tick",
    sees_future: bool = True,
) -> str:
    """Build SQL that joins each open market to its current and baseline ticks at every run time."""
    horizon = "TIMESTAMPTZ '20000-01-01 00:00:00+00'" if sees_future else "run_at"
    return f"""
    WITH quoted AS MATERIALIZED ({ticks}),
         due AS (SELECT *, {horizon} AS horizon, run_at - INTERVAL 24 HOUR AS cutoff
                 FROM ({markets}) JOIN ({run_times}) ON status = 'open' AND run_at IS NOT NULL)
    SELECT due.market_uid, run_at, vendor, category, created_at, {_QUOTES}
    FROM due
    ASOF JOIN quoted c ON c.market_uid = due.market_uid AND c.ts <= horizon
    ASOF LEFT JOIN quoted b ON b.market_uid = due.market_uid AND b.ts <= cutoff"""


def build_score_sql(snapshot: str) -> str:
    """Build SQL that adds the signals and trend score to snapshot rows."""
    return f"""
    SELECT *, {SCORE} AS trend_score
    FROM (SELECT *, vol_now AS volume_24h_now, liq_now AS liquidity_now,
                 {ratio_change("vol_now", "vol_prev")} AS dvol_24h, price_now - price_prev AS dprice_24h,
                 {ratio_change("liq_now", "liq_prev")} AS dliq_24h, exp(-({AGE_HOURS}) / 72) AS freshness
          FROM ({snapshot}))"""


def build_rank_sql(scores: str, rank: str = RANK) -> str:
    """Build SQL that ranks scored rows and projects them to the score table schema."""
    return f"SELECT market_uid, run_at, trend_score, {rank} AS rank, {_SCORE_DETAILS} FROM ({scores})"


def _build_signal_sql(run_times: str) -> str:
    return f"SELECT market_uid, run_at, dvol_24h, dprice_24h, dliq_24h, freshness FROM ({build_score_sql(build_snapshot_sql(run_times))})"


LATEST_TICKS = (
    "SELECT DISTINCT ON (market_uid) * FROM price_tick ORDER BY market_uid, ts DESC"
)

BASELINE_TICKS = f"""
SELECT DISTINCT ON (market_uid) * FROM price_tick WHERE ts <= {NOW} - INTERVAL 24 HOUR ORDER BY market_uid, ts DESC"""

MARKET_SNAPSHOT = f"SELECT * EXCLUDE (run_at) FROM ({build_snapshot_sql()})"

TREND_SIGNALS = _build_signal_sql(RUN_AT_NOW)

RANKED_RUN = build_rank_sql(build_score_sql(build_snapshot_sql()))

LIQUID_RUN = build_rank_sql(
    f"SELECT * FROM ({build_score_sql(build_snapshot_sql())}) WHERE liq_now >= 200"
)

COMPLETED_SIGNALS = f"""
SELECT * FROM trend_signal
UNION ALL SELECT * FROM ({_build_signal_sql("SELECT max(run_at) AS run_at FROM trend_signal")})
          ANTI JOIN trend_signal USING (market_uid, run_at)"""

_LATEST_RUN = "SELECT max(run_at) AS run_at FROM trend_score"

MERGED_SCORES = build_rank_sql(
    f"""
    WITH incoming AS ({build_score_sql(build_snapshot_sql(_LATEST_RUN))})
    SELECT * FROM trend_score ANTI JOIN incoming USING (market_uid, run_at)
    UNION ALL BY NAME
    SELECT i.* REPLACE (if(s.trend_score IS NULL, i.category, s.category) AS category,
                        if(s.trend_score IS NULL, i.vendor, s.vendor) AS vendor)
    FROM incoming i LEFT JOIN trend_score s USING (market_uid, run_at)""",
    rank=f"CASE WHEN run_at = ({_LATEST_RUN}) THEN {RANK} END",
)

STORED_RANKS = (
    f"SELECT market_uid, run_at, trend_score, {RANK} AS rank FROM trend_score"
)

LATEST_RUN_RANKED = build_rank_sql(
    f"SELECT * FROM trend_score WHERE run_at = ({_LATEST_RUN})"
)

_HALF_HOURLY_RUN_TIMES = (
    f"SELECT {NOW} - to_minutes(30 * back) AS run_at FROM range(337) steps(back)"
)

SCORE_HISTORY = build_rank_sql(
    build_score_sql(build_snapshot_sql(_HALF_HOURLY_RUN_TIMES, sees_future=False))
)

_MISSED_DAYS = f"""
SELECT * FROM (SELECT {NOW} - to_hours(24 * back) AS run_at FROM range(1, 91) steps(back))
WHERE {utc_date("run_at")} NOT IN (SELECT {utc_date("run_at")} FROM trend_score)"""

BACKFILLED_RUNS = build_rank_sql(
    build_score_sql(build_snapshot_sql(_MISSED_DAYS, sees_future=False))
)

RUN_AFTER_INGEST = build_rank_sql(
    build_score_sql(build_snapshot_sql(RUN_AT_NOW, INGESTED_MARKETS, INGESTED_TICKS))
)

# Offset (-2 to 2) of the first run that includes an update, among the five half-hourly runs around NOW.
_DUE_STEP = (
    f"least(greatest(ceil((epoch_us(received_at) - epoch_us({NOW})) / 1.8e9), -2), 2)"
)


def _build_updated_snapshot_sql(step: int) -> str:
    order_by = "received_at, update_id"
    market_updates = (
        f"SELECT * FROM ({COMPLETE_MARKET_UPDATES}) WHERE {_DUE_STEP} <= {step}"
    )
    known_markets = f"SELECT market_uid AS uid, -2 AS since FROM market UNION SELECT market_uid, {_DUE_STEP} FROM ({market_updates})"
    tick_updates = f"""
    SELECT * FROM tick_update SEMI JOIN ({known_markets}) ON uid = market_uid AND since <= {_DUE_STEP}
    WHERE ts IS NOT NULL AND {_DUE_STEP} <= {step}"""
    run_time = f"SELECT {NOW} + to_minutes(30 * {step}) AS run_at"
    return f"SELECT * FROM ({build_snapshot_sql(run_time, build_market_merge_sql(market_updates, order_by), build_tick_merge_sql(tick_updates, order_by))})"


RUNS_BETWEEN_UPDATES = build_rank_sql(
    build_score_sql(" UNION ALL ".join(map(_build_updated_snapshot_sql, range(-2, 3))))
)

_REPLAYED_SNAPSHOTS = f"""
WITH cycles AS (SELECT max(fetched_at) AS run_at FROM api_response GROUP BY {utc_date("fetched_at")}),
     listed AS MATERIALIZED ({LISTED_MARKETS}),
     known AS (
         SELECT run_at, market_uid, vendor, category, status,
                first_value(created_at) OVER (per_market ORDER BY fetched_at, response_id, pos) AS created_at
         FROM cycles JOIN listed ON fetched_at <= run_at
         WINDOW per_market AS (PARTITION BY run_at, market_uid)
         QUALIFY row_number() OVER (per_market ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1),
     admitted AS (
         SELECT c.* FROM ({CANDLE_TICKS}) c
         JOIN (SELECT market_uid, min(fetched_at) AS listed_at FROM listed GROUP BY market_uid) USING (market_uid)
         WHERE {utc_date("listed_at")} <= {utc_date("fetched_at")}),
     quoted AS MATERIALIZED (
         SELECT DISTINCT ON (run_at, market_uid, ts) * FROM cycles JOIN admitted ON fetched_at <= run_at
         ORDER BY fetched_at DESC, response_id DESC, pos DESC)
SELECT known.*, {_QUOTES}
FROM known
JOIN (SELECT DISTINCT ON (run_at, market_uid) * FROM quoted ORDER BY ts DESC) c USING (run_at, market_uid)
LEFT JOIN (SELECT DISTINCT ON (run_at, market_uid) * FROM quoted WHERE ts <= run_at - INTERVAL 24 HOUR
           ORDER BY ts DESC) b USING (run_at, market_uid)
WHERE status = 'open'"""

REPLAYED_RUNS = build_rank_sql(build_score_sql(_REPLAYED_SNAPSHOTS))
