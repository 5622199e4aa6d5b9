"""DuckDB reference SQL for the tuning queries."""

from oddspulse.queries.common_sql import clamp, finite_or_null, ratio_change, utc_date
from oddspulse.queries.ingestion_sql import UPDATED_TICKS
from oddspulse.queries.scoring_sql import (
    AGE_HOURS,
    RANKED_RUN,
    SCORE,
    build_rank_sql,
    build_score_sql,
    build_snapshot_sql,
)
from oddspulse.queries.ticks_sql import ROLLING_VOLUME

PROFILE_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY profile_name ORDER BY trend_score DESC, market_uid)::INT AS rank
FROM (
    SELECT profile_name, market_uid, least(100, greatest(0, 50 * (
               w_vol * {clamp("dvol_24h", "-0.95e0", "ratio_cap")}
               + w_price * {clamp("dprice_24h", "-price_cap", "price_cap")}
               + w_liq * {clamp("dliq_24h", "-0.95e0", "ratio_cap")}
               + if(w_fresh = 0, 0, w_fresh * exp(-({AGE_HOURS}) / decay_hours)) + 1))) AS trend_score
    FROM ({build_score_sql(build_snapshot_sql())}) JOIN score_profile ON min_liq = 0 OR liq_now >= min_liq
    WHERE isfinite(w_vol + w_price + w_liq + w_fresh + decay_hours + ratio_cap + price_cap + min_liq)
      AND least(decay_hours, ratio_cap, price_cap) > 0)"""

ROLLING_VOLUME_SCORES = f"""
WITH rolling AS MATERIALIZED ({ROLLING_VOLUME})
SELECT market_uid, rolling_now, rolling_prev, dvol_24h, {SCORE} AS trend_score, plain_score
FROM (SELECT s.market_uid, c.volume_24h AS rolling_now, b.volume_24h AS rolling_prev,
             {ratio_change("c.volume_24h", "b.volume_24h")} AS dvol_24h,
             dprice_24h, dliq_24h, freshness, trend_score AS plain_score
      FROM ({build_score_sql(build_snapshot_sql())}) s
      JOIN rolling c ON c.market_uid = s.market_uid AND c.ts = ts_now
      LEFT JOIN rolling b ON b.market_uid = s.market_uid AND b.ts = ts_prev)"""

CORRECTION_EFFECTS = f"""
SELECT market_uid, (SELECT count(DISTINCT ts) FROM tick_update u WHERE u.market_uid = a.market_uid) AS updated_ticks,
       b.trend_score AS score_before, a.trend_score AS score_after, b.rank AS rank_before, a.rank AS rank_after
FROM ({build_rank_sql(build_score_sql(build_snapshot_sql(ticks=UPDATED_TICKS)))}) a LEFT JOIN ({RANKED_RUN}) b USING (market_uid)"""

BASELINE_SPANS = f"""
SELECT vendor,
       CASE WHEN ts_now > ts_prev + INTERVAL 168 HOUR THEN 'over_a_week'
            WHEN ts_now > ts_prev + INTERVAL 26 HOUR THEN 'up_to_a_week'
            WHEN ts_now > ts_prev + INTERVAL 22 HOUR THEN 'about_a_day'
            WHEN ts_now > ts_prev THEN 'under_a_day'
            WHEN ts_now = ts_prev THEN 'same_tick' ELSE 'no_baseline' END AS span,
       count(*) AS market_count, avg(trend_score) AS mean_score, count(*) FILTER (trend_score >= 70) AS trending_count
FROM ({build_score_sql(build_snapshot_sql())}) GROUP BY 1, 2"""

SCORE_ATTRIBUTION = f"""
SELECT {utc_date("run_at")} AS date, signal, count(*) AS signal_count, count(*) - count({finite_or_null("value")}) AS zeroed,
       count(*) FILTER ({finite_or_null("value")} < low) AS capped_low,
       count(*) FILTER ({finite_or_null("value")} > high) AS capped_high,
       avg(points * {clamp("value", "low", "high")}) AS mean_points,
       avg(abs(points * {clamp("value", "low", "high")})) AS mean_abs_points
FROM (SELECT run_at, 'dvol_24h' AS signal, dvol_24h AS value, -0.95e0 AS low, 5e0 AS high, 20 AS points
      FROM trend_signal
      UNION ALL SELECT run_at, 'dprice_24h', dprice_24h, -0.25e0, 0.25e0, 15 FROM trend_signal
      UNION ALL SELECT run_at, 'dliq_24h', dliq_24h, -0.95e0, 5e0, 10 FROM trend_signal)
GROUP BY 1, 2"""

SCORE_BACKTEST = """
SELECT band, count(*) AS score_count, count(move) AS evaluated, avg(move) AS mean_move, avg(abs(move)) AS mean_abs_move,
       count(*) FILTER (isfinite(dprice_24h) AND (move > 0 AND dprice_24h > 0 OR move < 0 AND dprice_24h < 0))
           AS continued
FROM (SELECT (floor(trend_score)::INT // 10 * 10) AS band, dprice_24h,
             CASE WHEN ts > run_at AND price_now BETWEEN 0 AND 1 THEN price - price_now END AS move
      FROM (FROM trend_score WHERE trend_score BETWEEN 0 AND 100) s
      ASOF LEFT JOIN (FROM price_tick WHERE price BETWEEN 0 AND 1) t
        ON t.market_uid = s.market_uid AND ts <= run_at + INTERVAL 24 HOUR)
GROUP BY band"""
