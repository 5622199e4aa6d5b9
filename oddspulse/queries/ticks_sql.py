"""DuckDB reference SQL for the tick queries."""

from oddspulse.queries.common_sql import NOW, finite_or_null, ratio_change, utc_date

ROLLING_VOLUME = f"""
SELECT market_uid, ts, price,
       sum({finite_or_null("volume_24h")}) OVER (PARTITION BY market_uid ORDER BY epoch_us(ts)
                                         RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS volume_24h,
       liquidity
FROM price_tick"""

TICK_CHANGES = f"""
SELECT c.market_uid, c.ts, b.ts AS ts_prev, {ratio_change("c.volume_24h", "b.volume_24h")} AS dvol_24h,
       c.price - b.price AS dprice_24h, {ratio_change("c.liquidity", "b.liquidity")} AS dliq_24h
FROM price_tick c ASOF LEFT JOIN price_tick b ON b.market_uid = c.market_uid AND b.ts <= c.ts - INTERVAL 24 HOUR"""

DAILY_CANDLES = f"""
SELECT market_uid, {utc_date("ts")} AS date, count(*) AS tick_count,
       first(price ORDER BY ts) FILTER (isfinite(price)) AS open_price,
       max(price) FILTER (isfinite(price)) AS high_price,
       min(price) FILTER (isfinite(price)) AS low_price,
       last(price ORDER BY ts) FILTER (isfinite(price)) AS close_price,
       sum(volume_24h) FILTER (isfinite(volume_24h)) AS volume,
       last(liquidity ORDER BY ts) FILTER (isfinite(liquidity)) AS close_liquidity
FROM price_tick GROUP BY 1, 2"""

HOURLY_PRICES = f"""
WITH priced AS (SELECT * FROM price_tick WHERE isfinite(price)),
     grid AS (SELECT market_uid, hour_at
              FROM (SELECT market_uid, min(ts) AS first_ts, max(ts) AS last_ts FROM priced GROUP BY 1)
              JOIN (SELECT {NOW} - to_hours(back) AS hour_at FROM range(90 * 24 + 1) hours(back))
                ON hour_at BETWEEN first_ts AND last_ts)
SELECT grid.market_uid, hour_at, ts AS source_ts, price, ts <= hour_at - INTERVAL 1 HOUR AS carried
FROM grid ASOF JOIN priced ON priced.market_uid = grid.market_uid AND ts <= hour_at"""

TICK_GAPS = f"""
SELECT market_uid, gap_start, gap_end,
       ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9)::BIGINT - 1 AS missing_candles,
       gap_end > {NOW} - INTERVAL 48 HOUR AS refetchable
FROM (SELECT market_uid, ts AS gap_start, lead(ts) OVER (PARTITION BY market_uid ORDER BY ts) AS gap_end
      FROM price_tick WHERE epoch_us(ts) <> 0)
WHERE gap_end > gap_start + INTERVAL 1 HOUR"""

VOLUME_SPIKES = f"""
WITH trades AS (SELECT *, {utc_date("ts")} AS date FROM price_tick WHERE isfinite(volume_24h) AND volume_24h > 0)
SELECT market_uid, ts, volume_24h, median_volume, volume_24h / median_volume AS ratio
FROM trades JOIN (SELECT market_uid, date, list(volume_24h ORDER BY volume_24h)[(count(*) + 1) // 2] AS median_volume
                  FROM trades GROUP BY 1, 2 HAVING count(*) >= 6) USING (market_uid, date)
WHERE volume_24h >= 6 * median_volume"""

TICK_QUALITY = f"""
SELECT vendor, {utc_date("ts")} AS date, count(*) AS tick_count,
       count(*) - count(price) AS missing_price,
       count(*) FILTER (price NOT BETWEEN 0 AND 1) AS invalid_price,
       count(*) - count(volume_24h) AS missing_volume_24h,
       count(*) FILTER (volume_24h < 0 OR NOT isfinite(volume_24h)) AS invalid_volume_24h,
       count(*) - count(liquidity) AS missing_liquidity,
       count(*) FILTER (liquidity < 0 OR NOT isfinite(liquidity)) AS invalid_liquidity
FROM price_tick LEFT JOIN market USING (market_uid) GROUP BY 1, 2"""
