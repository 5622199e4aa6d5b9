"""DuckDB SQL equivalents of the market queries."""

from oddspulse.queries.common_sql import NOW, QUESTION_WORDS, finite_or_null
from oddspulse.queries.ingestion_sql import COMPLETE_MARKET_UPDATES, LISTED_MARKETS
from oddspulse.queries.scoring_sql import LATEST_TICKS

STALE_OPEN_MARKETS = f"""
SELECT market_uid, close_time, last_tick_at, last_listed_at, coalesce(close_time <= {NOW}, false) AS past_close,
       coalesce(last_tick_at <= {NOW} - INTERVAL 24 HOUR, true) AS quiet,
       vendor = 'poly' AND coalesce(last_listed_at <= {NOW} - INTERVAL 24 HOUR, true) AS unlisted
FROM market
LEFT JOIN (SELECT market_uid, max(ts) AS last_tick_at FROM price_tick GROUP BY 1) USING (market_uid)
LEFT JOIN (SELECT market_uid, max(fetched_at) AS last_listed_at FROM ({LISTED_MARKETS}) GROUP BY 1) USING (market_uid)
WHERE status = 'open' AND (past_close OR quiet OR unlisted)"""

MARKET_VERSIONS = f"""
SELECT market_uid, (row_number() OVER history)::INT AS version, received_at AS valid_from,
       lead(received_at) OVER history AS valid_to, question, category, close_time, url, status
FROM (SELECT *, [question, category, close_time::VARCHAR, url, status] AS content FROM ({COMPLETE_MARKET_UPDATES})
      QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY market_uid ORDER BY received_at, update_id))
WINDOW history AS (PARTITION BY market_uid ORDER BY received_at, update_id)"""

VENDOR_SPREADS = f"""
SELECT array_to_string({QUESTION_WORDS}, ' ') AS question_key, count(*) AS market_count,
       count(DISTINCT vendor) AS vendor_count,
       first(market_uid ORDER BY price, market_uid) AS low_market, min(price) AS low_price,
       first(market_uid ORDER BY price DESC, market_uid) AS high_market, max(price) AS high_price,
       max(price) - min(price) AS spread
FROM market JOIN ({LATEST_TICKS}) USING (market_uid)
WHERE status = 'open' AND price BETWEEN 0 AND 1 AND question_key <> ''
GROUP BY 1 HAVING vendor_count >= 2"""

CATEGORY_VENDOR_SUMMARY = f"""
SELECT CASE WHEN grouping(category) = 0 THEN if(grouping(vendor) = 0, 'category_vendor', 'category')
            ELSE if(grouping(vendor) = 0, 'vendor', 'total') END AS level,
       category, vendor, count(*) AS market_count, count(*) FILTER (status = 'open') AS open_count,
       coalesce(sum(volume), 0) AS volume_last_24h, coalesce(sum({finite_or_null("liquidity")}), 0) AS liquidity_now
FROM market
LEFT JOIN ({LATEST_TICKS}) USING (market_uid)
LEFT JOIN (SELECT market_uid, sum({finite_or_null("volume_24h")}) AS volume FROM price_tick
           WHERE ts > {NOW} - INTERVAL 24 HOUR AND ts <= {NOW} GROUP BY 1) USING (market_uid)
GROUP BY CUBE (category, vendor) HAVING count(*) > 0"""

SIMILAR_QUESTIONS = f"""
WITH worded AS MATERIALIZED (
    SELECT market_uid, len(words) AS size, unnest(words) AS word
    FROM (SELECT market_uid, list_distinct({QUESTION_WORDS}) AS words FROM market))
SELECT a.market_uid AS market_a, b.market_uid AS market_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM worded a JOIN worded b ON a.word = b.word AND a.market_uid < b.market_uid
GROUP BY a.market_uid, b.market_uid, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)"""

RELATED_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({SIMILAR_QUESTIONS}),
     links AS (SELECT market_a, market_b FROM pairs UNION ALL SELECT market_b, market_a FROM pairs),
     reach AS (SELECT market_uid, market_uid AS other FROM market
               UNION SELECT market_uid, market_b FROM reach JOIN links ON market_a = other)
SELECT market_uid, min(other) AS group_uid, count(*) AS group_size FROM reach GROUP BY market_uid"""
