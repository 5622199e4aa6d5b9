"""DuckDB SQL equivalents of the ingestion queries."""

from oddspulse.queries.common_sql import NOW, utc_date

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL}|NaN|-?Infinity') THEN TRY_CAST({expr} AS DOUBLE) END"


def _time(expr: str) -> str:
    return f"""CASE WHEN {_number(expr)} >= -62135596800000 AND {_number(expr)} < 253402300800000
        THEN make_timestamp((TRY_CAST({expr} AS DECIMAL(30, 3)) * 1000)::BIGINT) AT TIME ZONE 'UTC' END"""


def build_market_merge_sql(incoming: str, order_by: str) -> str:
    return f"""
    SELECT market_uid, first_value(vendor) OVER oldest AS vendor, question, category,
           first_value(created_at) OVER oldest AS created_at, close_time, url, status
    FROM (SELECT *, 0 AS place FROM market
          UNION ALL BY NAME SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM ({incoming}))
    WINDOW oldest AS (PARTITION BY market_uid ORDER BY place)
    QUALIFY place = max(place) OVER (PARTITION BY market_uid)"""


def build_tick_merge_sql(incoming: str, order_by: str) -> str:
    return f"""
    SELECT DISTINCT ON (market_uid, ts) market_uid, ts, price, volume_24h, liquidity
    FROM (SELECT *, 0 AS place FROM price_tick
          UNION ALL BY NAME SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM ({incoming}))
    ORDER BY market_uid, ts, place DESC"""


_RESPONSES = """
SELECT *, CASE WHEN usable AND json_valid(body) THEN body::JSON END AS document
FROM (SELECT DISTINCT *,
             coalesce(kind = 'markets' AND status_code < 400 OR kind = 'candles' AND status_code = 200, false) AS usable
      FROM api_response)"""

_ENTRIES = f"""
SELECT response_id, (generate_subscripts(items, 1) - 1)::INT AS pos, kind, vendor_id, fetched_at, unnest(items) AS entry
FROM (SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
                     WHEN kind = 'markets' AND json_type(document, '$.markets') = 'ARRAY'
                     THEN json_extract(document, '$.markets[*]') END AS items
      FROM ({_RESPONSES}))"""

_LISTINGS = f"""
SELECT *, CASE WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN id IS NULL THEN 'missing_id'
               WHEN created_at IS NULL OR closes AND close_time IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT *, {_time("created")} AS created_at, CASE WHEN closes THEN {_time("ends")} END AS close_time
    FROM (
        SELECT *, entry ->> 'id' AS id,
               CASE WHEN json_exists(entry, 'createdAt') THEN entry ->> 'createdAt'
                    WHEN json_exists(entry, 'created_at') THEN entry ->> 'created_at' ELSE '0' END AS created,
               CASE WHEN json_exists(entry, 'endDate') THEN entry ->> 'endDate' ELSE entry ->> 'endTime' END AS ends,
               len(list_filter([entry ->> 'endDate', entry ->> 'endTime'],
                               lambda given: given <> '' AND ({_number("given")}) IS DISTINCT FROM 0)) > 0 AS closes
        FROM ({_ENTRIES}) WHERE kind = 'markets'))"""

_CANDLES = f"""
SELECT *, CASE WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
               WHEN vendor_id IS NULL THEN 'missing_id'
               WHEN ts IS NULL THEN 'bad_time'
               WHEN list_count([price, volume_24h, liquidity]) < list_count([c, v, l]) THEN 'bad_number' END AS reason
FROM (
    SELECT *, 'poly_' || vendor_id AS market_uid, {_time("t")} AS ts,
           {_number("c")} AS price, {_number("v")} AS volume_24h, {_number("l")} AS liquidity
    FROM (
        SELECT *, CASE WHEN json_exists(entry, 't') THEN entry ->> 't' ELSE '0' END AS t,
               entry ->> 'close' AS c, entry ->> 'volume' AS v, entry ->> 'liquidity' AS l
        FROM ({_ENTRIES}) WHERE kind = 'candles'))"""

PAYLOAD_ENTRIES = f"""
SELECT response_id, pos, kind, vendor_id, fetched_at,
       CASE WHEN json_type(entry) = 'OBJECT' THEN list_unique(json_keys(entry))::INT END AS field_count
FROM ({_ENTRIES})"""

LISTED_MARKETS = f"""
SELECT response_id, pos, fetched_at, 'poly_' || id AS market_uid, 'poly' AS vendor,
       coalesce(nullif(entry ->> 'question', ''), entry ->> 'title', '') AS question,
       lower(nullif(entry ->> 'category', '')) AS category, created_at, close_time,
       coalesce(nullif(entry ->> 'url', ''), 'https://poly.example/market/' || id) AS url,
       lower(coalesce(nullif(entry ->> 'status', ''), 'open')) AS status
FROM ({_LISTINGS}) WHERE reason IS NULL"""

CANDLE_TICKS = f"""
SELECT response_id, pos, fetched_at, market_uid, ts, price, volume_24h, liquidity
FROM ({_CANDLES}) WHERE reason IS NULL"""

_KNOWN_MARKETS = (
    f"SELECT market_uid FROM market UNION SELECT market_uid FROM ({LISTED_MARKETS})"
)

REJECTS = f"""
SELECT * FROM (
    SELECT response_id, NULL::INT AS pos, kind,
           CASE WHEN kind = 'markets' AND NOT usable THEN 'http_error'
                WHEN usable AND document IS NULL THEN 'bad_json' END AS reason
    FROM ({_RESPONSES})
    UNION ALL SELECT response_id, pos, kind, reason FROM ({_LISTINGS})
    UNION ALL SELECT response_id, pos, kind,
                     coalesce(reason, CASE WHEN market_uid NOT IN ({_KNOWN_MARKETS}) THEN 'unknown_market' END)
              FROM ({_CANDLES})
) WHERE reason IS NOT NULL"""

CANDLE_WORK_LIST = f"""
SELECT id AS vendor_id, 'https://api.poly.example/markets/' || id || '/candlesticks?interval=1h&limit=48' AS url,
       max(fetched_at) AS last_listed_at
FROM ({_LISTINGS}) WHERE reason IS NULL GROUP BY id"""

INGESTED_MARKETS = build_market_merge_sql(
    LISTED_MARKETS, "fetched_at, response_id, pos"
)

INGESTED_TICKS = build_tick_merge_sql(
    f"SELECT * FROM ({CANDLE_TICKS}) WHERE market_uid IN ({_KNOWN_MARKETS})",
    "fetched_at, response_id, pos",
)

COMPLETE_MARKET_UPDATES = """
SELECT DISTINCT * FROM market_update
WHERE market_uid IS NOT NULL AND vendor IS NOT NULL AND question IS NOT NULL
  AND created_at IS NOT NULL AND url IS NOT NULL"""

UPDATED_MARKETS = build_market_merge_sql(
    COMPLETE_MARKET_UPDATES, "received_at, update_id"
)

UPDATED_TICKS = build_tick_merge_sql(
    "SELECT * FROM tick_update WHERE ts IS NOT NULL AND market_uid IN (SELECT market_uid FROM market)",
    "received_at, update_id",
)

UPDATE_OUTCOMES = f"""
SELECT table_name, coalesce(reason, 'accepted') AS outcome, count(*) AS row_count
FROM (SELECT 'market_update' AS table_name,
             CASE WHEN market_uid IS NULL THEN 'null_market_uid' WHEN vendor IS NULL THEN 'null_vendor'
                  WHEN question IS NULL THEN 'null_question' WHEN created_at IS NULL THEN 'null_created_at'
                  WHEN url IS NULL THEN 'null_url' END AS reason
      FROM market_update
      UNION ALL
      SELECT 'tick_update',
             CASE WHEN market_uid IS NULL THEN 'null_market_uid' WHEN ts IS NULL THEN 'null_ts'
                  WHEN market_uid NOT IN (SELECT market_uid FROM ({UPDATED_MARKETS})) THEN 'unknown_market' END
      FROM tick_update)
GROUP BY 1, 2"""

UPDATED_QUOTES = (
    f"SELECT DISTINCT ON (market_uid) * FROM ({UPDATED_TICKS}) ORDER BY ts DESC"
)

POLL_EFFECTS = f"""
WITH sent AS (SELECT DISTINCT ON (market_uid, ts, pass) *, if(fetched_at < {NOW} - INTERVAL 24 HOUR, 1, 2) AS pass
              FROM ({CANDLE_TICKS}) WHERE market_uid IN ({_KNOWN_MARKETS})
              ORDER BY fetched_at DESC, response_id DESC, pos DESC)
SELECT {utc_date("ts")} AS event_date, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new AND differs) AS corrected, count(*) FILTER (NOT is_new AND NOT differs) AS confirmed
FROM (SELECT ts, pass, row_number() OVER held = 1 AS is_new,
             price IS DISTINCT FROM lag(price) OVER held OR volume_24h IS DISTINCT FROM lag(volume_24h) OVER held
                 OR liquidity IS DISTINCT FROM lag(liquidity) OVER held AS differs
      FROM (SELECT *, 0 AS pass FROM price_tick UNION ALL BY NAME FROM sent)
      WINDOW held AS (PARTITION BY market_uid, ts ORDER BY pass))
WHERE pass > 0 GROUP BY 1"""

PROVISIONAL_TICKS = f"""
SELECT market_uid, ts, price, volume_24h, liquidity, fetched_at AS last_sent_at
FROM (SELECT DISTINCT ON (market_uid, ts) * FROM ({CANDLE_TICKS}) WHERE market_uid IN ({_KNOWN_MARKETS})
      ORDER BY fetched_at DESC, response_id DESC, pos DESC)
WHERE fetched_at < ts + INTERVAL 1 HOUR AND ts BETWEEN {NOW} - INTERVAL 168 HOUR AND {NOW} - INTERVAL 1 HOUR"""

UNLISTED_MARKETS = f"""
SELECT market_uid, category, close_time, last_sent_at,
       (epoch_us({NOW}) - epoch_us(last_sent_at)) / 3.6e9 AS silent_hours
FROM ({INGESTED_MARKETS})
LEFT JOIN (SELECT market_uid, max(fetched_at) AS last_sent_at FROM ({LISTED_MARKETS}) GROUP BY 1) USING (market_uid)
WHERE vendor = 'poly' AND status = 'open' AND coalesce(last_sent_at < {NOW} - INTERVAL 24 HOUR, true)"""

CANDLE_REVISIONS = f"""
SELECT market_uid, count(*) AS candles_sent, count(DISTINCT ts) AS tick_count,
       count(*) FILTER (revised) AS revisions, count(DISTINCT ts) FILTER (revised) AS revised_ticks,
       max((epoch_us(fetched_at) - epoch_us(ts)) / 3.6e9) FILTER (revised) AS max_lag_hours
FROM (SELECT *, row_number() OVER sent > 1 AND (price IS DISTINCT FROM lag(price) OVER sent
                    OR volume_24h IS DISTINCT FROM lag(volume_24h) OVER sent
                    OR liquidity IS DISTINCT FROM lag(liquidity) OVER sent) AS revised
      FROM ({CANDLE_TICKS})
      WINDOW sent AS (PARTITION BY market_uid, ts ORDER BY fetched_at, response_id, pos))
GROUP BY market_uid"""

FIELD_PROFILE = f"""
SELECT kind, field, json_type, count(*) AS entry_count, count(DISTINCT response_id) AS response_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT e.kind, e.response_id, e.fetched_at, f.key AS field,
             CASE WHEN f.type = 'VARCHAR' THEN 'string'
                  WHEN f.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(f.type)
                  ELSE 'number' END AS json_type
      FROM (SELECT * FROM ({_ENTRIES}) WHERE json_type(entry) = 'OBJECT') e, json_each(e.entry) f
      QUALIFY f.id = max(f.id) OVER (PARTITION BY e.response_id, e.pos, f.key))
GROUP BY kind, field, json_type"""
