"""Table specs for derived per-market data beyond the core ticks, signals and scores."""

from dataclasses import replace

from oddspulse.schemas import PRICE_TICK, STORED_TICK, TICK_UPDATE, TableSpec

# Each market's latest tick on either side of a run's cutoff date, and its latest tick overall.
LAST_TICK = replace(PRICE_TICK, name="last_tick", partitioned=False)
LATEST_MARKET_TICK = replace(LAST_TICK, name="newest_tick", key=("market_uid",))

# Streamed candles are buffered until their market is listed, because the listing may arrive later.
PENDING_TICK = replace(STORED_TICK, name="waiting_tick", bucketed=False)

# Tick update stream state: the latest update per market, and each tick's latest version with its assigned category.
CURRENT_QUOTE = replace(TICK_UPDATE, name="current_quote", key=("market_uid",))
TICK_VERSION = replace(STORED_TICK.plus(category="string"), name="tick_version")

ALERT_STATE = TableSpec(
    "alert_state",
    {
        "market_uid": "string",
        "run_at": "timestamp",
        "hot": "boolean",
        "alert_number": "int",
    },
    key=("market_uid",),
)
SCORE_ALERT = TableSpec(
    "score_alert",
    {
        "market_uid": "string",
        "run_at": "timestamp",
        "trend_score": "double",
        "alert_number": "int",
    },
    key=("market_uid", "run_at"),
    time="run_at",
    partitioned=True,
)

POLL_EVENT = TableSpec(
    "poll_event",
    {"market_uid": "string", "fetched_at": "timestamp", "response_id": "bigint"},
    key=("market_uid", "fetched_at", "response_id"),
    time="fetched_at",
    partitioned=True,
)
FETCH_COVERAGE = TableSpec(
    "fetch_coverage",
    {
        "market_uid": "string",
        "listed_at": "timestamp",
        "fetches": "bigint",
        "first_fetched_at": "timestamp",
    },
    key=("market_uid", "listed_at"),
    time="listed_at",
    partitioned=True,
)
