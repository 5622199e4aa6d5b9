"""Small synthetic input tables and hand-computed expected results for each query. Times are hour offsets from NOW."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from math import exp

from oddspulse.functions.score import ScoreProfile
from oddspulse.functions.time import EPOCH
from oddspulse.queries import (
    ingestion,
    markets,
    scoring,
    serving,
    storage,
    streams,
    ticks,
    trends,
    tuning,
)
from tests.support import (
    INF,
    NAN,
    NOW,
    at,
    candles,
    listing,
    market,
    millis,
    score,
    tick,
    update,
)


@dataclass(frozen=True)
class Example:
    query: Callable
    tables: dict[str, list[dict]]
    columns: list[str]
    expected: list[tuple]


EXAMPLES: list[Example] = []


def register_example(
    queries: Callable | list[Callable], tables: dict, columns: str, *expected: tuple
) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        EXAMPLES.append(Example(query, tables, columns.split(), list(expected)))


def day(hours: float) -> date:
    return at(hours).date()


def old(uid: str, **values) -> dict:
    """Build a market row created at the epoch, so its freshness has decayed to zero."""
    return market(uid, created_at=EPOCH, **values)


def request(request_id: int, hours: float, route: str, **values) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(hours),
        "route": route,
        **values,
    }


# Ingestion. Market a is listed twice, its candle is corrected once, and x is never listed.
API_RESPONSE_TABLES = {
    "api_response": [
        *[listing(1, -30, [{"id": "a", "category": "Old", "createdAt": 0}, 7])] * 2,
        listing(2, -2, {"markets": [{"id": "a", "createdAt": 5}]}),
        listing(3, -2, "[]", status=500),
        candles(4, -29.5, "a", [{"t": millis(-31), "close": 0.2}]),
        candles(
            5,
            -1.4,
            "a",
            [{"t": millis(-31), "close": "0.3"}, {"t": millis(-2), "close": 0.5}],
        ),
        candles(6, -1.4, "x", [{"t": millis(-2), "close": 0.9}]),
        candles(7, -2, "a", None, status=None),
    ]
}
register_example(
    ingestion.scan_payloads,
    API_RESPONSE_TABLES,
    "response_id pos field_count",
    *[(1, 0, 3), (1, 1, None), (2, 0, 2), (4, 0, 2), (5, 0, 2), (5, 1, 2), (6, 0, 2)],
)
register_example(
    ingestion.normalize_markets,
    API_RESPONSE_TABLES,
    "market_uid category",
    ("poly_a", "old"),
    ("poly_a", None),
)
register_example(
    ingestion.normalize_ticks,
    API_RESPONSE_TABLES,
    "response_id price",
    (4, 0.2),
    (5, 0.3),
    (5, 0.5),
    (6, 0.9),
)
register_example(
    ingestion.ingest_rejects,
    API_RESPONSE_TABLES,
    "response_id pos reason",
    *[(1, 1, "not_object"), (3, None, "http_error"), (6, 0, "unknown_market")],
)
register_example(
    ingestion.candle_requests,
    API_RESPONSE_TABLES,
    "vendor_id last_listed_at",
    ("a", at(-2)),
)
register_example(
    [ingestion.ingest_markets, streams.stream_ingest_markets],
    API_RESPONSE_TABLES,
    "category created_at",
    (None, EPOCH),
)
register_example(
    [ingestion.ingest_ticks, streams.stream_ingest_ticks],
    API_RESPONSE_TABLES,
    "ts price",
    (at(-31), 0.3),
    (at(-2), 0.5),
)
register_example(
    ingestion.candle_revisions,
    API_RESPONSE_TABLES,
    "market_uid candles_sent tick_count revisions revised_ticks max_lag_hours",
    *[("poly_a", 3, 2, 1, 1, 29.6), ("poly_x", 1, 1, 0, 0, None)],
)
register_example(
    ingestion.payload_field_profile,
    API_RESPONSE_TABLES,
    "field json_type entry_count response_count",
    *[
        ("id", "string", 2, 2),
        ("category", "string", 1, 1),
        ("createdAt", "number", 2, 2),
    ],
    *[("t", "number", 4, 3), ("close", "number", 3, 3), ("close", "string", 1, 1)],
)
# The first poll confirms market a's stored candle. The second corrects it and inserts another.
register_example(
    ingestion.poll_effects,
    {**API_RESPONSE_TABLES, "price_tick": [tick("poly_a", -31, 0.2, None, None)]},
    "event_date inserted corrected confirmed",
    *[(day(-31), 0, 1, 1), (day(-2), 1, 0, 0)],
)
# Four candles are fetched mid-hour. The one at -25 is refetched when its hour ends and the one at -0.5 is still
# open, so neither is reported. The one at -5 is reported even though it matches a preloaded tick.
register_example(
    ingestion.provisional_ticks,
    {
        "market": [market("poly_a")],
        "price_tick": [tick("poly_a", -3), tick("poly_a", -5, 0.4, None, None)],
        "api_response": [
            candles(
                response_id, fetch_hour, "a", [{"t": millis(candle_hour), "close": 0.4}]
            )
            for response_id, (fetch_hour, candle_hour) in enumerate(
                [(-24.5, -25), (-24, -25), (-4.5, -5), (-0.5, -1), (-0.2, -0.5)]
            )
        ],
    },
    "ts price last_sent_at",
    *[(at(-5), 0.4, at(-4.5)), (at(-1), 0.4, at(-0.5))],
)
# Only market a was listed recently enough. Market c was never listed, d is closed and e belongs to another vendor.
register_example(
    ingestion.unlisted_markets,
    {
        "market": [
            market("poly_c"),
            market("poly_d", status="closed"),
            market("ost_e", vendor="ostrel"),
        ],
        "api_response": [
            listing(1, -30, [{"id": "a"}, {"id": "b"}]),
            listing(2, -24, [{"id": "a"}]),
        ],
    },
    "market_uid last_sent_at silent_hours",
    *[("poly_b", at(-30), 30.0), ("poly_c", None, None)],
)
register_example(
    storage.stored_timeline,
    {
        "trend_score": [
            score("poly_100000", -30, 1.0),
            score("poly_1000000", 0, 2.0),
            score("poly_100000", 0, 3.0),
        ]
    },
    "timestamp trend_score",
    *[(at(-30), 1.0), (NOW, 3.0)],
)
# A price change of 0.2 contributes 50 * 0.3 * 0.2 = 3 points.
register_example(
    scoring.run_cycle, API_RESPONSE_TABLES, "run_at trend_score rank", (NOW, 53.0, 1)
)
register_example(
    streams.stream_scores, API_RESPONSE_TABLES, "run_at trend_score", (at(-1.4), 53.0)
)
register_example(
    scoring.replay_cycles,
    API_RESPONSE_TABLES,
    "run_at trend_score",
    (at(-29.5), 50.0),
    (at(-1.4), 53.0),
)
register_example(
    streams.follow_store_runs,
    {
        **API_RESPONSE_TABLES,
        "trend_score": [
            score("poly_a", -200 * 24, 70.0),
            score("poly_a", 0, 99.0),
            score("unknown", -1, 99.0),
        ],
    },
    "day score_count avg_trend_score alert_count",
    *[(at(-200 * 24), 1, 70.0, 1), (NOW, 3, 53.0, 0)],
)
# Markets "poly_a" and "gone" are deleted, and only "poly_a" is relisted. Its old baseline (0.1) and alert are purged.
register_example(
    streams.purge_and_relist,
    {
        **API_RESPONSE_TABLES,
        "market": [market("poly_a"), old("gone"), old("kept")],
        "price_tick": [tick("poly_a", -25, 0.1), tick("gone", -1), tick("kept", -1)],
        "trend_score": [score("poly_a", -3, 90.0), score("kept", -3, 90.0)],
        "market_removal": [
            {"market_uid": uid, "requested_at": NOW}
            for uid in ("poly_a", "poly_a", "gone", None)
        ],
    },
    "market_uid relisted created_at tick_count signal_count score_count alert_count trend_score rank",
    *[
        ("poly_a", True, EPOCH, 2, 1, 1, 0, 53.0, 1),
        ("kept", False, EPOCH, 1, 2, 3, 1, 50.0, 2),
    ],
)
register_example(
    streams.stream_fetch_coverage,
    API_RESPONSE_TABLES,
    "listed_at fetches first_fetched_at",
    *[(at(-30), 1, at(-29.5)), (at(-2), 0, None)],
)
register_example(
    streams.stream_poll_health,
    API_RESPONSE_TABLES,
    "window_start kind responses ok server_errors timeouts",
    *[
        (at(-30), "markets", 1, 1, 0, 0),
        (at(-2), "markets", 2, 1, 1, 0),
        (at(-2), "candles", 1, 0, 0, 1),
    ],
    *[(at(-29.5), "candles", 1, 1, 0, 0), (at(-1.5), "candles", 2, 2, 0, 0)],
)

# Scoring. Market a's baseline is the tick at exactly -24: 50 * (1 + 0.4 * 0.5 + 0.3 * 0.1 + 0.2 * 1) = 71.5.
MARKET_TICK_TABLES = {
    "market": [old("a"), old("b", category="politics"), old("shut", status="closed")],
    "price_tick": [
        *[
            tick("a", -25, 0.1, 2.0),
            tick("a", -24, 0.4),
            tick("a", 0, 0.5, 15.0, 200.0),
        ],
        *[tick("b", -1, liquidity=199.0), tick("shut", 1)],
    ],
}
register_example(
    scoring.latest_tick,
    MARKET_TICK_TABLES,
    "market_uid ts",
    ("a", NOW),
    ("b", at(-1)),
    ("shut", at(1)),
)
register_example(
    scoring.baseline_tick, MARKET_TICK_TABLES, "market_uid ts", ("a", at(-24))
)
register_example(
    scoring.market_snapshot,
    MARKET_TICK_TABLES,
    "market_uid price_now price_prev",
    ("a", 0.5, 0.4),
    ("b", 0.5, None),
)
register_example(
    scoring.trend_signals,
    MARKET_TICK_TABLES,
    "dvol_24h dprice_24h dliq_24h",
    (0.5, 0.1, 1.0),
    (None, None, None),
)
register_example(
    scoring.score_markets,
    MARKET_TICK_TABLES,
    "market_uid trend_score rank",
    ("a", 71.5, 1),
    ("b", 50.0, 2),
)
register_example(scoring.liquidity_gate, MARKET_TICK_TABLES, "market_uid", ("a",))
# At -1 and -0.5, market a's baseline is the tick at -25. The volume change of 4 alone exceeds the 100-point cap.
register_example(
    scoring.score_history,
    MARKET_TICK_TABLES,
    "market_uid run_at trend_score",
    *[("a", at(-25 + step / 2), 50.0) for step in range(48)],
    *[("a", at(-1), 100.0), ("a", at(-0.5), 100.0), ("a", NOW, 71.5)],
    *[("b", at(hours), 50.0) for hours in (-1, -0.5, 0)],
)
register_example(
    scoring.backfill_missed_runs,
    MARKET_TICK_TABLES,
    "market_uid run_at price_now",
    ("a", at(-24), 0.4),
)
INTERRUPTED_RUN_SCORES = [score("a", 0, 1.0, dvol_24h=9.0, category="then")]
register_example(
    scoring.append_signals,
    {**MARKET_TICK_TABLES, "trend_signal": INTERRUPTED_RUN_SCORES},
    "market_uid dvol_24h",
    ("a", 9.0),
    ("b", None),
)
register_example(
    scoring.upsert_scores,
    {
        **MARKET_TICK_TABLES,
        "trend_score": [*INTERRUPTED_RUN_SCORES, score("a", -1, 2.0)],
    },
    "trend_score rank category",
    *[(71.5, 1, "then"), (50.0, 2, "politics"), (2.0, None, None)],
)
# The rolling volumes are 15 and 2 + 10, so the change is 0.25 instead of 0.5 and the score drops by 5 points.
register_example(
    tuning.score_with_rolling_volume,
    MARKET_TICK_TABLES,
    "rolling_now rolling_prev trend_score plain_score",
    *[(15.0, 12.0, 66.5, 71.5), (10.0, None, 50.0, 50.0)],
)
PROFILES = {
    "prices": ScoreProfile(w_vol=0, w_price=-1, w_liq=0, price_cap=0.04),
    "gated": ScoreProfile(min_liq=200),
    "no decay": ScoreProfile(decay_hours=0),
    "endless": ScoreProfile(w_vol=INF),
}
register_example(
    tuning.score_profile_sweep,
    {
        **MARKET_TICK_TABLES,
        "score_profile": [
            {"profile_name": name, **asdict(profile)}
            for name, profile in PROFILES.items()
        ],
    },
    "profile_name market_uid trend_score rank",
    *[("prices", "a", 48.0, 2), ("prices", "b", 50.0, 1), ("gated", "a", 71.5, 1)],
)
TICK_HOURS_BY_MARKET = {
    "a": [-24],
    "b": [-24, -2],
    "c": [-26, 0],
    "d": [-168, 0],
    "e": [-169, 0],
    "f": [-1],
}
register_example(
    tuning.baseline_spans,
    {
        "market": [*map(old, TICK_HOURS_BY_MARKET)],
        "price_tick": [
            tick(uid, hours)
            for uid in TICK_HOURS_BY_MARKET
            for hours in TICK_HOURS_BY_MARKET[uid]
        ],
    },
    "span market_count",
    *[
        (span, 1)
        for span in (
            "same_tick",
            "under_a_day",
            "about_a_day",
            "up_to_a_week",
            "over_a_week",
            "no_baseline",
        )
    ],
)

# Updates. Tick update 2 sets market a's current volume to null (-10 points), and b is closed 30 minutes later.
TICK_UPDATE_TABLES = {
    **MARKET_TICK_TABLES,
    "tick_update": [
        *[
            update(2, 0, tick("a", 0, 0.5, None, 200.0)),
            update(1, 0, tick("a", 0, 0.9)),
        ],
        *[update(3, 0, tick("unknown", 0)), update(4, 0, tick(None, 0))],
    ],
    "market_update": [
        update(1, 0.5, market("b", status="closed")),
        update(2, 0, market("a", url=None)),
    ],
}
register_example(
    ingestion.upsert_markets,
    TICK_UPDATE_TABLES,
    "market_uid status created_at",
    *[("a", "open", EPOCH), ("b", "closed", EPOCH), ("shut", "closed", EPOCH)],
)
register_example(
    ingestion.upsert_ticks,
    TICK_UPDATE_TABLES,
    "price volume_24h",
    (0.1, 2.0),
    (0.4, 10.0),
    (0.5, None),
    *[(0.5, 10.0)] * 2,
)
register_example(
    ingestion.update_outcomes,
    TICK_UPDATE_TABLES,
    "table_name outcome row_count",
    *[
        ("market_update", "accepted", 1),
        ("market_update", "null_url", 1),
        ("tick_update", "accepted", 2),
    ],
    *[("tick_update", "unknown_market", 1), ("tick_update", "null_market_uid", 1)],
)
register_example(
    ingestion.quotes_after_updates,
    TICK_UPDATE_TABLES,
    "market_uid volume_24h",
    ("a", None),
    ("b", 10.0),
    ("shut", 10.0),
)
register_example(
    streams.stream_latest_tick,
    TICK_UPDATE_TABLES,
    "market_uid volume_24h",
    ("a", None),
    ("unknown", 10.0),
)
register_example(
    streams.stream_category_volume,
    TICK_UPDATE_TABLES,
    "window_start tick_count volume",
    *[(at(hours), 1, 0.0) for hours in (-18, -12, -6, 0)],
)
register_example(
    tuning.rescore_after_corrections,
    TICK_UPDATE_TABLES,
    "market_uid updated_ticks score_before score_after",
    *[("a", 1, 71.5, 61.5), ("b", 0, 50.0, 50.0)],
)
register_example(
    scoring.score_incrementally,
    TICK_UPDATE_TABLES,
    "market_uid run_at trend_score",
    *[
        ("a", at(-1), 100.0),
        ("a", at(-0.5), 100.0),
        ("a", NOW, 61.5),
        ("a", at(0.5), 61.5),
        ("a", at(1), 61.5),
    ],
    *[("b", at(hours), 50.0) for hours in (-1, -0.5, 0)],
)
register_example(
    storage.constraint_violations,
    TICK_UPDATE_TABLES,
    "rule market_uid row_count",
    *[("duplicate_key", "a", 2), ("null_market_uid", None, 1), ("null_url", "a", 1)],
)
VERSIONS = [(0, None), (1, None), (2, "x"), (2, None)]
register_example(
    markets.market_change_history,
    {
        "market_update": [
            update(seq, hours, market("a", category=category))
            for seq, (hours, category) in enumerate(VERSIONS)
        ]
        * 2
    },
    "version valid_from valid_to category",
    *[(1, NOW, at(2), None), (2, at(2), at(2), "x"), (3, at(2), None, None)],
)

# Storage. The tick and score tables each have a row on both sides of their retention and compaction cutoffs.
TICK_HOURS = [-2161, -2160, -169, -168]
SCORE_HOURS = [-4321, -4320, -337, -336]
RETENTION_TABLES = {
    "market": [market("a"), market("b")],
    "price_tick": [tick("a", hours) for hours in TICK_HOURS],
    "trend_score": [score("gone", hours, 1.0) for hours in SCORE_HOURS],
    "market_removal": [{"market_uid": uid} for uid in ("a", "a", None, "nowhere")],
}
register_example(
    storage.create_store,
    RETENTION_TABLES,
    "table_name event_date row_count",
    ("market", day(-72), 2),
    *[("price_tick", day(hours), 1) for hours in TICK_HOURS],
    *[("trend_score", day(hours), 1) for hours in SCORE_HOURS],
)
register_example(
    storage.apply_retention,
    RETENTION_TABLES,
    "rows_expired rows_kept oldest_kept",
    (1, 3, at(-2160)),
    (1, 3, at(-4320)),
)
register_example(
    storage.compact_aged_partitions,
    RETENTION_TABLES,
    "event_date compacted",
    *[(day(hours), hours not in (-168, -336)) for hours in TICK_HOURS + SCORE_HOURS],
)
register_example(
    storage.run_maintenance,
    {
        "market": [market("a")],
        "trend_score": [
            score("a", -4321, 1.0),
            score("a", -25, 2.0),
            score("a", -24, 3.0),
        ],
    },
    "avg_trend_score scores_left",
    *[(1.0, 0), (2.0, 1)],
)
register_example(
    storage.cascade_delete,
    RETENTION_TABLES,
    "table_name market_uid rows_before rows_after",
    *[
        ("market", "a", 1, 0),
        ("market", "b", 1, 1),
        ("price_tick", "a", 4, 0),
        ("trend_score", "gone", 4, 4),
    ],
)
register_example(
    storage.orphan_rows,
    RETENTION_TABLES,
    "market_uid event_time",
    *[("gone", at(hours)) for hours in SCORE_HOURS],
)
register_example(
    storage.read_time_range,
    {"price_tick": [tick("a", hours) for hours in (-259, -258, -175, -174)]},
    "ts",
    *[(at(-258),), (at(-175),)],
)
register_example(
    storage.signal_score_mismatches,
    {
        "trend_signal": [
            score("same", 0, 0, dvol_24h=NAN),
            score("off", 0, 0, dvol_24h=1.0),
            score("one", 0, 0),
        ],
        "trend_score": [
            score("same", 0, 0, dvol_24h=NAN),
            score("off", 0, 0, dliq_24h=1.0),
            score("other", 0, 0),
        ],
    },
    "market_uid problem differing",
    *[
        ("off", "differs", "dvol_24h,dliq_24h"),
        ("one", "signal_only", None),
        ("other", "score_only", None),
    ],
)

# Serving. In the latest run, a market missing from the market table ranks first, and a and b tie.
SCORED_MARKET_TABLES = {
    "market": [
        market("a", question="Who will win the cup?"),
        market("b", question="The cup: who will win?", category="politics"),
        market("c", question="Cup_cup"),
    ],
    "trend_score": [
        *[
            score("a", -30, 10.0),
            score("b", -30, 20.0),
            score("c", -30, 30.0),
            score("left", -30, 0.0),
        ],
        *[
            score("a", -1, 70.0),
            score("b", -1, 70.0),
            score("c", -1, 40.0),
            score("new", -1, 90.0),
        ],
    ],
    "read_request": [
        *[request(1, -30, "top", top_n=1)] * 2,
        *[
            request(2, 0, "top", category="politics"),
            request(3, -31, "top"),
            request(4, 0, "top", top_n=101),
        ],
        *[
            request(5, 0, "momentum", day_count=1),
            request(6, -30, "timeline", market_uid="a"),
        ],
        *[
            request(7, 0, "search", search_text="p\\_c"),
            request(8, 0, "search"),
            request(9, 0, "Top"),
        ],
    ],
}
register_example(
    [serving.top_trends, serving.export_json_records],
    SCORED_MARKET_TABLES,
    "market_uid rank",
    ("a", 2),
    ("b", 3),
    ("c", 4),
)
register_example(
    serving.top_trends_in_category, SCORED_MARKET_TABLES, "market_uid rank", ("b", 3)
)
register_example(
    scoring.latest_run_scores,
    SCORED_MARKET_TABLES,
    "market_uid rank",
    ("new", 1),
    ("a", 2),
    ("b", 3),
    ("c", 4),
)
register_example(
    scoring.rank_scores,
    SCORED_MARKET_TABLES,
    "market_uid rank",
    *[
        ("new", 1),
        ("a", 2),
        ("b", 3),
        ("c", 4),
        ("c", 1),
        ("b", 2),
        ("a", 3),
        ("left", 4),
    ],
)
register_example(
    [serving.category_daily, streams.stream_category_daily],
    SCORED_MARKET_TABLES,
    "day category avg_trend_score",
    *[
        (at(-48), "sports", 20.0),
        (at(-24), "sports", 55.0),
        (at(-48), "politics", 20.0),
        (at(-24), "politics", 70.0),
    ],
)
register_example(
    [serving.category_index, serving.category_momentum],
    SCORED_MARKET_TABLES,
    "date momentum_7d",
    *[(day(-30), 20.0), (day(-30), 20.0), (day(-1), 37.5), (day(-1), 45.0)],
)
register_example(
    serving.market_timeline,
    {"trend_score": [score("poly_100000", 0, 1), score("a", 1, 2)]},
    "timestamp",
    (NOW,),
)
register_example(serving.search_markets, SCORED_MARKET_TABLES, "market_uid", ("a",))
register_example(
    serving.validate_requests,
    SCORED_MARKET_TABLES,
    "request_id effective_limit verdict",
    *[
        (1, 1, "ok"),
        (2, 10, "ok"),
        (3, 10, "ok"),
        (4, 101, "out_of_range"),
        (5, 1, "ok"),
        (6, None, "ok"),
    ],
    *[(7, 50, "ok"), (8, 50, "missing_parameter"), (9, None, "unknown_route")],
)
register_example(
    serving.answer_top_requests,
    SCORED_MARKET_TABLES,
    "request_id pos market_uid rank",
    (1, 1, "c", 1),
    (2, 1, "b", 3),
)
register_example(
    serving.answer_momentum_requests,
    SCORED_MARKET_TABLES,
    "request_id momentum_7d",
    (5, 37.5),
    (5, 45.0),
)
register_example(
    serving.answer_timeline_requests,
    SCORED_MARKET_TABLES,
    "request_id timestamp",
    (6, at(-30)),
)
register_example(
    serving.answer_search_requests,
    SCORED_MARKET_TABLES,
    "request_id market_uid",
    (7, "c"),
)
register_example(
    trends.category_leaders,
    SCORED_MARKET_TABLES,
    "market_uid rank category_rank",
    *[("a", 2, 1), ("b", 3, 1), ("c", 4, 2), ("c", 1, 1), ("b", 2, 1), ("a", 3, 2)],
)
register_example(
    trends.rank_movers,
    SCORED_MARKET_TABLES,
    "market_uid rank_gain movement",
    *[
        ("a", 1, "up"),
        ("b", -1, "down"),
        ("c", -3, "down"),
        ("new", None, "entered"),
        ("left", None, "left"),
    ],
)
# The ranks of a, b and c change from 3, 2, 1 to 2, 3, 4, giving a correlation of -1.
register_example(
    trends.run_stability,
    SCORED_MARKET_TABLES,
    "pause_hours markets_kept markets_lost rank_correlation",
    (29.0, 3, 1, -1.0),
)
register_example(
    trends.top_trending_events,
    SCORED_MARKET_TABLES,
    "market_uid rank group_size",
    ("a", 2, 2),
    ("c", 4, 1),
)
register_example(
    trends.trending_terms,
    SCORED_MARKET_TABLES,
    "term market_count mean_score trending_count",
    ("cup", 3, 60.0, 2),
)
register_example(
    markets.similar_questions,
    SCORED_MARKET_TABLES,
    "market_a market_b similarity",
    ("a", "b", 1.0),
)
register_example(
    markets.related_market_groups,
    SCORED_MARKET_TABLES,
    "market_uid group_uid",
    ("a", "a"),
    ("b", "a"),
    ("c", "c"),
)

# Time series.
STREAK_SCORES = {0: 70.0, 1: 90.0, 3: 80.0, 4: 69.9, 5: NAN, 99: 75.0}
register_example(
    trends.trending_streaks,
    {
        "trend_score": [
            score("other", 2, 0.0),
            *(
                score("a", hours, trend_score)
                for hours, trend_score in STREAK_SCORES.items()
            ),
        ]
    },
    "first_run last_run run_count peak_score ongoing",
    *[
        (NOW, at(1), 2, 90.0, False),
        (at(3), at(3), 1, 80.0, False),
        (at(99), at(99), 1, 75.0, True),
    ],
)
register_example(
    streams.stream_score_alerts,
    {
        "trend_score": [
            score("a", hour, trend_score)
            for hour, trend_score in enumerate(
                [69.9, 70.0, 55.0, 90.0, 54.9, NAN, 80.0]
            )
        ]
    },
    "run_at alert_number",
    *[(at(1), 1), (at(6), 2)],
)
register_example(
    trends.smoothed_scores,
    {"trend_score": [score("a", 0, 100.0), score("a", 12, NAN), score("a", 24, 0.0)]},
    "run_at smoothed_score",
    *[(NOW, 100.0), (at(24), 100 * exp(-1))],
)
TIME_SERIES_TABLES = {
    "price_tick": [
        tick("a", 0, 0.0, 1.0),
        tick("a", 1, 0.3, 2.0),
        tick("a", 24, 0.2, 4.0, 0.0),
    ]
}
register_example(
    ticks.rolling_volume_24h,
    TIME_SERIES_TABLES,
    "ts volume_24h",
    (NOW, 1.0),
    (at(1), 3.0),
    (at(24), 6.0),
)
register_example(
    ticks.tick_changes_24h,
    TIME_SERIES_TABLES,
    "ts_prev dvol_24h dprice_24h dliq_24h",
    *[(None,) * 4, (None,) * 4, (NOW, 3.0, 0.2, None)],
)
register_example(
    ticks.hourly_price_grid,
    {
        "price_tick": [
            tick("a", -3.5, 0.1),
            tick("a", -2, NAN),
            tick("a", -1, 0.2),
            tick("a", 2, 0.3),
        ]
    },
    "hour_at price carried",
    *[
        (at(-3), 0.1, False),
        (at(-2), 0.1, True),
        (at(-1), 0.2, False),
        (NOW, 0.2, True),
    ],
)
register_example(
    ticks.tick_gaps,
    {
        "price_tick": [
            {"market_uid": "a", "ts": EPOCH},
            *(tick("a", hours, None) for hours in (-51, -50, -48, -46.5)),
        ]
    },
    "gap_end missing_candles refetchable",
    *[(at(-48), 1, False), (at(-46.5), 1, True)],
)
VOLUMES = {
    "a": [1.0, 1.0, 2.0, 3.0, 11.9, 12.0, INF],
    "few": [1.0, 1.0, 1.0, 1.0, 0.0, 99.0],
}
register_example(
    ticks.volume_spikes,
    {
        "price_tick": [
            tick(uid, hour, volume=volume)
            for uid in VOLUMES
            for hour, volume in enumerate(VOLUMES[uid])
        ]
    },
    "market_uid volume_24h median_volume ratio",
    ("a", 12.0, 2.0, 6.0),
)
DIRTY_TABLES = {
    "market": [market("a")],
    "price_tick": [
        *[
            tick("a", 0, NAN, -1.0),
            tick("a", 1, 0.4),
            tick("a", 2, 55.0, liquidity=7.0),
        ],
        *[tick("a", 23.9, 1.0, INF, NAN), tick("a", 24, None, None, None)],
    ],
}
register_example(
    ticks.daily_candles,
    DIRTY_TABLES,
    "tick_count open_price high_price low_price close_price volume close_liquidity",
    *[(4, 0.4, 55.0, 0.4, 1.0, 19.0, 7.0), (1, *[None] * 6)],
)
register_example(
    ticks.tick_quality,
    DIRTY_TABLES,
    "tick_count missing_price invalid_price invalid_volume_24h invalid_liquidity",
    *[(4, 0, 2, 2, 1), (1, 1, 0, 0, 0)],
)
register_example(
    tuning.score_backtest,
    {
        "trend_score": [
            *[
                score("a", 0, 70.0, price_now=0.5, dprice_24h=0.1),
                score("b", 0, 79.9, price_now=0.5, dprice_24h=0.1),
            ],
            *[score("c", 0, 100.0, price_now=0.5), score("d", 0, 100.1)],
        ],
        "price_tick": [
            tick("a", 24, 0.8),
            tick("a", 24.1, 0.0),
            tick("b", 1, 0.4),
            tick("b", 2, 40.0),
            tick("c", 0),
        ],
    },
    "band score_count evaluated mean_move mean_abs_move continued",
    *[(70, 2, 2, 0.1, 0.2, 1), (100, 1, 0, None, None, 0)],
)
register_example(
    tuning.score_attribution,
    {
        "trend_signal": [
            score("a", 0, 0, dvol_24h=5.0, dprice_24h=-0.3),
            score("b", 0, 0, dvol_24h=6.0, dprice_24h=INF),
        ]
    },
    "signal zeroed capped_low capped_high mean_points",
    *[
        ("dvol_24h", 0, 0, 1, 100.0),
        ("dprice_24h", 1, 1, 0, -1.875),
        ("dliq_24h", 2, 0, 0, 0.0),
    ],
)

# Market catalogue.
register_example(
    markets.stale_open_markets,
    {
        "market": [
            market("poly_a", close_time=NOW),
            market("poly_b"),
            market("ost_fine", vendor="ostrel"),
        ],
        "price_tick": [tick("poly_a", -23.9), tick("poly_b", -24), tick("ost_fine", 0)],
        "api_response": [
            listing(1, -24, [{"id": "b"}]),
            listing(2, -23.9, [{"id": "a"}]),
        ],
    },
    "market_uid past_close quiet unlisted",
    *[("poly_a", True, False, False), ("poly_b", False, True, True)],
)
QUESTIONS_BY_MARKET = {"a": "Rain, today?", "b": "RAIN today", "c": "RAIN today"}
register_example(
    markets.cross_vendor_spreads,
    {
        "market": [
            market(uid, vendor=uid, question=question)
            for uid, question in QUESTIONS_BY_MARKET.items()
        ],
        "price_tick": [
            tick("a", 0, 0.2),
            tick("b", -900, 1.0),
            tick("c", 0, 0.0),
            tick("c", 1, 50.0),
        ],
    },
    "question_key vendor_count low_market high_market spread",
    ("rain today", 2, "a", "b", 0.8),
)
register_example(
    markets.category_vendor_summary,
    MARKET_TICK_TABLES,
    "level category market_count open_count volume_last_24h liquidity_now",
    *[(level, None, 3, 2, 25.0, 499.0) for level in ("total", "vendor")],
    *[
        (level, "sports", 2, 1, 15.0, 300.0)
        for level in ("category", "category_vendor")
    ],
    *[
        (level, "politics", 1, 1, 10.0, 199.0)
        for level in ("category", "category_vendor")
    ],
)
