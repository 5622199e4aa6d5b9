"""Every query expressible in SQL matches its DuckDB reference query on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oddspulse.operators.ordered import SLICE_ROWS_SETTING
from oddspulse.queries import (
    ingestion,
    ingestion_sql,
    markets,
    markets_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    ticks,
    ticks_sql,
    trends,
    trends_sql,
    tuning,
    tuning_sql,
)
from oddspulse.sources.layout import BUCKETS_SETTING
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    (ingestion.scan_payloads, ingestion_sql.PAYLOAD_ENTRIES),
    (ingestion.normalize_markets, ingestion_sql.LISTED_MARKETS),
    (ingestion.normalize_ticks, ingestion_sql.CANDLE_TICKS),
    (ingestion.ingest_rejects, ingestion_sql.REJECTS),
    (ingestion.candle_requests, ingestion_sql.CANDLE_WORK_LIST),
    (ingestion.ingest_markets, ingestion_sql.INGESTED_MARKETS),
    (ingestion.ingest_ticks, ingestion_sql.INGESTED_TICKS),
    (ingestion.upsert_markets, ingestion_sql.UPDATED_MARKETS),
    (ingestion.upsert_ticks, ingestion_sql.UPDATED_TICKS),
    (ingestion.update_outcomes, ingestion_sql.UPDATE_OUTCOMES),
    (ingestion.quotes_after_updates, ingestion_sql.UPDATED_QUOTES),
    (ingestion.poll_effects, ingestion_sql.POLL_EFFECTS),
    (ingestion.provisional_ticks, ingestion_sql.PROVISIONAL_TICKS),
    (ingestion.unlisted_markets, ingestion_sql.UNLISTED_MARKETS),
    (ingestion.candle_revisions, ingestion_sql.CANDLE_REVISIONS),
    (ingestion.payload_field_profile, ingestion_sql.FIELD_PROFILE),
    (scoring.latest_tick, scoring_sql.LATEST_TICKS),
    (scoring.baseline_tick, scoring_sql.BASELINE_TICKS),
    (scoring.market_snapshot, scoring_sql.MARKET_SNAPSHOT),
    (scoring.trend_signals, scoring_sql.TREND_SIGNALS),
    (scoring.score_markets, scoring_sql.RANKED_RUN),
    (scoring.liquidity_gate, scoring_sql.LIQUID_RUN),
    (scoring.append_signals, scoring_sql.COMPLETED_SIGNALS),
    (scoring.upsert_scores, scoring_sql.MERGED_SCORES),
    (scoring.rank_scores, scoring_sql.STORED_RANKS),
    (scoring.latest_run_scores, scoring_sql.LATEST_RUN_RANKED),
    (scoring.score_history, scoring_sql.SCORE_HISTORY),
    (scoring.backfill_missed_runs, scoring_sql.BACKFILLED_RUNS),
    (scoring.run_cycle, scoring_sql.RUN_AFTER_INGEST),
    (scoring.replay_cycles, scoring_sql.REPLAYED_RUNS),
    (scoring.score_incrementally, scoring_sql.RUNS_BETWEEN_UPDATES),
    (serving.top_trends, serving_sql.TOP_TRENDS),
    (serving.top_trends_in_category, serving_sql.TOP_POLITICS_TRENDS),
    (serving.category_daily, serving_sql.CATEGORY_DAILY),
    (serving.category_index, serving_sql.CATEGORY_INDEX),
    (serving.category_momentum, serving_sql.CATEGORY_MOMENTUM),
    (serving.market_timeline, serving_sql.MARKET_TIMELINE),
    (serving.search_markets, serving_sql.MARKET_SEARCH),
    (serving.export_json_records, serving_sql.RANKING_RECORDS),
    (serving.validate_requests, serving_sql.REQUEST_VERDICTS),
    (serving.answer_top_requests, serving_sql.TOP_ANSWERS),
    (serving.answer_momentum_requests, serving_sql.MOMENTUM_ANSWERS),
    (serving.answer_timeline_requests, serving_sql.TIMELINE_ANSWERS),
    (serving.answer_search_requests, serving_sql.SEARCH_ANSWERS),
    (storage.create_store, storage_sql.STORE_INVENTORY),
    (storage.read_time_range, storage_sql.TICKS_IN_RANGE),
    (storage.stored_timeline, serving_sql.MARKET_TIMELINE),
    (storage.apply_retention, storage_sql.RETENTION_BALANCE),
    (storage.compact_aged_partitions, storage_sql.COMPACTED_INVENTORY),
    (storage.run_maintenance, storage_sql.MAINTAINED_ROLLUP),
    (storage.cascade_delete, storage_sql.DELETION_BALANCE),
    (storage.constraint_violations, storage_sql.CONSTRAINT_VIOLATIONS),
    (storage.orphan_rows, storage_sql.ORPHAN_ROWS),
    (storage.signal_score_mismatches, storage_sql.SIGNAL_SCORE_MISMATCHES),
    (ticks.rolling_volume_24h, ticks_sql.ROLLING_VOLUME),
    (ticks.tick_changes_24h, ticks_sql.TICK_CHANGES),
    (ticks.daily_candles, ticks_sql.DAILY_CANDLES),
    (ticks.hourly_price_grid, ticks_sql.HOURLY_PRICES),
    (ticks.tick_gaps, ticks_sql.TICK_GAPS),
    (ticks.volume_spikes, ticks_sql.VOLUME_SPIKES),
    (ticks.tick_quality, ticks_sql.TICK_QUALITY),
    (trends.category_leaders, trends_sql.CATEGORY_LEADERS),
    (trends.rank_movers, trends_sql.RANK_MOVERS),
    (trends.run_stability, trends_sql.RUN_STABILITY),
    (trends.top_trending_events, trends_sql.TOP_EVENTS),
    (trends.trending_streaks, trends_sql.TRENDING_STREAKS),
    (trends.trending_terms, trends_sql.TRENDING_TERMS),
    (trends.smoothed_scores, trends_sql.SMOOTHED_SCORES),
    (tuning.score_profile_sweep, tuning_sql.PROFILE_SWEEP),
    (tuning.score_with_rolling_volume, tuning_sql.ROLLING_VOLUME_SCORES),
    (tuning.rescore_after_corrections, tuning_sql.CORRECTION_EFFECTS),
    (tuning.score_attribution, tuning_sql.SCORE_ATTRIBUTION),
    (tuning.score_backtest, tuning_sql.SCORE_BACKTEST),
    (tuning.baseline_spans, tuning_sql.BASELINE_SPANS),
    (markets.stale_open_markets, markets_sql.STALE_OPEN_MARKETS),
    (markets.market_change_history, markets_sql.MARKET_VERSIONS),
    (markets.cross_vendor_spreads, markets_sql.VENDOR_SPREADS),
    (markets.category_vendor_summary, markets_sql.CATEGORY_VENDOR_SUMMARY),
    (markets.similar_questions, markets_sql.SIMILAR_QUESTIONS),
    (markets.related_market_groups, markets_sql.RELATED_GROUPS),
    (streams.stream_ingest_markets, ingestion_sql.INGESTED_MARKETS),
    (streams.stream_ingest_ticks, ingestion_sql.INGESTED_TICKS),
    (streams.stream_scores, streams_sql.RUN_AT_LAST_FETCH),
    (streams.stream_category_daily, streams_sql.COUNTED_CATEGORY_DAILY),
    (streams.stream_score_alerts, streams_sql.SCORE_ALERTS),
    (streams.stream_latest_tick, streams_sql.CURRENT_QUOTES),
    (streams.stream_category_volume, streams_sql.SLIDING_CATEGORY_VOLUME),
    (streams.stream_poll_health, streams_sql.POLL_HEALTH),
    (streams.stream_fetch_coverage, streams_sql.FETCH_COVERAGE),
    (streams.follow_store_runs, streams_sql.STREAMED_ROLLUP),
    (streams.purge_and_relist, streams_sql.MARKETS_AFTER_RELISTING),
]

# Force the query plans used for large datasets, with a session time zone far from UTC.
LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "5",
    BUCKETS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, awkward_tables):
    """Run the selected comparisons concurrently, because a single comparison leaves most cores idle."""
    large_data_session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_tables),
        "awkward": (large_data_session, awkward_tables),
    }

    def compare(query, sql, tables):
        session, data_dir = inputs[tables]
        assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params) for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(request, comparisons, query, sql, tables):
    comparisons[request.node.nodeid].result()
