"""Streaming jobs produce the same tables regardless of input order, duplicates or failures."""

import pytest
from pyspark.sql import functions as F

from oddspulse.functions.time import timestamp_literal
from oddspulse.operators.ordered import SLICE_ROWS_SETTING
from oddspulse.operators.ranking import with_rank
from oddspulse.plans import loading, maintenance
from oddspulse.queries import ingestion_sql, streams_sql
from oddspulse.schemas import API_RESPONSE, MARKET, PRICE_TICK, TICK_UPDATE, TREND_SCORE
from oddspulse.session import run_concurrently
from oddspulse.sources import scratch
from oddspulse.sources.files import read_stream, read_table
from oddspulse.sources.store import scratch_copy
from oddspulse.streaming import ingest, polling, scores, ticks
from oddspulse.streaming.runner import process_available, build_store_writer, replay
from tests.support import (
    assert_same,
    at,
    candles,
    frame,
    listing,
    market,
    millis,
    rows,
    run_sql,
    score,
    tick,
    update,
)


def assert_stream_matches_sql(result, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert_same(rows(result, *expected.column_names), rows(expected))


def make_out_of_order_batches(df, ts_col: str) -> list:
    """Return two overlapping batches: the newer rows, then the older rows plus duplicates of some newer ones."""
    return [
        df.filter(F.col(ts_col) > timestamp_literal(at(-24))),
        df.filter(F.col(ts_col) < timestamp_literal(at(-2))),
    ]


def test_out_of_order_responses(spark, awkward_tables):
    store = scratch_copy(spark, awkward_tables, MARKET, PRICE_TICK)
    batches = make_out_of_order_batches(
        read_table(spark, awkward_tables, API_RESPONSE), "fetched_at"
    )
    replay(ingest.stream_scores, store, API_RESPONSE, batches)
    assert_stream_matches_sql(
        store.markets.read(), ingestion_sql.INGESTED_MARKETS, awkward_tables
    )
    assert_stream_matches_sql(
        store.ticks.read(), ingestion_sql.INGESTED_TICKS, awkward_tables
    )
    assert_stream_matches_sql(
        store.scores.read(), streams_sql.RUN_AT_LAST_FETCH, awkward_tables
    )


@pytest.mark.parametrize(
    ("job", "source", "result", "sql"),
    [
        (
            polling.stream_poll_health,
            API_RESPONSE,
            polling.POLL_HEALTH,
            streams_sql.POLL_HEALTH,
        ),
        (
            polling.stream_fetch_coverage,
            API_RESPONSE,
            polling.FETCH_COVERAGE,
            streams_sql.FETCH_COVERAGE,
        ),
        (
            ticks.stream_quotes,
            TICK_UPDATE,
            ticks.CURRENT_QUOTE,
            streams_sql.CURRENT_QUOTES,
        ),
        (
            ticks.stream_category_volume,
            TICK_UPDATE,
            ticks.CATEGORY_VOLUME,
            streams_sql.SLIDING_CATEGORY_VOLUME,
        ),
    ],
    ids=["poll health", "fetch coverage", "quotes", "category volume"],
)
def test_out_of_order_and_overlapping_batches(
    spark, awkward_tables, job, source, result, sql
):
    store = scratch_copy(spark, awkward_tables, MARKET)
    source_df = read_table(spark, awkward_tables, source)
    hash_bucket = F.pmod(F.hash(*source_df.columns), 3)
    replay(
        job,
        store,
        source,
        [source_df.filter(hash_bucket > 0), source_df.filter(hash_bucket < 2)],
    )
    assert_stream_matches_sql(store.table(result).read(), sql, awkward_tables)


def test_redelivered_run_does_not_duplicate_alerts(spark, store):
    runs = [
        score("a", hour, value)
        for hour, value in enumerate([70.0, 55.0, 90.0, 54.9, 80.0])
    ]
    batches = [frame(spark, TREND_SCORE, records) for records in (runs[:3], runs)]
    replay(scores.stream_alerts, store, TREND_SCORE, batches)
    assert_same(
        rows(store.table(scores.SCORE_ALERT).read(), "trend_score", "alert_number"),
        [(70.0, 1), (80.0, 2)],
    )


def test_candles_are_buffered_until_listed_and_late_listing_replaces_run(spark, store):
    batches = [
        [
            listing(1, -3, [{"id": "a"}]),
            candles(2, 0, "a", [{"t": millis(0)}]),
            candles(3, 0, "b", [{"t": millis(0)}]),
        ],
        [listing(4, -2, [{"id": "a", "status": "closed"}, {"id": "b"}])],
    ]
    replay(
        ingest.stream_scores,
        store,
        API_RESPONSE,
        [frame(spark, API_RESPONSE, records) for records in batches],
    )
    assert (
        rows(store.signals.read(), "market_uid")
        == rows(store.scores.read(), "market_uid")
        == [("poly_b",)]
    )
    assert store.table(ingest.PENDING_TICK).read().isEmpty()


def test_updated_tick_is_retracted_from_original_category(spark, store, tmp_path):
    for i, category in enumerate([None, "politics"]):
        store.markets.overwrite(frame(spark, MARKET, [market("a", category=category)]))
        batch = frame(spark, TICK_UPDATE, [update(i, 0, tick("a", 0, volume=i + 3.0))])
        batch.write.mode("append").parquet(str(tmp_path / "landing"))
        process_available(
            ticks.stream_category_volume(
                read_stream(spark, str(tmp_path / "landing"), TICK_UPDATE), store
            )
        )
    assert (
        rows(store.table(ticks.CATEGORY_VOLUME).read(), "category", "volume")
        == [("politics", 4.0)] * 4
    )


def test_retention_returns_expired_run_feed_paths_for_deletion(spark, store):
    for hours in (-200 * 24, 0):
        loading.create_store(
            store,
            {TREND_SCORE.name: frame(spark, TREND_SCORE, [score("a", hours, 50.0)])},
        )
    (expired_path,) = maintenance.apply_retention(store, at(0))
    assert f"/run_feed/{at(-200 * 24).date()}" in expired_path


def test_micro_batches_with_sliced_groups_clean_up_intermediate_results(
    spark, store, tmp_path, settings, monkeypatch
):
    settings({SLICE_ROWS_SETTING: "3"})
    shared_dir = tmp_path / "shared"
    landing_dir = str(tmp_path / "landing")
    step_dir_counts = []
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(shared_dir))
    runs = frame(spark, TREND_SCORE, [score(f"m{i}", 0, 50.0) for i in range(200)])
    runs.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(landing_dir)

    def rank_batch(batch, _) -> None:
        run_concurrently(spark, lambda: with_rank(batch))
        step_dir_counts.append(len(list(shared_dir.glob("step-*"))))

    process_available(
        build_store_writer(
            read_stream(spark, landing_dir, TREND_SCORE, max_files=1),
            store,
            "ranks",
            rank_batch,
        )
    )
    assert step_dir_counts == [1] * 20 and not list(shared_dir.glob("step-*"))
