"""Queries that replay a stored table through a streaming job and return the job's output.

The table is replayed in several batches, and the stream is stopped and resumed between them.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.derived import CURRENT_QUOTE, FETCH_COVERAGE, SCORE_ALERT
from oddspulse.functions.time import DAY, floor_time, timestamp_literal
from oddspulse.operators.history import RUN_INTERVAL
from oddspulse.operators.integrity import count_rows_per_market
from oddspulse.operators.ranking import in_run, get_latest_timestamp
from oddspulse.operators.rollups import AVERAGED_COLUMNS
from oddspulse.plans.cycle import run_cycle
from oddspulse.plans.loading import create_store
from oddspulse.plans.maintenance import delete_markets, run_maintenance
from oddspulse.plans.scoring import read_run, score_store
from oddspulse.queries import AS_OF
from oddspulse.schemas import (
    API_RESPONSE,
    CORE_TABLES,
    MARKET,
    MARKET_REMOVAL,
    PRICE_TICK,
    TICK_UPDATE,
    TREND_SCORE,
    TREND_SIGNAL,
    TableSpec,
)
from oddspulse.sources.files import read_table, table_path
from oddspulse.sources.store import Store, scratch_copy, scratch_store
from oddspulse.streaming import ingest, polling, scores, ticks
from oddspulse.streaming.runner import StreamJob, process_available, replay

REPLAY_BATCH_COUNT = 3


def stream_ingest_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market table after upserting a stream of listing responses."""
    store = scratch_copy(spark, sf_dir, MARKET)
    _replay_in_batches(ingest.stream_markets, store, sf_dir, API_RESPONSE, "fetched_at")
    return store.markets.read().select(*MARKET.columns)


def stream_ingest_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tick table after upserting a stream of overlapping candle responses."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    _replay_in_batches(ingest.stream_ticks, store, sf_dir, API_RESPONSE, "fetched_at")
    return store.ticks.read().select(*PRICE_TICK.columns)


def stream_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final scoring run of a stream that ingests responses and rescores after every batch."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    _replay_in_batches(ingest.stream_scores, store, sf_dir, API_RESPONSE, "fetched_at")
    return store.scores.read().filter(
        in_run(
            get_latest_timestamp(read_table(spark, sf_dir, API_RESPONSE), "fetched_at")
        )
    )


def stream_category_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily category rollup, updated incrementally from a stream of scores."""
    store = scratch_copy(spark, sf_dir, MARKET)
    _replay_in_batches(
        scores.stream_category_daily, store, sf_dir, TREND_SCORE, "run_at"
    )
    return _read_live_rollup(store)


def stream_score_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert each time a market starts trending. Its score must fall below the reset threshold between alerts."""
    store = scratch_store(spark)
    _replay_in_batches(scores.stream_alerts, store, sf_dir, TREND_SCORE, "run_at")
    return store.table(SCORE_ALERT).read()


def follow_store_runs(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the live rollup with alert counts after a cycle, a scoring run, maintenance and another scoring run."""
    store = _run_jobs_with_streams(
        spark,
        sf_dir,
        now,
        partial(run_cycle, landing=table_path(sf_dir, API_RESPONSE), now=now),
        partial(score_store, now=now + RUN_INTERVAL),
        partial(run_maintenance, now=now),
        partial(score_store, now=now + 2 * RUN_INTERVAL),
    )
    alerts = store.table(SCORE_ALERT).read().join(store.markets.read(), "market_uid")
    group_key = F.struct("day", "category").alias("group")
    counts = (
        alerts.withColumn("day", floor_time("run_at", DAY))
        .groupBy(group_key)
        .agg(F.count("*").alias("alert_count"))
    )
    return (
        _read_live_rollup(store)
        .select("*", group_key)
        .join(counts, "group", "left")
        .drop("group")
        .fillna(0, "alert_count")
    )


def purge_and_relist(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarise each market's stored rows and alerts after a scoring run, the requested deletions and a cycle.

    A deleted market that the vendor still lists is flagged as `relisted` and only has data from that cycle.
    """
    removals = read_table(spark, sf_dir, MARKET_REMOVAL)
    next_run_at = now + RUN_INTERVAL
    store = _run_jobs_with_streams(
        spark,
        sf_dir,
        now,
        partial(score_store, now=now),
        partial(delete_markets, removals=removals),
        partial(run_cycle, landing=table_path(sf_dir, API_RESPONSE), now=next_run_at),
    )
    counts = count_rows_per_market(
        tick_count=store.ticks.read(),
        signal_count=store.signals.read(),
        score_count=store.scores.read(),
        alert_count=store.table(SCORE_ALERT).read(),
    )
    count_columns = counts.columns[1:]
    return (
        store.markets.read()
        .join(
            removals.select("market_uid", F.lit(True).alias("relisted")).distinct(),
            "market_uid",
            "left",
        )
        .join(counts, "market_uid", "left")
        .join(
            read_run(store.scores, next_run_at).select(
                "market_uid", "trend_score", "rank"
            ),
            "market_uid",
            "left",
        )
        .fillna({"relisted": False, **dict.fromkeys(count_columns, 0)})
        .select(
            "market_uid",
            "relisted",
            "created_at",
            *count_columns,
            "trend_score",
            "rank",
        )
    )


def stream_latest_tick(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's latest quote from a stream of late and corrected ticks."""
    store = scratch_store(spark)
    _replay_in_batches(ticks.stream_quotes, store, sf_dir, TICK_UPDATE, "received_at")
    return store.table(CURRENT_QUOTE).read().select(*PRICE_TICK.columns, "received_at")


def stream_category_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return volume per category over sliding 24-hour windows, with corrections replacing earlier values."""
    store = scratch_copy(spark, sf_dir, MARKET)
    _replay_in_batches(
        ticks.stream_category_volume, store, sf_dir, TICK_UPDATE, "received_at"
    )
    return store.table(ticks.CATEGORY_VOLUME).read().drop("bands")


def stream_poll_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count successful, failed and timed-out vendor responses per 30-minute window."""
    store = scratch_store(spark)
    _replay_in_batches(
        polling.stream_poll_health, store, sf_dir, API_RESPONSE, "fetched_at"
    )
    return store.table(polling.POLL_HEALTH).read()


def stream_fetch_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each market listing to its subsequent candle fetches to find markets a cycle missed."""
    store = scratch_store(spark)
    _replay_in_batches(
        polling.stream_fetch_coverage, store, sf_dir, API_RESPONSE, "fetched_at"
    )
    return store.table(FETCH_COVERAGE).read()


def _run_jobs_with_streams(
    spark: SparkSession, sf_dir: str, now: datetime, *jobs: Callable[[Store], object]
) -> Store:
    """Seed a store with the runs before `now`, run `jobs` against it in order and return it.

    Each job gets a new `Store` instance, and the streams process all available data after each job.
    """
    store = scratch_store(spark)
    sources = {spec.name: read_table(spark, sf_dir, spec) for spec in CORE_TABLES}
    for spec in (TREND_SIGNAL, TREND_SCORE):
        sources[spec.name] = sources[spec.name].filter(
            F.col("run_at") < timestamp_literal(now)
        )
    create_store(store, sources)
    for job in jobs:
        job(Store(spark, store.path))
        process_available(scores.follow_runs(Store(spark, store.path)))
    return store


def _read_live_rollup(store: Store) -> DataFrame:
    rollup = store.table(scores.LIVE_CATEGORY_DAILY).read()
    return rollup.select(
        "day",
        "category",
        "score_count",
        *(f"avg_{column}" for column in AVERAGED_COLUMNS),
    )


def _replay_in_batches(
    job: StreamJob, store: Store, sf_dir: str, spec: TableSpec, time_column: str
) -> None:
    """Replay a table through `job` in roughly equal-sized batches, split into consecutive ranges of `time_column`."""
    df = read_table(store.spark, sf_dir, spec)
    quantiles = [
        batch_index / REPLAY_BATCH_COUNT for batch_index in range(1, REPLAY_BATCH_COUNT)
    ]
    boundaries = (
        df.agg(
            F.percentile_approx(F.unix_seconds(time_column), quantiles, 100)
        ).first()[0]
        or []
    )
    row_batch = sum(
        (
            (F.unix_seconds(time_column) > boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    replay(
        job,
        store,
        spec,
        (
            df.filter(row_batch == batch_index)
            for batch_index in range(REPLAY_BATCH_COUNT)
        ),
    )
