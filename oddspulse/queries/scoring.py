"""Queries that compute, rank and store scoring runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from oddspulse.functions.score import ScoreProfile
from oddspulse.functions.time import DAY, HOUR
from oddspulse.operators import history, ranking, scoring
from oddspulse.plans import cycle
from oddspulse.plans import scoring as runs
from oddspulse.queries import AS_OF
from oddspulse.schemas import (
    API_RESPONSE,
    CORE_TABLES,
    MARKET,
    MARKET_UPDATE,
    PRICE_TICK,
    TICK_UPDATE,
    TREND_SCORE,
    TREND_SIGNAL,
)
from oddspulse.sources.files import read_table, read_tables, table_path
from oddspulse.sources.scratch import staged
from oddspulse.sources.store import Store, scratch_copy, scratch_store


def latest_tick(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest stored tick for each market, regardless of market status."""
    return scoring.get_latest_ticks(read_table(spark, sf_dir, PRICE_TICK))


def baseline_tick(spark: SparkSession, sf_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Return each market's latest tick as of 24 hours before `now`."""
    return scoring.get_baseline_ticks(read_table(spark, sf_dir, PRICE_TICK), now)


def market_snapshot(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Join each open market to its latest tick and its 24-hour baseline tick."""
    return scoring.snapshot(*read_tables(spark, sf_dir, MARKET, PRICE_TICK), now)


def trend_signals(spark: SparkSession, sf_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Compute the raw 24-hour changes and freshness of every open market."""
    return scoring.score_run(
        *read_tables(spark, sf_dir, MARKET, PRICE_TICK), now
    ).select(*TREND_SIGNAL.columns)


def score_markets(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, min_liq: float = 0.0
) -> DataFrame:
    """Run scoring once, write the scores and signals, and read back the ranked scores."""
    store = scratch_store(spark)
    markets, ticks = read_tables(spark, sf_dir, MARKET, PRICE_TICK)
    with staged(
        scoring.score_run(markets, ticks, now, ScoreProfile(min_liq=min_liq))
    ) as run_scores:
        runs.record_run(store, run_scores, now)
    return store.scores.read()


def liquidity_gate(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, min_liq: float = 200.0
) -> DataFrame:
    """Score only the markets whose current liquidity is at least `min_liq`."""
    return score_markets(spark, sf_dir, now, min_liq)


def append_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the latest run, append its missing signals and return the signal table."""
    store = scratch_copy(spark, sf_dir, TREND_SIGNAL)
    if run_at := runs.get_latest_run_time(store.signals):
        runs.append_signals(
            store,
            scoring.score_run(*read_tables(spark, sf_dir, MARKET, PRICE_TICK), run_at),
            run_at,
        )
    return store.signals.read()


def upsert_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the latest run, upsert and rank its scores, and return the score table."""
    store = scratch_copy(spark, sf_dir, TREND_SCORE)
    if run_at := runs.get_latest_run_time(store.scores):
        runs.upsert_scores(
            store,
            scoring.score_run(*read_tables(spark, sf_dir, MARKET, PRICE_TICK), run_at),
            run_at,
        )
    return store.scores.read()


def rank_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the markets within each stored run."""
    return ranking.with_rank(
        read_table(spark, sf_dir, TREND_SCORE).select(
            "market_uid", "run_at", "trend_score"
        )
    )


def latest_run_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest stored run's ranked scores, with category and vendor as of that run."""
    return scoring.ranked_scores(
        ranking.get_latest_run(read_table(spark, sf_dir, TREND_SCORE))
    )


def score_history(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = AS_OF - 7 * DAY,
    end: datetime = AS_OF,
    step: timedelta = history.RUN_INTERVAL,
) -> DataFrame:
    """Compute ranked point-in-time scores at every `step` from `start` to `end`."""
    return scoring.ranked_scores(
        history.score_grid(
            *read_tables(spark, sf_dir, MARKET, PRICE_TICK), start, end, step
        )
    )


def backfill_missed_runs(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backfill the days that have no scoring run and return the added runs."""
    store = scratch_copy(spark, sf_dir, TREND_SCORE)
    return store.scores.read(
        runs.backfill(store, *read_tables(spark, sf_dir, MARKET, PRICE_TICK), now)
    )


def run_cycle(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF, min_liq: float = 0.0
) -> DataFrame:
    """Run one full cycle (ingest listings, ingest candles, score) and return the ranked scores."""
    store = scratch_copy(spark, sf_dir, *CORE_TABLES)
    return cycle.run_cycle(store, table_path(sf_dir, API_RESPONSE), now, min_liq)


def score_incrementally(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = AS_OF - HOUR,
    end: datetime = AS_OF + HOUR,
    step: timedelta = history.RUN_INTERVAL,
) -> DataFrame:
    """Score from `start` to `end`, applying updates between runs and treating each run as a new job."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK)
    updates = read_tables(spark, sf_dir, MARKET_UPDATE, TICK_UPDATE)
    run_times = [start + i * step for i in range((end - start) // step + 1)]
    for run_at in run_times:
        cycle.score_after_updates(
            Store(spark, store.path), *updates, run_at, take_all=run_at == run_times[-1]
        )
    return store.scores.read()


def replay_cycles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild a store from archived responses, stopping and resuming after the first day, and return all runs."""
    store = scratch_store(spark)
    responses = read_table(spark, sf_dir, API_RESPONSE)
    cycle.replay_cycles(store, responses, max_cycles=1)
    cycle.replay_cycles(store, responses)
    return store.scores.read()
