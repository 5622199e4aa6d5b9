"""Streaming daily rollup and score alerts, driven by a store's run feed or any stream of score rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from oddspulse.derived import ALERT_STATE, SCORE_ALERT
from oddspulse.functions.time import DAY, floor_time
from oddspulse.operators.merge import MergeRule
from oddspulse.operators.rollups import (
    AVERAGED_COLUMNS,
    TOTAL_TYPES,
    combine_totals,
    compute_daily_totals,
    mean_columns,
    run_totals,
)
from oddspulse.operators.trends import track_alert_states
from oddspulse.plans.deliveries import Footprint
from oddspulse.plans.feed import read_run_feed
from oddspulse.plans.writes import insert_absent, upsert
from oddspulse.schemas import TableSpec
from oddspulse.session import run_concurrently
from oddspulse.sources.scratch import materialize_observed, staged
from oddspulse.sources.store import Store
from oddspulse.sources.table import distinct_dates
from oddspulse.streaming.runner import build_store_writer

LIVE_CATEGORY_DAILY = TableSpec(
    "live_category_daily",
    {
        "day": "timestamp",
        "category": "string",
        **TOTAL_TYPES,
        **{f"avg_{column}": "double" for column in AVERAGED_COLUMNS},
        "last_batch": "bigint",
    },
    key=("day", "category"),
    time="day",
)
RUN_TOTALS = TableSpec(
    "run_totals",
    {"run_at": "timestamp", "category": "string", **TOTAL_TYPES},
    key=("run_at", "category"),
    time="run_at",
)


def follow_runs(store: Store) -> DataStreamWriter:
    """Update the live rollup and alerts from the runs written by the store's own jobs.

    The rollup is aggregated from one row of totals per run and category. A republished run replaces
    its previous totals, and scores that expire later are not subtracted.
    """
    totals_table = store.table(RUN_TOTALS)
    rollup_table = store.table(LIVE_CATEGORY_DAILY)

    def update_rollup(scores: DataFrame) -> None:
        with staged(run_totals(scores, store.markets.read())) as new_totals:
            totals_table.overwrite(
                totals_table.read()
                .join(new_totals.select("run_at"), "run_at", "anti")
                .unionByName(new_totals)
            )
        rollup_table.overwrite(
            combine_totals(
                totals_table.read().withColumn("day", floor_time("run_at", DAY))
            ).select("*", *mean_columns())
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        with staged(batch) as runs:
            scores = store.scores.read(distinct_dates(runs, "run_at")).join(
                runs, "run_at", "semi"
            )
            with staged(
                scores.select("market_uid", "run_at", *AVERAGED_COLUMNS)
            ) as scores:
                run_concurrently(
                    store.spark,
                    lambda: update_rollup(scores),
                    lambda: _emit_alerts(store, scores),
                )

    return build_store_writer(read_run_feed(store), store, "follow_runs", process_batch)


def stream_category_daily(scores: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain daily means per category, including the current day, using the store's markets.

    Rows record the last applied batch ID, so a batch replayed after a failure is counted only once.
    """
    rollup_table = store.table(LIVE_CATEGORY_DAILY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if rollup_table.read().filter(F.col("last_batch") == batch_id).isEmpty():
            batch_totals = compute_daily_totals(batch, store.markets.read())
            totals = combine_totals(
                rollup_table.read().select(*batch_totals.columns).union(batch_totals)
            )
            rollup_table.overwrite(
                totals.select("*", *mean_columns(), F.lit(batch_id).alias("last_batch"))
            )

    return build_store_writer(scores, store, "category_daily", process_batch)


def stream_alerts(scores: DataFrame, store: Store) -> DataStreamWriter:
    """Append an alert when a market starts trending, and suppress further alerts until its alert state resets.

    Batches must arrive in run order, and replayed runs are ignored. Row order within a batch does
    not matter.
    """
    return build_store_writer(
        scores, store, "alerts", lambda batch, _: _emit_alerts(store, batch)
    )


def _emit_alerts(store: Store, scores: DataFrame) -> None:
    """Update the alert state of each market in `scores`. Alerts are written first so that a failure cannot lose any."""
    state_table = store.table(ALERT_STATE)
    previous_states = state_table.read().join(
        scores.select("market_uid"), "market_uid", "semi"
    )
    is_raised = F.col("raised")
    state_history, metrics = materialize_observed(
        track_alert_states(previous_states, scores),
        alerts=Footprint.aggregate("run_at", is_raised),
    )
    insert_absent(
        store.table(SCORE_ALERT),
        state_history.filter(is_raised),
        Footprint.of(metrics.alerts).dates,
    )
    upsert(state_table, state_history, MergeRule(("run_at", "hot", "alert_number")))
