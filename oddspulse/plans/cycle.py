"""The scheduled cycle that turns responses into ranked scores, and its replay over archived responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.score import ScoreProfile
from oddspulse.functions.time import from_micros, timestamp_literal, midnight, utc_date
from oddspulse.operators.payloads import DEFAULT_VENDOR, Vendor
from oddspulse.operators.scoring import ranked_scores
from oddspulse.plans.ingest import ingest, ingest_landed, ingest_raw
from oddspulse.plans.loading import apply_market_updates, apply_tick_updates
from oddspulse.plans.scoring import compute_run, read_run, record_run, score_store
from oddspulse.sources.scratch import materialize, scratch_scope
from oddspulse.sources.store import Store, restarts_after_deletion


@restarts_after_deletion
def run_cycle(
    store: Store,
    landing: str,
    now: datetime,
    min_liq: float = 0.0,
    vendor: Vendor = DEFAULT_VENDOR,
    raw: bool = False,
) -> DataFrame:
    """Ingest new files from `landing`, then score and rank all open markets as of `now`.

    The landing directory holds Parquet files of responses, or raw response bodies if `raw` is set. All writes are
    idempotent, so an interrupted cycle can be rerun. Returns the ranked scores computed by this cycle.
    """
    (ingest_raw if raw else ingest_landed)(store, landing, vendor)
    run = materialize(compute_run(store, now, ScoreProfile(min_liq=min_liq)))
    is_rerun = not read_run(store.scores, now).isEmpty()
    record_run(store, run, now)
    # A rerun is merged with the existing scores, so only then can the stored ranking differ from this cycle's.
    return ranked_scores(run) if is_rerun else read_run(store.scores, now)


def score_after_updates(
    store: Store,
    market_updates: DataFrame,
    tick_updates: DataFrame,
    now: datetime,
    take_all: bool = False,
) -> None:
    """Apply unprocessed updates received up to `now` (or all of them if `take_all` is set), then score.

    Market updates are applied first. Each update is processed once, however late it arrives, so a tick rejected
    for an unknown market is not retried. Safe to rerun after an interruption.
    """
    is_due = F.lit(True) if take_all else F.col("received_at") <= timestamp_literal(now)
    apply_market_updates(store, market_updates.filter(is_due))
    apply_tick_updates(store, tick_updates.filter(is_due))
    score_store(store, now)


def replay_cycles(
    store: Store,
    archive: DataFrame,
    max_cycles: int | None = None,
    vendor: Vendor = DEFAULT_VENDOR,
) -> list[datetime]:
    """Run one cycle per UTC day of archived responses, oldest first, and return the new run timestamps.

    Each cycle scores as of its day's last fetch and checkpoints that timestamp on completion. The next call
    resumes from the checkpoint, so `max_cycles` can split a long replay into batches.
    """
    bookmark = store.bookmark("replay")
    checkpoint = bookmark.get()
    last_fetches = archive.groupBy(utc_date("fetched_at")).agg(
        F.unix_micros(F.max("fetched_at")).alias("end")
    )
    pending = sorted(
        row.end
        for row in last_fetches.collect()
        if checkpoint is None or row.end > checkpoint
    )[:max_cycles]
    for run_micros in pending:
        run_at = from_micros(run_micros)
        day_start = midnight(run_at.date())
        with scratch_scope():
            ingest(
                store,
                archive.filter(
                    F.col("fetched_at").between(
                        timestamp_literal(day_start), timestamp_literal(run_at)
                    )
                ),
                vendor,
            )
            score_store(store, run_at)
        bookmark.set(run_micros)
        store.reclaim()
    return [from_micros(run_micros) for run_micros in pending]
