"""Write scoring runs to the signal and score tables."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from oddspulse.functions.score import STANDARD, ScoreProfile
from oddspulse.functions.time import DAY, as_utc, dates_between, midnight
from oddspulse.operators.history import score_days
from oddspulse.operators.merge import filter_new_keys, merge_scores
from oddspulse.operators.ranking import in_run, get_latest_timestamp, with_rank
from oddspulse.operators.scoring import score_run
from oddspulse.plans.feed import publish_run_notifications
from oddspulse.plans.lookback import read_ticks_for_run
from oddspulse.plans.maintenance import TICK_POLICY
from oddspulse.plans.writes import insert_absent
from oddspulse.session import run_concurrently
from oddspulse.sources.scratch import staged
from oddspulse.sources.store import Store, restarts_after_deletion
from oddspulse.sources.table import Revision, Table, TableView


def compute_run(
    store: Store, now: datetime, profile: ScoreProfile = STANDARD
) -> DataFrame:
    """Compute the signals and scores of the stored markets at `now`."""
    return score_run(store.markets.read(), read_ticks_for_run(store, now), now, profile)


@restarts_after_deletion
def score_store(store: Store, now: datetime, profile: ScoreProfile = STANDARD) -> None:
    """Score the stored markets at `now` and record the run. `profile.min_liq` sets the liquidity threshold."""
    with staged(compute_run(store, now, profile)) as run:
        record_run(store, run, now)


def record_run(store: Store, run: DataFrame, now: datetime) -> None:
    """Write a computed run to the signal and score tables. Retrying completes an interrupted write."""
    run_concurrently(
        store.spark,
        lambda: append_signals(store, run, now),
        lambda: upsert_scores(store, run, now),
    )


def append_signals(store: Store, run: DataFrame, now: datetime) -> None:
    """Append the run's new signals. Existing signals are never overwritten."""
    store.signals.revise(
        lambda signals: signals.add(
            filter_new_keys(read_run(signals, now), run, signals.spec.key)
        )
    )


def upsert_scores(store: Store, run: DataFrame, now: datetime) -> None:
    """Merge the run's scores into any existing scores for `now`, and rank the result.

    A new run is appended. A rerun rewrites its date partition without changing the ranks of other runs.
    """

    def merge(scores: Revision) -> None:
        existing = read_run(scores, now)
        if existing.isEmpty():
            scores.add(with_rank(run))
        else:
            with staged(merge_scores(existing, run)) as merged:
                _rewrite_run(scores, with_rank(merged), now)

    store.scores.revise(merge)
    publish_run_notifications(store, [now])


def replace_run(store: Store, run: DataFrame, now: datetime) -> None:
    """Replace all signals and scores stored for `now` with `run`."""

    def replace(revision: Revision, rows: DataFrame) -> None:
        if read_run(revision, now).isEmpty():
            revision.add(rows)
        else:
            _rewrite_run(revision, rows, now)

    run_concurrently(
        store.spark,
        lambda: store.signals.revise(partial(replace, rows=run)),
        lambda: store.scores.revise(partial(replace, rows=with_rank(run))),
    )
    publish_run_notifications(store, [now])


def read_run(table: TableView, run_at: datetime) -> DataFrame:
    """Read one stored run, scanning only its date partition."""
    return table.read([as_utc(run_at).date()]).filter(in_run(run_at))


def get_latest_run_time(table: Table) -> datetime | None:
    """Return the timestamp of the latest stored run, scanning only the latest date partition."""
    return get_latest_timestamp(table.read_newest_date(), "run_at")


def backfill(
    store: Store, markets: DataFrame, ticks: DataFrame, now: datetime
) -> list[date]:
    """Add a midnight run for each past day in the tick retention window that has no scores, and return those days."""
    today = as_utc(now).date()
    retained_dates = dates_between(today - TICK_POLICY.keep, today - DAY)
    missing_dates = sorted(set(retained_dates) - set(store.scores.dates()))
    # Bookmark the dates until notifications are published, since a retry would skip dates that already have scores.
    bookmark = store.bookmark("backfill")
    dates_to_notify = sorted(
        {*map(date.fromisoformat, bookmark.get([])), *missing_dates}
    )
    bookmark.set([day.isoformat() for day in dates_to_notify])
    if missing_dates:
        with staged(score_days(markets, ticks, missing_dates)) as runs:
            # Write scores last because they mark a day as complete.
            insert_absent(store.signals, runs, missing_dates)
            insert_absent(store.scores, with_rank(runs), missing_dates)
    publish_run_notifications(store, map(midnight, dates_to_notify))
    bookmark.set([])
    return missing_dates


def _rewrite_run(revision: Revision, rows: DataFrame, run_at: datetime) -> None:
    dates = [as_utc(run_at).date()]
    revision.replace_dates(
        dates,
        revision.read(dates)
        .filter(~in_run(run_at))
        .unionByName(rows, allowMissingColumns=True),
    )
