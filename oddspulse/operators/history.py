"""Backfill scoring runs at regular intervals in a single job."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.score import STANDARD, ScoreProfile
from oddspulse.functions.time import (
    DAY,
    EPOCH,
    as_utc,
    grid_time,
    timestamp_literal,
    midnight,
    is_on_dates,
    steps_to_reach,
)
from oddspulse.operators.scoring import (
    LOOKBACK,
    QUOTE_FIELDS,
    RUN_COLUMNS,
    get_open_markets,
    with_scores,
)
from oddspulse.schemas import MEASURES
from oddspulse.sources.scratch import materialize

RUN_INTERVAL = timedelta(minutes=30)


def score_grid(
    markets: DataFrame,
    ticks: DataFrame,
    start: datetime,
    end: datetime,
    step: timedelta = RUN_INTERVAL,
    profile: ScoreProfile = STANDARD,
) -> DataFrame:
    """Compute unranked scores at `start`, `start + step`, ... up to `end`, using the ticks as of each run time.

    Markets are not versioned, so every run uses their current status, category and vendor.
    """
    start, end = as_utc(start), as_utc(end)
    if step <= timedelta(0) or end < start:
        raise ValueError("step must be positive and end must not lie before start")
    last_run = (end - start) // step
    spans = materialize(
        get_open_markets(markets).join(
            _quote_spans(ticks, start, step, last_run), "market_uid"
        )
    )
    snapshots = spans.withColumn(
        "run", F.explode(F.sequence("first_run", "last_run"))
    ).withColumn("run_at", grid_time(start, step, F.col("run")))
    return with_scores(snapshots, profile.column()).select(*RUN_COLUMNS)


def score_days(
    markets: DataFrame, ticks: DataFrame, days: Collection[date]
) -> DataFrame:
    """Compute unranked scores at the start of each given UTC date."""
    first_day = min(days, default=EPOCH.date())
    last_day = max(days, default=EPOCH.date())
    return score_grid(
        markets, ticks, midnight(first_day), midnight(last_day), DAY
    ).filter(is_on_dates("run_at", days))


def _quote_spans(
    ticks: DataFrame, start: datetime, step: timedelta, last_run: int
) -> DataFrame:
    """Return the ranges of runs over which each market's current and baseline ticks are unchanged.

    A tick becomes current at the first run at or after its timestamp, and the baseline at the first run a day
    later. A market's ticks that share both runs are deduplicated to the latest by map-side aggregation, so the
    window processes at most a few rows per run regardless of tick frequency. Each tick is exploded into its
    current and baseline rows only after the shuffles.
    """

    def first_run_index(origin: datetime) -> Column:
        return F.greatest(
            steps_to_reach(timestamp_literal(origin), "ts", step), F.lit(0)
        )

    first_runs = {
        "now": first_run_index(start),
        "prev": first_run_index(start - LOOKBACK),
    }
    roles = (
        F.struct(run.alias("first_run"), F.lit(side == "now").alias("current"))
        for side, run in first_runs.items()
    )
    changes = (
        ticks.filter(F.col("ts") <= timestamp_literal(start + last_run * step))
        .groupBy("market_uid", *(run.alias(side) for side, run in first_runs.items()))
        .agg(
            F.max("ts").alias("ts"),
            *(F.max_by(measure, "ts").alias(measure) for measure in MEASURES),
        )
        .drop(*first_runs)
        .repartition("market_uid")
        .select("*", F.inline(F.array(*roles)))
        .filter(F.col("first_run") <= last_run)
    )
    by_run = Window.partitionBy("market_uid").orderBy("first_run", "ts")

    def forward_fill_quote(side: str, condition: Column) -> Column:
        quote = F.struct(
            *(
                F.col(column).alias(f"{field}_{side}")
                for field, column in QUOTE_FIELDS.items()
            )
        )
        running_window = by_run.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            F.last(F.when(condition, quote), ignorenulls=True)
            .over(running_window)
            .alias(side)
        )

    span_end = (F.lead("first_run", 1, last_run + 1).over(by_run) - 1).alias("last_run")
    quotes = forward_fill_quote("now", F.col("current")), forward_fill_quote(
        "prev", ~F.col("current")
    )
    spans = changes.select("market_uid", "first_run", span_end, *quotes).filter(
        F.col("first_run") <= F.col("last_run")
    )
    return spans.select("market_uid", "first_run", "last_run", "now.*", "prev.*")
