"""Trend analysis over stored runs: top markets, rank changes, streaks, alerts and smoothing."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.numeric import is_finite
from oddspulse.functions.score import is_trending
from oddspulse.functions.text import word_set
from oddspulse.functions.time import (
    HOUR,
    floor_time,
    from_micros,
    hours_between,
    shift_time,
)
from oddspulse.operators.ordered import (
    following,
    with_running_columns,
    previous,
    row_number,
    running_sum,
    with_count_up_to,
)
from oddspulse.operators.ranking import in_run, get_latest_run, with_rank
from oddspulse.sources.scratch import materialize

SCORE_COLUMNS = ("market_uid", "run_at", "trend_score")
ALERT_RESET_SCORE = 55.0
PERCENTILE_STEPS = 200
PERCENTILE_ACCURACY = 2_000
# After this many time constants a score's weight is below 1e-55, which is negligible at double precision.
DECAY_HORIZON = 128


def get_category_leaders(
    scores: DataFrame, markets: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` markets per run and current category, with their overall rank.

    Each task keeps only its local top `n` per group before the shuffle, so large categories do not cause skew.
    """
    ranked = with_rank(scores.select(*SCORE_COLUMNS)).join(
        markets.select("market_uid", "category"), "market_uid"
    )
    category_window = Window.partitionBy("run_at", "category").orderBy("rank")
    leaders = ranked.withColumn(
        "category_rank", F.row_number().over(category_window)
    ).filter(F.col("category_rank") <= n)
    return leaders.select(
        "run_at", "category", "category_rank", "market_uid", "rank", "trend_score"
    )


def compute_rank_changes(scores: DataFrame) -> DataFrame:
    """Compute each market's rank change between the two latest runs."""
    run_times = (
        scores.select(F.unix_micros("run_at").alias("time"))
        .distinct()
        .orderBy(F.desc("time"))
        .take(2)
    )
    in_latest_run, in_previous_run, *_ = [
        in_run(from_micros(row.time)) for row in run_times
    ] + [in_run(None)] * 2
    pivot_aggregates = [
        F.max(F.when(run_filter, F.col(column))).alias(f"{name}_{suffix}")
        for name, column in (("rank", "rank"), ("score", "trend_score"))
        for suffix, run_filter in (("now", in_latest_run), ("prev", in_previous_run))
    ]
    rank_gain = F.col("rank_prev") - F.col("rank_now")
    movement = (
        F.when(F.col("rank_prev").isNull(), "entered")
        .when(F.col("rank_now").isNull(), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    ranked = with_rank(
        scores.filter(in_latest_run | in_previous_run).select(*SCORE_COLUMNS)
    )
    return (
        ranked.groupBy("market_uid")
        .agg(*pivot_aggregates)
        .withColumns({"rank_gain": rank_gain, "movement": movement})
    )


def number_runs(scores: DataFrame) -> DataFrame:
    """Return each distinct run with its chronological `run_number` and the `next_run` timestamp."""
    runs = materialize(scores.select("run_at").distinct())
    return with_running_columns(
        runs,
        [],
        ["run_at"],
        {"run_number": row_number(), "next_run": following(F.col("run_at"))},
    )


def compute_run_stability(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Compare each run with the previous one by elapsed time, dropped markets and rank stability.

    A long gap indicates an outage, and many dropped markets indicate an interrupted run. Rank correlation
    is computed over the markets present in both runs and is null where undefined.
    """
    runs = number_runs(scores).filter(F.col("next_run").isNotNull())
    ranks = materialize(with_rank(scores.select(*SCORE_COLUMNS)).drop("trend_score"))
    next_ranks = ranks.withColumnsRenamed({"run_at": "next_run", "rank": "next_rank"})
    corr_denominator = F.sqrt(
        F.regr_sxx("next_rank", "rank") * F.regr_syy("next_rank", "rank")
    )
    return (
        ranks.join(runs, "run_at")
        .join(next_ranks, ["market_uid", "next_run"], "left")
        .withColumns({"previous_run": F.col("run_at"), "run_at": F.col("next_run")})
        .groupBy(
            "run_at",
            "previous_run",
            hours_between("previous_run", "run_at").alias("pause_hours"),
        )
        .agg(
            F.count("next_rank").alias("markets_kept"),
            F.count_if(F.col("next_rank").isNull()).alias("markets_lost"),
            F.count_if((F.col("rank") <= top_n) & (F.col("next_rank") <= top_n)).alias(
                "top_kept"
            ),
            F.try_divide(F.regr_sxy("next_rank", "rank"), corr_denominator).alias(
                "rank_correlation"
            ),
        )
    )


def get_top_events(
    scores: DataFrame, markets: DataFrame, groups: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` groups of related markets in the latest run, each represented by its top market."""
    ranked = with_rank(get_latest_run(scores).select(*SCORE_COLUMNS)).join(
        groups, "market_uid"
    )
    leaders = (
        ranked.groupBy("group_uid", "group_size")
        .agg(F.min(F.struct("rank", "market_uid", "trend_score")).alias("best"))
        .select("best.*", "group_uid", "group_size")
        .orderBy("rank")
        .limit(n)
    )
    questions = markets.select("market_uid", "question")
    return (
        leaders.join(questions, "market_uid")
        .select(*leaders.columns, "question")
        .orderBy("rank")
    )


def find_trending_streaks(scores: DataFrame) -> DataFrame:
    """Find the maximal sequences of consecutive runs in which a market was trending.

    Uses the gaps-and-islands technique: the run number minus the row number among a market's trending
    rows is constant within a streak, so it serves as the grouping key.
    """
    trending = scores.filter(is_trending(F.col("trend_score"))).select(*SCORE_COLUMNS)
    return (
        with_running_columns(
            trending, ["market_uid"], ["run_at"], {"place": row_number()}
        )
        .join(number_runs(scores), "run_at")
        .groupBy("market_uid", (F.col("run_number") - F.col("place")).alias("streak"))
        .agg(
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            F.count("*").alias("run_count"),
            F.max("trend_score").alias("peak_score"),
            F.bool_or(F.col("next_run").isNull()).alias("ongoing"),
        )
        .drop("streak")
    )


def find_trending_terms(
    scores: DataFrame, markets: DataFrame, min_markets: int = 3
) -> DataFrame:
    """Compute score statistics for each term found in at least `min_markets` questions of the latest run."""
    latest_run = (
        get_latest_run(scores)
        .filter(is_finite("trend_score"))
        .select("market_uid", "trend_score")
    )
    return (
        latest_run.join(markets, "market_uid")
        .select("trend_score", F.explode(word_set("question")).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("market_count"),
            F.avg("trend_score").alias("mean_score"),
            F.count_if(is_trending(F.col("trend_score"))).alias("trending_count"),
        )
        .filter(F.col("market_count") >= min_markets)
    )


def compute_score_percentiles(scores: DataFrame) -> DataFrame:
    """Estimate the fraction of its run at or below each finite score, to within about half a percent.

    Each score is looked up among its run's approximate quantiles. These come from a mergeable sketch,
    which avoids sorting the run.
    """
    finite_scores = scores.filter(is_finite("trend_score")).select(*SCORE_COLUMNS)
    probabilities = [step / PERCENTILE_STEPS for step in range(1, PERCENTILE_STEPS + 1)]
    quantiles = finite_scores.groupBy("run_at").agg(
        F.percentile_approx("trend_score", probabilities, PERCENTILE_ACCURACY).alias(
            "marks"
        )
    )
    with_quantiles = finite_scores.join(materialize(quantiles), "run_at")
    binned = with_count_up_to(
        with_quantiles, "passed", "marks", "trend_score", PERCENTILE_STEPS
    )
    return binned.select(
        *SCORE_COLUMNS, (F.col("passed") / PERCENTILE_STEPS).alias("share_at_or_below")
    )


def smooth_scores(scores: DataFrame, decay_hours: float = 24.0) -> DataFrame:
    """Return each finite score with its market's exponential moving average over irregular intervals.

    The average equals the score minus the sum of all earlier score changes, each decayed by its age. Scaling
    the changes to the start of a long period turns that sum into a running sum, which avoids iterating
    over a market's history. Each period's total is carried over into the next period.
    """
    period_length = DECAY_HORIZON * decay_hours * HOUR

    def growth_factor(time_col: str) -> Column:
        return F.exp(hours_between("period", time_col) / decay_hours)

    finite_scores = scores.filter(is_finite("trend_score")).select(*SCORE_COLUMNS)
    with_previous = with_running_columns(
        finite_scores,
        ["market_uid"],
        ["run_at"],
        {"before": previous(F.struct("run_at", "trend_score"))},
    )
    scaled_changes = materialize(
        with_previous.withColumn("period", floor_time("run_at", period_length))
        .withColumn(
            "step",
            (F.col("before.trend_score") - F.col("trend_score"))
            * growth_factor("before.run_at"),
        )
        .drop("before")
    )
    # Carryover rows have a null run_at, so each sorts first in its period.
    carryovers = scaled_changes.groupBy(
        "market_uid", shift_time("period", period_length).alias("period")
    ).agg((F.sum("step") * math.exp(-DECAY_HORIZON)).alias("step"))
    combined = scaled_changes.unionByName(carryovers, allowMissingColumns=True)
    summed = with_running_columns(
        combined,
        ["market_uid", "period"],
        ["run_at"],
        {"so_far": running_sum(F.col("step"))},
    )
    smoothed = F.col("trend_score") + F.coalesce("so_far", F.lit(0.0)) / growth_factor(
        "run_at"
    )
    return summed.filter(F.col("run_at").isNotNull()).select(
        *SCORE_COLUMNS, smoothed.alias("smoothed_score")
    )


def track_alert_states(states: DataFrame, scores: DataFrame) -> DataFrame:
    """Advance each market's saved alert state with newer scores, ignoring older ones.

    A trending score raises an alert unless the market is already `hot`, and only a score below
    `ALERT_RESET_SCORE` resets it. Scores in between cannot change the state and are filtered out first. The
    result contains the saved states and the remaining scores, with `raised` and the running `alert_number`.
    """
    score, is_hot = F.col("trend_score"), F.col("hot")
    trigger_scores = scores.filter(
        is_finite(score) & (is_trending(score) | (score < ALERT_RESET_SCORE))
    )
    watermarks = states.select(
        F.col("market_uid").alias("followed_uid"), F.col("run_at").alias("followed_to")
    )
    is_processed = (F.col("market_uid") == F.col("followed_uid")) & (
        F.col("run_at") <= F.col("followed_to")
    )
    new_scores = trigger_scores.join(watermarks, is_processed, "anti")
    combined = states.withColumnRenamed("alert_number", "saved_alerts").unionByName(
        new_scores.select(*SCORE_COLUMNS, is_trending(score).alias("hot")),
        allowMissingColumns=True,
    )
    is_new_alert = (
        F.col("saved_alerts").isNull() & is_hot & ~F.col("was_hot").eqNullSafe(True)
    )
    alert_counter = {
        "alert_number": running_sum(
            F.coalesce("saved_alerts", is_new_alert.cast("int"))
        )
    }
    state_history = with_running_columns(
        combined,
        ["market_uid"],
        ["run_at"],
        {"was_hot": previous(is_hot)},
        alert_counter,
    )
    return state_history.select(
        *SCORE_COLUMNS,
        "hot",
        is_new_alert.alias("raised"),
        F.col("alert_number").cast("int"),
    )
