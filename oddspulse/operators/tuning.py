"""Diagnostics for tuning the score: signal attribution, backtesting and cap selection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null, is_finite, is_probability
from oddspulse.functions.score import (
    POINTS_PER_UNIT,
    STANDARD,
    ScoreProfile,
    capped_deltas,
    delta_caps,
    delta_weights,
    is_trending,
)
from oddspulse.functions.time import DAY, hours_between, shift_time, utc_date
from oddspulse.operators.merge import with_update_arrival, merge_ticks
from oddspulse.operators.ordered import as_of_join
from oddspulse.operators.ranking import with_rank
from oddspulse.operators.scoring import (
    get_scoring_ticks,
    score_run,
    build_scored_snapshot,
)
from oddspulse.schemas import ARRIVAL_TYPE, DELTAS, PRICE_TICK
from oddspulse.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 5_000
BAND_WIDTH = 10

# Inclusive upper bound of each span bucket, in hours between the latest tick and its baseline.
SPAN_NAMES = {"same_tick": 0, "under_a_day": 22, "about_a_day": 26, "up_to_a_week": 168}


def compute_score_attribution(
    signals: DataFrame, profile: ScoreProfile = STANDARD
) -> DataFrame:
    """Compute each delta's score contribution per UTC date, and count how often it is zeroed or capped."""
    profile_col = profile.column()
    caps = delta_caps(profile_col)
    weights = delta_weights(profile_col)
    capped = capped_deltas(profile_col)

    def summarise_signal(name: str) -> Column:
        low, high = caps[name]
        points = capped[name] * (weights[name] * POINTS_PER_UNIT)
        return F.struct(
            F.lit(name).alias("signal"),
            F.count("*").alias("signal_count"),
            F.count_if(finite_or_null(name).isNull()).alias("zeroed"),
            F.count_if(finite_or_null(name) < low).alias("capped_low"),
            F.count_if(finite_or_null(name) > high).alias("capped_high"),
            F.avg(points).alias("mean_points"),
            F.avg(F.abs(points)).alias("mean_abs_points"),
        )

    daily = signals.groupBy(utc_date("run_at").alias("date")).agg(
        F.array(*map(summarise_signal, DELTAS)).alias("signals")
    )
    return daily.select("date", F.inline("signals"))


def backtest_scores(scores: DataFrame, ticks: DataFrame) -> DataFrame:
    """Summarise price moves in the 24 hours after each score, grouped into 10-point score bands."""
    band = (
        (F.floor(F.col("trend_score") / BAND_WIDTH) * BAND_WIDTH)
        .cast("int")
        .alias("band")
    )
    banded_scores = scores.filter(F.col("trend_score").between(0, 100)).select(
        "market_uid", "run_at", band, "price_now", "dprice_24h"
    )
    prices = ticks.filter(is_probability("price")).select("market_uid", "ts", "price")
    outcomes = as_of_join(
        banded_scores,
        prices,
        ["market_uid"],
        probe_time=shift_time("run_at", DAY),
        fact_time="ts",
    )
    can_evaluate = (F.col("match.ts") > F.col("run_at")) & is_probability("price_now")
    price_move = F.when(can_evaluate, F.col("match.price") - F.col("price_now"))
    return outcomes.groupBy("band").agg(
        F.count("*").alias("score_count"),
        F.count(price_move).alias("evaluated"),
        F.avg(price_move).alias("mean_move"),
        F.avg(F.abs(price_move)).alias("mean_abs_move"),
        F.count_if(
            F.signum(price_move) * F.signum(finite_or_null("dprice_24h")) > 0
        ).alias("continued"),
    )


def summarise_baseline_spans(
    markets: DataFrame, ticks: DataFrame, now: datetime
) -> DataFrame:
    """Summarise scored markets by vendor and the actual time span of their "24-hour" deltas.

    Baselines have no maximum age, so a market that was inactive for weeks can trend against a stale baseline.
    """
    span_hours = hours_between("ts_prev", "ts_now")
    span = F.when(span_hours.isNull(), "no_baseline")
    for name, max_hours in SPAN_NAMES.items():
        span = span.when(span_hours <= max_hours, name)
    return (
        build_scored_snapshot(markets, ticks, now)
        .groupBy("vendor", span.otherwise("over_a_week").alias("span"))
        .agg(
            F.count("*").alias("market_count"),
            F.avg("trend_score").alias("mean_score"),
            F.count_if(is_trending(F.col("trend_score"))).alias("trending_count"),
        )
    )


def compute_correction_impact(
    markets: DataFrame, ticks: DataFrame, updates: DataFrame, now: datetime
) -> DataFrame:
    """Compare each market's score and rank at `now` before and after upserting late and corrected ticks.

    Updates never delete rows, so a stored tick that is neither the latest nor the baseline cannot become
    either. The tick table is scanned once for those two ticks, and only they are merged with the updates.
    """
    stored_ticks = materialize(get_scoring_ticks(ticks, now)).withColumn(
        "arrival", F.lit(None).cast(ARRIVAL_TYPE)
    )
    valid_updates = updates.dropna(subset=list(PRICE_TICK.key))

    def score_and_rank(source_ticks: DataFrame, suffix: str) -> DataFrame:
        run_scores = materialize(
            score_run(markets, source_ticks, now).select(
                "market_uid", "run_at", "trend_score"
            )
        )
        return (
            with_rank(run_scores)
            .drop("run_at")
            .toDF("market_uid", f"score_{suffix}", f"rank_{suffix}")
        )

    update_counts = valid_updates.groupBy("market_uid").agg(
        F.count_distinct("ts").alias("updated_ticks")
    )
    return (
        score_and_rank(
            merge_ticks(stored_ticks, with_update_arrival(valid_updates)), "after"
        )
        .join(score_and_rank(stored_ticks, "before"), "market_uid", "left")
        .join(update_counts, "market_uid", "left")
        .fillna({"updated_ticks": 0})
        .select(
            "market_uid",
            "updated_ticks",
            "score_before",
            "score_after",
            "rank_before",
            "rank_after",
        )
    )


def unpivot_signals(signals: DataFrame, markets: DataFrame) -> DataFrame:
    """Unpivot the finite deltas of known markets into rows of current `category`, `signal` and `value`."""
    categorised = signals.join(markets.select("market_uid", "category"), "market_uid")
    return categorised.unpivot("category", list(DELTAS), "signal", "value").filter(
        is_finite("value")
    )


def compute_signal_quantiles(signals: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate percentiles of each raw delta per category, using a sketch that aggregates map-side."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.map_from_arrays(
        F.lit(list(PERCENTILES)),
        F.percentile_approx("value", probabilities, QUANTILE_ACCURACY),
    )
    return (
        unpivot_signals(signals, markets)
        .groupBy("category", "signal")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode("estimates").alias("percentile", "estimate"))
        .select("category", "signal", "percentile", "value_count", "estimate")
    )


def compute_sigma_clipped_caps(
    signals: DataFrame, markets: DataFrame, sigmas: float = 4.0, max_passes: int = 20
) -> DataFrame:
    """Compute caps per category and delta by sigma clipping until no outliers remain, up to `max_passes`.

    A group's retained values always form a single interval, so the values are never rewritten. Each pass
    aggregates the values within that interval, and only for groups that still have outliers.
    """
    group_key = F.struct("category", "signal").alias("group")
    values = materialize(unpivot_signals(signals, markets).select(group_key, "value"))
    mean = F.col("mean")
    max_deviation = sigmas * F.col("deviation")
    aggregates = [
        F.count("*").alias("kept_count"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    ]

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - mean) > max_deviation

    has_outliers = (F.col("least") < F.col("greatest")) & (
        is_outlier("least") | is_outlier("greatest")
    )
    initial_stats = values.groupBy("group").agg(
        F.count("*").alias("value_count"), F.lit(0).alias("rounds"), *aggregates
    )
    group_stats = materialize(initial_stats)
    for _ in range(max_passes):
        if group_stats.filter(has_outliers).isEmpty():
            break
        clipped_stats = (
            values.join(group_stats.filter(has_outliers), "group")
            .filter(
                F.col("value").between(F.col("least"), F.col("greatest"))
                & ~is_outlier("value")
            )
            .groupBy("group", "value_count", (F.col("rounds") + 1).alias("rounds"))
            .agg(*aggregates)
        )
        group_stats = materialize(
            group_stats.filter(~has_outliers).unionByName(clipped_stats)
        )
    caps = (mean - max_deviation).alias("low_cap"), (mean + max_deviation).alias(
        "high_cap"
    )
    return group_stats.select("group.*", "value_count", "kept_count", "rounds", *caps)
