"""Build a snapshot from ticks and compute the signals and scores for a single run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null
from oddspulse.functions.score import (
    STANDARD,
    ScoreProfile,
    freshness,
    is_liquid,
    is_valid_profile,
    relative_change,
    trend_score,
)
from oddspulse.functions.time import (
    DAY,
    as_utc,
    hours_between,
    timestamp_literal,
    shift_time,
)
from oddspulse.operators.ranking import with_rank
from oddspulse.schemas import PRICE_TICK, TREND_SCORE
from oddspulse.session import task_count
from oddspulse.sources.scratch import materialize

LOOKBACK = DAY

# Maps snapshot column prefixes (followed by `_now` or `_prev`) to tick columns.
QUOTE_FIELDS = {"ts": "ts", "price": "price", "vol": "volume_24h", "liq": "liquidity"}

RUN_COLUMNS = [
    *(column for column in TREND_SCORE.columns if column != "rank"),
    "freshness",
]


def latest_quote_aggregates(
    suffix: str, is_eligible: Column | None = None
) -> list[Column]:
    """Return aggregates that select every quote field of the latest eligible tick, including nulls.

    `ts` is unique within a market, so each column can be aggregated independently. This allows a hash
    aggregate, whereas selecting a struct would force a sort aggregate.
    """
    eligible_ts = (
        F.col("ts") if is_eligible is None else F.when(is_eligible, F.col("ts"))
    )
    return [
        F.max_by(column, eligible_ts).alias(f"{field}_{suffix}")
        for field, column in QUOTE_FIELDS.items()
    ]


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return the latest tick for each market, even if it is future-dated."""
    return (
        ticks.groupBy("market_uid")
        .agg(*latest_quote_aggregates("now"))
        .toDF(*PRICE_TICK.columns)
    )


def get_baseline_ticks(ticks: DataFrame, now: datetime) -> DataFrame:
    """Return each market's latest tick at least 24 hours before `now`, with no maximum age."""
    return get_latest_ticks(ticks.filter(_is_baseline_eligible(now)))


def get_scoring_ticks(ticks: DataFrame, now: datetime) -> DataFrame:
    """Return each market's latest tick and, if different, its baseline tick at `now`, in a single scan."""
    tick_structs = [
        F.struct(
            *(
                F.col(f"{field}_{suffix}").alias(column)
                for field, column in QUOTE_FIELDS.items()
            )
        )
        for suffix in ("now", "prev")
    ]
    distinct_ticks = F.when(
        F.col("ts_prev") < F.col("ts_now"), F.array(*tick_structs)
    ).otherwise(F.array(tick_structs[0]))
    return _aggregate_quotes(ticks, now).select("market_uid", F.inline(distinct_ticks))


def get_open_markets(markets: DataFrame) -> DataFrame:
    """Select the scoring columns of markets whose status is exactly 'open'. `close_time` is ignored."""
    return markets.filter(F.col("status") == "open").select(
        "market_uid", "vendor", "category", "created_at"
    )


def snapshot(markets: DataFrame, ticks: DataFrame, now: datetime) -> DataFrame:
    """Join each open market to its latest tick (`*_now`) and its baseline tick (`*_prev`).

    Both come from a single scan and aggregation. Partial aggregation shuffles one row per market per
    task, so a market with a large share of the ticks does not cause skew.
    """
    return get_open_markets(markets).join(_aggregate_quotes(ticks, now), "market_uid")


def with_deltas(quotes: DataFrame) -> DataFrame:
    """Add the three raw 24-hour deltas, computed from the `*_now` and `*_prev` columns."""
    return quotes.withColumns(
        {
            "dvol_24h": relative_change(F.col("vol_now"), F.col("vol_prev")),
            "dprice_24h": F.col("price_now") - F.col("price_prev"),
            "dliq_24h": relative_change(F.col("liq_now"), F.col("liq_prev")),
        }
    )


def with_scores(snapshots: DataFrame, profile: Column) -> DataFrame:
    """Filter snapshot rows by liquidity and add their signals and score. Requires a `run_at` column."""
    return (
        with_deltas(snapshots.filter(is_liquid(F.col("liq_now"), profile)))
        .withColumn(
            "freshness", freshness(hours_between("created_at", "run_at"), profile)
        )
        .withColumn("trend_score", trend_score(profile))
        .withColumnsRenamed({"vol_now": "volume_24h_now", "liq_now": "liquidity_now"})
    )


def build_scored_snapshot(
    markets: DataFrame,
    ticks: DataFrame,
    now: datetime,
    profile: ScoreProfile = STANDARD,
) -> DataFrame:
    """Build the snapshot at `now` with signals and scores, keeping the latest and baseline tick columns."""
    return with_scores(
        snapshot(markets, ticks, now).withColumn("run_at", timestamp_literal(now)),
        profile.column(),
    )


def score_run(
    markets: DataFrame,
    ticks: DataFrame,
    now: datetime,
    profile: ScoreProfile = STANDARD,
) -> DataFrame:
    """Compute signals and unranked scores for open markets with at least one tick."""
    return build_scored_snapshot(markets, ticks, now, profile).select(*RUN_COLUMNS)


def ranked_scores(runs: DataFrame) -> DataFrame:
    """Rank scores within each run and project them to the score table schema."""
    return with_rank(runs).select(*TREND_SCORE.columns)


def sweep_profiles(
    markets: DataFrame, ticks: DataFrame, now: datetime, profiles: DataFrame
) -> DataFrame:
    """Score and rank the open markets under each valid row of `profiles`, in a single pass over the ticks.

    Markets are hashed into one block per task, and the profiles are replicated to each block for the join.
    """
    num_blocks = task_count(markets.sparkSession)
    valid_profiles = profiles.select(
        "profile_name", F.struct("*").alias("profile")
    ).filter(is_valid_profile(F.col("profile")))
    replicated_profiles = valid_profiles.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    quotes = snapshot(markets, ticks, now).withColumn(
        "block", F.pmod(F.hash("market_uid"), F.lit(num_blocks))
    )
    combinations = (
        quotes.repartition(num_blocks, "block")
        .join(replicated_profiles, "block")
        .withColumn("run_at", timestamp_literal(now))
    )
    scores = with_scores(combinations, F.col("profile")).select(
        "profile_name", "market_uid", "trend_score"
    )
    return with_rank(materialize(scores), within="profile_name")


def rolling_volume_scores(
    markets: DataFrame, ticks: DataFrame, now: datetime
) -> DataFrame:
    """Compute scores from true trailing 24-hour volumes, alongside the plain single-candle scores.

    Only two trailing sums are needed per market, so conditional aggregation is used to avoid the sort
    that a window would require.
    """
    plain_scores = materialize(build_scored_snapshot(markets, ticks, now))

    def sum_trailing_volume(end_col: str) -> Column:
        in_window = (F.col("ts") > shift_time(end_col, -DAY)) & (
            F.col("ts") <= F.col(end_col)
        )
        return F.sum(F.when(in_window, finite_or_null("volume_24h")))

    volumes = (
        ticks.join(plain_scores.select("market_uid", "ts_now", "ts_prev"), "market_uid")
        .groupBy("market_uid")
        .agg(
            sum_trailing_volume("ts_now").alias("rolling_now"),
            sum_trailing_volume("ts_prev").alias("rolling_prev"),
        )
    )
    return (
        plain_scores.join(volumes, "market_uid")
        .withColumn(
            "dvol_24h", relative_change(F.col("rolling_now"), F.col("rolling_prev"))
        )
        .withColumns(
            {
                "plain_score": F.col("trend_score"),
                "trend_score": trend_score(STANDARD.column()),
            }
        )
        .select(
            "market_uid",
            "rolling_now",
            "rolling_prev",
            "dvol_24h",
            "trend_score",
            "plain_score",
        )
    )


def _aggregate_quotes(ticks: DataFrame, now: datetime) -> DataFrame:
    return ticks.groupBy("market_uid").agg(
        *latest_quote_aggregates("now"),
        *latest_quote_aggregates("prev", _is_baseline_eligible(now)),
    )


def _is_baseline_eligible(now: datetime) -> Column:
    return F.col("ts") <= timestamp_literal(as_utc(now) - LOOKBACK)
