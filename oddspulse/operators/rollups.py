"""Daily averages per category and the seven-day momentum derived from them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.time import DAY, floor_time, utc_date

AVERAGED_COLUMNS = ("trend_score", "dvol_24h", "dprice_24h")
MOMENTUM_DAYS = 7

TOTAL_TYPES = {
    "score_count": "bigint",
    **{f"sum_{column}": "double" for column in AVERAGED_COLUMNS},
    **{f"count_{column}": "bigint" for column in AVERAGED_COLUMNS},
}


def compute_daily_totals(
    scores: DataFrame, markets: DataFrame, by: str = "category"
) -> DataFrame:
    """Compute sums and counts per UTC day and current value of the market column `by`.

    Unknown markets are dropped. Scores are pre-aggregated per market and day to avoid skew in the join.
    """
    market_totals = scores.groupBy(
        "market_uid", floor_time("run_at", DAY).alias("day")
    ).agg(*_total_aggregates())
    return combine_totals(
        market_totals.join(markets.select("market_uid", by), "market_uid"), by
    )


def run_totals(scores: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute sums and counts per run and current category. Unknown markets are dropped."""
    categorised = scores.drop("category").join(
        markets.select("market_uid", "category"), "market_uid"
    )
    return categorised.groupBy("run_at", "category").agg(*_total_aggregates())


def combine_totals(totals: DataFrame, by: str = "category") -> DataFrame:
    """Sum partial totals by day and group."""
    return totals.groupBy("day", by).agg(
        *(F.sum(column).alias(column) for column in TOTAL_TYPES)
    )


def mean_columns() -> list[Column]:
    """Return the three means derived from the totals. Nulls are ignored; NaN and infinities propagate."""
    return [
        F.try_divide(f"sum_{column}", f"count_{column}").alias(f"avg_{column}")
        for column in AVERAGED_COLUMNS
    ]


def category_daily(scores: DataFrame, markets: DataFrame) -> DataFrame:
    """Average the score, volume delta and price delta per UTC day and current category, which may be null."""
    return compute_daily_totals(scores, markets).select(
        "day", "category", *mean_columns()
    )


def with_momentum(daily: DataFrame, by: str = "category") -> DataFrame:
    """Add `date` and `momentum_7d`, the mean daily score over the seven calendar days ending on that date.

    Days without scores are skipped. The window holds one row per day regardless of group size.
    """
    rolling_window = (
        Window.partitionBy(by)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - MOMENTUM_DAYS, 0)
    )
    return daily.withColumn("date", utc_date("day")).withColumn(
        "momentum_7d", F.avg("avg_trend_score").over(rolling_window)
    )


def category_index(daily: DataFrame) -> DataFrame:
    """Compute momentum for each non-null category and day in the daily rollup."""
    categorised = daily.filter(F.col("category").isNotNull())
    return with_momentum(categorised).select(
        "category", "date", "momentum_7d", "avg_dvol_24h", "avg_dprice_24h"
    )


def momentum_start_date(today: date, days: int) -> date:
    """Return the earliest date needed to compute momentum for the `days` days before `today`."""
    return today - (days + MOMENTUM_DAYS - 1) * DAY


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("score_count"),
        *(F.sum(column).alias(f"sum_{column}") for column in AVERAGED_COLUMNS),
        *(F.count(column).alias(f"count_{column}") for column in AVERAGED_COLUMNS),
    ]
