"""Market catalog views: version history, cross-vendor spreads and category activity."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null, is_probability
from oddspulse.functions.text import words
from oddspulse.functions.time import DAY, as_utc, timestamp_literal, utc_date
from oddspulse.operators.merge import MUTABLE_MARKET_COLUMNS
from oddspulse.operators.ordered import (
    following,
    with_running_columns,
    previous,
    running_sum,
)
from oddspulse.operators.scoring import get_latest_ticks
from oddspulse.operators.series import has_volume
from oddspulse.schemas import MARKET

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
SKETCH_BITS = 14
ACTIVITY_DAYS = 7


def build_market_versions(updates: DataFrame) -> DataFrame:
    """Build each market's SCD Type 2 version history, ignoring updates with a null required column."""
    valid_updates = (
        updates.dropna(subset=list(MARKET.required))
        .select("market_uid", "received_at", "update_id", *MUTABLE_MARKET_COLUMNS)
        .distinct()
    )
    attributes = F.struct(*MUTABLE_MARKET_COLUMNS)
    changed = ~attributes.eqNullSafe(F.col("before"))
    versions = with_running_columns(
        valid_updates,
        ["market_uid"],
        ["received_at", "update_id"],
        {"before": previous(attributes)},
        {
            "version": running_sum(changed.cast("int")),
            "valid_to": following(F.when(changed, F.col("received_at"))),
        },
    )
    validity = F.col("received_at").alias("valid_from"), "valid_to"
    return versions.filter(changed).select(
        "market_uid", F.col("version").cast("int"), *validity, *MUTABLE_MARKET_COLUMNS
    )


def vendor_spreads(markets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced markets and their spread for each question open at multiple vendors."""
    latest_prices = (
        get_latest_ticks(ticks)
        .filter(is_probability("price"))
        .select("market_uid", "price")
    )
    return (
        markets.filter(F.col("status") == "open")
        .join(latest_prices, "market_uid")
        .groupBy(F.array_join(words("question"), " ").alias("question_key"))
        .agg(
            F.count("*").alias("market_count"),
            F.count_distinct("vendor").alias("vendor_count"),
            F.min(F.struct("price", "market_uid"))["market_uid"].alias("low_market"),
            F.min("price").alias("low_price"),
            F.min(F.struct(-F.col("price"), "market_uid"))["market_uid"].alias(
                "high_market"
            ),
            F.max("price").alias("high_price"),
        )
        .filter((F.col("question_key") != "") & (F.col("vendor_count") > 1))
        .withColumn("spread", F.col("high_price") - F.col("low_price"))
    )


def summarise_by_category_and_vendor(
    markets: DataFrame, ticks: DataFrame, now: datetime
) -> DataFrame:
    """Aggregate market counts, trailing 24-hour volume and current liquidity by category and vendor, with subtotals."""
    is_recent = (F.col("ts") > timestamp_literal(as_utc(now) - DAY)) & (
        F.col("ts") <= timestamp_literal(now)
    )
    activity = ticks.groupBy("market_uid").agg(
        F.sum(F.when(is_recent, finite_or_null("volume_24h"))).alias("volume"),
        F.max_by("liquidity", "ts").alias("liquidity"),
    )
    grouping_level = F.lit(["category_vendor", "category", "vendor", "total"])[
        F.grouping_id().cast("int")
    ]
    measures = {
        "market_count": F.count("*"),
        "open_count": F.count_if(F.col("status") == "open"),
        "volume_last_24h": F.coalesce(F.sum("volume"), F.lit(0.0)),
        "liquidity_now": F.coalesce(F.sum(finite_or_null("liquidity")), F.lit(0.0)),
    }
    return (
        markets.join(activity, "market_uid", "left")
        .cube("category", "vendor")
        .agg(
            grouping_level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("level", "category", "vendor", *measures)
    )


def estimate_active_markets(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct counts of traded markets per category and UTC date.

    The 7-day count merges the daily HyperLogLog sketches, which avoids rescanning market-level rows.
    """
    daily = (
        ticks.filter(has_volume())
        .groupBy("market_uid", utc_date("ts").alias("date"))
        .count()
        .join(markets.select("market_uid", "category"), "market_uid")
        .groupBy("category", "date")
        .agg(
            F.sum("count").alias("ticks"),
            F.hll_sketch_agg(F.xxhash64("market_uid"), SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(ACTIVITY_DAYS - 1)))
        )
        .groupBy("category", F.date_add("date", "days_later").alias("date"))
        .agg(
            F.max(F.when(is_same_day, F.col("ticks"))).alias("active_ticks"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "markets_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("markets_7d"),
        )
        .filter(F.col("active_ticks").isNotNull())
    )
