"""Time-series operators on ticks, designed to tolerate heavy skew towards a single market."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null, is_finite
from oddspulse.functions.time import (
    DAY,
    EPOCH,
    HOUR,
    as_utc,
    grid_time,
    timestamp_literal,
    shift_time,
    steps_to_reach,
    utc_date,
)
from oddspulse.operators.ordered import (
    as_of_join,
    group_sum,
    with_running_columns,
    previous,
    remaining_sum,
    row_number,
    running_sum,
)
from oddspulse.operators.scoring import LOOKBACK, QUOTE_FIELDS, with_deltas
from oddspulse.schemas import DELTAS, PRICE_TICK

POLL_LOOKBACK = 48 * HOUR
MIN_TICKS_FOR_MEDIAN = 6
SPIKE_FACTOR = 6.0


def has_volume() -> Column:
    """Return whether a tick has a finite, positive volume."""
    return is_finite("volume_24h") & (F.col("volume_24h") > 0)


def with_rolling_volume(ticks: DataFrame) -> DataFrame:
    """Replace each tick's `volume_24h` with the sum of the finite volumes in (ts - 24 hours, ts].

    The window covers the tick's UTC day up to `ts` plus the remainder of the previous day. Each tick is
    duplicated with a one-day offset, and two running sums compute the two parts. A sliding frame would be
    re-aggregated for every row, and subtracting running totals would lose small volumes to rounding.
    """
    is_original = F.col("own")
    volume = finite_or_null("volume_24h")
    duplicated_ticks = (
        ticks.withColumn("own", F.explode(F.lit([True, False])))
        .withColumn(
            "time", F.when(is_original, F.col("ts")).otherwise(shift_time("ts", DAY))
        )
        .withColumn("date", utc_date("time"))
    )
    partial_sums = {
        "today": running_sum(F.when(is_original, volume)),
        "yesterday": remaining_sum(F.when(~is_original, volume)),
    }
    total = F.coalesce(F.col("today") + F.col("yesterday"), "today", "yesterday")
    summed = with_running_columns(
        duplicated_ticks, ["market_uid", "date"], ["time", "own"], partial_sums
    ).filter(is_original)
    return summed.withColumns({"ts": F.col("time"), "volume_24h": total}).select(
        *PRICE_TICK.columns
    )


def compute_tick_changes(ticks: DataFrame) -> DataFrame:
    """Compute each tick's three raw deltas against its market's latest tick at least 24 hours earlier."""

    def select_quotes(suffix: str) -> DataFrame:
        return ticks.select(
            "market_uid",
            *(F.col(c).alias(f"{field}_{suffix}") for field, c in QUOTE_FIELDS.items()),
        )

    baseline_cutoff = shift_time("ts_now", -LOOKBACK)
    matched = as_of_join(
        select_quotes("now"),
        select_quotes("prev"),
        ["market_uid"],
        probe_time=baseline_cutoff,
        fact_time="ts_prev",
    )
    changes = with_deltas(matched.select("*", "match.*"))
    return changes.select("market_uid", F.col("ts_now").alias("ts"), "ts_prev", *DELTAS)


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one OHLC candle per market and UTC date, using only finite values."""
    finite_price_ts = F.when(is_finite("price"), F.col("ts"))
    return ticks.groupBy("market_uid", utc_date("ts").alias("date")).agg(
        F.count("*").alias("tick_count"),
        F.min_by("price", finite_price_ts).alias("open_price"),
        F.max(finite_or_null("price")).alias("high_price"),
        F.min(finite_or_null("price")).alias("low_price"),
        F.max_by("price", finite_price_ts).alias("close_price"),
        F.sum(finite_or_null("volume_24h")).alias("volume"),
        F.max_by("liquidity", F.when(is_finite("liquidity"), F.col("ts"))).alias(
            "close_liquidity"
        ),
    )


def resample_hourly_prices(
    ticks: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Forward-fill finite prices onto an hourly grid from `start` to `end`, within each market's tick range.

    Ticks are first reduced to the latest per market and hour. Ticks before the grid share its first
    slot and ticks after it share one overflow slot, so the grid size bounds each window partition.
    """
    last_hour = (as_utc(end) - as_utc(start)) // HOUR
    slot = F.least(
        F.greatest(steps_to_reach(timestamp_literal(start), "ts", HOUR), F.lit(0)),
        F.lit(last_hour + 1),
    )
    hourly_closes = (
        ticks.filter(is_finite("price"))
        .groupBy("market_uid", slot.alias("slot"))
        .agg(F.max("ts").alias("source_ts"), F.max_by("price", "ts").alias("price"))
    )
    fill_end_slot = (
        F.lead("slot").over(Window.partitionBy("market_uid").orderBy("slot")) - 1
    )
    # Prices are not forward-filled past a market's last tick, so that tick is kept only if it is on a grid hour.
    on_grid = (F.col("source_ts") == grid_time(start, HOUR, F.col("slot"))) & (
        F.col("slot") <= last_hour
    )
    return (
        hourly_closes.withColumn(
            "last_slot", F.coalesce(fill_end_slot, F.when(on_grid, F.col("slot")))
        )
        .withColumn("hour", F.explode(F.sequence("slot", "last_slot")))
        .select(
            "market_uid",
            grid_time(start, HOUR, F.col("hour")).alias("hour_at"),
            "source_ts",
            "price",
        )
        .withColumn("carried", shift_time("source_ts", HOUR) <= F.col("hour_at"))
    )


def find_tick_gaps(ticks: DataFrame, now: datetime) -> DataFrame:
    """Find gaps of more than an hour between a market's ticks, flagging those ending within the poll lookback.

    Ticks at the epoch had no source timestamp and are ignored.
    """
    timestamped_ticks = ticks.filter(F.col("ts") != timestamp_literal(EPOCH)).select(
        "market_uid", F.col("ts").alias("gap_end")
    )
    return (
        with_running_columns(
            timestamped_ticks,
            ["market_uid"],
            ["gap_end"],
            {"gap_start": previous(F.col("gap_end"))},
        )
        .select("market_uid", "gap_start", "gap_end")
        .withColumn("missing_candles", steps_to_reach("gap_start", "gap_end", HOUR) - 1)
        .filter(F.col("missing_candles") > 0)
        .withColumn(
            "refetchable",
            F.col("gap_end") > timestamp_literal(as_utc(now) - POLL_LOOKBACK),
        )
    )


def find_volume_spikes(ticks: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find ticks whose volume is at least `factor` times the exact lower median for their market and day.

    The default factor is the ratio at which the volume delta reaches its cap in the score.
    """
    volume = F.col("volume_24h")
    count = F.col("count")
    median = F.col("median_volume")
    trades = ticks.filter(has_volume()).select(
        "market_uid", "ts", "volume_24h", utc_date("ts").alias("date")
    )
    with_median = with_running_columns(
        trades,
        ["market_uid", "date"],
        ["volume_24h", "ts"],
        {"place": row_number(), "count": group_sum(F.lit(1))},
        {
            "median_volume": group_sum(
                F.when(F.col("place") == F.ceil(count / 2), volume)
            )
        },
    )
    spikes = with_median.filter(
        (count >= MIN_TICKS_FOR_MEDIAN) & (volume >= factor * median)
    )
    return spikes.select(
        "market_uid",
        "ts",
        "volume_24h",
        "median_volume",
        (volume / median).alias("ratio"),
    )
