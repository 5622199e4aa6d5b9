"""Track confirmations: deliveries that match the stored row exactly.

These no-op updates leave the stored row unchanged, so only confirmations record when a market or tick was last sent.
They are used to detect stale late-arriving versions and records that the vendor has stopped sending.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.time import (
    DAY,
    HOUR,
    hours_between,
    timestamp_literal,
    micros,
    shift_time,
)
from oddspulse.schemas import MARKET, PRICE_TICK


def pack_hours(confirmations: DataFrame) -> DataFrame:
    """Pack tick confirmations into one bitmask row per market, UTC date, response and offset within the hour.

    `ts` is the earliest tick and bit h of `hours` marks the tick h hours later, so a group has at most 24 ticks.
    Responses are merged as a unit, so the arrival of the last entry can represent the whole group.
    """
    hour = F.call_function(
        "div", F.pmod(F.unix_micros("ts"), micros(DAY)), F.lit(micros(HOUR))
    ).cast("int")
    series_key = (F.unix_micros("ts") - hour * micros(HOUR)).alias("series")
    hour_mask = F.call_function(
        "shiftright",
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour)),
        F.min(hour),
    )
    packed = confirmations.groupBy(
        "market_uid", series_key, "arrival.time", "arrival.id"
    ).agg(
        F.min("ts").alias("ts"),
        F.max("arrival.pos").alias("pos"),
        hour_mask.alias("hours"),
    )
    return packed.select(
        "market_uid", "ts", F.struct("time", "id", "pos").alias("arrival"), "hours"
    )


def unpack_hours(packed: DataFrame) -> DataFrame:
    """Explode `pack_hours` output into one (market_uid, ts, arrival) row per tick. Null `hours` means a single tick."""
    hour_mask = F.coalesce("hours", F.lit(1))
    offsets = F.filter(
        F.lit(list(range(DAY // HOUR))),
        lambda offset: F.bit_get(hour_mask, offset) == 1,
    )
    ts = F.timestamp_micros(F.unix_micros("ts") + F.col("offset") * micros(HOUR)).alias(
        "ts"
    )
    return packed.withColumn("offset", F.explode(offsets)).select(
        "market_uid", ts, "arrival"
    )


def with_latest_arrival(
    stored: DataFrame, confirmations: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Set each stored row's `arrival` to that of its latest delivery, whether an update or a confirmation."""
    latest_confirmations = confirmations.groupBy(*key).agg(
        F.max("arrival").alias("confirmed")
    )
    joined = stored.join(latest_confirmations, list(key), "left")
    return joined.withColumn("arrival", F.greatest("arrival", "confirmed")).drop(
        "confirmed"
    )


def unlisted_markets(
    markets: DataFrame,
    confirmations: DataFrame,
    vendor: str,
    now: datetime,
    stale_after: timedelta = DAY,
) -> DataFrame:
    """Return a vendor's open markets that were last sent more than `stale_after` ago, or never since being loaded.

    Only a delivery can close a market, so a delisted market would otherwise be scored indefinitely.
    """
    open_markets = markets.filter(
        (F.col("vendor") == vendor) & (F.col("status") == "open")
    )
    latest = with_latest_arrival(open_markets, confirmations, MARKET.key).withColumn(
        "last_sent_at", F.col("arrival.time")
    )
    stale = latest.filter(
        F.col("last_sent_at").isNull()
        | (F.col("last_sent_at") < timestamp_literal(now - stale_after))
    )
    hours_since_sent = hours_between("last_sent_at", timestamp_literal(now)).alias(
        "silent_hours"
    )
    return stale.select(
        "market_uid", "category", "close_time", "last_sent_at", hours_since_sent
    )


def provisional_ticks(
    ticks: DataFrame, confirmations: DataFrame, now: datetime
) -> DataFrame:
    """Return ticks whose hour has ended by `now` but that were last sent before it ended.

    Their volume covers only part of the hour, so they should be refetched. A loaded tick with no recorded
    delivery is treated as final.
    """
    key = list(PRICE_TICK.key)
    hour_end = shift_time("ts", HOUR)
    is_partial = F.col("arrival.time") < hour_end
    candidates = ticks.filter(
        (is_partial | F.col("arrival").isNull()) & (hour_end <= timestamp_literal(now))
    )
    latest = with_latest_arrival(
        candidates, confirmations.join(candidates, key, "semi"), key
    )
    return latest.filter(is_partial).select(
        *PRICE_TICK.columns, F.col("arrival.time").alias("last_sent_at")
    )
