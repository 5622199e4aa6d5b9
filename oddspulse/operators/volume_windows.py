"""Sliding-window volume per category, maintained incrementally by adding and retracting ticks.

Double-precision sums are unsuitable: adding and then retracting 1e300 loses the contribution of every other tick.
Each window therefore keeps one decimal sum per magnitude band, so a retraction exactly cancels its addition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null
from oddspulse.functions.time import HOUR, floor_time
from oddspulse.operators.merge import UPDATE

WINDOW_HOURS, SLIDE_HOURS = 24, 6
# Width of a magnitude band in bits. Scaled by the band's lower bound, a sum can hold 10^15 ticks without overflow.
BAND_BITS = 20
LOWEST_BAND = -1020 // BAND_BITS
AMOUNT = "decimal(38,17)"
BANDS_SCHEMA = f"array<struct<band: int, ticks: bigint, amount: {AMOUNT}>>"


def ticks_to_entries(ticks: DataFrame) -> DataFrame:
    """Convert ticks with a category into entries for `apply_window_entries`."""
    return ticks.select("ts", "category", "volume_24h", F.lit(1).alias("sign"))


def changes_to_entries(changes: DataFrame) -> DataFrame:
    """Emit an addition for every change and, for updates, a retraction of the old version from its old category."""
    updates = changes.filter(F.col("change_type") == UPDATE)
    return ticks_to_entries(changes).union(
        updates.select("ts", "old_category", "old_volume_24h", F.lit(-1))
    )


def apply_window_entries(windows: DataFrame, entries: DataFrame) -> DataFrame:
    """Apply entries to the 24-hour windows that slide every six hours, dropping windows left without ticks.

    `volume` is the sum of the finite volumes, and `bands` holds its exact per-band representation.
    """
    volume = F.coalesce(finite_or_null("volume_24h"), F.lit(0.0))
    band = F.greatest(
        F.floor(F.log2(F.abs(volume)) / BAND_BITS), F.lit(LOWEST_BAND)
    ).cast("int")
    amount = (F.col("sign") * volume / _band_scale(band)).cast(AMOUNT)
    per_slide = entries.groupBy(
        floor_time("ts", SLIDE_HOURS * HOUR).alias("slide"),
        "category",
        band.alias("band"),
    )
    slide_totals = per_slide.agg(
        F.sum("sign").alias("ticks"), F.sum(amount).alias("amount")
    )
    windowed = slide_totals.withColumn(
        "window", F.window("slide", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
    )
    total_volume = F.aggregate(
        "bands", F.lit(0.0), lambda acc, x: acc + x["amount"] * _band_scale(x["band"])
    )
    return (
        windows.select("window_start", "category", F.inline("bands"))
        .union(windowed.select("window.start", "category", "band", "ticks", "amount"))
        .groupBy("window_start", "category", "band")
        .agg(F.sum("ticks").alias("ticks"), F.sum("amount").alias("amount"))
        .filter(F.col("ticks") > 0)
        .groupBy("window_start", "category")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sort_array(F.collect_list(F.struct("band", "ticks", "amount"))).alias(
                "bands"
            ),
        )
        .withColumn("volume", total_volume)
    )


def _band_scale(band: Column) -> Column:
    return F.pow(2.0, band * BAND_BITS)
