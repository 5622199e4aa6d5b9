"""Forecast each market's volume level one day ahead with a regression pooled over all markets."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null, is_finite
from oddspulse.functions.time import DAY, floor_time, hours_between, utc_date
from oddspulse.models.regression import fit_least_squares
from oddspulse.operators.series import has_volume
from oddspulse.sources.scratch import materialize

# Each feature is a mean log volume (recency-weighted, daily, 7-day or 28-day) minus the day's level.
FEATURES = ("to_evening", "to_day", "to_week", "to_month")
EVENING_DECAY_HOURS = 6.0


def compute_daily_levels(ticks: DataFrame) -> DataFrame:
    """Compute `level` = ln(1 + mean volume), the next day's level and the features per market and UTC date.

    The features average the log volume of candles with trades, so they are far less sensitive than the
    level to spikes and idle hours. The window functions run over one row per day.
    """
    log_volume = F.when(has_volume(), F.log1p("volume_24h"))
    recency_weight = F.when(
        has_volume(),
        F.exp(hours_between(floor_time("ts", DAY), "ts") / EVENING_DECAY_HOURS),
    )
    daily = (
        ticks.filter(is_finite("volume_24h") & (F.col("volume_24h") >= 0))
        .groupBy("market_uid", utc_date("ts").alias("date"))
        .agg(
            F.log1p(F.avg("volume_24h")).alias("level"),
            F.avg(log_volume).alias("typical"),
            (F.sum(recency_weight * log_volume) / F.sum(recency_weight)).alias(
                "evening"
            ),
        )
    )
    by_date = Window.partitionBy("market_uid").orderBy(F.unix_date("date"))
    averages = (
        F.col("evening"),
        F.col("typical"),
        F.avg("typical").over(by_date.rangeBetween(-6, 0)),
        F.avg("typical").over(by_date.rangeBetween(-27, 0)),
    )
    return daily.select(
        "market_uid",
        "date",
        "level",
        F.first("level").over(by_date.rangeBetween(1, 1)).alias("next_level"),
        *(
            F.coalesce(average - F.col("level"), F.lit(0.0)).alias(name)
            for name, average in zip(FEATURES, averages)
        ),
    )


def forecast_volume(ticks: DataFrame, day: date) -> DataFrame:
    """Forecast the volume level on `day` for markets that have a level on the previous day.

    No data from `day` onwards leaks into the forecast. The actual level is included where available.
    """
    levels = materialize(compute_daily_levels(ticks)).withColumn(
        "change", F.col("next_level") - F.col("level")
    )
    model = fit_least_squares(
        levels.filter((F.col("date") < day - DAY) & is_finite("change")),
        FEATURES,
        "change",
    )
    return levels.filter(F.col("date") == day - DAY).select(
        "market_uid",
        F.col("level").alias("previous_level"),
        F.col("next_level").alias("actual_level"),
        F.greatest(finite_or_null(F.col("level") + model.predict()), F.lit(0.0)).alias(
            "forecast_level"
        ),
    )
