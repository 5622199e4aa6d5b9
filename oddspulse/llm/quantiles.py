"""A mergeable quantile sketch stored as rows of logarithmic bucket counts (DDSketch; Masson et al., 2019).

Sketches merge by summing their counts. This allows partial aggregation before the shuffle, distributes a large
group's buckets across tasks, and makes the result independent of row order and partitioning.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of non-negative values as (keys, bucket, count) rows. Zero maps to the null bucket."""
    return rows.groupBy(
        *keys, F.ceil(F.log(value) / log(BUCKET_GROWTH_FACTOR)).alias("bucket")
    ).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per distinct value of `keys`."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each sketch's value `count` and approximate `quantiles`, accurate to within `RELATIVE_ERROR`."""
    group_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)
    bucket_value = F.coalesce(
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    estimates = F.array(
        *(F.min(F.when(F.col("reached") >= p, bucket_value)) for p in probabilities)
    )
    grouped = sketches_df.withColumn("reached", cumulative_fraction).groupBy(*keys)
    return grouped.agg(F.sum("count").alias("count"), estimates.alias("quantiles"))
