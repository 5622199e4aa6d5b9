"""Data integrity checks for constraints that file-based storage cannot enforce."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.time import utc_date
from oddspulse.schemas import DELTAS, TREND_SCORE, TableSpec

UNKNOWN_MARKET = "unknown_market"


def check_required_columns(spec: TableSpec) -> Column:
    """Return 'null_<column>' for a row's first null required column, or null if all are populated."""
    return F.coalesce(
        *(F.when(F.col(column).isNull(), f"null_{column}") for column in spec.required)
    )


def count_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count not-null and primary key violations per key and rule in a single aggregation."""
    key_not_null = reduce(and_, (F.col(column).isNotNull() for column in spec.key))
    counts = {
        f"null_{column}": F.count_if(F.col(column).isNull()) for column in spec.required
    }
    counts["duplicate_key"] = F.when(key_not_null & (F.count("*") > 1), F.count("*"))
    return (
        rows.groupBy(*spec.key)
        .agg(*(count.alias(rule) for rule, count in counts.items()))
        .unpivot(list(spec.key), list(counts), "rule", "row_count")
        .filter(F.col("row_count") > 0)
        .select(F.lit(spec.name).alias("table_name"), "rule", *spec.key, "row_count")
    )


def orphans(rows: DataFrame, markets: DataFrame) -> DataFrame:
    """Return rows with no matching market. Adaptive query execution handles join skew from hot markets."""
    return rows.join(markets.select("market_uid"), "market_uid", "anti")


def flag_unknown_markets(validated: DataFrame, markets: DataFrame) -> DataFrame:
    """Set `reason` to 'unknown_market' on otherwise valid rows with no matching market.

    `markets` must have one row per `market_uid`.
    """
    known_markets = markets.select("market_uid", F.lit(True).alias("known"))
    reason = F.coalesce("reason", F.when(F.col("known").isNull(), UNKNOWN_MARKET))
    return (
        validated.join(known_markets, "market_uid", "left")
        .withColumn("reason", reason)
        .drop("known")
    )


def find_signal_score_mismatches(signals: DataFrame, scores: DataFrame) -> DataFrame:
    """Return keys that have only a signal, only a score, or different deltas in the two tables."""
    signal, score = F.col("signal"), F.col("score")
    joined = signals.select(*TREND_SCORE.key, F.struct(*DELTAS).alias("signal")).join(
        scores.select(*TREND_SCORE.key, F.struct(*DELTAS).alias("score")),
        list(TREND_SCORE.key),
        "full",
    )
    diff_cols = F.concat_ws(
        ",", *(F.when(~signal[name].eqNullSafe(score[name]), name) for name in DELTAS)
    )
    mismatch_type = (
        F.when(score.isNull(), "signal_only")
        .when(signal.isNull(), "score_only")
        .when(diff_cols != "", "differs")
    )
    return (
        joined.withColumn("problem", mismatch_type)
        .filter(F.col("problem").isNotNull())
        .select(
            *TREND_SCORE.key,
            "problem",
            F.when(F.col("problem") == "differs", diff_cols).alias("differing"),
        )
    )


def compute_daily_table_stats(
    rows: DataFrame, spec: TableSpec, *measures: Column
) -> DataFrame:
    """Compute a table's row count, distinct market count and any extra `measures` per UTC date."""
    return rows.groupBy(
        F.lit(spec.name).alias("table_name"), utc_date(spec.time).alias("event_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("market_uid").alias("market_count"),
        *measures,
    )


def reconcile_market_counts(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each market's row counts before and after a deletion, and its oldest remaining timestamp."""
    combined = before.select("market_uid").unionByName(
        after.select("market_uid", spec.time), allowMissingColumns=True
    )
    return combined.groupBy(F.lit(spec.name).alias("table_name"), "market_uid").agg(
        F.count_if(F.col(spec.time).isNull()).alias("rows_before"),
        F.count(spec.time).alias("rows_after"),
        F.min(spec.time).alias("oldest_after"),
    )


def count_rows_per_market(**tables: DataFrame) -> DataFrame:
    """Count rows per market across all tables in a single shuffle, with one count column named after each table."""
    tagged = (
        df.select("market_uid", F.lit(name).alias("table_name"))
        for name, df in tables.items()
    )
    counts = (F.count_if(F.col("table_name") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged).groupBy("market_uid").agg(*counts)
