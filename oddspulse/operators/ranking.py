"""Select and rank scoring runs. A run is the set of score rows that share one `run_at`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.time import from_micros, timestamp_literal
from oddspulse.operators.ordered import with_running_columns, row_number


def get_latest_timestamp(rows: DataFrame, time_column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, or None if there are no rows."""
    latest_micros = rows.agg(F.unix_micros(F.max(time_column))).first()[0]
    return None if latest_micros is None else from_micros(latest_micros)


def in_run(run_at: datetime | None) -> Column:
    """Build a filter for one run that supports Parquet predicate pushdown. Matches no rows if `run_at` is None."""
    return (
        F.lit(False) if run_at is None else F.col("run_at") == timestamp_literal(run_at)
    )


def get_latest_run(scores: DataFrame) -> DataFrame:
    """Return the rows of the table's latest run, not the latest row per market."""
    return scores.filter(in_run(get_latest_timestamp(scores, "run_at")))


def rank_sort_keys(score: Column, market_uid: Column) -> list[Column]:
    """Return ascending sort keys that rank by descending score, with NaN first and ties broken by id."""
    return [~F.isnan(score), -score, market_uid]


def with_rank(scores: DataFrame, within: str = "run_at") -> DataFrame:
    """Add a 1-based rank within each run, highest score first. Large runs are ranked in parallel."""
    sort_keys = rank_sort_keys(F.col("trend_score"), F.col("market_uid"))
    ranked = with_running_columns(
        scores.drop("rank"), [within], sort_keys, {"rank": row_number()}
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def ensure_rank(run: DataFrame) -> DataFrame:
    """Return the run with its stored ranks, recomputing all of them if any are missing."""
    is_ranked = "rank" in run.columns and run.filter(F.col("rank").isNull()).isEmpty()
    return run if is_ranked else with_rank(run)
