"""Queries that build, validate and maintain a store."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.functions.numeric import finite_or_null
from oddspulse.operators import integrity
from oddspulse.operators.rollups import compute_daily_totals
from oddspulse.operators.serving import timeline
from oddspulse.plans import loading, maintenance
from oddspulse.plans.rollups import CATEGORY_DAILY
from oddspulse.queries import AS_OF
from oddspulse.schemas import (
    CORE_TABLES,
    MARKET,
    MARKET_REMOVAL,
    MARKET_UPDATE,
    PRICE_TICK,
    TICK_UPDATE,
    TREND_SCORE,
    TREND_SIGNAL,
    TableSpec,
)
from oddspulse.sources.files import read_table, read_tables
from oddspulse.sources.store import Store, scratch_copy, scratch_store

RANGE_START = datetime(2024, 1, 20, 6, tzinfo=UTC)
RANGE_END = datetime(2024, 1, 23, 18, tzinfo=UTC)


def create_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the four core tables into a new store and return statistics by table and date."""
    store = scratch_store(spark)
    loading.create_store(
        store, {spec.name: read_table(spark, sf_dir, spec) for spec in CORE_TABLES}
    )

    def compute_table_stats(spec: TableSpec) -> DataFrame:
        time_bounds = F.min(spec.time).alias("first_at"), F.max(spec.time).alias(
            "last_at"
        )
        return integrity.compute_daily_table_stats(
            store.table(spec).read(), spec, *time_bounds
        )

    return _union_by_name(map(compute_table_stats, CORE_TABLES))


def read_time_range(
    spark: SparkSession,
    sf_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Read the ticks in [start, end) from a store, scanning only the matching date partitions."""
    return (
        scratch_copy(spark, sf_dir, PRICE_TICK)
        .ticks.read_range(start, end)
        .select(*PRICE_TICK.columns)
    )


def stored_timeline(
    spark: SparkSession, sf_dir: str, market_uid: str = "poly_100000"
) -> DataFrame:
    """Read one market's score history from a store, using bucket and row group pruning."""
    return timeline(
        scratch_copy(spark, sf_dir, TREND_SCORE).scores.read_market(market_uid),
        market_uid,
    )


def apply_retention(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Apply retention to ticks and scores and return expired and retained row counts per table and market."""
    store = scratch_copy(spark, sf_dir, PRICE_TICK, TREND_SCORE)
    maintenance.apply_retention(store, now)
    return _reconcile_row_counts(store, sf_dir, [PRICE_TICK, TREND_SCORE]).select(
        "table_name",
        "market_uid",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_expired"),
        F.col("rows_after").alias("rows_kept"),
        F.col("oldest_after").alias("oldest_kept"),
    )


def compact_aged_partitions(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compact old tick and score partitions and return statistics by table and date."""
    store = scratch_copy(spark, sf_dir, PRICE_TICK, TREND_SCORE)
    maintenance.compact_old_partitions(store, now)

    def compute_table_stats(spec: TableSpec, value_col: str) -> DataFrame:
        table = store.table(spec)
        is_compacted = (
            F.col("event_date").isin(table.compact_dates()).alias("compacted")
        )
        daily_stats = integrity.compute_daily_table_stats(
            table.read(), spec, F.sum(finite_or_null(value_col)).alias("value_sum")
        )
        return daily_stats.select(
            "table_name",
            "event_date",
            is_compacted,
            "row_count",
            "market_count",
            "value_sum",
        )

    return compute_table_stats(PRICE_TICK, "price").union(
        compute_table_stats(TREND_SCORE, "trend_score")
    )


def run_maintenance(
    spark: SparkSession, sf_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run maintenance and return the daily rollup with each group's count of retained scores."""
    store = scratch_copy(spark, sf_dir, MARKET, PRICE_TICK, TREND_SCORE)
    maintenance.run_maintenance(store, now)
    join_key = F.struct(*CATEGORY_DAILY.key).alias("group")
    retained_counts = compute_daily_totals(
        store.scores.read(), store.markets.read()
    ).select(join_key, "score_count")
    rollup = (
        store.table(CATEGORY_DAILY)
        .read()
        .select("*", join_key)
        .join(retained_counts, "group", "left")
    )
    return rollup.select(
        *CATEGORY_DAILY.columns,
        F.coalesce("score_count", F.lit(0)).alias("scores_left")
    )


def cascade_delete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cascade-delete the requested markets and return before and after row counts per table and market."""
    store = scratch_copy(spark, sf_dir, *CORE_TABLES)
    maintenance.delete_markets(store, read_table(spark, sf_dir, MARKET_REMOVAL))
    return _reconcile_row_counts(store, sf_dir, CORE_TABLES).drop("oldest_after")


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find incoming rows that would violate a not-null or key constraint if loaded unchanged."""
    violations = _union_by_name(
        integrity.count_violations(read_table(spark, sf_dir, spec), spec)
        for spec in (TICK_UPDATE, MARKET_UPDATE)
    )
    return violations.select("table_name", "rule", "market_uid", "ts", "row_count")


def orphan_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored ticks, signals and scores whose market does not exist."""

    def read_keys(spec: TableSpec) -> DataFrame:
        df = read_table(spark, sf_dir, spec)
        return df.select(
            F.lit(spec.name).alias("table_name"),
            "market_uid",
            F.col(spec.time).alias("event_time"),
        )

    child_keys = _union_by_name(map(read_keys, (PRICE_TICK, TREND_SIGNAL, TREND_SCORE)))
    return integrity.orphans(child_keys, read_table(spark, sf_dir, MARKET)).select(
        *child_keys.columns
    )


def signal_score_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find mismatches between stored signals and scores caused by interrupted or repeated runs."""
    return integrity.find_signal_score_mismatches(
        *read_tables(spark, sf_dir, TREND_SIGNAL, TREND_SCORE)
    )


def _reconcile_row_counts(
    store: Store, sf_dir: str, specs: Iterable[TableSpec]
) -> DataFrame:
    return _union_by_name(
        integrity.reconcile_market_counts(
            read_table(store.spark, sf_dir, spec), store.table(spec).read(), spec
        )
        for spec in specs
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
