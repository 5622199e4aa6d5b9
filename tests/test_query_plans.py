"""Tests for the physical plan properties that the jobs depend on at scale."""

from dataclasses import asdict

import pytest
from pyspark.sql import functions as F

from oddspulse.functions.score import STANDARD
from oddspulse.operators import integrity, requests, scoring
from oddspulse.operators.joins import lookup
from oddspulse.operators.ordered import SLICE_ROWS_SETTING
from oddspulse.queries import ingestion, serving, ticks, trends, tuning
from oddspulse.queries import scoring as scoring_queries
from oddspulse.schemas import (
    MARKET,
    PRICE_TICK,
    READ_REQUEST,
    SCORE_PROFILE,
    TREND_SCORE,
)
from oddspulse.sources.files import read_table
from oddspulse.sources.scratch import materialize
from tests.support import NOW, frame, market, rows, score, tick

# Disable auto-broadcast joins and lower the skew thresholds so that a few hundred rows count as a hot key.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_executed_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def test_signals_scan_and_shuffle_ticks_once(spark, sample_tables, plan_of):
    plan = plan_of(scoring_queries.trend_signals(spark, sample_tables))
    assert (
        plan.count("price_tick.parquet") == plan.count("Exchange hashpartitioning") == 1
    )
    assert "partial_max_by" in plan and "Sort" not in plan
    assert "EqualTo(status,open)" in plan


def test_response_bodies_are_parsed_in_one_plan_node(spark, sample_tables, plan_of):
    plan = plan_of(ingestion.normalize_ticks(spark, sample_tables))
    assert sum("parseJson" in line for line in plan.splitlines()) == 1
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
    assert "EqualTo(kind,candles)" in plan


def test_lookup_filters_are_pushed_down_to_parquet_scan(spark, sample_tables, plan_of):
    assert "EqualTo(market_uid,poly_100000)" in plan_of(
        serving.market_timeline(spark, sample_tables)
    )
    plan = plan_of(serving.top_trends(spark, sample_tables))
    assert "EqualTo(run_at," in plan and "In(market_uid," in plan


@pytest.mark.parametrize(
    "query",
    [
        trends.category_leaders,
        serving.answer_top_requests,
        serving.answer_search_requests,
    ],
)
def test_top_n_limits_large_groups_before_shuffle(
    spark, sample_tables, settings, plan_of, query
):
    settings({SLICE_ROWS_SETTING: "5"})
    plan = plan_of(query(spark, sample_tables))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "query",
    [
        serving.answer_search_requests,
        serving.answer_momentum_requests,
        serving.answer_top_requests,
        tuning.score_profile_sweep,
        ticks.tick_changes_24h,
    ],
)
def test_plan_avoids_cross_joins_and_python_udfs(
    spark, sample_tables, either_plan, plan_of, query
):
    plan = plan_of(query(spark, sample_tables))
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Python"))


@pytest.mark.parametrize(
    "join",
    [
        lambda facts, _: lookup(
            facts, facts.groupBy("market_uid").count(), "market_uid"
        ),
        integrity.orphans,
        lambda facts, markets: integrity.flag_unknown_markets(
            facts.withColumn("reason", F.lit(None)), markets
        ),
        lambda facts, markets: scoring.rolling_volume_scores(markets, facts, NOW),
    ],
    ids=["lookup", "orphans", "unknown markets", "rolling volume scores"],
)
def test_hot_key_triggers_skew_join(spark, sample_tables, settings, plan_of, join):
    settings(LARGE_DATA_CONF)
    hot_key = F.when(F.pmod(F.hash("ts"), 3) > 0, "poly_100000").otherwise(
        F.col("market_uid")
    )
    skewed = materialize(
        read_table(spark, sample_tables, PRICE_TICK)
        .withColumn("market_uid", hot_key)
        .repartition(8)
    )
    assert "skew=true" in plan_of(
        join(skewed, read_table(spark, sample_tables, MARKET))
    )


def test_hot_key_timelines_are_distributed_across_partitions(spark):
    log = [
        {"request_id": n, "requested_at": NOW, "route": "timeline", "market_uid": "hot"}
        for n in range(2_000)
    ]
    history = frame(
        spark, TREND_SCORE, [score("hot", -hours, 50.0) for hours in range(10)]
    )
    responses = requests.answer_timeline(frame(spark, READ_REQUEST, log), history)
    partition_sizes = [
        count for _, count in rows(responses.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 20_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_profile_sweep_handles_many_profiles(spark):
    profiles = frame(
        spark,
        SCORE_PROFILE,
        [{"profile_name": f"p{n}", **asdict(STANDARD)} for n in range(1_001)],
    )
    markets_and_ticks = frame(spark, MARKET, [market("a")]), frame(
        spark, PRICE_TICK, [tick("a", 0)]
    )
    result = scoring.sweep_profiles(*markets_and_ticks, NOW, profiles)
    assert rows(result.groupBy("rank").count()) == [(1, 1_001)]
