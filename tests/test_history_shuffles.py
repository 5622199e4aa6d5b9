"""Test that historical scoring does not shuffle data that can be derived after the shuffle."""

from pyspark.sql import functions as F

from oddspulse.operators.history import score_grid
from oddspulse.operators.ordered import SLICE_ROWS_SETTING
from oddspulse.operators.ranking import with_rank
from oddspulse.schemas import MARKET, PRICE_TICK
from tests.support import NOW, at, frame, market, tick


def test_score_grid_shuffles_one_row_per_tick(spark, stages_of):
    markets = frame(spark, MARKET, [market("a")])
    ticks = frame(spark, PRICE_TICK, [tick("a", -5 * i) for i in range(100)])
    stages = stages_of(lambda: score_grid(markets, ticks, at(-500), NOW))
    assert max(stage.shuffleWriteRecords() for stage in stages) == 100


def test_ranking_large_runs_has_low_shuffle_overhead(spark, settings, stages_of):
    settings({SLICE_ROWS_SETTING: "5000"})
    columns = (
        "concat('m', id) AS market_uid",
        "timestamp_seconds(id % 4) AS run_at",
        "hash(id) / 7e0 AS trend_score",
    )
    scores = spark.range(100_000).selectExpr(*columns)

    def measure_shuffle_bytes(df) -> int:
        return sum(stage.shuffleWriteBytes() for stage in stages_of(df.toArrow))

    assert measure_shuffle_bytes(with_rank(scores)) < 1.4 * measure_shuffle_bytes(
        scores.repartition(F.col("market_uid"))
    )
