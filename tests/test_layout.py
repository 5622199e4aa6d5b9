"""Test that bucketing and Bloom filters let single-market operations skip other markets' rows."""

import pytest

from oddspulse.operators.serving import timeline
from oddspulse.plans.maintenance import delete_markets
from oddspulse.schemas import MARKET_REMOVAL, PRICE_TICK
from oddspulse.sources.layout import BUCKETS_SETTING
from tests.support import at, frame, rows, tick


def bucket_folder(file: str) -> str:
    return file[file.index("event_date=") : file.rindex("/")]


def test_rejects_non_power_of_two_bucket_count(spark, store, settings):
    settings({BUCKETS_SETTING: "12"})
    with pytest.raises(ValueError, match="power of two"):
        store.ticks.append(frame(spark, PRICE_TICK, [tick("a", 0)]))


def test_timeline_skips_row_groups_using_bloom_filter(spark, store, settings):
    # Each of the 40 daily runs has 3,000 market ids spanning the target id, so min/max statistics prune no files.
    uid_expr = "concat('m', lpad(id % 3000, 4, '0'), if(id % 3000 = 1500 AND id div 3000 NOT IN (7, 30), 'x', ''))"
    columns = (
        f"{uid_expr} AS market_uid",
        "timestamp_seconds(id div 3000 * 86400) AS run_at",
        "50e0 AS trend_score",
    )
    store.scores.append(spark.range(120_000).selectExpr(*columns))

    def count_scanned_rows() -> int:
        history = store.scores.read_market("m1500")
        assert len(history.collect()) == timeline(history, "m1500").count() == 2
        scan = history._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows() <= 2 * 3_000
    settings({"parquet.filter.bloom.enabled": "false"})
    assert count_scanned_rows() == 120_000
