"""Sparse corrections across many dates write few files, and unaffected ticks are copied unchanged."""

from collections import Counter
from datetime import date
from math import nan

import pytest

from oddspulse.plans.changes import (
    get_change_feed,
    get_confirmations_table,
    upsert_ticks,
)
from oddspulse.plans.loading import create_store
from oddspulse.schemas import PRICE_TICK
from oddspulse.sources import file_copies, layout
from oddspulse.sources.layout import date_of
from oddspulse.sources.store import scratch_copy
from tests.support import assert_same, at, frame, rows, tick
from tests.test_large_deliveries import ticks


@pytest.fixture
def cluster_buckets(monkeypatch):
    monkeypatch.setattr(layout, "LOCAL_BUCKETS", layout.CLUSTER_BUCKETS)


@pytest.fixture(params=["copied by Arrow", "out of Arrow's reach"])
def either_rewrite(request, monkeypatch):
    monkeypatch.setattr(file_copies, "LEAST_BYTES", 0)
    monkeypatch.setattr(file_copies, "BATCH_ROWS", 2)
    if request.param == "out of Arrow's reach":
        monkeypatch.setattr(file_copies, "is_reachable", lambda path: False)


def test_unchanged_rows_in_large_files_bypass_spark_writer(spark, store, stages_of):
    measures = "rand(1) AS price", "rand(2) AS volume_24h", "rand(3) AS liquidity"
    store.ticks.append(
        ticks(spark, range(600_000), 0.5).selectExpr(*PRICE_TICK.key, *measures)
    )
    before = store.ticks.read()
    corrections = ticks(spark, range(0, 600_000, 6_001), 2.0, sent=1)
    stages = stages_of(lambda: upsert_ticks(store.ticks, corrections))
    assert sum(stage.outputRecords() for stage in stages) < 1_000
    expected = before.join(corrections, list(PRICE_TICK.key), "anti").union(
        corrections.select(*before.columns)
    )
    assert (
        store.ticks.read().count() == 600_000
        and expected.exceptAll(store.ticks.read()).isEmpty()
    )


def test_small_batch_adds_one_file_per_date_partition(spark, store, cluster_buckets):
    for sent in (0, 1):
        upsert_ticks(store.ticks, ticks(spark, range(400), 0.5, sent))
    assert (
        len(store.ticks.read().inputFiles())
        == len(get_confirmations_table(store.ticks).read().inputFiles())
        == 2
    )


def test_date_partitions_are_bucketed_by_size_and_upsert_preserves_bucketing(
    spark, store, tmp_path, monkeypatch, cluster_buckets, either_rewrite
):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", 20)
    day_expr = "CASE WHEN id < 39 THEN 0 WHEN id < 139 THEN 1 ELSE 2 END"
    source_df = (
        ticks(spark, range(1_000), 0.5).withColumnRenamed("update_id", "id").drop("ts")
    )
    source_df = source_df.selectExpr(
        "*", f"timestamp_seconds({day_expr} * 86400 + id) AS ts"
    )
    source_df.select(*PRICE_TICK.columns).write.parquet(
        str(tmp_path / "price_tick.parquet")
    )
    create_store(store, {PRICE_TICK.name: source_df.select(*PRICE_TICK.columns)})
    bucket_counts = Counter(
        {date(1970, 1, 1): 1, date(1970, 1, 2): 4, date(1970, 1, 3): 16}
    )
    for table in (store.ticks, scratch_copy(spark, str(tmp_path), PRICE_TICK).ticks):
        assert Counter(map(date_of, table.paths())) == bucket_counts

    upsert_ticks(store.ticks, source_df.filter("id % 2 = 1").replace(0.5, 0.6, "price"))
    folders = {file.rpartition("/")[0] for file in store.ticks.read().inputFiles()}
    assert sorted(Counter(folder.split("/")[-3] for folder in folders).values()) == [
        1 + 2 + 16,
        bucket_counts.total(),
    ]
    assert_same(
        rows(store.ticks.read_market("m7").groupBy("price").count()),
        [(0.5, 5), (0.6, 5)],
    )
