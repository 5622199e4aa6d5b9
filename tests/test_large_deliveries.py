"""Test that per-task sort and shuffle volume in a merge does not grow with store size or batch size."""

import pytest

from oddspulse.operators import joins
from oddspulse.operators.merge import with_update_arrival
from oddspulse.operators.payloads import DEFAULT_VENDOR
from oddspulse.plans import changes, ingest
from oddspulse.schemas import API_RESPONSE
from oddspulse.session import LISTING_TASKS_SETTING, SMALL_PARTITION_SETTINGS
from oddspulse.sources.layout import BUCKETS_SETTING
from tests.support import assert_same, candles, frame, listing, millis, rows


def ingest_hot_and_unknown(spark, store):
    payload = [{"t": millis(-hour)} for hour in range(3)]
    batch = [
        listing(1, 0, [{"id": "hot"}]),
        candles(2, 0, "hot", payload),
        candles(3, 0, "unknown", payload[:2]),
    ]
    _, result = ingest.store_parsed(
        store,
        *ingest.parse_responses(frame(spark, API_RESPONSE, batch), DEFAULT_VENDOR),
    )
    assert result.counts("ticks") == {"ticks": 3, "unknown_market": 2}
    assert_same(rows(store.ticks.read(), "market_uid"), [("poly_hot",)] * 3)
    return result.rows


def test_candles_are_not_shuffled_by_market_when_markets_exceed_broadcast_threshold(
    spark, store, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ingest_hot_and_unknown(spark, store).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_candles_are_not_sorted_when_unknown_markets_exceed_broadcast_limit(
    spark, store, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 0)
    ingest_hot_and_unknown(spark, store).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def ticks(spark, ids: range, price: float, sent: int = 0):
    """Build one tick per id, spread over two dates, with `sent` as the arrival time in epoch seconds."""
    key = (
        "concat('m', id % 101) AS market_uid",
        "timestamp_seconds(id % 2 * 86400 + id div 2) AS ts",
    )
    values = f"double({price}) AS price", "1e0 AS volume_24h", "1e0 AS liquidity"
    metadata = "id AS update_id", f"timestamp_seconds({sent}) AS received_at"
    return with_update_arrival(
        spark.range(ids.start, ids.stop, ids.step).selectExpr(*key, *values, *metadata)
    )


@pytest.fixture
def large_merges(monkeypatch):
    monkeypatch.setattr(changes, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(changes, "ROWS_PER_TASK", 100)


@pytest.mark.parametrize(
    "count, most_passing", [(1_000, 1_500), (1, 20_000)], ids=["roomy", "overfull"]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, count, most_passing
):
    candidates, unmatched = (
        set(rows(df))
        for df in joins.split_by_bloom_filter(
            spark.range(20_000), spark.range(1_000), ["id"], count
        )
    )
    assert (
        set(rows(spark.range(1_000))) <= candidates and len(candidates) <= most_passing
    )
    assert len(candidates) + len(unmatched) == len(candidates | unmatched) == 20_000


def test_large_upsert_joins_only_candidate_ticks_in_small_tasks(
    spark, store, large_merges, stages_of
):
    store.ticks.append(ticks(spark, range(60_000), 0.5))
    stages = stages_of(
        lambda: changes.upsert_ticks(store.ticks, ticks(spark, range(3_000), 0.5))
    )
    join_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert (
        6_000 <= join_stage.shuffleReadRecords() < 7_000 and join_stage.numTasks() >= 30
    )


def test_large_upsert_keeps_latest_version_even_if_it_changed_no_values(
    spark, store, large_merges
):
    store.ticks.append(ticks(spark, range(1_000), 0.5))
    changes.upsert_ticks(store.ticks, ticks(spark, range(800, 900), 0.5, sent=9))
    versions = ticks(spark, range(700, 1_100), 0.7, sent=2).union(
        ticks(spark, range(600, 1_100), 0.6, sent=1)
    )
    changes.upsert_ticks(store.ticks, versions)
    assert_same(
        rows(store.ticks.read().groupBy("price").count()),
        [(0.5, 700), (0.6, 100), (0.7, 300)],
    )
    change_feed = changes.get_change_feed(store.ticks).read()
    assert_same(
        rows(change_feed.groupBy("change_type").count()),
        [("insert", 100), ("update", 300)],
    )


@pytest.mark.parametrize("most_broadcast", [1_000, 0], ids=["few", "many"])
def test_corrections_avoid_shuffling_unchanged_rows(
    spark, store, settings, monkeypatch, stages_of, most_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKETS_SETTING: "4"})
    monkeypatch.setattr(changes, "BROADCAST_CORRECTIONS", most_broadcast)
    # Undersize the Bloom filter so that it produces a few hundred false positives.
    monkeypatch.setattr(joins, "KEYS_PER_WORD", 8)
    store.ticks.append(ticks(spark, range(20_000), 0.5))
    stages = stages_of(
        lambda: changes.upsert_ticks(store.ticks, ticks(spark, range(200), 0.6, sent=1))
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5_000
    assert_same(
        rows(store.ticks.read().groupBy("price").count()), [(0.5, 19_800), (0.6, 200)]
    )
    assert len(store.ticks.read().inputFiles()) == 2 * 2 * 4
    assert store.ticks.read_market("m0").count() == 199


def test_small_partitions_are_written_in_parallel_and_listed_with_few_tasks(
    spark, store, settings, stages_of
):
    spark_defaults = {
        LISTING_TASKS_SETTING: "10000",
        **dict.fromkeys(SMALL_PARTITION_SETTINGS, "1m"),
    }
    settings(
        {
            **spark_defaults,
            BUCKETS_SETTING: "32",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "32",
        }
    )
    cores = spark.sparkContext.defaultParallelism
    write_stages = stages_of(
        lambda: store.ticks.append(ticks(spark, range(20_000), 0.5))
    )
    assert sum(
        stage.numTasks() for stage in write_stages if stage.outputRecords()
    ) >= min(2, cores)
    assert (
        0 < sum(stage.numTasks() for stage in stages_of(store.ticks.read)) <= 2 * cores
    )
    assert {name: spark.conf.get(name) for name in spark_defaults} == spark_defaults


def test_upsert_limits_files_rewritten_per_task(spark, store, settings, stages_of):
    settings({BUCKETS_SETTING: "16", "spark.sql.files.minPartitionNum": "1"})
    store.ticks.append(ticks(spark, range(2_000), 0.5))
    stages = stages_of(
        lambda: changes.upsert_ticks(store.ticks, ticks(spark, range(202), 0.6, sent=1))
    )
    assert max(stages, key=lambda stage: stage.outputRecords()).numTasks() >= 2 * 16 / 4
