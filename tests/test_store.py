"""Tests for store table reads, writes, compaction and file cleanup."""

import json
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from oddspulse.operators import ordered
from oddspulse.operators.merge import with_update_arrival
from oddspulse.operators.ranking import with_rank
from oddspulse.plans.listings import upsert_markets
from oddspulse.schemas import MARKET_UPDATE, PRICE_TICK, TREND_SCORE
from oddspulse.sources.files import read_table
from oddspulse.sources.scratch import materialize, shared_folder, staged
from oddspulse.sources.store import Store
from tests.support import NOW, at, data_files, frame, market, rows, score, tick, update

UNCONFIGURED_CLUSTER = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def make_ticks(spark, *hours: float, uid: str = "a"):
    return frame(spark, PRICE_TICK, [tick(uid, hour) for hour in hours])


def test_unwritten_table_reads_as_empty(store):
    assert not store.ticks.exists()
    assert store.ticks.read().select(*PRICE_TICK.columns).dtypes == list(
        PRICE_TICK.types.items()
    )
    assert store.ticks.read().isEmpty()


def test_append_rejects_missing_required_column(spark, store):
    with pytest.raises(ValueError, match="ts"):
        store.ticks.append(make_ticks(spark, 0).drop("ts"))


def test_read_range_is_half_open_and_prunes_partitions(spark, store):
    store.ticks.append(make_ticks(spark, -49, -48, -30, -24, -1, 0))
    in_range = store.ticks.read_range(at(-30), NOW)
    assert rows(in_range.orderBy("ts"), "ts") == [(at(-30),), (at(-24),), (at(-1),)]
    assert {path.split("event_date=")[1][:10] for path in in_range.inputFiles()} == {
        "2024-01-29",
        "2024-01-30",
    }


def test_large_date_partition_is_written_by_multiple_tasks(spark, store, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'a' AS market_uid", "timestamp_millis(id) AS ts"
    )
    store.ticks.append(skewed_df)
    assert len(store.ticks.dates()) == 1 and len(data_files(store.path)) >= 4


def test_min_and_max_timestamps_round_trip(spark, store):
    times = [datetime.min.replace(tzinfo=UTC), datetime.max.replace(tzinfo=UTC)]
    store.ticks.append(
        frame(spark, PRICE_TICK, [{"market_uid": "a", "ts": time} for time in times])
    )
    assert store.ticks.dates() == [time.date() for time in times]
    assert rows(store.ticks.read().orderBy("ts"), "ts") == [(time,) for time in times]


def test_repeated_market_upsert_writes_no_data_files(spark, store):
    incoming = with_update_arrival(
        frame(spark, MARKET_UPDATE, [update(1, 0, market("a", category=None))])
    )
    upsert_markets(store.markets, incoming)
    files_before = data_files(store.path)
    upsert_markets(store.markets, incoming)
    assert data_files(store.path) == files_before and store.markets.read().count() == 1


def test_read_and_write_preserve_caller_session_config(spark, sample_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    conf_before = dict(session.conf.getAll)
    Store(session, str(tmp_path)).ticks.append(
        materialize(read_table(session, sample_tables, PRICE_TICK).limit(5))
    )
    assert dict(session.conf.getAll) == conf_before


def test_compaction_sorts_and_compresses_partition_once(spark, store):
    for uid, hours in (("b", [-2, -3]), ("a", [-1, -4, 1])):
        store.ticks.append(make_ticks(spark, *hours, uid=uid))
    old_dates = [at(-1).date()]
    recent_files = store.ticks.read([NOW.date()]).inputFiles()
    store.ticks.compact(old_dates)
    (compacted_path,) = store.ticks.read(old_dates).inputFiles()
    file = pq.ParquetFile(compacted_path.removeprefix("file:"))
    assert rows(file.read(), "market_uid", "ts") == [
        ("a", at(-4)),
        ("a", at(-1)),
        ("b", at(-3)),
        ("b", at(-2)),
    ]
    assert file.metadata.row_group(0).column(0).compression == "ZSTD"
    store.ticks.compact(old_dates)
    assert sorted(store.ticks.read().inputFiles()) == sorted(
        [compacted_path, *recent_files]
    )
    store.ticks.append(make_ticks(spark, -5))
    assert store.ticks.compact_dates() == []


def test_reclaim_deletes_only_files_written_by_same_job(spark, store):
    store.ticks.append(make_ticks(spark, -30, 0))
    files_before = data_files(store.path)
    later_job = Store(spark, store.path)
    later_job.ticks.append(make_ticks(spark, -31))
    later_job.ticks.drop_dates([at(-30).date()])
    later_job.reclaim()
    assert data_files(store.path) == files_before
    assert rows(later_job.ticks.read(), "ts") == [(NOW,)]
    obsolete = [
        location.rpartition("/")[2] for location in later_job.obsolete_locations()
    ]
    assert obsolete == ["event_date=2024-01-29"]


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        folder = staged_df.inputFiles()[0].removeprefix("file:").rpartition("/")[0]
        assert data_files(folder)
    assert not data_files(folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(UNCONFIGURED_CLUSTER)


def test_ranking_requires_shared_folder_regardless_of_input_size(
    spark, monkeypatch, either_plan
):
    monkeypatch.setattr(
        ordered, "shared_folder", lambda _: shared_folder(UNCONFIGURED_CLUSTER)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        with_rank(
            frame(spark, TREND_SCORE, [score(f"m{i}", 0, 50.0) for i in range(20)])
        )
