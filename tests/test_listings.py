"""Relisting an unchanged market only records a confirmation, and stale late-arriving updates are still ignored."""

import random

import pytest

from oddspulse.operators.merge import with_update_arrival
from oddspulse.plans import maintenance
from oddspulse.plans.listings import MARKET_CONFIRMATION, gather_markets, upsert_markets
from oddspulse.schemas import MARKET_REMOVAL, MARKET_UPDATE
from oddspulse.sources.store import Store
from tests.support import NOW, assert_same, at, data_files, frame, market, rows, update


def relist(store: Store, hour: int, *markets: dict) -> None:
    updates = frame(
        store.spark, MARKET_UPDATE, [update(hour, hour, row) for row in markets]
    )
    upsert_markets(store.markets, with_update_arrival(updates))


def confirmed(store: Store) -> list[tuple]:
    return sorted(
        rows(
            store.markets.companion(MARKET_CONFIRMATION)
            .read()
            .select("market_uid", "arrival.id")
        )
    )


@pytest.fixture
def meanwhile(spark, store, monkeypatch):
    """Inject a concurrent job after `store` has read and written markets but before it publishes them."""

    def inject_job(job) -> None:
        original_publish = store.markets.publish

        def publish_after_job(revision) -> None:
            monkeypatch.setattr(store.markets, "publish", original_publish)
            job(Store(spark, store.path))
            original_publish(revision)

        monkeypatch.setattr(store.markets, "publish", publish_after_job)

    return inject_job


def test_late_update_retries_after_concurrent_confirmation(store, meanwhile):
    relist(store, 0, market("a"))
    meanwhile(lambda other_store: relist(other_store, 2, market("a")))
    relist(store, 1, market("a", status="paused"))
    assert rows(store.markets.read(), "status") == [("open",)]


def test_compaction_keeps_one_confirmation_per_market_across_past_days(store):
    for hour in (-80, -60, -30, -10, 1):
        relist(store, hour, market("a"), *[market("b")] * (hour < -40))
        if hour == -30:
            maintenance.compact_old_partitions(store, at(-24))
    maintenance.compact_old_partitions(store, NOW)
    assert confirmed(store) == [("a", -10), ("a", 1), ("b", -60)]
    files_before = data_files(store.path)
    maintenance.compact_old_partitions(store, NOW)
    relist(store, -70, market("a", status="paused"), market("b", status="paused"))
    assert data_files(store.path) == files_before


def test_delete_removes_concurrently_written_confirmation(spark, store, meanwhile):
    relist(store, 0, market("a"), market("b"))
    meanwhile(lambda other_store: relist(other_store, 5, market("a"), market("b")))
    maintenance.delete_markets(
        store, frame(spark, MARKET_REMOVAL, [{"market_uid": "a", "requested_at": NOW}])
    )
    assert confirmed(store) == [("b", 5)] and rows(
        store.markets.read(), "market_uid"
    ) == [("b",)]


def test_small_file_compaction_preserves_concurrently_inserted_market(store, meanwhile):
    for hour, uid in enumerate("abc"):
        relist(store, hour, market(uid))
    gather_markets(store.markets, most_writes=3)
    assert len(store.markets.paths()) == 3
    meanwhile(lambda other_store: relist(other_store, 3, market("d")))
    gather_markets(store.markets, most_writes=2)
    assert len(store.markets.paths()) == 2
    assert_same(rows(store.markets.read(), "market_uid"), [(uid,) for uid in "abcd"])
