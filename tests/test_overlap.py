"""Concurrent jobs on the same store never lose writes, duplicate rows or restore deleted data."""

import pytest

from oddspulse.plans import scoring
from oddspulse.plans.changes import get_change_feed
from oddspulse.schemas import MARKET, PRICE_TICK
from oddspulse.session import run_concurrently
from oddspulse.sources import folders
from oddspulse.sources.store import Store
from tests.support import NOW, assert_same, at, frame, market, rows, tick

AGED, EXPIRED = -10 * 24, -100 * 24


@pytest.fixture
def meanwhile(spark, store, monkeypatch):
    """Inject a concurrent job after `store` has read and written ticks but before it publishes them."""

    def inject_job(job) -> None:
        original_publish = store.ticks.publish

        def publish_after_job(revision) -> None:
            monkeypatch.setattr(store.ticks, "publish", original_publish)
            job(Store(spark, store.path))
            original_publish(revision)

        monkeypatch.setattr(store.ticks, "publish", publish_after_job)

    Store(spark, store.path).ticks.append(
        frame(spark, PRICE_TICK, [tick("a", hours) for hours in (EXPIRED, AGED, 0)])
    )
    return inject_job


def assert_prices(store: Store, *expected: tuple[float, float]) -> None:
    assert_same(
        rows(store.ticks.read(), "ts", "price"),
        [(at(hours), price) for hours, price in expected],
    )


def test_lock_prevents_lost_updates_across_threads(spark, tmp_path):
    def increment_counter() -> None:
        counter = folders.AtomicJsonFile(spark, str(tmp_path / "counter.json"))
        for _ in range(10):
            with counter.locked():
                counter.set(counter.get(0) + 1)

    run_concurrently(spark, *[increment_counter] * 6)
    assert (tmp_path / "counter.json").read_text() == "60"


def test_non_local_filesystem_uses_lock_file_and_removes_it_on_release(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_is_local", lambda _: False)
    monkeypatch.setattr(folders, "LOCK_PATIENCE", 0.2)
    shared_file = folders.AtomicJsonFile(spark, str(tmp_path / "shared.json"))
    with shared_file.locked(), pytest.raises(
        TimeoutError, match="shared.json.held"
    ), shared_file.locked():
        pass
    assert not list(tmp_path.iterdir())


def test_concurrent_backfills_do_not_duplicate_scores(spark, store, monkeypatch):
    markets = frame(spark, MARKET, [market("a")])
    ticks = frame(spark, PRICE_TICK, [tick("a", -50)])
    original_publish = store.scores.publish

    def publish_after_backfill(revision) -> None:
        monkeypatch.setattr(store.scores, "publish", original_publish)
        scoring.backfill(Store(spark, store.path), markets, ticks, NOW)
        original_publish(revision)

    monkeypatch.setattr(store.scores, "publish", publish_after_backfill)
    scoring.backfill(store, markets, ticks, NOW)
    assert_same(
        rows(store.scores.read(), "run_at", "rank"), [(at(-48), 1), (at(-24), 1)]
    )
