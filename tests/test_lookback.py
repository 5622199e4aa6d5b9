"""Scoring from the persisted latest ticks matches a full tick scan, regardless of changes to the store."""

from datetime import date

import pytest

from oddspulse.operators.scoring import get_scoring_ticks, get_latest_ticks
from oddspulse.plans import loading, maintenance
from oddspulse.plans.lookback import refresh_quotes, read_ticks_for_run
from oddspulse.schemas import MARKET, MARKET_REMOVAL, PRICE_TICK, TICK_UPDATE
from oddspulse.sources.store import Store
from tests.support import NOW, assert_same, at, frame, market, rows, tick, update

TICK_HOURS_BY_MARKET = {
    "busy": [-2200, -500, -100, -30, -20, -1, 30],
    "woken": [-500, -300, -2],
    "quiet": [-400],
    "ancient": [-2200],
}


@pytest.fixture
def filled(spark, store) -> Store:
    store.markets.overwrite(frame(spark, MARKET, map(market, TICK_HOURS_BY_MARKET)))
    store.ticks.overwrite(
        frame(
            spark,
            PRICE_TICK,
            [
                tick(uid, hour)
                for uid in TICK_HOURS_BY_MARKET
                for hour in TICK_HOURS_BY_MARKET[uid]
            ],
        )
    )
    return store


def assert_lookback_matches_full_scan(store: Store, now=NOW) -> None:
    assert_same(
        rows(get_scoring_ticks(read_ticks_for_run(store, now), now)),
        rows(get_scoring_ticks(store.ticks.read(), now)),
    )


def apply_tick_corrections(store: Store, *ticks: dict) -> None:
    loading.apply_tick_updates(
        store,
        frame(
            store.spark, TICK_UPDATE, [update(i, 0, row) for i, row in enumerate(ticks)]
        ),
    )


def test_matches_full_scan_after_corrections_maintenance_and_deletion(spark, filled):
    assert_lookback_matches_full_scan(filled)
    apply_tick_corrections(
        filled, tick("woken", -300, price=None), tick("quiet", -350), tick("busy", -600)
    )
    assert_lookback_matches_full_scan(filled)
    maintenance.run_maintenance(filled, NOW)
    assert_lookback_matches_full_scan(filled)
    maintenance.delete_markets(
        filled, frame(spark, MARKET_REMOVAL, [{"market_uid": "quiet"}])
    )
    assert_lookback_matches_full_scan(filled)


def test_matches_full_scan_for_out_of_order_run_times(filled):
    for hours in (0, 50, -290, -3000, 0):
        assert_lookback_matches_full_scan(filled, at(hours))
