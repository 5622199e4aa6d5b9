"""Test that merges write only changed rows and emit each change exactly once."""

import random

import pytest
from oddspulse.plans import changes, ingest, loading
from oddspulse.plans.changes import (
    get_change_feed,
    read_changes_since,
    get_confirmations_table,
)
from oddspulse.schemas import API_RESPONSE, MARKET, TICK_UPDATE
from tests.support import (
    at,
    candles,
    frame,
    listing,
    market,
    millis,
    rows,
    tick,
    update,
)


def test_ingest_counts_rows_during_write(spark, store, monkeypatch):
    # The invalid bodies and entries are synthetic, one per reject reason.
    responses = [
        listing(1, 0, [{"id": "a"}, {}, 7]),
        listing(2, 0, "[]", status=503),
        candles(
            3,
            0,
            "a",
            [
                {"t": millis(0)},
                {"t": millis(-30)},
                {"t": "soon"},
                {"t": 0, "close": "n/a"},
            ],
        ),
        candles(4, 0, "a", "<html>"),
        candles(5, -30, "b", [{"t": millis(0)}]),
    ]
    responses_df = frame(spark, API_RESPONSE, responses)
    monkeypatch.setattr(
        type(responses_df),
        "collect",
        lambda _: pytest.fail("a job ran only to look at rows"),
    )
    reasons = "http_error bad_json not_object missing_id bad_time bad_number unknown_market".split()
    for _ in range(2):
        assert ingest.ingest(store, responses_df) == {
            "markets": 1,
            "ticks": 2,
            **dict.fromkeys(reasons, 1),
        }
        assert store.table(ingest.RESPONSE_REJECT).read().count() == len(reasons)


def test_batch_without_rejects_does_not_create_quarantine_table(spark, store):
    store.markets.overwrite(frame(spark, MARKET, [market("a")]))
    assert loading.apply_tick_updates(
        store, frame(spark, TICK_UPDATE, [update(1, 0, tick("a", 0))])
    ) == {"ticks": 1}
    assert not store.table(loading.TICK_UPDATE_REJECT).exists()
