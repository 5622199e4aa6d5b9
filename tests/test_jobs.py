"""Test that batch jobs are idempotent, restartable and incremental."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from oddspulse.functions.score import ScoreProfile
from oddspulse.plans import (
    cycle,
    exports,
    ingest,
    loading,
    maintenance,
    rollups,
    scoring,
)
from oddspulse.schemas import (
    API_RESPONSE,
    CORE_TABLES,
    MARKET,
    MARKET_REMOVAL,
    MARKET_UPDATE,
    PRICE_TICK,
    TICK_UPDATE,
    TREND_SCORE,
)
from oddspulse.sources.store import Store
from tests.support import (
    INF,
    NAN,
    NOW,
    arrow_table,
    assert_same,
    at,
    candles,
    data_files,
    frame,
    listing,
    market,
    millis,
    rows,
    score,
    tick,
    update,
)

# Two days of API responses. The truncated body and the invalid number are synthetic and should be quarantined.
RESPONSES = [
    listing(1, -30, [{"id": "a", "createdAt": millis(-40), "category": "sports"}]),
    candles(
        2,
        -30,
        "a",
        [
            {"t": millis(-31), "close": 0.2, "volume": 10},
            {"t": millis(-32), "close": "n/a"},
        ],
    ),
    candles(3, -30, "b", [{"t": millis(-31), "close": 0.9}]),
    listing(
        4,
        -2,
        [{"id": "a", "createdAt": millis(-2)}, {"id": "b", "createdAt": millis(-2)}],
    ),
    candles(
        5,
        -1,
        "a",
        [
            {"t": millis(-31), "close": 0.3, "volume": 4},
            {"t": millis(-1), "close": 0.5, "volume": 8},
        ],
    ),
    candles(6, -1, "b", [{"t": millis(-1), "close": 0.1}]),
    listing(7, -1, '[{"id": "c"'),
]


def load(store: Store, **tables: list[dict]) -> None:
    specs = {spec.name: spec for spec in CORE_TABLES}
    loading.create_store(
        store,
        {
            name: frame(store.spark, specs[name], records)
            for name, records in tables.items()
        },
    )


def content(store: Store) -> dict[str, list[tuple]]:
    specs = (*CORE_TABLES, ingest.RESPONSE_REJECT)
    return {
        spec.name: rows(store.table(spec).read().orderBy(*spec.key), *spec.columns)
        for spec in specs
    }


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    pq.write_table(
        arrow_table(API_RESPONSE, RESPONSES), landing_dir / "responses.parquet"
    )
    return str(landing_dir)


@pytest.fixture(scope="module")
def after_one_cycle(spark, landing, tmp_path_factory) -> dict[str, list[tuple]]:
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    cycle.run_cycle(store, landing, NOW)
    return content(store)


def test_reload_skips_duplicates_and_preserves_existing_rows(store):
    load(store, market=[market("a")], price_tick=[tick("a", 0, price=0.1)])
    load(
        store,
        market=[market("a")],
        price_tick=[tick("a", 0, price=0.9), tick("a", 1, price=0.2)],
    )
    assert all(store.table(spec).exists() for spec in CORE_TABLES)
    assert store.markets.read().count() == 1
    assert_same(rows(store.ticks.read(), "price"), [(0.1,), (0.2,)])


@pytest.mark.parametrize("ticks", [[tick(None, 0)], [tick("a", 0), tick("a", 0)]])
def test_constraint_violation_aborts_entire_load(store, ticks):
    with pytest.raises(loading.ConstraintError, match="price_tick"):
        load(store, market=[market("a")], price_tick=ticks)
    assert not data_files(store.path)


def test_market_updates_preserve_created_at_and_quarantine_rejects_once(spark, store):
    load(store, market=[market("a")])
    updated_market = market(
        "a", vendor="other", created_at=NOW, category=None, question="New?"
    )
    updates = frame(
        spark,
        MARKET_UPDATE,
        [update(1, 0, updated_market), *[update(2, 1, market("a", url=None))] * 2],
    )
    for _ in range(2):
        loading.apply_market_updates(store, updates)
        actual = rows(
            store.markets.read(), "vendor", "created_at", "category", "question"
        )
        assert actual == [("poly", at(-72), None, "New?")]
        assert rows(
            store.table(loading.MARKET_UPDATE_REJECT).read(), "update_id", "reason"
        ) == [(2, "null_url")]


def test_tick_updates_rewrite_only_affected_partitions(spark, store):
    load(store, market=[market("a")], price_tick=[tick("a", -30), tick("a", 0)])
    unaffected_files = store.ticks.read([at(-30).date()]).inputFiles()
    records = [
        tick("a", 0, price=0.7),
        tick("a", 0, price=None),
        tick("unknown", -30),
        tick(None, -30),
    ]
    updates = frame(
        spark,
        TICK_UPDATE,
        [update(update_id, 0, row) for update_id, row in enumerate(records)],
    )
    for _ in range(2):
        loading.apply_tick_updates(store, updates)
        assert_same(
            rows(store.ticks.read(), "ts", "price"), [(at(-30), 0.5), (NOW, None)]
        )
        reasons = rows(store.table(loading.TICK_UPDATE_REJECT).read(), "reason")
        assert_same(reasons, [("unknown_market",), ("null_market_uid",)])
    assert store.ticks.read([at(-30).date()]).inputFiles() == unaffected_files


def test_cycle_populates_all_tables(after_one_cycle):
    row_counts = {name: len(records) for name, records in after_one_cycle.items()}
    assert row_counts == {
        "market": 2,
        "price_tick": 4,
        "trend_signal": 2,
        "trend_score": 2,
        "response_reject": 2,
    }


def test_subsequent_cycle_parses_only_new_files(store, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landed polls"
    parsed = []
    landing_dir.mkdir()
    monkeypatch.setattr(
        ingest,
        "ingest",
        lambda _, responses, vendor: parsed.append(rows(responses, "response_id")),
    )
    for i in range(2):
        pq.write_table(
            arrow_table(API_RESPONSE, [RESPONSES[i]]), landing_dir / f"{i}.parquet"
        )
        cycle.run_cycle(store, str(landing_dir), at(i))
    cycle.run_cycle(store, str(landing_dir), at(2))
    assert parsed == [[(1,)], [(2,)]]


def test_rescoring_updates_score_but_preserves_signal_and_category(spark, store):
    load(
        store,
        market=[market("a")],
        price_tick=[tick("a", -30), tick("a", -1)],
        trend_score=[score("left", 0, 99.0)],
    )
    scoring.score_store(store, NOW)
    store.markets.overwrite(frame(spark, MARKET, [market("a", category="politics")]))
    store.ticks.append(frame(spark, PRICE_TICK, [tick("a", 0, volume=60.0)]))
    scoring.score_store(store, NOW)
    assert rows(store.signals.read(), "dvol_24h") == [(0.0,)]
    expected = [("a", 1, "sports", 5.0), ("left", 2, None, None)]
    assert_same(
        rows(store.scores.read(), "market_uid", "rank", "category", "dvol_24h"),
        expected,
    )


def test_liquidity_threshold_filters_signals_and_scores(store):
    load(
        store,
        market=[market("deep"), market("thin")],
        price_tick=[tick("deep", 0), tick("thin", 0, liquidity=99.0)],
    )
    scoring.score_store(store, NOW, ScoreProfile(min_liq=100))
    assert (
        rows(store.signals.read(), "market_uid")
        == rows(store.scores.read(), "market_uid")
        == [("deep",)]
    )


def test_backfill_is_idempotent(store):
    load(
        store,
        market=[market("a")],
        price_tick=[tick("a", -80)],
        trend_score=[score("a", -40, 1.0)],
    )
    for _ in range(2):
        scoring.backfill(store, store.markets.read(), store.ticks.read(), NOW)
        assert_same(
            rows(store.scores.read(), "run_at", "rank"),
            [(at(-72), 1), (at(-40), None), (at(-24), 1)],
        )
        assert store.signals.read().count() == 2


@pytest.mark.parametrize(
    ("hours", "first", "last"), [(0, 24, 29), (0.5, 25, 29), (1, 25, 30), (12, 25, 30)]
)
def test_refresh_window_includes_only_complete_finalized_days(hours, first, last):
    assert [day.day for day in rollups.get_refresh_dates(at(hours))] == list(
        range(first, last + 1)
    )


def test_refresh_reaggregates_recent_days_and_preserves_older_days(spark, store):
    scores = [
        score("a", -200, 10.0),
        score("a", -100, 20.0),
        score("gone", -50, 30.0),
        score("a", -1, 40.0),
    ]
    load(store, market=[market("a"), market("gone")], trend_score=scores)
    rollups.refresh_rollups(store, NOW)
    store.markets.overwrite(frame(spark, MARKET, [market("a", category="politics")]))
    rollups.refresh_rollups(store, NOW)
    daily = rows(
        store.table(rollups.CATEGORY_DAILY).read(), "category", "avg_trend_score"
    )
    assert_same(daily, [("sports", 10.0), ("politics", 20.0)])


def uids(file: str) -> list[str]:
    return pq.ParquetFile(file).read()["market_uid"].to_pylist()


def test_export_round_trips_special_values_and_overwrites_previous_export(spark, store):
    question = 'He said "oui"\r\n \\ 📈'
    markets = frame(
        spark,
        MARKET,
        [market("a", question=question, category=None, created_at=at(1e-9))],
    )
    for value in (1.0, NAN):
        scores = frame(
            spark, TREND_SCORE, [score("a", 0, value, dvol_24h=INF, dliq_24h=-INF)]
        )
        table = exports.export_ranking(store, scores, markets)
    records = exports.read_records(table, exports.RANKING)
    actual = rows(
        records, "market", "created_at", "trend_score", "dvol_24h", "dliq_24h"
    )
    assert_same(actual, [(question, at(1e-9), NAN, INF, -INF)])
    (line,) = (
        line
        for file in data_files(table.path)
        for line in Path(file).read_bytes().splitlines()
    )
    assert list(json.loads(line)) == exports.RANKING.columns


def export_again(store: Store) -> list[str]:
    return exports.export_ranking(
        store, store.scores.read(), store.markets.read()
    ).obsolete_locations()


DOWNSTREAM_JOBS = {
    "retention": lambda store: maintenance.apply_retention(store, NOW),
    "compaction": lambda store: maintenance.compact_old_partitions(store, NOW),
    "maintenance": lambda store: maintenance.run_maintenance(store, NOW),
    "deletion": lambda store: maintenance.delete_markets(
        store, frame(store.spark, MARKET_REMOVAL, [market("a")])
    ),
    "export": export_again,
}


@pytest.mark.parametrize("job", DOWNSTREAM_JOBS)
def test_downstream_job_returns_exactly_the_obsolete_paths(spark, store, job):
    ticks = [tick("a", -91 * 24), tick("a", -8 * 24), tick("b", -8 * 24), tick("b", 0)]
    load(
        store,
        market=[market("a"), market("b")],
        price_tick=ticks,
        trend_score=[score("b", 0, 1.0)],
    )
    exports.export_ranking(store, store.scores.read(), store.markets.read())
    files_before = data_files(store.path)
    obsolete_paths = DOWNSTREAM_JOBS[job](Store(spark, store.path))

    def list_files_under(locations) -> set[str]:
        return {
            file for file in data_files(store.path) if file.startswith(tuple(locations))
        }

    manifests = Path(store.path).glob("*/_current.json")
    current_paths = [
        f"{file.parent}/{path}"
        for file in manifests
        for path in json.loads(file.read_text())["paths"]
    ]
    assert obsolete_paths and files_before <= data_files(store.path)
    assert list_files_under(obsolete_paths) == data_files(
        store.path
    ) - list_files_under(current_paths)


def test_missing_status_column_defaults_to_open_and_explicit_null_is_preserved(
    spark, store
):
    batches = [
        frame(spark, MARKET, [market("null", status=None)]),
        frame(spark, MARKET, [market("absent")]).select(
            "url", "created_at", "question", "vendor", "market_uid"
        ),
    ]
    for batch in [*batches, batches[1]]:
        loading.load_markets(store, batch)
    actual = rows(store.markets.read(), "market_uid", "status", "category")
    assert_same(actual, [("null", None, "sports"), ("absent", "open", None)])
    with pytest.raises(loading.ConstraintError, match="url"):
        loading.load_markets(store, batches[0].drop("url"))


def test_momentum_includes_latest_run_without_rescanning_finalized_days(store):
    load(
        store,
        market=[market("a")],
        trend_score=[score("a", -30, 10.0), score("a", -1, 20.0)],
    )
    rollups.refresh_rollups(store, NOW)
    store.scores.drop_dates([at(-30).date()])
    load(store, trend_score=[score("a", 0, 60.0)])
    files_before = data_files(store.path)
    actual = rows(
        rollups.read_category_momentum(store, NOW.date()), "date", "momentum_7d"
    )
    assert actual == [(NOW.date(), 30.0), (at(-1).date(), 15.0), (at(-30).date(), 10.0)]
    assert data_files(store.path) == files_before
    with pytest.raises(ValueError, match="between 1 and 90"):
        rollups.read_category_momentum(store, NOW.date(), days=91)
