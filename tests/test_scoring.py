"""Tests for trend scoring against hand-calculated values, and for the serving queries built on the scores."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from oddspulse.functions.score import ScoreProfile
from oddspulse.functions.time import timestamp_literal
from oddspulse.operators import history, rollups, scoring, serving
from oddspulse.schemas import MARKET, PRICE_TICK, TREND_SCORE
from tests.support import (
    INF,
    NAN,
    NOW,
    assert_same,
    at,
    frame,
    market,
    rows,
    score,
    tick,
)

# Per market: its category, its age in hours, and its ticks as (hours from now, price, volume, liquidity).
CASES = {
    "cap": ("crypto", 48, [(-25, 0.2, 10, 100), (-1, 0.7, 100, 1000)]),
    "tie": ("sports", 720, [(-25, 0.5, 100, 500), (-1, 0.5, 400, 500)]),
    "gap": ("politics", 72, [(-60, 0.5, 50, 100), (-1, None, 100, None)]),
    "up": (
        "politics",
        72,
        [
            (-30, 0.1, 1, 1),
            (-24, 0.4, 100, 1000),
            (-23, 0.9, 9, 9),
            (-1, 0.5, 150, 1200),
        ],
    ),
    "future": ("crypto", -72, [(-25, 0.5, 10, 100), (1, 0.6, 10, 100)]),
    "new": (None, 12, [(-1, 0.6, 50, None)]),
    "stale": ("sports", 144, [(-48, 0.3, 20, 300)]),
    "zero": ("crypto", 72, [(-25, 0.5, 100, 0), (-1, 0.3, 0, 200)]),
    "down": ("politics", 7200, [(-25, 0.9, 1000, 1000), (-1, 0.4, 10, 10)]),
}


@pytest.fixture(scope="module")
def markets(spark):
    scored = [
        market(uid, category=category, created_at=at(-age))
        for uid, (category, age, _) in CASES.items()
    ]
    return frame(
        spark, MARKET, [*scored, market("closed", status="closed"), market("silent")]
    )


@pytest.fixture(scope="module")
def ticks(spark):
    scored = [
        tick(uid, *values) for uid, (_, _, series) in CASES.items() for values in series
    ]
    return frame(spark, PRICE_TICK, [*scored, tick("closed", -1), tick("unknown", -1)])


def test_signals_and_scores(markets, ticks):
    run = scoring.score_run(markets, ticks, NOW)
    expected = [
        ("cap", 9.0, 0.5, 9.0, 0.513417, 100.0),
        ("tie", 3.0, 0.0, 0.0, 0.000045, 100.0),
        ("gap", 1.0, None, None, 0.367879, 71.839397),
        ("up", 0.5, 0.1, 0.2, 0.367879, 65.339397),
        ("future", 0.0, 0.1, 0.0, 2.718282, 65.091409),
        ("new", None, None, None, 0.846482, 54.232409),
        ("stale", 0.0, 0.0, 0.0, 0.135335, 50.676676),
        ("zero", None, -0.2, None, 0.367879, 48.839397),
        ("down", -0.99, -0.5, -0.99, 0.0, 17.75),
    ]
    columns = (
        "market_uid",
        "dvol_24h",
        "dprice_24h",
        "dliq_24h",
        "freshness",
        "trend_score",
    )
    assert_same(rows(run, *columns), expected, tolerance=1e-6)
    assert rows(scoring.ranked_scores(run).orderBy("rank"), "market_uid") == [
        (uid,) for uid in CASES
    ]


def test_non_finite_change_is_scored_as_zero_instead_of_capped(spark):
    volumes = {"nan": NAN, "infinite": INF}
    series = [
        row
        for uid, volume in volumes.items()
        for row in (tick(uid, -30), tick(uid, -1, volume=volume))
    ]
    run = scoring.score_run(
        frame(spark, MARKET, map(market, volumes)),
        frame(spark, PRICE_TICK, series),
        NOW,
    )
    assert_same(
        rows(run, "dvol_24h", "trend_score"),
        [(NAN, 51.839397), (INF, 51.839397)],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    ("min_liq", "dropped"), [(0, ""), (-1, "gap new"), (200, "gap new future down")]
)
def test_min_liquidity_filter(markets, ticks, min_liq, dropped):
    run = scoring.score_run(markets, ticks, NOW, ScoreProfile(min_liq=min_liq))
    assert {uid for (uid,) in rows(run, "market_uid")} == set(CASES) - set(
        dropped.split()
    )


def test_score_grid_matches_individual_runs(markets, ticks):
    times = [at(hours) for hours in range(-26, 10, 7)]
    grid_df = history.score_grid(markets, ticks, times[0], at(10), timedelta(hours=7))
    runs = [
        scoring.score_run(
            markets, ticks.filter(F.col("ts") <= timestamp_literal(time)), time
        )
        for time in times
    ]
    assert_same(rows(grid_df), [row for run in runs for row in rows(run)], tolerance=0)


@pytest.mark.parametrize(
    ("category", "expected"), [(None, [1, 2]), ("politics", [3, 4]), ("Politics", [])]
)
def test_top_trends_keep_their_overall_ranks(markets, ticks, category, expected):
    top = serving.top_trends(
        scoring.score_run(markets, ticks, NOW), markets, 2, category
    )
    assert rows(top, "rank") == [(rank,) for rank in expected]


def test_stored_ranks_are_served_unchanged(spark, markets):
    scores_with_rank_gaps = frame(
        spark,
        TREND_SCORE,
        [score("up", 0, 80.0, rank=2), score("down", 0, 20.0, rank=5)],
    )
    for query in (serving.top_trends, serving.current_ranking):
        assert_same(
            rows(query(scores_with_rank_gaps, markets), "market_uid", "rank"),
            [("up", 2), ("down", 5)],
        )


def test_momentum_skips_missing_days_and_sorts_newest_first(spark):
    by_days_ago = {30: 40.0, 24: 60.0, 23: 80.0}
    scores = frame(
        spark,
        TREND_SCORE,
        [score("a", -24 * days, value) for days, value in by_days_ago.items()],
    )
    index = rollups.category_index(
        rollups.category_daily(scores, frame(spark, MARKET, [market("a")]))
    )
    assert rows(
        serving.get_category_momentum(index, date(2024, 1, 8), 7), "momentum_7d"
    ) == [(70.0,), (50.0,), (40.0,)]
    assert rows(
        serving.get_category_momentum(index, date(2024, 1, 8), 6), "momentum_7d"
    ) == [(70.0,), (50.0,)]


def test_timeline_sorts_oldest_run_first(spark):
    records = [
        score("a", 0, 3.0),
        score("a", -2, 1.0),
        score("A", -1, 9.0),
        score("a", -1, 2.0),
    ]
    scores = frame(spark, TREND_SCORE, records)
    assert rows(serving.timeline(scores, "a"), "trend_score") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_invalid_parameters_raise_value_error(markets, ticks):
    calls = [
        lambda: serving.top_trends(ticks, markets, 0),
        lambda: serving.top_trends(ticks, markets, 101),
        lambda: serving.get_category_momentum(markets, NOW.date(), 0),
        lambda: serving.get_category_momentum(markets, NOW.date(), 91),
        lambda: serving.timeline(ticks, None),
        lambda: serving.search_markets(markets, None),
        lambda: history.score_grid(markets, ticks, NOW, at(-1)),
        lambda: history.score_grid(markets, ticks, NOW, at(1), timedelta(0)),
    ]
    for call in calls:
        with pytest.raises(ValueError):
            call()
