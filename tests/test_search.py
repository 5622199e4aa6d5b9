"""Tests for search pattern matching, for single searches and batches of search requests."""

import pytest

from oddspulse.operators.requests import MAX_BROADCAST_BYTES, answer_search
from oddspulse.operators.serving import search_markets
from oddspulse.schemas import MARKET, READ_REQUEST
from tests.support import NOW, assert_same, at, frame, market, rows

QUESTIONS = [
    "AB",
    "axb",
    "a\nb",
    "50% up",
    "up 50%",
    "a\\b",
    "GRÈVE 📈!",
    "a.*b",
    "\\E\\Q",
    "",
    "z" * 5000,
]
EXPECTED_MATCHES = {
    "": QUESTIONS,
    "%%": QUESTIONS,
    "_______": ["GRÈVE 📈!", "z" * 5000],
    "a_b": ["axb", "a\nb", "a\\b"],
    "a\\b": ["AB"],
    "a\\\\b": ["a\\b"],
    "50\\%": ["50% up", "up 50%"],
    "50\\": ["up 50%"],
    "grève _!": ["GRÈVE 📈!"],
    "📈": ["GRÈVE 📈!"],
    "greve": [],
    ".*": ["a.*b"],
    "\\\\E\\\\Q": ["\\E\\Q"],
    "z%" * 30 + "y": [],
}


@pytest.fixture(scope="module")
def markets(spark):
    return frame(
        spark, MARKET, [market(question, question=question) for question in QUESTIONS]
    )


def test_single_searches(markets):
    for search_text, expected in EXPECTED_MATCHES.items():
        assert rows(search_markets(markets, search_text), "market") == [
            (q,) for q in sorted(expected)
        ], search_text


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_batch_search_requests(spark, markets, max_broadcast_bytes):
    texts = list(EXPECTED_MATCHES)
    log = [
        {"request_id": i, "requested_at": NOW, "route": "search", "search_text": t}
        for i, t in enumerate(texts)
    ]
    results = answer_search(
        frame(spark, READ_REQUEST, log * 2), markets, max_broadcast_bytes
    )
    expected = [
        (i, pos, q)
        for i, text in enumerate(texts)
        for pos, q in enumerate(sorted(EXPECTED_MATCHES[text]), 1)
    ]
    assert_same(rows(results, "request_id", "pos", "market_uid"), expected)


def test_search_returns_fifty_newest_markets(spark):
    df = frame(
        spark,
        MARKET,
        [
            market(f"m{age:02}", created_at=at(-(age // 3)))
            for age in reversed(range(60))
        ],
    )
    assert rows(search_markets(df, "WILL"), "market_uid") == [
        (f"m{age:02}",) for age in range(50)
    ]
