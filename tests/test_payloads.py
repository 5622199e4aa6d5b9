"""Tests for parsing and normalising vendor JSON. The malformed bodies and entries are synthetic."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from oddspulse.functions.time import EPOCH
from oddspulse.operators import monitoring, payloads
from oddspulse.schemas import API_RESPONSE
from tests.support import (
    INF,
    NAN,
    NOW,
    assert_same,
    at,
    candles,
    frame,
    listing,
    millis,
    rows,
)


def check_entries(spark, validate, make_response, cases: list[tuple]) -> None:
    """Assert the validated output for each case, given as (entry, expected values for a subset of columns)."""
    validated = validate(
        frame(spark, API_RESPONSE, [make_response([entry for entry, _ in cases])])
    ).orderBy("pos")
    for row, (_, expected) in zip(validated.toArrow().to_pylist(), cases, strict=True):
        assert_same(
            [(row["pos"], *(row[column] for column in expected))],
            [(row["pos"], *expected.values())],
        )


def test_extracts_entries_only_from_well_formed_bodies(spark):
    with_entry = ['[{"id":1}]', ' [ {"id" : 1} ]\n', '{"markets":[{"id":1}]}']
    with_entry += ['{"markets":[],"m\\u0061rkets":[{"id":1}]}']
    no_entries = [
        "null",
        "3",
        "[]",
        "{}",
        '{"data":[{"id":1}]}',
        '{"markets":"[{}]"}',
        '{"Markets":[{}]}',
        '"[{}]"',
    ]
    invalid = [
        None,
        "",
        " ",
        '[{"id":1}',
        '[{"id":1}] x',
        '[{"id":1}]]',
        '[{"id":1}],0',
        "[{'id':1}]",
        '[{"id":NaN}]',
    ]
    invalid += ['[{"id":1},]', "[] []", "<html>"]
    bodies = with_entry + no_entries + invalid
    validated = payloads.checked_listings(
        frame(spark, API_RESPONSE, [listing(i, 0, b) for i, b in enumerate(bodies)])
    )
    actual = [
        (bodies[i], pos, reason)
        for i, pos, reason in rows(validated, "response_id", "pos", "reason")
    ]
    assert_same(
        actual,
        [(body, 0, None) for body in with_entry]
        + [(body, None, "bad_json") for body in invalid],
    )


def test_handles_http_statuses_and_deduplicates_responses(spark):
    responses = [
        listing(i, 0, [{"id": 1}], status)
        for i, status in enumerate([200, 399, 400, None])
    ]
    responses += [
        candles(i, 0, "1", [{}], status)
        for i, status in enumerate([200, 203, 404, None], 4)
    ]
    responses += [candles(8, 0, "1", {"markets": [{}]}), candles(9, 0, None, [{}])]
    duplicated = frame(spark, API_RESPONSE, responses * 2)
    listings = rows(payloads.checked_listings(duplicated), "response_id", "reason")
    assert_same(listings, [(0, None), (1, None), (2, "http_error"), (3, "http_error")])
    assert_same(
        rows(payloads.checked_candles(duplicated), "response_id", "reason"),
        [(4, None), (9, "missing_id")],
    )


def test_normalises_and_validates_listing_entries(spark):
    defaults = {
        "question": "",
        "category": None,
        "created_at": EPOCH,
        "close_time": None,
        "status": "open",
        "reason": None,
    }
    cases = [
        (
            {"id": "b"},
            {**defaults, "url": "https://poly.example/market/b", "vendor": "poly"},
        ),
        (
            {"id": 7, "question": "", "title": "T"},
            {"market_uid": "poly_7", "question": "T"},
        ),
        (
            {"id": 10**42 + 1, "question": f'"id": {10**42}}}'},
            {"question": f'"id": {10**42}}}'},
        ),
        *(
            ({"id": id_}, {"market_uid": f"poly_{id_}"})
            for id_ in (10**37 + 1, 10**38 + 1, 10**42 + 1, 10**42 + 2)
        ),
        ({"id": 1, "category": ""}, {"category": None}),
        (
            {"id": "", "question": 12, "url": " "},
            {"market_uid": "poly_", "question": "12", "url": " ", "reason": None},
        ),
        (
            {"id": 1, "category": "SOCIÉTÉ ", "status": "OPEN "},
            {"category": "société ", "status": "open "},
        ),
        ({"id": 1, "category": "İ ΟΔΟΣ ẞ 𐐀"}, {"category": "İ ΟΔΟΣ ẞ 𐐀".lower()}),
        (
            {"id": 1, "createdAt": str(millis(0)), "created_at": "junk"},
            {"created_at": NOW, "reason": None},
        ),
        (
            {"id": 1, "created_at": millis(1), "endTime": millis(2)},
            {"created_at": at(1), "close_time": at(2)},
        ),
        (
            {"id": 1, "endDate": "0", "endTime": ""},
            {"close_time": None, "reason": None},
        ),
        (
            {"id": 1, "endDate": 0, "endTime": millis(2)},
            {"close_time": EPOCH, "reason": None},
        ),
        ({"id": 1, "endDate": None, "endTime": millis(2)}, {"reason": "bad_time"}),
        ({"id": 1, "createdAt": None, "created_at": 5}, {"reason": "bad_time"}),
        ({"id": 1, "createdAt": "2024-01-31T00:00:00Z"}, {"reason": "bad_time"}),
        ({"id": None, "createdAt": None}, {"reason": "missing_id"}),
        ({"series": {"id": 1}}, {"reason": "missing_id"}),
        ('{"id": 1}', {"reason": "not_object"}),
        (None, {"reason": "not_object"}),
    ]
    check_entries(
        spark, payloads.checked_listings, lambda body: listing(1, 0, body), cases
    )


def test_normalises_and_validates_candle_entries(spark):
    bad_times = [None, "", "NaN", True, -62135596800001, 253402300800000, "1e999999"]
    bad_numbers = ["", "n/a", "1,204.5", "1d", "inf", "1\n", "0x1p3", True, [1]]
    max_timestamp = datetime.max.replace(tzinfo=UTC)
    cases = [
        ({"t": millis(0), "close": "0.5"}, {"ts": NOW, "price": 0.5}),
        ({"volume": 0}, {"volume_24h": 0.0, "liquidity": None}),
        ({"close": None}, {"ts": EPOCH, "price": None, "reason": None}),
        ({"t": millis(0) + 0.25}, {"ts": NOW + timedelta(microseconds=250)}),
        ({"t": "1.7066592e12"}, {"ts": NOW}),
        ({"t": "0.0006"}, {"ts": EPOCH + timedelta(microseconds=1)}),
        ({"t": "1e-999999999"}, {"ts": EPOCH}),
        ({"t": -62135596800000}, {"ts": datetime.min.replace(tzinfo=UTC)}),
        ({"t": "253402300799999.999"}, {"ts": max_timestamp}),
        *(({"t": t}, {"reason": "bad_time"}) for t in bad_times),
        ({"close": "NaN"}, {"price": NAN}),
        (
            {"volume": "Infinity", "liquidity": "-Infinity"},
            {"volume_24h": INF, "liquidity": -INF},
        ),
        *(({"volume": v}, {"reason": "bad_number"}) for v in bad_numbers),
        ({"t": None, "close": "n/a"}, {"reason": "bad_time"}),
    ]
    check_entries(
        spark, payloads.checked_candles, lambda body: candles(1, 0, "7", body), cases
    )


def test_duplicate_json_key_keeps_last_value(spark):
    responses = frame(
        spark, API_RESPONSE, [listing(1, 0, '[{"id": 1, "ID": null, "id": "two"}]')]
    )
    assert rows(payloads.parse_listed_markets(responses), "market_uid") == [
        ("poly_two",)
    ]
    assert rows(payloads.entries(responses).select(F.size("entry"))) == [(2,)]
    assert_same(
        rows(monitoring.profile_fields(responses), "field", "json_type"),
        [("id", "string"), ("ID", "null")],
    )


def test_parses_multi_megabyte_body_without_truncation(spark):
    body = [
        {"id": i, "question": "Will it happen? " * 5, f"extra{i}": None}
        for i in range(30_000)
    ]
    markets = payloads.parse_listed_markets(
        frame(spark, API_RESPONSE, [listing(1, 0, {"markets": body})])
    )
    assert rows(markets.agg(F.count("*"), F.max_by("market_uid", "pos"))) == [
        (30_000, "poly_29999")
    ]


def test_supports_custom_vendor(spark):
    vendor = payloads.Vendor(
        "ostrel",
        "ost_",
        "https://ostrel.example/",
        "https://ostrel.example/{market_id}/candles",
    )
    responses = frame(
        spark,
        API_RESPONSE,
        [listing(1, -1, [{"id": 7}, {"id": "$1 ?"}]), listing(2, 0, [{"id": "7"}])],
    )
    markets = rows(
        payloads.parse_listed_markets(responses, vendor), "market_uid", "vendor", "url"
    )
    assert ("ost_7", "ostrel", "https://ostrel.example/7") in markets
    expected = [
        ("7", "https://ostrel.example/7/candles", NOW),
        ("$1 ?", "https://ostrel.example/$1 ?/candles", at(-1)),
    ]
    assert_same(rows(payloads.build_candle_urls(responses, vendor)), expected)
