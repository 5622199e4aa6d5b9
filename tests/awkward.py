"""Small synthetic versions of all input tables, with many ties, nulls, duplicates and invalid values.

The data is skewed so that one market has a third of the ticks, and timestamps fall on the queries' time boundaries.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from oddspulse.functions.time import EPOCH
from oddspulse.schemas import DELTAS, SCORE_PROFILE
from tests.support import (
    INF,
    INPUT_TABLES,
    NAN,
    arrow_table,
    at,
    candles,
    listing,
    market,
    millis,
    update,
)

IDS = ["100000", "7", "A", "a", "é", "￮", "📈", *map(str, range(20, 38))]
UIDS = [f"poly_{vendor_id}" for vendor_id in IDS]
UNKNOWN_UIDS = ["poly_gone", "POLY_7"]
REMOVED_UIDS = [None, *UIDS[:2], *UIDS[:2], "poly_gone"]
CATEGORIES = [
    "politics",
    "politics",
    "politics",
    "sports",
    "Politics",
    "politics ",
    "",
    None,
]
QUESTIONS = [
    "Will Ana win the cup in May?",
    "WILL  ANA WIN\nTHE CUP IN MAY",
    "Will Ana win the cup in May again?",
    "Will Ana win the cup in May again, twice?",
    "Win_the grève 📈 50% \\ 予測",
    "?!",
    "",
]
SEARCH_TERMS = [
    "",
    "%",
    "_",
    "ANA",
    "a",
    "in",
    "win_the",
    "w%cup",
    "50\\%",
    "50\\",
    "\\\\",
    "\\cup",
    "📈",
    "È",
    ".*",
    None,
]
MEASURES = [
    None,
    0.0,
    -0.0,
    NAN,
    INF,
    -INF,
    -3.0,
    200.0,
    200.0,
    1.0,
    2.0,
    8.0,
    16.0,
    50.0,
    1024.0,
    4096.0,
]
PRICES = [None, NAN, INF, 0.0, 1.0, 55.0, 0.125, 0.25, 0.5, 0.5, 0.75]
SCORES = [
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    100.0,
    100.0,
    70.0,
    70.0,
    85.5,
    55.0,
    54.5,
    50.0,
    17.75,
]
EDGE_HOURS = [-4320, -2160, -336, -258, -174, -168, -72, -48, -24, 0]
MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(output_dir: str, seed: int = 0) -> None:
    write_tables(output_dir, _EdgeCaseGenerator(seed).tables())


def write_tables(output_dir: str, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for spec in INPUT_TABLES:
        table = arrow_table(spec, tables.get(spec.name, []))
        without_rank = table.select(
            [column for column in table.column_names if column != "rank"]
        )
        pq.write_table(
            without_rank, f"{output_dir}/{spec.name}.parquet", row_group_size=100
        )


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        ticks = {
            (row["market_uid"], row["ts"]): row
            for row in (self.tick() for _ in range(900))
        }
        run_times = sorted({self.time() for _ in range(30)})
        return {
            "market": [self.market(uid) for uid in UIDS],
            "price_tick": list(ticks.values()),
            "trend_signal": self.run_rows(run_times),
            "trend_score": self.run_rows(run_times),
            "api_response": self.with_copies(
                [self.response(response_id) for response_id in range(120)]
            ),
            "market_update": self.updates([self.market(self.uid()) for _ in range(80)]),
            "tick_update": self.updates([self.tick() for _ in range(200)]),
            "market_removal": [
                {"market_uid": uid, "requested_at": at(0)} for uid in REMOVED_UIDS
            ],
            "read_request": self.with_copies(
                [self.request(request_id) for request_id in range(250)]
            ),
            "score_profile": [
                dict(zip(SCORE_PROFILE.columns, values))
                for values in (
                    ("standard", 0.4, 0.3, 0.2, 0.1, 72.0, 5.0, 0.25, 0.0),
                    ("ageless", 0.5, -0.5, 0.0, 0.0, 1.0, 0.5, 1.0, -1.0),
                    ("no decay", 0.4, 0.3, 0.2, 0.1, 0.0, 5.0, 0.25, 0.0),
                    ("no number", NAN, 0.3, 0.2, 0.1, 72.0, 5.0, 0.25, 0.0),
                )
            ],
        }

    def uid(self) -> str:
        return (
            UIDS[0] if self.random() < 1 / 3 else self.choice(UIDS[:-2] + UNKNOWN_UIDS)
        )

    def time(self):
        if self.random() < 0.02:
            return EPOCH
        if self.random() < 0.2:
            return (
                at(self.choice(EDGE_HOURS)) + self.choice([-1, 0, 0, 1]) * MICROSECOND
            )
        return at(self.randint(-160, 4) / 2)

    def market(self, uid: str) -> dict:
        return market(
            uid,
            vendor=self.choice(["poly", "poly", "ostrel"]),
            question=self.choice(QUESTIONS),
            category=self.choice(CATEGORIES),
            created_at=self.choice(
                [EPOCH, at(-72), at(-72), at(-5), at(30), at(80_000)]
            ),
            close_time=self.choice([None, at(0), at(100)]),
            status=self.choice(["open"] * 12 + ["Open", "closed", None]),
        )

    def tick(self) -> dict:
        return {
            "price": self.choice(PRICES),
            "volume_24h": self.choice(MEASURES),
            "liquidity": self.choice(MEASURES),
            "market_uid": self.uid(),
            "ts": self.time(),
        }

    def run_rows(self, run_times: list) -> list[dict]:
        return [
            {
                "market_uid": uid,
                "run_at": run_at,
                "trend_score": self.choice(SCORES if run_at > at(-24) else SCORES[3:]),
                "category": self.choice(CATEGORIES),
                "price_now": self.choice(PRICES),
                "freshness": self.choice(PRICES),
                **{
                    name: self.choice(
                        [None, 0.0, -0.0, 0.25, -1.0, 5.0, 9.0] * 9 + [NAN, INF]
                    )
                    for name in DELTAS
                },
            }
            for run_at in run_times
            for uid in UIDS + UNKNOWN_UIDS
            if self.random() < 0.8
        ]

    def with_copies(self, records: list[dict]) -> list[dict]:
        return records + self.choices(records, k=len(records) // 5)

    def updates(self, records: list[dict]) -> list[dict]:
        partial_records = [
            {key: value for key, value in record.items() if self.random() > 0.04}
            for record in records
        ]
        return self.with_copies(
            [
                update(update_id, -self.randint(0, 5), row)
                for update_id, row in enumerate(partial_records)
            ]
        )

    def entry(self, fields: dict[str, list]):
        if self.random() < 0.05:
            return self.choice([None, 3, "text", [], {}])
        return {
            key: self.choice(values)
            for key, values in fields.items()
            if self.random() < 0.9
        }

    def response(self, response_id: int) -> dict:
        timestamps = [millis(-hours) for hours in (0, 1, 24, 25, 30)] * 5 + [
            str(millis(-1)),
            millis(-1) + 0.25,
        ]
        timestamps += [None, 0, "", "2024-01-30T00:00:00Z", millis(0) * 1000]
        numbers = [0, 0.5, "0.25", 7, "1e2", None, "NaN", "-Infinity"] * 4 + [
            "",
            "n/a",
            "1,204.5",
            True,
        ]
        hours = -self.choice([60, 48, 24.25, 24, 23.75, 23.5, 1, 0.5])
        status = self.choice([200] * 12 + [203, 404, 503, None])
        if self.random() < 0.1:
            body = self.choice(
                [None, "", "null", "{}", "3", '[{"id": 1}', "<html>", '{"markets": 5}']
            )
            return self.choice(
                [
                    listing(response_id, hours, body, status),
                    candles(response_id, hours, "7", body, status),
                ]
            )
        ids = [IDS[0]] * 8 + IDS[:12] + ["new", "late", None]
        if self.random() < 0.7:
            fields = {
                "t": timestamps,
                "close": numbers,
                "volume": numbers,
                "liquidity": numbers,
            }
            return candles(
                response_id,
                hours,
                self.choice([*ids, "never"]),
                [self.entry(fields) for _ in range(5)],
                status,
            )
        fields = {
            "id": [*ids, 7],
            **dict.fromkeys(("question", "title"), [*QUESTIONS, None, 12]),
            **dict.fromkeys(
                ("createdAt", "created_at", "endDate", "endTime"), timestamps
            ),
            "category": [*CATEGORIES, "SOCIÉTÉ"],
            "status": ["open", "OPEN", "", None, "closed"],
            "url": ["", None, "https://poly.example/x"],
            "series": [{"id": 5}, [1], False],
        }
        entries = [self.entry(fields) for _ in range(3)]
        return listing(
            response_id,
            hours,
            json.dumps(self.choice([entries, {"markets": entries}]), indent=1),
            status,
        )

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_at": self.time(),
            "route": self.choice(
                ["top", "momentum", "timeline", "search"] * 4 + ["health", "Top"]
            ),
            "top_n": self.choice([None, 0, 1, 3, 100, 101]),
            "category": self.choice([*CATEGORIES, None, None]),
            "day_count": self.choice([None, 0, 1, 90, 91]),
            "market_uid": self.choice([None, self.uid(), self.uid()]),
            "search_text": self.choice(SEARCH_TERMS),
        }
