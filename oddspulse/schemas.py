"""Explicit schemas for all input tables and the four core tables. Schemas are never inferred."""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace


class ConstraintError(ValueError):
    """Raised when rows to be written violate a required-column or primary key constraint."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    `time` names the event-time column. A `partitioned` table is partitioned by that column's UTC date, and a
    `bucketed` table also buckets each partition by market. `bloom_filter` lets readers skip files that do not
    contain a given market. `defaults` holds SQL expressions for columns missing from the DataFrame being written.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    time: str | None = None
    partitioned: bool = False
    bucketed: bool = False
    bloom_filter: bool = False
    file_format: str = "parquet"
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.types.items()
        )

    def require_columns(self, columns: Iterable[str]) -> None:
        if missing := set(self.required) - set(columns):
            raise ConstraintError(f"{self.name} requires the columns {sorted(missing)}")

    def plus(self, **types: str) -> "TableSpec":
        """Return a copy of this spec with additional columns."""
        return replace(self, types={**self.types, **types})


DELTAS = ("dvol_24h", "dprice_24h", "dliq_24h")
MEASURES = ("price", "volume_24h", "liquidity")

MARKET = TableSpec(
    "market",
    {
        "market_uid": "string",
        "vendor": "string",
        "question": "string",
        "category": "string",
        "created_at": "timestamp",
        "close_time": "timestamp",
        "url": "string",
        "status": "string",
    },
    key=("market_uid",),
    required=("market_uid", "vendor", "question", "created_at", "url"),
    time="created_at",
    defaults={"status": "'open'"},
)

# Despite its name, volume_24h holds the volume of a single candle.
PRICE_TICK = TableSpec(
    "price_tick",
    {"market_uid": "string", "ts": "timestamp", **dict.fromkeys(MEASURES, "double")},
    key=("market_uid", "ts"),
    required=("market_uid", "ts"),
    time="ts",
    partitioned=True,
    bucketed=True,
)

TREND_SIGNAL = TableSpec(
    "trend_signal",
    {
        "market_uid": "string",
        "run_at": "timestamp",
        **dict.fromkeys(DELTAS, "double"),
        "freshness": "double",
    },
    key=("market_uid", "run_at"),
    required=("market_uid", "run_at"),
    time="run_at",
    partitioned=True,
    bucketed=True,
)

# Files without a rank column are read as unranked runs.
TREND_SCORE = TableSpec(
    "trend_score",
    {
        "market_uid": "string",
        "run_at": "timestamp",
        "trend_score": "double",
        "rank": "int",
        "category": "string",
        "vendor": "string",
        **dict.fromkeys(DELTAS, "double"),
        "price_now": "double",
        "volume_24h_now": "double",
        "liquidity_now": "double",
    },
    key=("market_uid", "run_at"),
    required=("market_uid", "run_at", "trend_score"),
    time="run_at",
    partitioned=True,
    bucketed=True,
    bloom_filter=True,
)

CORE_TABLES = (MARKET, PRICE_TICK, TREND_SIGNAL, TREND_SCORE)

# Stored markets and ticks carry arrival metadata so that an out-of-order update cannot overwrite a newer
# one. Bulk-loaded rows have a null arrival and are treated as older than any update.
ARRIVAL_TYPE = "struct<time: timestamp, id: bigint, pos: int>"
STORED_MARKET = MARKET.plus(first_arrival=ARRIVAL_TYPE, arrival=ARRIVAL_TYPE)
STORED_TICK = PRICE_TICK.plus(arrival=ARRIVAL_TYPE)

FETCH_METADATA_TYPES = {
    "response_id": "bigint",
    "kind": "string",
    "vendor_id": "string",
    "fetched_at": "timestamp",
    "status_code": "int",
}

API_RESPONSE = TableSpec("api_response", {**FETCH_METADATA_TYPES, "body": "string"})

_UPDATE_METADATA_TYPES = {"update_id": "bigint", "received_at": "timestamp"}

MARKET_UPDATE = TableSpec(
    "market_update",
    {**_UPDATE_METADATA_TYPES, **MARKET.types},
    MARKET.key,
    MARKET.required,
)

TICK_UPDATE = TableSpec(
    "tick_update",
    {**_UPDATE_METADATA_TYPES, **PRICE_TICK.types},
    PRICE_TICK.key,
    PRICE_TICK.required,
)

MARKET_REMOVAL = TableSpec(
    "market_removal", {"market_uid": "string", "requested_at": "timestamp"}
)

READ_REQUEST = TableSpec(
    "read_request",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "route": "string",
        "top_n": "int",
        "category": "string",
        "day_count": "int",
        "market_uid": "string",
        "search_text": "string",
    },
)

SCORE_PROFILE = TableSpec(
    "score_profile",
    {
        "profile_name": "string",
        **dict.fromkeys(("w_vol", "w_price", "w_liq", "w_fresh"), "double"),
        **dict.fromkeys(("decay_hours", "ratio_cap", "price_cap", "min_liq"), "double"),
    },
)
