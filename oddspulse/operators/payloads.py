"""Parse raw vendor responses into market rows, tick rows and rejects.

An invalid response or entry never fails a job. It is tagged with a `reason`, and rows without one are accepted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.evaluation import prevent_inlining
from oddspulse.functions.parsing import (
    parse_epoch_millis,
    null_if_empty,
    number,
    with_parsed_json,
)
from oddspulse.schemas import MARKET, PRICE_TICK

LISTING = "markets"
CANDLES = "candles"
LINEAGE_COLUMNS = ("response_id", "pos", "fetched_at")
FETCH_ORDER = ("fetched_at", "response_id", "pos")
REJECT_REASONS = (
    "http_error",
    "bad_json",
    "not_object",
    "missing_id",
    "bad_time",
    "bad_number",
)

# Maps each tick measure to its source field in the candle payload.
CANDLE_FIELDS = {"price": "close", "volume_24h": "volume", "liquidity": "liquidity"}

DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
# Spark rounds a JSON number of more than 38 digits to a double, which would make distinct ids collide.
LONG_NUMERIC_ID = r'("id"\s*+:\s*+)(-?[1-9][0-9]{38,}+)(?=\s*+[,}])'


@dataclass(frozen=True)
class Vendor:
    """Market id and URL configuration for the polled vendor."""

    name: str = "poly"
    id_prefix: str = "poly_"
    market_url_base: str = "https://poly.example/market/"
    candle_url_template: str = (
        "https://api.poly.example/markets/{market_id}/candlesticks?interval=1h&limit=48"
    )

    def market_uid(self, vendor_id: Column) -> Column:
        return F.concat(F.lit(self.id_prefix), vendor_id)


DEFAULT_VENDOR = Vendor()


def entries(responses: DataFrame, value_type: str = "string") -> DataFrame:
    """Explode valid responses into one row per array element. `entry` is a field map, or null for a non-object."""
    return (
        _unpack_responses(responses, value_type)
        .filter(F.col("pos").isNotNull())
        .drop("failure")
    )


def checked_listings(
    responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Parse and validate listing entries as market rows, retaining rejected entries and responses."""
    entry = F.col("entry")

    def get_first_present(*keys: str) -> Column:
        """Return the value of the first key present, even if it is null, defaulting to "0"."""
        value = F.lit("0")
        for key in reversed(keys):
            value = F.when(F.map_contains_key(entry, key), entry[key]).otherwise(value)
        return value

    def is_set(key: str) -> Column:
        return null_if_empty(entry[key]).isNotNull() & ~number(entry[key]).eqNullSafe(
            0.0
        )

    has_close_time = is_set("endDate") | is_set("endTime")
    body_with_quoted_ids = F.regexp_replace("body", LONG_NUMERIC_ID, '$1"$2"')
    markets = _unpack_responses(
        responses.filter(F.col("kind") == LISTING).withColumn(
            "body", body_with_quoted_ids
        )
    ).withColumns(
        {
            "vendor_id": entry["id"],
            "market_uid": vendor.market_uid(entry["id"]),
            "vendor": F.lit(vendor.name),
            "question": F.coalesce(
                null_if_empty(entry["question"]), entry["title"], F.lit("")
            ),
            "category": F.lower(null_if_empty(entry["category"])),
            "created_at": parse_epoch_millis(
                get_first_present("createdAt", "created_at")
            ),
            "close_time": F.when(
                has_close_time,
                parse_epoch_millis(get_first_present("endDate", "endTime")),
            ),
            "url": F.coalesce(
                null_if_empty(entry["url"]),
                F.concat(F.lit(vendor.market_url_base), entry["id"]),
            ),
            "status": F.lower(
                F.coalesce(null_if_empty(entry["status"]), F.lit("open"))
            ),
        }
    )
    has_invalid_time = F.col("created_at").isNull() | (
        has_close_time & F.col("close_time").isNull()
    )
    return _with_reject_reason(
        markets, F.when(has_invalid_time, "bad_time"), MARKET.columns
    )


def checked_candles(responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR) -> DataFrame:
    """Parse and validate candles as tick rows, retaining rejected candles and responses."""
    entry = F.col("entry")
    ticks = _unpack_responses(
        responses.filter((F.col("kind") == CANDLES) & (F.col("status_code") == 200))
    ).withColumns(
        {
            "market_uid": vendor.market_uid(F.col("vendor_id")),
            "ts": parse_epoch_millis(
                F.when(F.map_contains_key(entry, "t"), entry["t"]).otherwise("0")
            ),
            **{
                measure: number(entry[field])
                for measure, field in CANDLE_FIELDS.items()
            },
        }
    )
    field_error = F.when(F.col("ts").isNull(), "bad_time")
    for measure, field in CANDLE_FIELDS.items():
        field_error = field_error.when(
            F.col(measure).isNull() & entry[field].isNotNull(), "bad_number"
        )
    return _with_reject_reason(ticks, field_error, PRICE_TICK.columns)


def accepted(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return checked.filter(F.col("reason").isNull())


def filter_rejected(checked: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return checked.filter(F.col("reason").isNotNull())


def parse_listed_markets(
    responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Return one market row per accepted listing entry, with lineage columns. Duplicates are retained."""
    return accepted(checked_listings(responses, vendor)).select(
        *LINEAGE_COLUMNS, *MARKET.columns
    )


def parse_candle_ticks(
    responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Return one tick row per accepted candle, with lineage columns. Duplicates are retained."""
    return accepted(checked_candles(responses, vendor)).select(
        *LINEAGE_COLUMNS, *PRICE_TICK.columns
    )


def build_candle_urls(
    responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Build the candle URL for every market ever listed, regardless of status."""
    url = F.replace(
        F.lit(vendor.candle_url_template), F.lit("{market_id}"), "vendor_id"
    )
    return (
        accepted(checked_listings(responses, vendor))
        .groupBy("vendor_id")
        .agg(F.max("fetched_at").alias("last_listed_at"))
        .select("vendor_id", url.alias("url"), "last_listed_at")
    )


def _unpack_responses(responses: DataFrame, value_type: str = "string") -> DataFrame:
    """Return one row per entry, plus one row with a `failure` and null `pos` per rejected response.

    Responses are deduplicated before parsing, and each body is parsed once. Entries are maps because
    a struct cannot distinguish a missing key from a null value.
    """
    # Use the last value of a duplicate JSON key instead of rejecting the whole body. This setting is
    # session-wide and read at execution time, so it is the only one that is not restored.
    responses.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, "true")
    is_listing = F.col("kind") == LISTING
    status = F.col("status_code")
    document = F.col("document")
    is_success = (
        F.when(is_listing, status < 400)
        .when(F.col("kind") == CANDLES, status == 200)
        .eqNullSafe(True)
    )
    failure = F.when(is_listing & ~is_success, "http_error").when(
        is_success & document.isNull(), "bad_json"
    )
    array_type = f"array<map<string, {value_type}>>"
    elements = F.coalesce(
        F.try_variant_get(document, "$", array_type),
        F.when(is_listing, F.try_variant_get(document, "$.markets", array_type)),
    )
    metadata_columns = ["response_id", "kind", "vendor_id", "fetched_at"]
    return (
        with_parsed_json(
            responses.dropDuplicates(["response_id"]),
            "document",
            F.when(is_success, F.col("body")),
        )
        .select(*metadata_columns, failure.alias("failure"), elements.alias("elements"))
        .select(
            *metadata_columns,
            "failure",
            F.posexplode_outer("elements").alias("pos", "entry"),
        )
        .filter(F.col("pos").isNotNull() | F.col("failure").isNotNull())
    )


def _with_reject_reason(
    rows: DataFrame, field_error: Column, columns: list[str]
) -> DataFrame:
    """Add the first applicable reject reason: response failure, non-object entry, missing id, then `field_error`."""
    entry_error = F.when(F.col("entry").isNull(), "not_object").when(
        F.col("vendor_id").isNull(), "missing_id"
    )
    reason = prevent_inlining(F.coalesce("failure", entry_error, field_error)).alias(
        "reason"
    )
    return rows.select(*LINEAGE_COLUMNS, "kind", "vendor_id", reason, *columns)
