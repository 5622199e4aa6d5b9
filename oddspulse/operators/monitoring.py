"""Reports on the health of the vendor feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import is_finite, is_probability
from oddspulse.functions.time import (
    DAY,
    as_utc,
    floor_time,
    hours_between,
    timestamp_literal,
    shift_time,
    utc_date,
)
from oddspulse.operators.merge import CONFIRM, INSERT, UPDATE
from oddspulse.operators.ordered import (
    following,
    with_running_columns,
    previous,
    running_sum,
)
from oddspulse.operators.payloads import (
    CANDLES,
    DEFAULT_VENDOR,
    FETCH_ORDER,
    Vendor,
    accepted,
    parse_candle_ticks,
    entries,
    parse_listed_markets,
)
from oddspulse.schemas import FETCH_METADATA_TYPES, MEASURES, PRICE_TICK
from oddspulse.sources.scratch import materialize

POLL_INTERVAL = timedelta(minutes=30)

# Maps variant type name prefixes to JSON types. All other variants are numbers.
JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

RECEIPT_TYPES = FETCH_METADATA_TYPES | dict.fromkeys(
    ("body_bytes", "entries", "rejects", "final_rows"), "bigint"
)


def summarise_candle_revisions(
    responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Summarise the count and maximum lag of revisions to previously received candles, per market."""
    values = F.struct(*MEASURES)
    candles = materialize(parse_candle_ticks(responses, vendor))
    versions = with_running_columns(
        candles, PRICE_TICK.key, FETCH_ORDER, {"before": previous(values)}
    )
    is_revised = F.col("before").isNotNull() & ~values.eqNullSafe(F.col("before"))
    per_tick = versions.groupBy(*PRICE_TICK.key).agg(
        F.count("*").alias("sent"),
        F.count_if(is_revised).alias("revisions"),
        F.max(F.when(is_revised, hours_between("ts", "fetched_at"))).alias("lag_hours"),
    )
    return per_tick.groupBy("market_uid").agg(
        F.sum("sent").alias("candles_sent"),
        F.count("*").alias("tick_count"),
        F.sum("revisions").alias("revisions"),
        F.count_if(F.col("revisions") > 0).alias("revised_ticks"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile top-level entry fields by JSON type, with counts and first and last seen times."""
    type_name = F.substring_index(F.schema_of_variant("value"), "<", 1)
    known_types = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    json_type = F.coalesce(known_types[type_name], F.lit("number")).alias("json_type")
    per_response = (
        entries(responses, value_type="variant")
        .select(
            "kind",
            "response_id",
            "fetched_at",
            F.explode("entry").alias("field", "value"),
        )
        .groupBy("kind", "field", json_type, "response_id", "fetched_at")
        .count()
    )
    return per_response.groupBy("kind", "field", "json_type").agg(
        F.sum("count").alias("entry_count"),
        F.count("*").alias("response_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def summarise_tick_quality(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Count missing and invalid stored measures per vendor and UTC date.

    Ingestion does not validate ranges, so this report is what catches a feed switching to percentages.
    Ticks for unknown markets are counted under a null vendor.
    """
    counts = {"tick_count": F.count("*")}
    for name in MEASURES:
        is_valid = (
            is_probability(name)
            if name == "price"
            else is_finite(name) & (F.col(name) >= 0)
        )
        counts |= {
            f"missing_{name}": F.count_if(F.col(name).isNull()),
            f"invalid_{name}": F.count_if(~is_valid),
        }
    return (
        ticks.groupBy("market_uid", utc_date("ts").alias("date"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(markets.select("market_uid", "vendor"), "market_uid", "left")
        .groupBy("vendor", "date")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def find_stale_open_markets(
    markets: DataFrame,
    ticks: DataFrame,
    responses: DataFrame,
    now: datetime,
    vendor: Vendor = DEFAULT_VENDOR,
) -> DataFrame:
    """Return open markets that are past their close time, or have had no tick or no listing for 24 hours."""

    def is_stale(time_column: str) -> Column:
        return F.col(time_column).isNull() | (
            F.col(time_column) <= timestamp_literal(as_utc(now) - DAY)
        )

    flags = {
        "past_close": (F.col("close_time") <= timestamp_literal(now)).eqNullSafe(True),
        "quiet": is_stale("last_tick_at"),
        "unlisted": (F.col("vendor") == vendor.name) & is_stale("last_listed_at"),
    }
    listings = parse_listed_markets(responses, vendor)
    return (
        markets.filter(F.col("status") == "open")
        .join(
            ticks.groupBy("market_uid").agg(F.max("ts").alias("last_tick_at")),
            "market_uid",
            "left",
        )
        .join(
            listings.groupBy("market_uid").agg(
                F.max("fetched_at").alias("last_listed_at")
            ),
            "market_uid",
            "left",
        )
        .withColumns(flags)
        .filter("past_close OR quiet OR unlisted")
        .select("market_uid", "close_time", "last_tick_at", "last_listed_at", *flags)
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Count successes, errors and timeouts per 30-minute window and response kind. Supports streaming input."""
    status = F.col("status_code")
    return (
        responses.select("response_id", "kind", "fetched_at", "status_code")
        .distinct()
        .groupBy(floor_time("fetched_at", POLL_INTERVAL).alias("window_start"), "kind")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(status == 200).alias("ok"),
            F.count_if(status.between(400, 499)).alias("client_errors"),
            F.count_if(status >= 500).alias("server_errors"),
            F.count_if(status.isNull()).alias("timeouts"),
        )
    )


def extract_poll_events(
    responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> DataFrame:
    """Extract listing and candle fetch events for each market. Only fetch events have a `response_id`."""
    listings = parse_listed_markets(responses, vendor).select(
        "market_uid", "fetched_at"
    )
    fetches = responses.filter(
        (F.col("kind") == CANDLES)
        & (F.col("status_code") == 200)
        & F.col("vendor_id").isNotNull()
    ).select(
        vendor.market_uid(F.col("vendor_id")).alias("market_uid"),
        "fetched_at",
        "response_id",
    )
    return listings.unionByName(fetches, allowMissingColumns=True).distinct()


def fetch_coverage(events: DataFrame) -> DataFrame:
    """Count a market's candle fetches in the 30 minutes after each of its listing events.

    Each listing adds interval start and end markers to the market's fetch timeline. The difference between
    the running counts at those markers gives the number of fetches, which avoids a range join.
    """
    start, fetch, end = 0, 1, 2
    role = F.col("role")
    fetched_at = F.col("fetched_at")
    roles = F.when(F.col("response_id").isNull(), F.lit([start, end])).otherwise(
        F.lit([fetch])
    )
    event_time = F.when(role == end, shift_time(fetched_at, POLL_INTERVAL)).otherwise(
        fetched_at
    )
    timeline = with_running_columns(
        events.withColumn("role", F.explode(roles)),
        ["market_uid"],
        [event_time, "role", "response_id"],
        {
            "seen": running_sum((role == fetch).cast("int")),
            "next_fetch": following(F.when(role == fetch, fetched_at)),
        },
    )
    fetch_count = F.max("seen") - F.min("seen")
    return (
        timeline.filter(role != fetch)
        .groupBy("market_uid", fetched_at.alias("listed_at"))
        .agg(
            fetch_count.alias("fetches"),
            F.when(fetch_count > 0, F.min("next_fetch")).alias("first_fetched_at"),
        )
    )


def build_receipts(
    responses: DataFrame, listings: DataFrame, candles: DataFrame
) -> DataFrame:
    """Build one audit row per response, including failures, from its checked `listings` and `candles`.

    `final_rows` counts accepted entries that are not superseded by a later entry for the same market or tick.
    """
    columns = ("response_id", "pos", "reason")
    counts = (
        listings.select(*columns).union(candles.select(*columns)).groupBy("response_id")
    )
    counts = counts.agg(
        F.count("pos").alias("entries"), F.count("reason").alias("rejects")
    )

    def get_latest_response_ids(checked: DataFrame, *keys: str) -> DataFrame:
        latest = (
            accepted(checked)
            .groupBy(*keys)
            .agg(F.max(F.struct(*FETCH_ORDER)).alias("last"))
        )
        return latest.select("last.response_id")

    latest_ids = get_latest_response_ids(listings, "market_uid").union(
        get_latest_response_ids(candles, "market_uid", "ts")
    )
    return (
        responses.drop("body")
        .dropDuplicates(["response_id"])
        .join(counts, "response_id", "left")
        .join(
            latest_ids.groupBy("response_id").agg(F.count("*").alias("final_rows")),
            "response_id",
            "left",
        )
        .fillna(0, ["entries", "rejects", "final_rows"])
        .select(*RECEIPT_TYPES)
    )


def summarise_merges(changes: DataFrame, confirmations: DataFrame) -> DataFrame:
    """Count tick inserts, corrections and confirmations per UTC event date. Only corrections rewrite files."""
    events = changes.select("ts", "change_type").union(
        confirmations.select("ts", F.lit(CONFIRM))
    )
    aliases = {INSERT: "inserted", UPDATE: "corrected", CONFIRM: "confirmed"}
    counts = (
        F.count_if(F.col("change_type") == change_type).alias(name)
        for change_type, name in aliases.items()
    )
    return events.groupBy(utc_date("ts").alias("event_date")).agg(*counts)
