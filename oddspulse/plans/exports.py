"""File exports for systems outside Spark.

An export's stable entry point is its table's `_current.json`, which points to the directory of records. Each new
export updates that pointer atomically, and the table's `obsolete_locations` lists the output left by earlier jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.operators.payloads import DEFAULT_VENDOR, Vendor, build_candle_urls
from oddspulse.operators.serving import TREND_TYPES, current_ranking
from oddspulse.schemas import TableSpec
from oddspulse.sources.store import Store
from oddspulse.sources.table import Table

# By default, Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

RANKING = TableSpec("ranking", TREND_TYPES)
CANDLE_REQUEST = TableSpec(
    "candle_request",
    {"vendor_id": "string", "url": "string", "last_listed_at": "timestamp"},
    key=("vendor_id",),
)


def to_json_records(rows: DataFrame) -> DataFrame:
    """Serialise each row into a `record` column, as a JSON object keyed by column name."""
    return rows.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("record"))


def export_records(store: Store, name: str, rows: DataFrame) -> Table:
    """Publish a DataFrame as newline-delimited JSON."""
    table = store.table(
        TableSpec(f"{name}_records", {"record": "string"}, file_format="text")
    )
    table.overwrite(to_json_records(rows))
    table.reclaim()
    return table


def read_records(table: Table, spec: TableSpec) -> DataFrame:
    """Parse exported records with the schema of `spec`, adding each raw JSON object's `key_count`."""
    fields = F.from_json(
        "record", spec.ddl, {**JSON_OPTIONS, "mode": "FAILFAST"}
    ).alias("fields")
    key_count = F.size(F.json_object_keys("record")).alias("key_count")
    return table.read().select(fields, key_count).select("fields.*", "key_count")


def export_ranking(store: Store, scores: DataFrame, markets: DataFrame) -> Table:
    """Publish the latest run's full ranking for a serving layer."""
    return export_records(store, RANKING.name, current_ranking(scores, markets))


def export_candle_requests(
    store: Store, responses: DataFrame, vendor: Vendor = DEFAULT_VENDOR
) -> Table:
    """Publish the candle URLs for an external fetcher to poll."""
    table = store.table(CANDLE_REQUEST)
    table.overwrite(build_candle_urls(responses, vendor))
    table.reclaim()
    return table
