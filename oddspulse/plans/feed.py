"""The feed that notifies streaming consumers of a store's completed runs.

The score table's files are replaced, compacted and expired, so it cannot serve as a file stream source. Instead,
every job that writes runs finishes by adding a small notification file with their timestamps to a flat directory.
Reruns are published again, so consumers must handle duplicate runs.
"""

import uuid
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.time import from_micros, to_micros
from oddspulse.sources.folders import AtomicJsonFile, list_names
from oddspulse.sources.store import Store

FEED_FOLDER = "run_feed"


def publish_run_notifications(store: Store, run_times: Iterable[datetime]) -> None:
    """Notify consumers that these runs' scores are stored. The file name starts with the latest run's date."""
    if run_micros := sorted(map(to_micros, run_times)):
        file_name = (
            f"{from_micros(run_micros[-1]).date().isoformat()}_{uuid.uuid4().hex}.json"
        )
        AtomicJsonFile(store.spark, f"{store.path}/{FEED_FOLDER}/{file_name}").set(
            {"run_micros": run_micros}
        )


def list_expired_notifications(store: Store) -> list[str]:
    """List notifications whose runs have all expired from the score table. Deleting them bounds consumer listings."""
    folder = f"{store.path}/{FEED_FOLDER}"
    oldest_date = min(store.scores.dates(), default=date.min).isoformat()
    dated_names = (name for name in list_names(store.spark, folder) if "_" in name)
    return [
        f"{folder}/{name}"
        for name in dated_names
        if name.partition("_")[0] < oldest_date
    ]


def read_run_feed(store: Store) -> DataFrame:
    """Read run notifications as a stream with one `run_at` per row."""
    notifications = store.spark.readStream.schema("run_micros array<bigint>").json(
        f"{store.path}/{FEED_FOLDER}/*.json"
    )
    return notifications.select(
        F.explode(F.transform("run_micros", F.timestamp_micros)).alias("run_at")
    )


def collect_run_times(rows: DataFrame) -> list[datetime]:
    """Collect the sorted, distinct `run_at` values. The schedule bounds their number, regardless of market count."""
    return sorted(
        from_micros(row[0])
        for row in rows.select(F.unix_micros("run_at")).distinct().collect()
    )
