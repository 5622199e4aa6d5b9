"""Ingesting raw vendor response files produces the same rows as ingesting the responses from Parquet."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oddspulse.operators.payloads import entries
from oddspulse.plans import ingest, progress
from oddspulse.queries import ingestion_sql
from oddspulse.schemas import MARKET, PRICE_TICK
from oddspulse.sources import raw, small_files
from oddspulse.sources.raw import FETCH_LOG_NAME, read_raw_responses
from oddspulse.sources.store import Store, scratch_copy
from tests.support import assert_matches_sql, assert_same, listing, rows


def land_poll(poll_dir: Path, responses: list[dict]) -> str:
    """Write responses to `poll_dir` as a fetcher would, and return the path of the fetch log."""
    poll_dir.mkdir(parents=True)
    lines = []
    for response in responses:
        metadata = {name: value for name, value in response.items() if name != "body"}
        if response["body"] is not None:
            metadata["body_file"] = f"no. {response['response_id']}.body"
            (poll_dir / metadata["body_file"]).write_bytes(response["body"].encode())
        lines.append(json.dumps(metadata, default=datetime.isoformat))
    (poll_dir / FETCH_LOG_NAME).write_text("\n".join(lines))
    return str(poll_dir / FETCH_LOG_NAME)


def test_raw_files_produce_same_entries_and_tables_as_parquet(
    spark, awkward_tables, tmp_path
):
    responses = pq.read_table(f"{awkward_tables}/api_response.parquet").to_pylist()
    log_paths = [land_poll(tmp_path / f"poll {i}", responses[i::2]) for i in (1, 0)]
    parsed = entries(read_raw_responses(spark, log_paths)).withColumn(
        "field_count", F.array_size(F.map_keys("entry"))
    )
    columns = "response_id", "pos", "kind", "vendor_id", "fetched_at", "field_count"
    assert_matches_sql(
        parsed.select(*columns), ingestion_sql.PAYLOAD_ENTRIES, awkward_tables
    )

    store = scratch_copy(spark, awkward_tables, MARKET, PRICE_TICK)
    ingest.ingest_raw(store, str(tmp_path))
    assert_matches_sql(
        store.markets.read().select(*MARKET.columns),
        ingestion_sql.INGESTED_MARKETS,
        awkward_tables,
    )
    assert_matches_sql(
        store.ticks.read().select(*PRICE_TICK.columns),
        ingestion_sql.INGESTED_TICKS,
        awkward_tables,
    )


def test_log_entry_missing_fetched_at_fails_ingestion(store, tmp_path):
    land_poll(
        tmp_path / "landing" / "poll", [{**listing(1, 0, "[]"), "fetched_at": None}]
    )
    with pytest.raises(PySparkException, match="lacks its fetched_at"):
        ingest.ingest_raw(store, str(tmp_path / "landing"))


def test_ingestion_avoids_listing_all_body_files(spark, store, tmp_path):
    land_poll(
        tmp_path / "landing" / "poll", [listing(i, 0, [{"id": i}]) for i in range(500)]
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    assert ingest.ingest_raw(store, str(tmp_path / "landing")) == {"markets": 500}
    assert files_discovered.getCount() - count_before < 500


@pytest.mark.parametrize("by_name", [True, False])
def test_body_files_are_read_verbatim_from_log_directory_only(
    spark, tmp_path, monkeypatch, by_name
):
    monkeypatch.setattr(
        raw, "is_reachable", lambda path: by_name and small_files.is_reachable(path)
    )
    monkeypatch.setattr(small_files, "BATCH_BYTES", 4)
    poll_dir = tmp_path / "poll 100%+#1"
    (poll_dir / "inner").mkdir(parents=True)
    for file in (
        poll_dir / "plain.gz",
        poll_dir / "inner" / "deep",
        tmp_path / "outside",
    ):
        file.write_text("[1]")
    names = ["missing", "inner", "inner/deep", "../outside", None, *["plain.gz"] * 200]
    lines = [{**listing(i, 0, None), "body_file": name} for i, name in enumerate(names)]
    (poll_dir / FETCH_LOG_NAME).write_text(
        "\n".join(json.dumps(line, default=datetime.isoformat) for line in lines)
    )
    bodies = rows(
        read_raw_responses(spark, [str(poll_dir / FETCH_LOG_NAME)]),
        "response_id",
        "body",
    )
    assert_same(bodies, list(enumerate(["", "", "", "", None, *["[1]"] * 200])))


def test_distributed_listing_finds_same_logs_as_file_scan(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing 100%"
    for subdir in (
        "",
        "2024-01-31/poll 1",
        "2024-01-31/poll 1/retry",
        "_unfinished",
        ".hidden",
    ):
        land_poll(landing_dir / subdir, [listing(1, 0, "[]")])
    land_poll(landing_dir / "empty", [])

    def discover_logs(store_name: str) -> list[str]:
        return progress.handle_new_files(
            Store(spark, str(tmp_path / store_name)),
            "raw",
            str(landing_dir),
            list,
            FETCH_LOG_NAME,
        )

    distributed_listing = discover_logs("first")
    monkeypatch.setattr(progress, "is_reachable", lambda path: False)
    assert len(distributed_listing) == 3 and distributed_listing == discover_logs(
        "second"
    )
