"""Streaming jobs that monitor vendor polling."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddspulse.derived import FETCH_COVERAGE, POLL_EVENT
from oddspulse.functions.time import expand_dates, is_on_dates
from oddspulse.operators.monitoring import (
    fetch_coverage,
    extract_poll_events,
    poll_health,
)
from oddspulse.operators.payloads import DEFAULT_VENDOR, Vendor
from oddspulse.plans.writes import insert_absent
from oddspulse.schemas import TableSpec
from oddspulse.sources.scratch import staged
from oddspulse.sources.store import Store
from oddspulse.sources.table import distinct_dates
from oddspulse.streaming.runner import build_store_writer

POLL_HEALTH = TableSpec(
    "poll_health",
    {
        "window_start": "timestamp",
        "kind": "string",
        **dict.fromkeys(
            ("responses", "ok", "client_errors", "server_errors", "timeouts"), "bigint"
        ),
    },
    key=("window_start", "kind"),
)


def stream_poll_health(responses: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain response counts per 30-minute window. Spark's state store holds the counts and the ids already seen."""
    health_table = store.table(POLL_HEALTH)
    writer = build_store_writer(
        poll_health(responses),
        store,
        "poll_health",
        lambda df, _: health_table.overwrite(df),
    )
    return writer.outputMode("complete")


def stream_fetch_coverage(
    responses: DataFrame, store: Store, vendor: Vendor = DEFAULT_VENDOR
) -> DataStreamWriter:
    """Track the candle fetches that follow each market listing.

    A stream-stream outer join would require a watermark and delay unmatched listings until it passed.
    Instead, both sides are stored partitioned by date, and each micro-batch recomputes the affected dates.
    """
    events_table = store.table(POLL_EVENT)
    coverage_table = store.table(FETCH_COVERAGE)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(extract_poll_events(batch_df, vendor)) as incoming_df:
            dates = distinct_dates(incoming_df, "fetched_at")
            insert_absent(events_table, incoming_df, dates)
        affected_dates = expand_dates(dates, before=1)
        coverage_df = fetch_coverage(
            events_table.read(expand_dates(affected_dates, after=1))
        )
        coverage_table.replace_dates(
            affected_dates, coverage_df.filter(is_on_dates("listed_at", affected_dates))
        )

    return build_store_writer(responses, store, "fetch_coverage", process_batch)
