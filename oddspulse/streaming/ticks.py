"""Streaming queries over tick updates, including late arrivals and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from oddspulse.derived import CURRENT_QUOTE, TICK_VERSION
from oddspulse.operators.merge import MergeRule, with_update_arrival
from oddspulse.operators.volume_windows import (
    BANDS_SCHEMA,
    ticks_to_entries,
    changes_to_entries,
    apply_window_entries,
)
from oddspulse.plans.changes import read_changes_since, get_feed_position, upsert_ticks
from oddspulse.plans.writes import upsert
from oddspulse.schemas import MEASURES, PRICE_TICK, TableSpec
from oddspulse.sources.store import Store
from oddspulse.sources.table import Revision
from oddspulse.streaming.runner import build_store_writer

CATEGORY_VOLUME = TableSpec(
    "category_volume",
    {
        "window_start": "timestamp",
        "category": "string",
        "tick_count": "bigint",
        "volume": "double",
        "bands": BANDS_SCHEMA,
    },
    key=("window_start", "category"),
    time="window_start",
)


def stream_quotes(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the latest tick for each market. Corrections replace it; late-arriving older ticks do not."""
    quotes_table = store.table(CURRENT_QUOTE)

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert(
            quotes_table,
            batch,
            MergeRule(("ts", "received_at", "update_id", *MEASURES)),
        )

    return build_store_writer(
        updates.dropna(subset=list(PRICE_TICK.key)), store, "quotes", process_batch
    )


def stream_category_volume(updates: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each category's volume over sliding 24-hour windows, using the store's markets.

    Each batch is upserted into the table of latest tick versions, whose change feed updates the windows: a
    correction retracts the old volume from its four windows and adds the new one. A tick counts toward the
    category its market had when its latest version arrived. The windows are committed together with their feed
    position, so each change is applied exactly once no matter where the stream stops.
    """
    versions_table = store.table(TICK_VERSION)

    def update_windows(windows: Revision) -> None:
        position = windows.note().get("position")
        ticks = versions_table.snapshot()
        if position == get_feed_position(ticks):
            return
        changes = None if position is None else read_changes_since(ticks, position)
        if changes is None:
            windows.overwrite(
                apply_window_entries(
                    windows.read_paths([]), ticks_to_entries(ticks.read())
                )
            )
        else:
            windows.overwrite(
                apply_window_entries(windows.read(), changes_to_entries(changes))
            )
        windows.set_note(position=get_feed_position(ticks))

    def process_batch(batch: DataFrame, _: int) -> None:
        categories = store.markets.read().select("market_uid", "category")
        upsert_ticks(
            versions_table, with_update_arrival(batch).join(categories, "market_uid")
        )
        store.table(CATEGORY_VOLUME).revise(update_windows)

    return build_store_writer(
        updates.dropna(subset=list(PRICE_TICK.key)),
        store,
        "category_volume",
        process_batch,
    )
