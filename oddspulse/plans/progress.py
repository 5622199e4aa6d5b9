"""Process every landed file and delivered update exactly once, however late it arrives.

A timestamp watermark cannot track progress, since older input may still arrive. Instead, processed input is recorded
in ordinary tables, and an anti-join finds the rest. Input is recorded only after its job succeeds, and every job is
idempotent, so an interruption at any point causes neither data loss nor duplicates.
"""

import re
import zlib
from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.time import DAY, EPOCH, timestamp_literal, utc_date
from oddspulse.schemas import TableSpec
from oddspulse.session import run_concurrently
from oddspulse.sources.folders import list_names, qualify_path
from oddspulse.sources.small_files import find_files, is_reachable
from oddspulse.sources.store import Store
from oddspulse.sources.table import Result, Table, distinct_dates

# `landed_on` is the date in the name of the file's folder, or the epoch if there is none.
HANDLED_FILE = TableSpec(
    "handled_file",
    {"job": "string", "path": "string", "landed_on": "timestamp"},
    key=("job", "path"),
    time="landed_on",
    partitioned=True,
)

DATE_FOLDER_PATTERN = r"\d{4}-\d\d-\d\d"
# How long to keep listing a date folder after a newer one appears, to catch files that were in flight at midnight.
GRACE_PERIOD = DAY
# Update ids that differ only in this many low bits form a block, which is stored as a single bitmap.
BLOCK_BITS = 6


def build_handled_updates_spec(update_spec: TableSpec) -> TableSpec:
    """Build the spec of the table that tracks applied and rejected update ids.

    Loaders assign ids sequentially, so a batch writes one row per id block and UTC date. `update_id` is the row's
    minimum id, and `ids` is a bitmap of all its ids. A row with null `ids` represents only its own `update_id`.
    """
    key_types = {"update_id": "bigint", "received_at": "timestamp"}
    column_types = {**key_types, "ids": "bigint"}
    return TableSpec(
        f"handled_{update_spec.name}",
        column_types,
        key=tuple(key_types),
        time="received_at",
        partitioned=True,
    )


def handle_new_updates(
    store: Store,
    spec: TableSpec,
    updates: DataFrame,
    handler: Callable[[DataFrame], Result],
) -> Result:
    """Call `handler` with the updates whose ids have not yet been processed successfully."""
    handled = store.table(build_handled_updates_spec(spec))
    if handled.paths():
        updates = _exclude_handled_updates(
            updates, handled.read(distinct_dates(updates, "received_at"))
        )
    min_keys = (F.min(name).alias(name) for name in handled.spec.key)
    entries = updates.groupBy(*_block_key_columns()).agg(
        *min_keys, F.bit_or(_update_id_bitmask()).alias("ids")
    )
    return _commit_on_success(handled, entries, partial(handler, updates))


def handle_new_files(
    store: Store,
    job: str,
    landing: str,
    handler: Callable[[list[str]], Result],
    file_pattern: str = "*",
    rescan: bool = False,
) -> Result | None:
    """Call `handler` with the files under `landing` that this job has not yet processed successfully, if any.

    Files may be in folders named for their UTC landing date, such as `2024-01-31`. Unless `rescan` is set, a date
    folder is no longer listed once the job has seen one that is more than a day newer. This keeps the cost of a
    batch independent of the history's size. Landed files must be immutable.
    """
    handled = store.table(HANDLED_FILE)
    root = qualify_path(store.spark, landing)
    bookmark = store.bookmark(f"{job}_{zlib.crc32(root.encode()):08x}")
    listing_cutoff = "" if rescan else bookmark.get("")
    child_names = list_names(store.spark, root)
    date_folders = {name for name in child_names if _is_date(name)}
    skipped_folders = {name for name in date_folders if name < listing_cutoff}
    folders = (
        [f"{root}/{name}" for name in child_names if name not in skipped_folders]
        if skipped_folders
        else [root]
    )

    files = _list_files(store, root, folders, file_pattern).withColumn(
        "job", F.lit(job)
    )
    dates_to_scan = [
        day
        for day in handled.dates()
        if day.isoformat() >= listing_cutoff or day == EPOCH.date()
    ]
    new_files = files.join(handled.read(dates_to_scan), list(HANDLED_FILE.key), "anti")
    paths = sorted(_escape_glob(row.path) for row in new_files.select("path").collect())
    result = (
        _commit_on_success(handled, new_files, partial(handler, paths))
        if paths
        else None
    )
    if date_folders:
        bookmark.set(
            (
                min(date.fromisoformat(max(date_folders)), datetime.now(UTC).date())
                - GRACE_PERIOD
            ).isoformat()
        )
    return result


def _block_key_columns() -> list[Column]:
    return [
        utc_date("received_at").alias("handled_on"),
        F.shiftright("update_id", BLOCK_BITS).alias("handled_block"),
    ]


def _update_id_bitmask() -> Column:
    return F.expr(f"shiftleft(1L, int(update_id & {2**BLOCK_BITS - 1}))")


def _exclude_handled_updates(updates: DataFrame, handled: DataFrame) -> DataFrame:
    """Filter out processed updates. Each row of a block adds at least one id, so the block size bounds join fan-out."""
    blocks = handled.select(
        *_block_key_columns(),
        F.coalesce("ids", _update_id_bitmask()).alias("handled_ids"),
    )
    same_block = [
        key_column == F.col(name)
        for key_column, name in zip(_block_key_columns(), blocks.columns)
    ]
    return updates.join(
        blocks,
        [*same_block, F.col("handled_ids").bitwiseAND(_update_id_bitmask()) != 0],
        "anti",
    )


def _commit_on_success(
    handled: Table, entries: DataFrame, job: Callable[[], Result]
) -> Result:
    """Write `entries` concurrently with `job`, and commit them only if it succeeds."""
    return handled.revise(
        lambda revision: run_concurrently(
            handled.spark, job, partial(revision.add, entries)
        )[0]
    )


def _list_files(
    store: Store, root: str, folders: list[str], file_pattern: str
) -> DataFrame:
    """Return the path and `landed_on` of each matching file without opening it.

    An exact name may match only a few of millions of files, so filter in tasks. Spark's reader would list all first.
    """
    if _escape_glob(file_pattern) == file_pattern and is_reachable(root):
        files = find_files(store.spark, folders, file_pattern)
    else:
        reader = store.spark.read.format("binaryFile").options(
            recursiveFileLookup="true", pathGlobFilter=file_pattern
        )
        files = reader.load([*map(_escape_glob, folders)])
    day = F.regexp_extract(
        F.substr("path", F.lit(len(root) + 1)), f"^/({DATE_FOLDER_PATTERN})/", 1
    )
    landed_on = F.when(day != "", F.concat(day, F.lit("T00:00:00Z"))).try_cast(
        "timestamp"
    )
    return files.select(
        "path", F.coalesce(landed_on, timestamp_literal(EPOCH)).alias("landed_on")
    )


def _is_date(name: str) -> bool:
    try:
        return date.fromisoformat(name).isoformat() == name
    except ValueError:
        return False


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
