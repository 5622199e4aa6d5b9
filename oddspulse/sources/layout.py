"""File layout: rows are partitioned by UTC date, bucketed by market, and sorted by key within each file.

    write-3f2a.../event_date=2024-01-30/bucket=5of16/part-....parquet

A market's bucket is derived from a hash of its id, so a job on a few markets reads and rewrites only their buckets.
Each folder name records the bucket count it was written with, so the count may vary between dates and writes.
"""

import re
import zlib
from collections.abc import Collection, Iterable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.functions.time import is_on_dates, utc_date
from oddspulse.schemas import TableSpec
from oddspulse.session import is_local, rewrite_settings, write_settings
from oddspulse.sources.column_writes import should_write_sorted, write_sorted
from oddspulse.sources.folders import list_names, qualify_path
from oddspulse.sources.small_files import is_reachable

DATE_COLUMN = "event_date"
BUCKET_COLUMN = "bucket"
BUCKET_FOLDER_PATTERN = re.compile(rf"/{BUCKET_COLUMN}=(\d+)of(\d+)")

# Must be a power of two, ideally chosen so that each bucket of a date fills a few files.
BUCKETS_SETTING = "spark.oddspulse.marketBuckets"
# At single-machine scale each date fits in one file, so bucketing would only create small files.
LOCAL_BUCKETS, CLUSTER_BUCKETS = 1, 16
# Minimum average rows per bucket (about 10 MB) for loads and merges when no bucket count is configured.
ROWS_PER_BUCKET = 1_000_000
# Number of market hash slots. Every bucket count divides it, so a slot maps to exactly one bucket in any layout.
SLOT_COUNT = 4_096

# Parquet picks the smallest candidate Bloom filter (1 KB to 1 MB) that fits a row group's markets. If the column is
# fully dictionary-encoded, it omits the filter and uses the dictionary to skip row groups instead.
BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#market_uid": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#market_uid": "11",
}


@dataclass(frozen=True)
class BucketPlan:
    """The bucket count per date for a write, and its total row count if known. Unlisted dates get one bucket."""

    per_date: Mapping[date, int]
    row_count: int = 0


# None means use the session's bucket count.
Buckets = BucketPlan | None


def market_slot() -> Column:
    """Return a column with the hash slot of each row's market."""
    return F.crc32("market_uid") % SLOT_COUNT


def get_slot(market_uid: str) -> int:
    """Return the hash slot of a single market."""
    return zlib.crc32(market_uid.encode()) % SLOT_COUNT


def date_of(path: str) -> date:
    """Parse the partition date from a table's folder or file path."""
    return date.fromisoformat(path.split("/")[1].removeprefix(f"{DATE_COLUMN}="))


def prune_paths_by_slots(paths: Iterable[str], slots: Collection[int]) -> list[str]:
    """Return the folders and files that may contain markets in the given hash slots."""

    @cache
    def get_target_buckets(num_buckets: int) -> set[int]:
        return {slot % num_buckets for slot in slots}

    def is_in_target_bucket(path: str) -> bool:
        index, num_buckets = _parse_bucket(path)
        return index in get_target_buckets(num_buckets)

    return list(filter(is_in_target_bucket, paths))


def bucket_count(spark: SparkSession) -> int:
    """Return the session's bucket count for date partitions of unknown size."""
    count = int(
        spark.conf.get(BUCKETS_SETTING, None)
        or (LOCAL_BUCKETS if is_local(spark) else CLUSTER_BUCKETS)
    )
    if count < 1 or SLOT_COUNT % count:
        raise ValueError(
            f"{BUCKETS_SETTING} must be a power of two up to {SLOT_COUNT}, not {count}"
        )
    return count


def plan_buckets(
    rows: DataFrame, spec: TableSpec, row_count: int | None = None
) -> Buckets:
    """Choose each date's bucket count from its row count, capped at the session's bucket count.

    Every bucket needs a file, so a few late rows spread over many dates would otherwise get a file each. Counting
    takes an extra pass, which is skipped if a known `row_count` is too small to split any date.
    """
    if not _uses_adaptive_buckets(rows.sparkSession, spec):
        return None
    if row_count is not None and row_count < 2 * ROWS_PER_BUCKET:
        return BucketPlan({}, row_count)
    max_buckets = bucket_count(rows.sparkSession)
    row_counts = dict(
        conform_to_schema(rows, spec).groupBy(utc_date(spec.time)).count().collect()
    )
    full_buckets = {day: count // ROWS_PER_BUCKET for day, count in row_counts.items()}
    per_date = {
        day: min(max_buckets, 2 ** (n.bit_length() - 1))
        for day, n in full_buckets.items()
        if n > 1
    }
    return BucketPlan(per_date, sum(row_counts.values()))


def infer_buckets_from_files(
    spark: SparkSession, spec: TableSpec, files: Iterable[str]
) -> Buckets:
    """Plan the buckets for rewriting these files, using the highest existing bucket count for each date."""
    if not _uses_adaptive_buckets(spark, spec):
        return None
    return BucketPlan(
        dict(sorted((date_of(file), _parse_bucket(file)[1]) for file in files))
    )


def supports_arrow_writer(spec: TableSpec) -> bool:
    """Return whether the table can be written without features that only Spark's writer supports."""
    return spec.file_format == "parquet" and not spec.bloom_filter


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns in schema order, filling missing ones with their default or null."""
    exprs = spec.defaults | {column: f"`{column}`" for column in rows.columns}
    casts = [
        f"CAST({exprs.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
        for name, sql_type in spec.types.items()
    ]
    return rows.selectExpr(*casts)


def write_files(
    rows: DataFrame,
    spec: TableSpec,
    folder: str,
    compact: bool = False,
    laid_out: bool = False,
    buckets: Buckets = None,
) -> list[str]:
    """Write rows to a new folder and return the leaf partition folders.

    `compact` sorts entire buckets and compresses with zstd. `laid_out` means that the rows come directly from the
    table's own files, so they are written without a shuffle. If `buckets` has a large row count and the Arrow writer
    is used, file paths are returned instead of folders.
    """
    spark = rows.sparkSession
    rows = conform_to_schema(rows, spec)
    partition_by = {}
    if spec.partitioned:
        partition_by[DATE_COLUMN] = utc_date(spec.time)
        if (
            spec.bucketed
            and (bucket := _bucket_folder(spark, spec, buckets)) is not None
        ):
            partition_by[BUCKET_COLUMN] = bucket
        rows = rows.withColumns(partition_by)
        sort_by = [*partition_by, *spec.key]
        if not (compact or laid_out) and _should_use_arrow_writer(
            spark, spec, folder, buckets
        ):
            files = write_sorted(
                rows,
                buckets.row_count,
                list(partition_by),
                spec.key,
                qualify_path(spark, folder),
            )
            return [f"{folder}/{file}" for file in files]
        if not laid_out:
            # Both strategies split a bucket skewed by a hot market across tasks and write a small one as a single file.
            rows = (
                rows.repartitionByRange(*sort_by)
                if compact
                else rows.hint("rebalance", *partition_by)
            )
        rows = rows.sortWithinPartitions(*sort_by)
    options = (BLOOM_FILTER_OPTIONS if spec.bloom_filter else {}) | (
        {"compression": "zstd"} if compact else {}
    )
    with write_settings(spark), rewrite_settings(spark) if laid_out else nullcontext():
        rows.write.save(
            folder, spec.file_format, partitionBy=list(partition_by) or None, **options
        )
    leaf_folders = [folder]
    for _ in partition_by:
        leaf_folders = [
            f"{parent}/{name}"
            for parent in leaf_folders
            for name in list_names(spark, parent)
        ]
    return leaf_folders


def _should_use_arrow_writer(
    spark: SparkSession, spec: TableSpec, folder: str, buckets: Buckets
) -> bool:
    """Return whether to write with Arrow. Access is checked on the table's folder, as `folder` does not exist yet."""
    is_large = buckets is not None and should_write_sorted(buckets.row_count)
    return (
        is_large
        and supports_arrow_writer(spec)
        and is_reachable(qualify_path(spark, folder).rpartition("/")[0])
    )


def _uses_adaptive_buckets(spark: SparkSession, spec: TableSpec) -> bool:
    """Return whether bucket counts adapt to partition size. A user-configured count applies regardless of size."""
    return (
        spec.bucketed
        and not spark.conf.get(BUCKETS_SETTING, None)
        and bucket_count(spark) > 1
    )


def _parse_bucket(path: str) -> tuple[int, int]:
    """Parse the bucket index and bucket count from a folder or file path."""
    match = BUCKET_FOLDER_PATTERN.search(path)
    return (int(match[1]), int(match[2])) if match else (0, 1)


def _bucket_folder(
    spark: SparkSession, spec: TableSpec, buckets: Buckets
) -> Column | None:
    """Return a column with each row's bucket name, or None if no date has multiple buckets."""

    def format_bucket(count: int) -> Column:
        return F.concat((market_slot() % count).cast("string"), F.lit(f"of{count}"))

    def format_bucket_for_matching_dates(count: int) -> Column:
        dates = [
            day
            for day, planned_count in buckets.per_date.items()
            if planned_count == count
        ]
        return F.when(is_on_dates(spec.time, dates), format_bucket(count))

    if buckets is None:
        return format_bucket(count) if (count := bucket_count(spark)) > 1 else None
    bucket_counts = sorted(set(buckets.per_date.values()) - {1}, reverse=True)
    return (
        F.coalesce(*map(format_bucket_for_matching_dates, bucket_counts), F.lit("0of1"))
        if bucket_counts
        else None
    )
