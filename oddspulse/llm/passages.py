"""Candidate pair generation for repeated substring detection.

Streaming every document through automata built from the whole corpus would be quadratic. Two hash shuffles
reduce the search space without missing any repeated window:

1. A window's *minimizer* is the minimum hash of its half-length word n-grams (Schleimer et al., 2003).
   Identical windows have the same minimizer, and adjacent windows usually share one, so few are shuffled.
   Text ranges with repeated minimizers are the *passages*; all other text is unique.
2. Each passage is linked to earlier passages so that each of its repeated windows occurs in at least one of them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import (
    Words,
    binary_array,
    gram_hashes,
    run_start_indices,
    mix_hashes,
    concat_ranges,
    mark_run_starts,
    get_string_buffers,
    rebatch_by_bytes,
)
from oddspulse.llm.corpus import KEY_COLUMNS

LOCATION_COLUMNS = [*KEY_COLUMNS, "start"]
SOURCE_COLUMNS = [f"source_{name}" for name in LOCATION_COLUMNS]
PASSAGE_WINDOWS = 256
# For long words, this many bytes use about as much memory as one short word.
BYTES_PER_WEIGHT = 16
ENTRY_BATCH_SIZE = 500_000
MIN_BUCKETS = 256
BYTES_PER_WORD = 6

# Each entry is a row of four integers: a hash followed by its location.
Entries = np.ndarray


def find_recurring_passages(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the passages of `texts_df` (key, text) with their `LOCATION_COLUMNS`, `weight` in words and binary `text`.

    Every window that occurs more than once is fully contained in exactly one passage.
    """

    def build_minimizer_entries(batch: pa.RecordBatch) -> Entries:
        words = Words.split(batch["text"])
        starts = words.window_starts(window)
        ngram_size = (window + 1) // 2
        minimizers, offsets = _find_minimizers(
            gram_hashes(words.hashes(), ngram_size), starts, window - ngram_size + 1
        )
        run_starts = np.flatnonzero(mark_run_starts(starts + offsets))
        row_indices = words.owners(starts[run_starts])
        runs = (starts[run_starts] - words.offsets[row_indices]) << 32 | np.diff(
            run_starts, append=len(starts)
        )
        return _build_entries(minimizers[run_starts], batch, row_indices, runs)

    def get_matched_runs(duplicates: Entries, originals: Entries) -> np.ndarray:
        return np.concatenate(
            [duplicates[:, 1:], originals[mark_run_starts(originals[:, 0]), 1:]]
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_split_passages(batch, window) for batch in rebatch_by_bytes(batches))

    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs_df = _shuffle_and_match(
        texts_df,
        build_minimizer_entries,
        4 * total_bytes // (BYTES_PER_WORD * (window + 4)),
        get_matched_runs,
        [*KEY_COLUMNS, "run"],
    )
    texts_with_runs_df = texts_df.join(
        runs_df.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_set("run").alias("runs")),
        KEY_COLUMNS,
    )
    return texts_with_runs_df.mapInArrow(
        extract_passages,
        "rank bigint, digest bigint, start bigint, weight bigint, text binary",
    )


def link_passages_to_sources(passages_df: DataFrame, window: int) -> DataFrame:
    """Return (`LOCATION_COLUMNS`, `SOURCE_COLUMNS`) passage pairs. A passage that repeats a window may be its own source."""

    def build_window_entries(batch: pa.RecordBatch) -> Entries:
        words = Words.split(batch["text"])
        starts = words.window_starts(window)
        row_indices = words.owners(starts)
        return _build_entries(
            gram_hashes(words.hashes(), window)[starts],
            batch,
            row_indices,
            batch["start"].to_numpy()[row_indices],
        )

    def pair_locations(duplicates: Entries, originals: Entries) -> np.ndarray:
        return np.hstack([duplicates[:, 1:], originals[:, 1:]])

    expected_entries = passages_df.agg(F.sum("weight")).first()[0] or 0
    return _shuffle_and_match(
        passages_df,
        build_window_entries,
        expected_entries,
        pair_locations,
        LOCATION_COLUMNS + SOURCE_COLUMNS,
    ).distinct()


def _find_minimizers(
    hashes: np.ndarray, starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leftmost minimum of the `size` hashes from each start, and its offset (tracked in the low bits)."""
    offset_mask = np.uint64((1 << size.bit_length()) - 1)
    minima, width = hashes & ~offset_mask, 1
    while width < size:
        step = min(width, size - width)
        minima = np.minimum(minima[:-step], minima[step:] + np.uint64(step))
        width += step
    minima = minima[starts]
    return minima >> np.uint64(size.bit_length()), (minima & offset_mask).view(np.int64)


def _build_entries(
    hashes: np.ndarray,
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    positions: np.ndarray,
) -> Entries:
    return np.column_stack(
        [
            hashes.view(np.int64),
            *(batch[name].to_numpy()[row_indices] for name in KEY_COLUMNS),
            positions,
        ]
    )


def _split_passages(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge adjacent runs of windows in each text and split them into passages of bounded length."""
    words = Words.split(batch["text"])
    runs = batch["runs"].flatten().to_numpy()
    run_rows = np.repeat(
        np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
    )
    starts = np.sort(
        concat_ranges(words.offsets[run_rows] + (runs >> 32), runs & 0xFFFFFFFF)
    )
    window_indices = np.arange(len(starts))
    offsets_in_run = window_indices - run_start_indices(
        mark_run_starts(starts - window_indices, words.owners(starts))
    )
    first_windows = np.flatnonzero(offsets_in_run % PASSAGE_WINDOWS == 0)
    first_words = starts[first_windows]
    word_counts = np.diff(first_windows, append=len(starts)) + window - 1
    byte_starts = words.starts[first_words]
    byte_ends = words.ends[first_words + word_counts - 1]
    row_indices = words.owners(first_words)
    data = words.data.tobytes()
    texts = pa.array(
        [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
        pa.binary(),
    )
    weights = np.maximum(word_counts, (byte_ends - byte_starts) // BYTES_PER_WEIGHT)
    keys = [batch[name].take(row_indices) for name in KEY_COLUMNS]
    return pa.record_batch(
        [*keys, first_words - words.offsets[row_indices], weights, texts],
        [*LOCATION_COLUMNS, "weight", "text"],
    )


def _shuffle_and_match(
    texts_df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    expected_entries: int,
    build_rows: Callable[[Entries, Entries], np.ndarray],
    columns: list[str],
) -> DataFrame:
    """Shuffle entries by hash and pass the duplicates, each paired with an earlier occurrence, to `build_rows`.

    Entries are packed into one row per hash bucket before the shuffle. The bucket count is chosen
    so that each bucket fits in memory.
    """
    num_buckets = max(MIN_BUCKETS, expected_entries // ENTRY_BATCH_SIZE)

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_bytes(batches):
            buffer.append(extract_entries(batch))
            if sum(map(len, buffer)) >= ENTRY_BATCH_SIZE:
                yield _pack_by_bucket(
                    _salt_duplicates(np.concatenate(buffer)), num_buckets
                )
                buffer = []
        if buffer:
            yield _pack_by_bucket(_salt_duplicates(np.concatenate(buffer)), num_buckets)

    def match_bucket(bucket: pa.Table) -> pa.Table:
        entries = (
            get_string_buffers(bucket["entries"].combine_chunks())[0]
            .view(np.int64)
            .reshape(-1, 4)
        )
        duplicate_rows, first_rows = _find_duplicates(entries)
        return pa.table(
            list(
                np.ascontiguousarray(
                    build_rows(entries[duplicate_rows], entries[first_rows]).T
                )
            ),
            columns,
        )

    packed_df = texts_df.mapInArrow(partition_entries, "bucket bigint, entries binary")
    return packed_df.groupBy("bucket").applyInArrow(
        match_bucket, ", ".join(f"{name} bigint" for name in columns)
    )


def _find_duplicates(entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of duplicate hashes and, for each, the index of the first occurrence by location."""
    order = np.argsort(entries[:, 0])
    is_run_start = mark_run_starts(entries[order, 0])
    non_unique_rows = np.sort(
        order[~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])]
    )
    non_unique_rows = non_unique_rows[np.lexsort(entries[non_unique_rows].T[::-1])]
    is_run_start = mark_run_starts(entries[non_unique_rows, 0])
    return (
        non_unique_rows[~is_run_start],
        non_unique_rows[run_start_indices(is_run_start)][~is_run_start],
    )


def _salt_duplicates(entries: Entries) -> Entries:
    """Salt duplicate hashes in a batch and append a salted copy of each first occurrence for them to match.

    This limits skew: however often a window occurs in the corpus, its bucket receives it only once per batch.
    """
    duplicate_rows, first_rows = _find_duplicates(entries)
    salted_hashes = np.zeros(len(duplicate_rows), np.uint64)
    for column in entries[first_rows].T.view(np.uint64):
        salted_hashes = mix_hashes(salted_hashes ^ column)
    is_run_start = mark_run_starts(first_rows)
    first_copies = entries[first_rows[is_run_start]]
    entries[duplicate_rows, 0], first_copies[:, 0] = salted_hashes.view(
        np.int64
    ), salted_hashes[is_run_start].view(np.int64)
    return np.concatenate([entries, first_copies])


def _pack_by_bucket(entries: Entries, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = entries[:, 0] % num_buckets
    # A stable sort keeps each document's entries together, which improves shuffle compression.
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    packed = binary_array(
        entries[order].ravel(),
        np.append(bucket_starts, len(order)) * 4 * entries.itemsize,
    )
    return pa.record_batch(
        [bucket_ids[order[bucket_starts]], packed], ["bucket", "entries"]
    )
