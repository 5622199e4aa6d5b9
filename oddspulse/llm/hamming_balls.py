"""Link 64-bit fingerprints within a Hamming radius using a meet-in-the-middle search.

Each fingerprint is expanded to all variants within half the radius. Two fingerprints within the radius
share a variant, so shuffling by variant puts them in the same partition.

At radius 4 a fingerprint has 2,081 variants, so expansion is deferred until after the shuffle. The shuffle
key is a variant's low `width` bits, its *cell*. One (cell, fingerprint) row represents all of the fingerprint's
variants in that cell, and the receiving task expands them. With 12 bits this shuffles 79 rows instead of
2,081. To limit skew, cells that would expand to too many variants are split on more bits before the shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_indices,
    mark_run_starts,
    split_by_weight,
    sum_segments,
)
from oddspulse.session import task_count
from oddspulse.sources.scratch import materialize

MAX_RADIUS = 6
MAX_CELL_VARIANTS = 2_000_000
VARIANTS_PER_TASK = 500_000_000
VARIANT_BATCH_SIZE = 250_000
MIN_WIDTH = 12
SPLIT_WIDTH = 12
FILTER_BITS = 16


def find_edges_within_radius(
    fingerprints: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that differ in at most `radius` bits.

    The edges give the same connected components as all such pairs, but a dense group is reduced to a tree.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS} bits")
    max_flips = (radius + 1) // 2
    num_variants = fingerprints.count() * _ball_size(64, max_flips)
    width = max(MIN_WIDTH, (4 * num_variants // max_cell_variants).bit_length())
    cell_rows = _build_bounded_cells(fingerprints, width, max_flips, max_cell_variants)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for widths, cells, hashes in _batch_by_cell(batches):
            yield pa.record_batch(
                list(
                    _spanning_forest(
                        _find_colliding_pairs(widths, cells, hashes, radius)
                    )
                ),
                ["a", "b"],
            )

    num_partitions = max(
        task_count(fingerprints.sparkSession), num_variants // VARIANTS_PER_TASK
    )
    by_cell = cell_rows.repartition(
        num_partitions, "width", "cell"
    ).sortWithinPartitions("cell", "width")
    return by_cell.mapInArrow(find_partition_edges, "a bigint, b bigint").distinct()


def _ball_size(num_bits: int, max_flips: int) -> int:
    return sum(comb(num_bits, count) for count in range(max_flips + 1))


def _flip_masks(low: int, high: int, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip at most `max_flips` bits in the range [`low`, `high`)."""
    bits = [1 << bit for bit in range(low, high)]
    return np.array(
        [
            sum(subset)
            for count in range(max_flips + 1)
            for subset in combinations(bits, count)
        ],
        np.uint64,
    )


def _low_bits(value: Column, width: int) -> Column:
    return value if width == 64 else value.bitwiseAND((1 << width) - 1)


def _flipped_bits(width: int) -> Column:
    """Return a mask of the bits in which a row's cell differs from its fingerprint."""
    return _low_bits(F.col("fingerprint"), width).bitwiseXOR(F.col("cell"))


def _widen_cells(
    rows: DataFrame, width: int, new_width: int, max_flips: int
) -> DataFrame:
    """Regroup the same variants into cells of `new_width` bits."""
    masks = F.split(
        F.lit(
            ",".join(map(str, _flip_masks(width, new_width, max_flips).view(np.int64)))
        ),
        ",",
    ).cast("array<bigint>")
    flipped = _flipped_bits(width).bitwiseOR(F.col("mask"))
    cell = _low_bits(F.col("fingerprint"), new_width).bitwiseXOR(flipped)
    rows = rows.withColumn("mask", F.explode(masks)).filter(
        F.bit_count(flipped) <= max_flips
    )
    return rows.select(
        F.lit(new_width).alias("width"), cell.alias("cell"), "fingerprint"
    )


def _build_bounded_cells(
    fingerprints: DataFrame, width: int, max_flips: int, max_cell_variants: int
) -> DataFrame:
    """Group all variants into cells that expand to at most `max_cell_variants` or hold one distinct variant."""
    rows = _widen_cells(
        fingerprints.withColumn("cell", F.lit(0).cast("bigint")), 0, width, max_flips
    )
    bounded_parts = []
    while width < 64:
        ball_sizes = F.lit(
            [
                _ball_size(64 - width, max_flips - used_flips)
                for used_flips in range(max_flips + 1)
            ]
        )
        cell_sizes = rows.groupBy("cell").agg(
            F.sum(ball_sizes[F.bit_count(_flipped_bits(width))]).alias("load")
        )
        skewed_cells = materialize(
            cell_sizes.filter(F.col("load") > max_cell_variants).select("cell")
        )
        if skewed_cells.isEmpty():
            break
        bounded_parts.append(rows.join(skewed_cells, "cell", "left_anti"))
        new_width = min(64, width + SPLIT_WIDTH)
        rows, width = (
            materialize(
                _widen_cells(
                    rows.join(skewed_cells, "cell", "left_semi"),
                    width,
                    new_width,
                    max_flips,
                )
            ),
            new_width,
        )
    return reduce(DataFrame.unionByName, bounded_parts, rows)


def _batch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into (width, cell, fingerprint) arrays without splitting a cell across batches."""
    buffer = np.empty((3, 0), np.uint64)
    for batch in batches:
        columns = [
            batch[name].to_numpy().astype(np.uint64)
            for name in ("width", "cell", "fingerprint")
        ]
        buffer = np.concatenate([buffer, columns], axis=1)
        last_cell_start = np.flatnonzero(mark_run_starts(buffer[0], buffer[1]))[-1]
        if last_cell_start:
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer


def _find_colliding_pairs(
    widths: np.ndarray, cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Expand whole cells in batches and return verified pairs of fingerprints that share a variant."""
    flipped = (
        (fingerprints ^ cells) << (np.uint64(64) - widths) >> (np.uint64(64) - widths)
    )
    remaining_flips = np.uint64((radius + 1) // 2) - np.bitwise_count(flipped)
    mask_keys, mask_set_ids = np.unique(
        widths * 64 + remaining_flips, return_inverse=True
    )
    mask_sets = [_flip_masks(key // 64, 64, key % 64) for key in mask_keys.tolist()]
    cell_offsets = np.append(np.flatnonzero(mark_run_starts(widths, cells)), len(cells))
    cell_sizes = sum_segments(
        np.array([len(masks) for masks in mask_sets])[mask_set_ids], cell_offsets
    )
    pairs = []
    for cell_batch in split_by_weight(cell_sizes, VARIANT_BATCH_SIZE):
        row_indices = np.arange(
            cell_offsets[cell_batch.start], cell_offsets[cell_batch.stop]
        )
        groups = [
            (row_indices[mask_set_ids[row_indices] == set_id], masks)
            for set_id, masks in enumerate(mask_sets)
        ]
        variants = np.concatenate(
            [
                ((fingerprints[idx] ^ flipped[idx])[:, None] ^ masks).ravel()
                for idx, masks in groups
            ]
        )
        sources = np.concatenate(
            [np.repeat(fingerprints[idx], len(masks)) for idx, masks in groups]
        )
        pairs.append(_build_star_edges(variants, sources, radius))
    return np.concatenate(pairs, axis=1)


def _build_star_edges(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> np.ndarray:
    """Link each shared variant's source fingerprints to the source nearest that variant, if within the radius.

    Two fingerprints within the radius share a variant halfway between them. By the triangle inequality,
    both are then within the radius of that variant's nearest source.
    """
    sorted_variants = np.sort(variants)
    shared = sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    if not len(shared):
        return np.empty((2, 0), np.uint64)
    shift = np.uint64(64 - FILTER_BITS)
    bloom_filter = np.zeros(1 << FILTER_BITS, bool)
    bloom_filter[shared * GOLDEN_RATIO_64 >> shift] = True
    indices = np.flatnonzero(
        bloom_filter[(variants * GOLDEN_RATIO_64 >> shift).view(np.int64)]
    )
    indices = indices[
        np.lexsort(
            (
                sources[indices],
                np.bitwise_count(variants[indices] ^ sources[indices]),
                variants[indices],
            )
        )
    ]
    members = sources[indices]
    centres = members[run_start_indices(mark_run_starts(variants[indices]))]
    verified = (members != centres) & (np.bitwise_count(members ^ centres) <= radius)
    return np.stack([members[verified], centres[verified]])


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Deduplicate pairs, drop those that close a cycle using union-find, and return the rest as signed integers."""
    pairs = pairs.view(np.int64)[:, np.lexsort(pairs)]
    parents, edges = {}, []

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for src, dst in pairs[:, mark_run_starts(*pairs)].T.tolist():
        if (src_root := find_root(src)) != (dst_root := find_root(dst)):
            parents[src_root] = dst_root
            edges.append((src, dst))
    return np.array(edges, np.int64).reshape(-1, 2).T
