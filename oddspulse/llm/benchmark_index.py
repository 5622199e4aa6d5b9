"""Index for finding benchmark items in texts: SimHash over item-sized windows, followed by exact verification.

Fingerprints are searched by multi-index hashing (Norouzi et al., 2012). Two fingerprints within Hamming distance
`radius` differ in at most `radius // blocks` bits of some block, so probing each block with up to that many bit
flips returns every item within the radius. Only those candidates are verified.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddspulse.llm.arrays import (
    Words,
    unpack_bits,
    pack_bits,
    gram_hashes,
    join_sorted,
    lengths_to_offsets,
    mark_run_starts,
)

# Weight of a shingle that occurs in at most one item. Shingles shared between items get lower weights.
MAX_WEIGHT = 64
WINDOW_BATCH_SIZE = 2_048
# Typographic spaces, dashes and quotation marks, treated as word delimiters like ASCII punctuation.
UNICODE_PUNCTUATION = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)
IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class MatchRule:
    """Parameters for matching a text window to a benchmark item.

    At a similarity of 0.8, fingerprints differ in about 10 bits, and in more than 23 about once in 100,000 times.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 23
    blocks: int = 6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the similarity must be in (0, 1]"
            )
        if not 2 <= self.blocks <= 64 or not 0 <= self.radius < 4 * self.blocks:
            raise ValueError(
                "use 2 to 64 blocks, and fewer than four bits of radius for each"
            )


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split the texts into lowercase words, dropping punctuation."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, UNICODE_PUNCTUATION, " ")
    )
    return Words.split(normalized, IS_WORD_BYTE.take)


def _simhash_prefix_sums(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums: row i totals +weight for set bits and -weight otherwise over the first i shingles."""
    prefix_sums = np.zeros((len(shingles) + 1, 64), np.int64)
    np.cumsum(
        (2 * unpack_bits(shingles).view(np.int8) - 1) * weights[:, None],
        axis=0,
        out=prefix_sums[1:],
    )
    return prefix_sums


class HammingIndex:
    """Finds all indexed fingerprints of a given size class within a Hamming radius of a query."""

    def __init__(
        self, fingerprints: np.ndarray, sizes: np.ndarray, radius: int, blocks: int
    ):
        self.prints, self.radius = fingerprints, radius
        edges = np.arange(blocks + 1) * 64 // blocks
        self.shifts = edges[:-1].astype(np.uint64)
        self.masks = ((1 << np.diff(edges)) - 1).astype(np.uint64)
        probes = [
            (block, sum(1 << bit for bit in bits))
            for block, width in enumerate(np.diff(edges))
            for num_flips in range(radius // blocks + 1)
            for bits in combinations(range(width), num_flips)
        ]
        self.probed_blocks, self.flips = np.array(probes).T
        keys = self._keys(fingerprints, sizes[:, None]).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = order // blocks

    def _keys(self, fingerprints: np.ndarray, sizes) -> np.ndarray:
        block_values = (fingerprints[:, None] >> self.shifts & self.masks).astype(
            np.int64
        )
        return (sizes * 64 + np.arange(len(self.shifts))) << 32 | block_values

    def within_radius(
        self, fingerprints: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all pairs within the radius."""
        probes = self._keys(fingerprints, size)[:, self.probed_blocks] ^ self.flips
        probe_idx, key_idx = join_sorted(self.keys, probes.ravel())
        query_idx, stored_idx = np.divmod(
            np.unique(probe_idx // len(self.flips) << 32 | self.members[key_idx]),
            1 << 32,
        )
        in_radius = (
            np.bitwise_count(fingerprints[query_idx] ^ self.prints[stored_idx])
            <= self.radius
        )
        return query_idx[in_radius], stored_idx[in_radius]


class BenchmarkIndex:
    """Index of items with one shingle length. Takes an (item, item_id, shingle, weight) row per occurrence, grouped by item."""

    def __init__(self, rows: pa.Table, shingle_words: int, rule: MatchRule):
        self.shingle_words = shingle_words
        self.min_similarity = rule.min_similarity
        self.shingles = rows["shingle"].to_numpy().view(np.uint64)
        self.weights = rows["weight"].to_numpy()
        item_starts = np.flatnonzero(mark_run_starts(rows["item"].to_numpy()))
        self.item_ids = rows["item_id"].take(item_starts).to_pylist()
        self.offsets = np.append(item_starts, len(rows))
        sizes = np.diff(self.offsets)
        bit_sums = [
            _simhash_prefix_sums(*self._item(item))[-1] for item in range(len(sizes))
        ]
        self.fingerprints = HammingIndex(
            pack_bits(np.array(bit_sums) > 0), sizes, rule.radius, rule.blocks
        )

        size_by_row = np.repeat(sizes, sizes)
        order = np.lexsort((size_by_row, self.shingles))
        order = order[mark_run_starts(self.shingles[order], size_by_row[order])]
        self.known, self.known_sizes, self.known_weights = (
            self.shingles[order],
            size_by_row[order],
            self.weights[order],
        )
        self.shift = np.uint64(64 - min(24, (64 * len(order)).bit_length()))
        self.may_be_known = np.zeros(1 << 64 - int(self.shift), bool)
        self.may_be_known[self.known >> self.shift] = True

    def _item(self, item: int) -> tuple[np.ndarray, np.ndarray]:
        item_slice = slice(self.offsets[item], self.offsets[item + 1])
        return self.shingles[item_slice], self.weights[item_slice]

    def matches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple]:
        """Return the earliest best window per matching pair: (text index, item_id, first_word, n_words, similarity)."""
        shingles = gram_hashes(hashes, self.shingle_words)
        best_windows = {}
        for text_idx, size, length, region_start, weights in self._regions(
            words, shingles
        ):
            region = shingles[region_start : region_start + len(weights)]
            for start, item in self._candidates(region, weights, size, length):
                similarity = self._similarity(region[start : start + length], item)
                if (
                    similarity >= self.min_similarity
                    and similarity > best_windows.get((text_idx, item), (0,))[-1]
                ):
                    first_word = int(region_start + start - words.offsets[text_idx])
                    best_windows[text_idx, item] = (
                        first_word,
                        length + self.shingle_words - 1,
                        similarity,
                    )
        return (
            (text_idx, self.item_ids[item], *window)
            for (text_idx, item), window in best_windows.items()
        )

    def _regions(self, words: Words, shingles: np.ndarray) -> Iterator[tuple]:
        """Find regions where an item-sized window could contain enough benchmark shingles to pass verification.

        Yields the text index, the item size, the window length (smaller only if the text is shorter), the region
        start, and the weight of each shingle in the region, which is 0 if no item of that size contains it.
        """
        positions = np.flatnonzero(
            self.may_be_known[(shingles >> self.shift).view(np.int64)]
        )
        positions = positions[
            positions + self.shingle_words <= words.offsets[words.owners(positions) + 1]
        ]
        hit_idx, known_idx = join_sorted(self.known, shingles[positions])
        order = np.lexsort((positions[hit_idx], self.known_sizes[known_idx]))
        positions = positions[hit_idx[order]]
        known_idx = known_idx[order]
        sizes = self.known_sizes[known_idx]
        text_indices = words.owners(positions)
        lengths = np.minimum(sizes, words.counts[text_indices] - self.shingle_words + 1)
        run_starts = np.flatnonzero(
            mark_run_starts(sizes, text_indices)
            | (np.diff(positions, prepend=0) >= sizes)
        )
        counts = np.diff(run_starts, append=len(positions))
        is_dense = counts / lengths[run_starts] >= self.min_similarity
        for first, count in zip(
            run_starts[is_dense].tolist(), counts[is_dense].tolist()
        ):
            text_idx = int(text_indices[first])
            length = int(lengths[first])
            hits = positions[first : first + count]
            low = max(words.offsets[text_idx], hits[0] - length + 1)
            high = min(
                words.offsets[text_idx + 1] - self.shingle_words + 1, hits[-1] + length
            )
            weights = np.zeros(high - low, np.int64)
            weights[hits - low] = self.known_weights[known_idx[first : first + count]]
            for start in range(0, len(weights) - length + 1, WINDOW_BATCH_SIZE):
                yield text_idx, int(sizes[first]), length, low + start, weights[
                    start : start + WINDOW_BATCH_SIZE + length - 1
                ]

    def _candidates(
        self, shingles: np.ndarray, known_weights: np.ndarray, size: int, length: int
    ) -> list[tuple[int, int]]:
        """Return a region's (window start, item) pairs whose fingerprints are within the radius, in window order."""
        weights = np.where(known_weights > 0, known_weights, MAX_WEIGHT)
        known_cumsum = lengths_to_offsets(known_weights)
        total_cumsum = lengths_to_offsets(weights)
        max_similarity = (known_cumsum[length:] - known_cumsum[:-length]) / (
            total_cumsum[length:] - total_cumsum[:-length]
        )
        starts = np.flatnonzero(max_similarity >= self.min_similarity)
        bit_sums = _simhash_prefix_sums(shingles, weights)
        windows, items = self.fingerprints.within_radius(
            pack_bits(bit_sums[starts + length] > bit_sums[starts]), size
        )
        return list(zip(starts[windows].tolist(), items.tolist()))

    def _similarity(self, window: np.ndarray, item: int) -> float:
        """Compute the weighted Jaccard similarity of two shingle multisets. Shingles not in the item get `MAX_WEIGHT`."""
        shingles, weights = (values.tolist() for values in self._item(item))
        weight_map = dict(zip(shingles, weights))
        item_counts = Counter(shingles)
        window_counts = Counter(window.tolist())
        shared_weight = sum(
            weight_map[shingle] * count
            for shingle, count in (item_counts & window_counts).items()
        )
        window_weight = sum(
            weight_map.get(shingle, MAX_WEIGHT) * count
            for shingle, count in window_counts.items()
        )
        return shared_weight / (sum(weights) + window_weight - shared_weight)
