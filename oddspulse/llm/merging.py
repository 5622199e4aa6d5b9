"""Vectorized byte-pair encoding (BPE) merges over a batch of symbol sequences.

The sequences are stored as one ragged array. Each round merges the lowest-rank pair in every sequence,
breaking ties by leftmost position. A sequence is finished when it has no mergeable pair. This matches
the merge order of tokenizer libraries and costs a few array passes per round.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from oddspulse.llm.arrays import lengths_to_offsets, concat_ranges

NO_RANK = 2**31 - 1
# One merge per round is quadratic in a sequence's length, so longer sequences use a heap.
LONG_SEQUENCE = 256


class MergeTable:
    """The merge rules of a vocabulary, given as (left, right) -> (rank, merged symbol)."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        self.pairs = pd.Index(
            np.array([left << 32 | right for left, right in rules], np.int64)
        )
        # Pairs without a rule resolve to index -1, so each array ends with a sentinel.
        self.ranks = np.array(
            [*(rank for rank, _ in rules.values()), NO_RANK], np.int64
        )
        self.merged = np.array(
            [*(merged for _, merged in rules.values()), -1], np.int64
        )

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the sequences delimited by `offsets` and return the merged symbols and new offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        short_ids = np.flatnonzero((lengths > 1) & (lengths <= LONG_SEQUENCE))
        for seq_id in np.flatnonzero(lengths > LONG_SEQUENCE):
            merged_symbols = self._merge_one(
                symbols[offsets[seq_id] : offsets[seq_id + 1]].tolist()
            )
            symbols[offsets[seq_id] :][: len(merged_symbols)] = merged_symbols
            lengths[seq_id] = len(merged_symbols)
        rounds = self._rounds(
            short_ids,
            lengths[short_ids],
            symbols[concat_ranges(offsets[short_ids], lengths[short_ids])],
        )
        for finished_ids, merged_lengths, merged_symbols in rounds:
            symbols[concat_ranges(offsets[finished_ids], merged_lengths)] = (
                merged_symbols
            )
            lengths[finished_ids] = merged_lengths
        return symbols[concat_ranges(offsets[:-1], lengths)].astype(
            np.int32
        ), lengths_to_offsets(lengths)

    def _rules_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left << 32 | right)

    def _rounds(self, active_ids: np.ndarray, lengths: np.ndarray, symbols: np.ndarray):
        """Yield the IDs, lengths and symbols of the sequences that finish in each merge round."""
        rules = self._rules_of(symbols, np.roll(symbols, -1))
        rules[np.cumsum(lengths) - 1] = -1
        while len(active_ids):
            offsets = lengths_to_offsets(lengths)
            best_pairs = np.minimum.reduceat(
                self.ranks[rules] << 32 | np.arange(len(rules)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            yield active_ids[~can_merge], lengths[~can_merge], symbols[~keep_mask]

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[pos] = self.merged[rules[pos]]
            rules[pos] = -1
            pos_with_prev = pos[pos > offsets[:-1][can_merge]]
            pos_with_next = pos[pos + 2 < offsets[1:][can_merge]]
            rules[pos_with_prev - 1] = self._rules_of(
                symbols[pos_with_prev - 1], symbols[pos_with_prev]
            )
            rules[pos_with_next] = self._rules_of(
                symbols[pos_with_next], symbols[pos_with_next + 2]
            )
            keep_mask[pos + 1] = False
            active_ids = active_ids[can_merge]
            lengths = lengths[can_merge] - 1
            symbols = symbols[keep_mask]
            rules = rules[keep_mask]

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Apply the same merges to one sequence using a linked list and a min-heap of pairs. -1 marks removed symbols."""
        rules_by_pair, size = self._by_pair, len(symbols)
        symbols.append(-1)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        heap = []

        def push_pair(pos: int) -> None:
            if rule := rules_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]]):
                heapq.heappush(heap, rule[0] << 32 | pos)

        for pos in range(size):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            rule = rules_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            if rule and rule[0] == rank:
                symbols[pos], symbols[next_pos[pos]] = rule[1], -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(pos)
                if pos:
                    push_pair(prev_pos[pos])
        return [symbol for symbol in symbols if symbol >= 0]
