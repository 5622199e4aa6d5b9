"""K-d trees over letter-count vectors, and the search for words that are one edit apart, for use inside tasks.

One edit takes at most one letter out of a word and puts at most one in. So the count vectors of near words have
an L1 distance of at most two, and a range search finds them all. Counts say nothing of order, which is verified last.

A count vector is held in unary, with one bit for each *plane* "has the letter c at least k times". A k-d split
is then one bit, a box is the AND and the OR of its vectors, and the distance to a box is two popcounts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from oddspulse.llm.arrays import (
    unpack_bits,
    run_start_indices,
    join_sorted,
    mix_hashes,
    concat_ranges,
    mark_run_starts,
    split_by_weight,
)

NUM_PLANES = 64
LEAF_SIZE = 4
QUERY_BATCH_SIZE = 2_048
# The most array elements that one step of a search works on.
STEP = 1 << 20
ALL_PLANES_MASK = ~np.uint64(0)


def to_code_points(words: list[str], length: int) -> np.ndarray:
    """Words of one length as the rows of a matrix."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<i4").reshape(
        len(words), length
    )


def letters_to_planes(letters: np.ndarray) -> np.ndarray:
    """For each word, the planes that it reaches: one for each of its letters and that letter's how-manieth it is."""
    ordered = np.sort(letters, axis=1).ravel()
    heads = mark_run_starts(ordered)
    heads[:: letters.shape[1]] = True
    return (
        (np.arange(len(ordered)) - run_start_indices(heads)) << 32 | ordered
    ).reshape(letters.shape)


def select_informative_planes(*groups: np.ndarray) -> np.ndarray:
    """The planes that divide some words most evenly. Leaving out the others only underestimates distances."""
    planes, counts = np.unique(
        np.concatenate([letters_to_planes(letters).ravel() for letters in groups]),
        return_counts=True,
    )
    return np.sort(
        planes[
            np.argsort(np.abs(2 * counts - sum(map(len, groups))), kind="stable")[
                :NUM_PLANES
            ]
        ]
    )


def build_count_vectors(letters: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Each word's letter counts, as one bit for each of `planes`."""
    reached = letters_to_planes(letters)
    bit = np.minimum(np.searchsorted(planes, reached), len(planes) - 1)
    return np.bitwise_or.reduce(
        (planes[bit] == reached).astype(np.uint64) << bit.astype(np.uint64), axis=1
    )


def in_range(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, lose: int, gain: int
) -> np.ndarray:
    """Whether each query gets into its box by losing and gaining at most so many letters."""
    return (np.bitwise_count(queries & ~high) <= lose) & (
        np.bitwise_count(low & ~queries) <= gain
    )


class KdTree:
    """A k-d tree that splits each node at its most even plane. It is built and searched a level at a time.

    A node's box is as tight as its vectors allow. With `covering`, boxes are only as tight as the splits, so that
    every possible vector lies in exactly one leaf.
    """

    def __init__(
        self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE, covering: bool = False
    ):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        starts = np.array([0])
        sizes = np.array([len(vectors)])
        low = np.array([0], np.uint64)
        high = np.array([ALL_PLANES_MASK])
        levels = []
        nodes = 1
        while len(starts):
            places = concat_ranges(starts, sizes)
            firsts = np.cumsum(sizes) - sizes
            held = vectors[self.order[places]]
            if not covering:
                low = np.bitwise_and.reduceat(held, firsts)
                high = np.bitwise_or.reduceat(held, firsts)
            reaching = np.add.reduceat(unpack_bits(held), firsts, dtype=np.int32)
            plane = np.abs(2 * reaching - sizes[:, None]).argmin(axis=1)
            above = reaching[np.arange(len(sizes)), plane]
            bit = np.uint64(1) << plane.astype(np.uint64)
            is_split = (sizes > leaf_size) & (above > 0) & (above < sizes)
            levels.append(
                (
                    starts,
                    sizes,
                    low,
                    high,
                    np.where(is_split, nodes + 2 * np.cumsum(is_split) - 2, -1),
                )
            )
            nodes += 2 * int(is_split.sum())

            node = np.repeat(np.arange(len(sizes)), sizes)
            self.order[places] = self.order[places][
                np.argsort(2 * node + (held & bit[node] > 0), kind="stable")
            ]
            halves = (
                (starts, starts + sizes - above),
                (sizes - above, above),
                (low, low | bit),
                (high & ~bit, high),
            )
            starts, sizes, low, high = (
                np.stack(pair, axis=1)[is_split].ravel() for pair in halves
            )
        self.starts, self.sizes, self.low, self.high, self.first_child = map(
            np.concatenate, zip(*levels)
        )

    def leaves_in_range(
        self, queries: np.ndarray, lose: int, gain: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a leaf whose box is `in_range`."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int64)
        found = []
        while len(query) or not found:
            near = np.flatnonzero(
                in_range(queries[query], self.low[node], self.high[node], lose, gain)
            )
            query, node = query[near], node[near]
            child = self.first_child[node]
            is_leaf = child < 0
            found.append((query[is_leaf], node[is_leaf]))
            query = np.tile(query[~is_leaf], 2)
            node = np.concatenate([child[~is_leaf], child[~is_leaf] + 1])
        return tuple(map(np.concatenate, zip(*found)))

    def vectors_in_range(
        self, queries: np.ndarray, lose: int, gain: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a query and a stored vector that is `in_range`, in pieces of bounded size."""
        for first in range(0, len(queries), QUERY_BATCH_SIZE):
            asking, leaves = self.leaves_in_range(
                queries[first : first + QUERY_BATCH_SIZE], lose, gain
            )
            for part in split_by_weight(self.sizes[leaves], STEP):
                query = first + np.repeat(asking[part], self.sizes[leaves[part]])
                stored = self.order[
                    concat_ranges(self.starts[leaves[part]], self.sizes[leaves[part]])
                ]
                near = in_range(
                    queries[query],
                    self.vectors[stored],
                    self.vectors[stored],
                    lose,
                    gain,
                )
                yield query[near], stored[near]


@dataclass(frozen=True)
class Anagrams:
    """Words grouped by their count vector. Group g has the `letters[g]` and `sizes[g]` of `words` from `starts[g]`."""

    letters: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    group_of: np.ndarray

    @classmethod
    def of(cls, letters: np.ndarray) -> "Anagrams":
        ordered = np.sort(letters, axis=1)
        as_bytes = ordered.view(f"V{ordered.strides[0]}").ravel()
        _, first, group_of, sizes = np.unique(
            as_bytes, return_index=True, return_inverse=True, return_counts=True
        )
        return cls(
            ordered[first],
            np.argsort(group_of),
            np.cumsum(sizes) - sizes,
            sizes,
            group_of,
        )

    def power_sums(self) -> np.ndarray:
        """For each group, the sum of its code points and of their squares."""
        wide = self.letters.astype(np.int64)
        return np.stack([wide.sum(axis=1), (wide * wide).sum(axis=1)], axis=1)


def find_one_edit_pairs(
    queries: np.ndarray, members: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of all queries and members that are one edit apart. Queries are as long as members, or one longer.

    Of two words with equal length, the query is the one with the lower letter, so each pair is found once.
    """
    asking = Anagrams.of(queries)
    stored = Anagrams.of(members)
    spellings = _SpellingIndex(members)
    planes = select_informative_planes(asking.letters, stored.letters)
    replaces = queries.shape[1] == members.shape[1]
    tree = KdTree(build_count_vectors(stored.letters, planes))
    asking_sums = asking.power_sums()
    stored_sums = stored.power_sums()
    edits = _EditHashes(queries, replaces)
    for source, target in tree.vectors_in_range(
        build_count_vectors(asking.letters, planes), lose=1, gain=int(replaces)
    ):
        # The sums differ by lost - gained and by lost² - gained², which gives both letters. A deletion gains 0.
        plain, squared = (asking_sums[source] - stored_sums[target]).T
        wanted = np.flatnonzero(plain < 0 if replaces else plain * plain == squared)
        source = source[wanted]
        target = target[wanted]
        plain = plain[wanted]
        squared = squared[wanted]
        lost = (squared // plain + plain) // 2 if replaces else plain
        for part in split_by_weight(asking.sizes[source] * queries.shape[1], STEP):
            pair = np.repeat(
                np.arange(part.start, part.stop), asking.sizes[source[part]]
            )
            word = asking.words[
                concat_ranges(asking.starts[source[part]], asking.sizes[source[part]])
            ]
            row, place = edits.places(word, lost[pair])
            word, pair = word[row], pair[row]
            hit, member = spellings.with_hash(edits.hashes(word, place, -plain[pair]))
            verified = (
                stored.group_of[member] == target[pair[hit]]
            ) & _is_one_edit_apart(queries[word[hit]], members[member])
            yield word[hit][verified], member[verified]


def _is_one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether the common prefix and suffix of two different words cover all but one letter of the longer one."""
    length = shorter.shape[1]
    prefix = np.logical_and.accumulate(longer[:, :length] == shorter, axis=1).sum(
        axis=1
    )
    suffix = np.logical_and.accumulate(
        (longer[:, -length:] == shorter)[:, ::-1], axis=1
    ).sum(axis=1)
    return prefix + suffix >= longer.shape[1] - 1


def _position_weights(length: int) -> np.ndarray:
    return mix_hashes(np.arange(1, length + 1, dtype=np.uint64)).view(np.int64) | 1


class _SpellingIndex:
    """Words by a hash of their letter order. Anagrams are told apart by a lookup here, and never pair by pair."""

    def __init__(self, letters: np.ndarray):
        hashes = letters @ _position_weights(letters.shape[1])
        self.words = np.argsort(hashes)
        self.hashes = hashes[self.words]
        self.may_exist = np.zeros(1 << (32 * len(hashes)).bit_length(), bool)
        self.may_exist[self._slot(hashes)] = True

    def with_hash(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in `hashes` and a word with that hash."""
        likely = np.flatnonzero(self.may_exist[self._slot(hashes)])
        asked, found = join_sorted(self.hashes, hashes[likely])
        return likely[asked], self.words[found]

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> 24 & len(self.may_exist) - 1


class _EditHashes:
    """The hashes that words have after one letter is replaced, or else deleted."""

    def __init__(self, letters: np.ndarray, replaces: bool):
        self.letters = letters
        self.replaces = replaces
        self.weights = _position_weights(letters.shape[1])
        terms = letters * self.weights
        if replaces:
            self.whole = terms.sum(axis=1)
        else:
            moved_up = np.cumsum(letters * np.roll(self.weights, 1), axis=1)
            self.without = (
                np.cumsum(terms, axis=1) - terms + moved_up[:, -1:] - moved_up
            )

    def places(
        self, words: np.ndarray, lost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each word has its lost letter. For a deletion, the first letter of a run stands for all of it."""
        row, place = np.nonzero(self.letters[words] == lost[:, None])
        if self.replaces:
            return row, place
        opens_run = (place == 0) | (self.letters[words[row], place - 1] != lost[row])
        return row[opens_run], place[opens_run]

    def hashes(
        self, words: np.ndarray, places: np.ndarray, rise: np.ndarray
    ) -> np.ndarray:
        """After the edit at each place. A replacement makes the code point there `rise` by so much."""
        return (
            self.whole[words] + rise * self.weights[places]
            if self.replaces
            else self.without[words, places]
        )
