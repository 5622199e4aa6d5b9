"""Ragged arrays and texts in numpy, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
LONG_WORD_BYTES = 64
# The golden-ratio increment and the first multiplier of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each offset and the next."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the rows that differ from their predecessor in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_start_indices(heads: np.ndarray) -> np.ndarray:
    """For each row, the position of the last marked row up to it."""
    return np.flatnonzero(heads)[np.cumsum(heads) - 1]


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit` plus their last element."""
    cuts = [
        *np.flatnonzero(
            mark_run_starts(lengths_to_offsets(weights)[:-1] // limit)
        ).tolist(),
        len(weights),
    ]
    return map(slice, cuts, cuts[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about `limit` bytes of `column`, which bounds the arrays made from each."""
    for batch in batches:
        for part in split_by_weight(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[part]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, and the offsets between them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between each offset and the next, as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def join_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions in `wanted` and in the sorted `keys` of all pairs of equal values."""
    first = np.searchsorted(keys, wanted)
    counts = np.searchsorted(keys, wanted, "right") - first
    return np.repeat(np.arange(len(wanted)), counts), concat_ranges(first, counts)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, one to one."""
    for _ in range(2):
        values *= HASH_MULTIPLIER
        values ^= values >> np.uint64(29)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, computed for all spans at once, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix_hashes(
        (eight_at[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, LONG_WORD_BYTES, 8):
        left = lengths[rest] - done
        hashes[rest] = mix_hashes(
            hashes[rest]
            ^ (eight_at[starts[rest] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)])
        )
        rest = rest[left > 8]
    for span in rest:
        hashes[span] = xxhash.xxh64_intdigest(data[starts[span] : ends[span]])
    return hashes


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive hashes, in a logarithmic number of passes."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        hashes = mix_hashes(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        covered += step
    return hashes


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as a row of bytes, the lowest first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of `bits_of`."""
    return np.packbits(bits, bitorder="little").view("<u8")


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as spans of their bytes. Text i has the words `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte=is_not_space) -> "Words":
        data, bounds = get_string_buffers(texts)
        inside = np.concatenate([[False], is_word_byte(data), [False]])
        breaks = inside[1:] != inside[:-1]
        breaks[bounds] = True
        starts = np.flatnonzero(breaks & inside[1:])
        return cls(
            data,
            starts,
            np.flatnonzero(breaks & inside[:-1]),
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text to which each of these words belongs."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, size: int) -> np.ndarray:
        """The words at which `size` consecutive words of one text start."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))
