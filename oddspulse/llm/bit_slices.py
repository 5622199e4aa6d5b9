"""Exact cross-products of integer vectors from their bit planes, for use inside tasks.

Once a dimension is shifted to start at zero, it is a weighted sum of a few bit planes, and a plane holds 64 rows in
one machine word. The sum over all rows of x[i] * x[j] is then the sum of 2^(a+b) * popcount(plane a of i AND plane b
of j). Nothing is rounded, so the result does not depend on the order or the partitioning of the rows.
"""

import numpy as np

WORD_BITS = 64


def select_integer_dtype(bound: int) -> type:
    """The fastest type that holds all integers up to this size: machine words, or else Python's integers."""
    return np.int64 if bound < 2**63 else object


def to_bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Unsigned rows as an array (dimension, bit, word), in which a word holds that bit of 64 rows."""
    rows, dimensions = shifted.shape
    by_dimension = np.zeros(
        (dimensions, rows + -rows % WORD_BITS),
        np.min_scalar_type(shifted.max(initial=0)),
    )
    by_dimension[:, :rows] = shifted.T
    bits = range(max(int(shifted.max(initial=0)).bit_length(), 1))
    return np.stack(
        [np.packbits(by_dimension >> bit & 1, axis=1).view(np.uint64) for bit in bits],
        axis=1,
    )


def cross_products(planes: np.ndarray) -> np.ndarray:
    """The matrix of the sums of products of any two dimensions."""
    dimensions, bits, words = planes.shape
    by_weight = np.zeros((dimensions, dimensions, 2 * bits - 1), np.int64)
    for dimension in range(dimensions):
        for bit in range(bits):
            shared = np.bitwise_count(planes[dimension, bit] & planes[dimension:])
            by_weight[dimension, dimension:, bit : bit + bits] += shared.sum(
                axis=2, dtype=np.uint32
            )
    exact = select_integer_dtype(words * WORD_BITS * 4**bits)
    upper = sum(
        by_weight[:, :, weight].astype(exact) << weight
        for weight in range(2 * bits - 1)
    )
    return upper + np.triu(upper, 1).T


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """The sum of the outer products of (1, x) over all rows x: their number, their sums and their cross-products."""
    least = vectors.min(axis=0)
    shifted = np.column_stack(
        [np.ones(len(vectors), np.uint64), (vectors - least).view(np.uint64)]
    )
    # A shifted entry and its shift together are at most three times the largest entry.
    reach = 3 * max(-int(least.min(initial=0)), int(vectors.max(initial=1)))
    exact = select_integer_dtype(len(vectors) * reach**2)
    products = cross_products(to_bit_planes(shifted)).astype(exact)
    shift = np.array([0, *least.tolist()], exact)
    mixed = np.outer(shift, products[0])
    return products + mixed + mixed.T + len(vectors) * np.outer(shift, shift)
