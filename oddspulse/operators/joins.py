"""Helpers for skewed joins and for selective joins in which most rows have no match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to broadcast. Broadcasting avoids shuffling the other side of the join.
BROADCAST_KEYS = 100_000
# Larger key sets are broadcast as a blocked Bloom filter, where each key sets a few bits of one 64-bit word. Once the
# word limit is reached, extra keys only raise the false-positive rate.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MOST_WORDS = 1_000_000


def lookup(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a DataFrame aggregated by the same join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. The
    aggregated side is already partitioned by the key, so Spark would skip its shuffle and process the hot key
    in a single task. Rebalancing that smaller side restores the skew join optimisation.
    """
    return rows.join(aggregated.hint("rebalance"), on, how)


def with_hash_join_hint(keys: DataFrame, count: int) -> DataFrame:
    """Hint `keys` as the build side of a broadcast or shuffle hash join, based on `count`, to avoid sorting a skewed probe side."""
    return keys.hint("broadcast" if count <= BROADCAST_KEYS else "shuffle_hash")


def split_by_bloom_filter(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches for `filter_keys`, without shuffling `rows`.

    `filter_keys` has approximately `count` rows, and its key column types must match those of `rows`.
    """
    rows, filter_keys = (
        df.withColumn("_digest", F.xxhash64(*key)) for df in (rows, filter_keys)
    )
    digest = F.col("_digest")
    temp_cols = ("_digest", "_word", "_bits")
    word_index = F.shiftrightunsigned(digest, 6 * BITS_PER_KEY) % min(
        count // KEYS_PER_WORD + 1, MOST_WORDS
    )
    bit_positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), map(_bit_mask, bit_positions))
    bloom_filter = F.broadcast(
        filter_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    might_match = key_mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    # Spark would push a semi-join below the digest projection and rehash each key for the word index and every bit.
    probed = rows.join(bloom_filter, word_index == F.col("_word"), "left")
    return probed.filter(might_match).drop(*temp_cols), probed.filter(
        ~might_match.eqNullSafe(True)
    ).drop(*temp_cols)


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
