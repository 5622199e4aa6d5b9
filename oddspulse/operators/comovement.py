"""Find co-moving markets by the cosine similarity of their hourly price changes.

Random-hyperplane LSH (Charikar, 2002) hashes each market into one bucket per band. Only markets that share
a bucket are compared, using a 32-byte signature from separate hyperplanes. The full vectors are joined only to
the remaining candidate pairs to compute exact similarities. The bucket count scales with the number of markets,
and the band count is chosen so that a pair exactly at the threshold is still found with the requested recall.
"""

import math
from collections.abc import Iterator
from datetime import datetime
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.numeric import is_probability
from oddspulse.functions.time import HOUR, as_utc, timestamp_literal, steps_to_reach
from oddspulse.sources.scratch import materialize

WEEK_HOURS = 168
MIN_MOVES = 24
MIN_BITS = 3
# Small inputs have few pairs, so a single miss hurts recall significantly and extra bands are cheap.
MIN_BANDS = 16
TARGET_BUCKET_SIZE = 1_024
MAX_BLOCK_SIZE = 2_048
SIGNATURE_BITS = 256
# Fraction of the false-negative budget (1 - recall) allocated to the signature filter.
SIGNATURE_RECALL_LOSS = 0.1


def compute_hourly_moves(ticks: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Collect non-zero changes between consecutive hourly closes for markets with at least `MIN_MOVES` of them."""
    in_range = (F.col("ts") >= timestamp_literal(start)) & (
        F.col("ts") < timestamp_literal(as_utc(start) + hours * HOUR)
    )
    closes = (
        ticks.where(in_range & is_probability("price"))
        .groupBy(
            "market_uid",
            (-steps_to_reach("ts", timestamp_literal(start), HOUR)).alias("hour"),
        )
        .agg(F.max_by("price", "ts").alias("close"))
    )
    previous_hour = (
        Window.partitionBy("market_uid").orderBy("hour").rangeBetween(-1, -1)
    )
    return (
        closes.withColumn(
            "change", F.col("close") - F.first("close").over(previous_hour)
        )
        .where(F.col("change") != 0)
        .groupBy("market_uid")
        .agg(F.collect_list(F.struct("hour", "change")).alias("moves"))
        .where(F.size("moves") >= MIN_MOVES)
        .select(
            "market_uid",
            F.col("moves.hour").alias("hours"),
            F.col("moves.change").alias("changes"),
        )
    )


def find_comoving_markets(
    ticks: DataFrame,
    end: datetime,
    hours: int = WEEK_HOURS,
    threshold: float = 0.7,
    recall: float = 0.95,
    max_block: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Find market pairs whose price changes over the `hours` before `end` have cosine similarity >= `threshold`."""
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    moves = materialize(compute_hourly_moves(ticks, as_utc(end) - hours * HOUR, hours))
    band_bits = max(MIN_BITS, (moves.count() // TARGET_BUCKET_SIZE).bit_length())
    mismatch_prob = math.acos(threshold) / math.pi
    signature_recall = 1 - SIGNATURE_RECALL_LOSS * (1 - recall)
    num_bands = math.ceil(
        math.log1p(-recall / signature_recall)
        / math.log1p(-((1 - mismatch_prob) ** band_bits))
    )
    hashed = materialize(
        _compute_lsh_signatures(moves, hours, max(num_bands, MIN_BANDS), band_bits)
    )
    members = hashed.select(
        "market_uid", "signature", F.posexplode("buckets").alias("band", "bucket")
    )
    candidates = _compare_blocks(
        _assign_block_pairs(members, max_block),
        _max_hamming_distance(mismatch_prob, signature_recall),
    )
    for side in "ab":
        unit_vectors = hashed.select("market_uid", "direction").toDF(
            f"market_{side}", side
        )
        candidates = candidates.join(unit_vectors, f"market_{side}")
    cosine = F.aggregate(
        F.zip_with("a", "b", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
    pairs = candidates.select(
        "market_a", "market_b", F.least(cosine, F.lit(1.0)).alias("similarity")
    )
    return pairs.where(F.col("similarity") >= threshold)


def _max_hamming_distance(split: float, quantile: float) -> int:
    """Return the `quantile` of the Hamming distance between signatures whose bits each differ with probability `split`."""
    n = SIGNATURE_BITS
    pmf = (math.comb(n, k) * split**k * (1 - split) ** (n - k) for k in range(n))
    return sum(cdf < quantile for cdf in accumulate(pmf))


def _compute_lsh_signatures(
    moves: DataFrame, hours: int, num_bands: int, band_bits: int
) -> DataFrame:
    """Compute each market's unit vector of price changes, its signature and its LSH bucket in every band."""

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band_planes = np.random.default_rng(seed=0).standard_normal(
            (num_bands, hours, band_bits)
        )
        signature_planes = np.random.default_rng(seed=1).standard_normal(
            (hours, SIGNATURE_BITS)
        )
        for batch in filter(len, batches):
            vectors = np.zeros((len(batch), hours))
            row_indices = np.repeat(np.arange(len(batch)), batch["hours"].map(len))
            vectors[row_indices, np.concatenate(batch["hours"].tolist())] = (
                np.concatenate(batch["changes"].tolist())
            )
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            buckets = np.column_stack(
                [
                    (vectors @ band > 0) @ (1 << np.arange(band_bits))
                    for band in band_planes
                ]
            )
            signatures = [
                packed.tobytes()
                for packed in np.packbits(vectors @ signature_planes > 0, axis=1)
            ]
            yield batch[["market_uid"]].assign(
                direction=list(vectors), signature=signatures, buckets=list(buckets)
            )

    schema = "market_uid string, direction array<double>, signature binary, buckets array<bigint>"
    return moves.mapInPandas(hash_batches, schema)


def _assign_block_pairs(members: DataFrame, max_block: int) -> DataFrame:
    """Split oversized buckets into blocks and replicate each market to every block pair that includes its block."""
    oversized_buckets = materialize(
        members.groupBy("band", "bucket").count().where(F.col("count") > max_block)
    )
    num_blocks = F.coalesce(F.ceil(F.col("count") / max_block), F.lit(1))
    return (
        members.join(oversized_buckets, ["band", "bucket"], "left")
        .withColumn("block", F.pmod(F.xxhash64("market_uid"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("count", "partner")
    )


def _compare_blocks(members: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct market pairs within Hamming distance `max_distance`, using one matrix product per block pair."""

    def compare_signatures(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.unpackbits(
            np.frombuffer(b"".join(group["signature"]), np.uint8)
        ).reshape(len(group), -1)
        signs = 2 * bits.astype(np.float32) - 1
        left, right = (
            np.flatnonzero(group["block"] == group[side])
            for side in ("low_block", "high_block")
        )
        rows, columns = np.nonzero(
            signs[left] @ signs[right].T >= SIGNATURE_BITS - 2 * max_distance
        )
        uids = group["market_uid"].to_numpy()
        pairs = pd.DataFrame({"one": uids[left[rows]], "other": uids[right[columns]]})
        # When comparing a block with itself, keep the upper triangle to drop mirrored pairs and self-matches.
        return pairs[(rows < columns) | (not np.array_equal(left, right))]

    return (
        members.groupBy("band", "bucket", "low_block", "high_block")
        .applyInPandas(compare_signatures, "one string, other string")
        .select(
            F.least("one", "other").alias("market_a"),
            F.greatest("one", "other").alias("market_b"),
        )
        .distinct()
    )
