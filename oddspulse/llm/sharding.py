"""Shard assignment using a permutation-filled lookup table (Maglev hashing; Eisenbud et al., 2016).

Each shard's name determines its preference order over the slots of a prime-sized table. Shards claim their
next free slot in weighted round-robin order until the table is full, and a row is assigned to the owner of the
slot that its key hashes to. Shards are therefore balanced to within one slot, each row is assigned
independently, and adding or removing a shard remaps few rows besides that shard's own.
"""

import hashlib
import heapq
from collections.abc import Iterable, Mapping, Sequence
from math import inf, isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_000

Shards = Iterable[str] | Mapping[str, float]


def make_shard_names(count: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(count)]


def build_slot_table(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard name for each slot. `shards` holds names or maps names to weights; order does not matter.

    Changing `slots` remaps rows to different slots, so choose it once, at about 100 times the
    expected number of shards.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not weights or not all(0 < weight < inf for weight in weights.values()):
        raise ValueError("give at least one shard, and only positive weights")
    if not max(2, len(weights)) <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime between the number of shards and {MAX_SLOTS}"
        )
    slot_table = [None] * slots
    heap = sorted(
        (1 / weight, name, 1, *_offset_and_stride(name, slots))
        for name, weight in weights.items()
    )
    for _ in range(slots):
        _, name, turn, slot, stride = heap[0]
        while slot_table[slot] is not None:
            slot = (slot + stride) % slots
        slot_table[slot] = name
        heapq.heapreplace(
            heap, ((turn + 1) / weights[name], name, turn + 1, slot, stride)
        )
    return slot_table


def build_lookup_table(
    spark: SparkSession, shards: Shards, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the result of `build_slot_table` as a DataFrame of (slot, shard)."""
    slot_table = build_slot_table(shards, slots)
    shard_indices = {
        name: str(index) for index, name in enumerate(sorted(set(slot_table)))
    }
    index_array = F.split(
        F.lit(",".join(shard_indices[name] for name in slot_table)), ","
    ).cast("array<int>")
    slots_df = spark.range(1, numPartitions=1).select(
        F.posexplode(index_array).alias("slot", "owner")
    )
    return slots_df.select(
        "slot", F.lit(list(shard_indices))[F.col("owner")].alias("shard")
    )


def assign_shards(
    rows: DataFrame,
    shards: Shards,
    key_columns: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle, replacing any existing columns with those names.

    Rows with equal keys, including duplicates, go to the same shard. Rows with an all-null key are hashed
    on their other columns to avoid skewing one shard. Empty input produces empty output.
    """
    rows = rows.withColumn("slot", _slot(key_columns, slots)).drop("shard")
    sharded_df = rows.join(
        F.broadcast(build_lookup_table(rows.sparkSession, shards, slots)), "slot"
    )
    return sharded_df.select(
        sharded_df.colRegex("`(?s)(?!slot$|shard$).*`"), "slot", "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    A shard that is too large for one task is split across several files. Returns one summary row
    (shard, n_rows, n_files) per non-empty shard.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    file_stats_df = written_df.groupBy(
        "shard", written_df.metadataColumn("_metadata")["file_path"]
    ).count()
    return file_stats_df.groupBy("shard").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_files")
    )


def _offset_and_stride(name: str, slots: int) -> tuple[int, int]:
    """Return a shard's first slot and stride. Because `slots` is prime, the probe sequence visits every slot."""
    digest = hashlib.sha256(name.encode()).digest()
    return (
        int.from_bytes(digest[:16]) % slots,
        int.from_bytes(digest[16:]) % (slots - 1) + 1,
    )


def _slot(key_columns: Sequence[str], slots: int) -> Column:
    has_key = F.array_contains(
        F.array(*(F.col(column).isNotNull() for column in key_columns)), True
    )
    hash_value = F.when(has_key, F.xxhash64(*key_columns)).otherwise(
        F.xxhash64(F.struct("*").cast("string"))
    )
    return F.pmod(hash_value, F.lit(slots)).cast("int")
