"""Tests that the slot table is balanced and stable, and that rows are sharded according to it."""

import hashlib
from collections import Counter
from itertools import cycle

import pytest
import xxhash

from oddspulse.llm.sharding import (
    assign_shards,
    build_slot_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import documents
from tests.support import assert_same, rows


def reference_slot_table(shards: list[str], slots: int) -> list[str]:
    """Build a Maglev table from full preference lists, assigning each shard its first free slot in round-robin order."""
    preferences, slot_table = {}, {}
    for name in shards:
        offset, stride = divmod(
            int(hashlib.sha256(name.encode()).hexdigest(), 16), 2**128
        )
        preferences[name] = [
            (offset + step * (stride % (slots - 1) + 1)) % slots
            for step in range(slots)
        ]
        assert sorted(preferences[name]) == list(range(slots))
    for _, name in zip(range(slots), cycle(sorted(shards))):
        slot_table[
            next(slot for slot in preferences[name] if slot not in slot_table)
        ] = name
    return [slot_table[slot] for slot in range(slots)]


@pytest.mark.parametrize(("count", "slots"), [(1, 2), (7, 7), (5, 101), (40, 1_009)])
def test_slot_table_matches_reference(count, slots):
    assert build_slot_table(make_shard_names(count), slots) == reference_slot_table(
        make_shard_names(count), slots
    )


def test_slot_table_is_balanced_and_order_independent():
    shards = make_shard_names(100)
    slot_table = build_slot_table(shards)
    assert set(Counter(slot_table).values()) == {655, 656}
    assert build_slot_table(reversed(shards)) == slot_table


def test_slot_counts_are_proportional_to_weights():
    assert Counter(build_slot_table({"large": 3, "small": 1}, slots=401)) == {
        "large": 301,
        "small": 100,
    }


def test_adding_shard_moves_few_slots_between_existing_shards():
    before = build_slot_table(make_shard_names(100))
    after = build_slot_table(make_shard_names(101))
    moved = [new for old, new in zip(before, after) if new not in (old, "shard-00100")]
    assert len(moved) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a"], 9), ("abcd", 3), ({"a": 0}, 7), (["a"], 2_000_003)],
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_rows_to_shards_by_hash_slot(spark):
    def compute_slot(doc_id: int) -> int:
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), 42)
        return int.from_bytes(digest, signed=True) % 101

    ids = [*range(-20, 20), 3, 3]
    slot_table = reference_slot_table(["a", "b", "c"], 101)
    sharded_df = assign_shards(documents(spark, zip(ids)), "abc", slots=101)
    assert_same(
        rows(sharded_df, "doc_id", "slot", "shard"),
        [(id_, compute_slot(id_), slot_table[compute_slot(id_)]) for id_ in ids],
    )


def test_distributes_and_writes_all_rows_with_null_keys(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(None, str(i)) for i in range(300)]), "abc"
    )
    row_counts = dict(
        rows(write_shards(sharded_df, str(tmp_path / "shards")), "shard", "n_rows")
    )
    assert (
        sum(row_counts.values()) == 300
        and min(row_counts[shard] for shard in "abc") > 70
    )
    assert (
        spark.read.parquet(str(tmp_path / "shards" / "shard=a")).count()
        == row_counts["a"]
    )
