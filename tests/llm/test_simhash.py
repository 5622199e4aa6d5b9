"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest
import xxhash

from oddspulse.llm.hamming_balls import find_edges_within_radius
from oddspulse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import documents, prose, split, table
from tests.support import assert_same, rows


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_connected_components_of_similar_pairs(spark):
    base_words = split(prose(1, 900))
    texts = [
        " ".join([*base_words[:pos], "changed", *base_words[pos + 1 :]])
        for pos in range(0, 900, 60)
    ]
    texts += [None, "", " \t\n", "One", "one", "É a", "é a"]
    texts += ["a\x0bb  c\rd e", "A B C D E", "a\xa0b", "x " * 9, prose(2, 50)]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 4
        ],
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    ]
    assert_same(
        rows(near_duplicate_groups(documents(spark, enumerate(texts)))), expected
    )


def test_bit_counts_do_not_overflow_on_long_text():
    text = "a b " * 40_000 + "c"
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "cell_variants"),
    [(4, 2_000_000), (3, 2_000_000), (4, 20_000), (0, 2_000_000)],
)
def test_edges_are_within_radius_and_preserve_connected_components(
    spark, radius, cell_variants
):
    rng, fingerprints = random.Random(radius), set()
    for cluster_size in (200, *[3] * 40):
        center = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        )
        fingerprints |= {(center ^ mask) - 2**63 for mask in flip_masks}
    edges = rows(
        find_edges_within_radius(
            table(spark, "fingerprint bigint", zip(fingerprints)), radius, cell_variants
        )
    )
    assert all(0 < distance(a, b) <= radius for a, b in edges)
    reference_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if distance(a, b) <= radius
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_with_min_id_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 30) for seed in range(3))
    docs_df = documents(
        spark,
        [
            (5, text_a),
            (2, text_a.upper().replace("É", "é")),
            (None, text_a),
            (2, text_b),
            (None, text_c),
        ],
    )
    assert_same(
        rows(drop_near_duplicates(docs_df.union(docs_df)), "doc_id"),
        [(2,), (2,), (None,)],
    )
