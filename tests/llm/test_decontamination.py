"""Tests for benchmark matching, checked against brute-force scoring of every window and item."""

import random
from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa
import pytest

from oddspulse.llm.arrays import gram_hashes
from oddspulse.llm.benchmark_index import (
    MAX_WEIGHT,
    BenchmarkIndex,
    HammingIndex,
    MatchRule,
    extract_normalized_words,
)
from oddspulse.llm.corpus import TABLES
from oddspulse.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.support import documents, prose, split, table
from tests.support import assert_same, rows


def shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[offset:] for offset in range(5))))


def max_window_similarity(text: str, item: str) -> float:
    words = split(text)
    size = len(split(item))
    item_shingles = shingles(split(item))
    windows = (
        shingles(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
    )
    return max(
        (window & item_shingles).total() / (window | item_shingles).total()
        for window in windows
    )


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (3, 4), (7, 2)])
def test_hamming_index_returns_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    neighbors = (
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius)))
        for _ in range(300)
    )
    fingerprints = np.array(list(neighbors), np.uint64)
    sizes = np.arange(300) % 2
    actual = set(
        zip(
            *HammingIndex(fingerprints, sizes, radius, blocks).within_radius(
                fingerprints[:50], 1
            )
        )
    )
    assert actual == set(
        zip(
            *np.nonzero(
                (np.bitwise_count(fingerprints[:50, None] ^ fingerprints) <= radius)
                & (sizes == 1)
            )
        )
    )


@pytest.mark.parametrize(
    "block_shingles", [2_000_000, 300], ids=["one block", "several blocks"]
)
def test_matches_edited_items_with_exact_similarity(spark, block_shingles):
    rng = random.Random(1)
    items = {n: prose(n, 14 + 12 * n) for n in range(8)}

    def make_contaminated_text(doc: int) -> str:
        words = split(items[doc % 8])
        for position in rng.sample(range(len(words) - 2), doc % 3):
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["two", "more"]]
            )
        return " ".join(
            [prose(100 + doc, doc % 5 * 4), *words, prose(300 + doc, doc % 2 * 9)]
        )

    texts = {doc: make_contaminated_text(doc) for doc in range(120)}
    scores = (
        (doc, item, max_window_similarity(texts[doc], items[item]))
        for doc in texts
        for item in items
    )
    expected = {
        (doc, item): similarity for doc, item, similarity in scores if similarity >= 0.8
    }
    benchmark = table(spark, TABLES["benchmark"], items.items())
    matches = find_benchmark_matches(
        documents(spark, texts.items()), benchmark, block_shingles=block_shingles
    )
    actual = {
        (doc, item): similarity
        for doc, item, similarity in rows(matches, "doc_id", "item_id", "similarity")
    }
    edited_pairs = {pair for pair, similarity in expected.items() if similarity < 1}
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert actual.keys() == expected.keys() and len(edited_pairs) > 15


def test_matches_all_items_at_similarity_threshold(spark):
    items = {n: prose(n, 49) for n in range(100)}
    texts = {}
    # Each synthetic text is an item with one word replaced, so the two share 40 of 50 shingles (Jaccard 0.8).
    for doc in range(4_000):
        words = split(items[doc % 100])
        words[4 + doc // 100] = "replaced"
        texts[doc] = " ".join(words)
    expected = {
        (doc, doc % 100)
        for doc in texts
        if max_window_similarity(texts[doc], items[doc % 100]) >= 0.8
    }
    matches = find_benchmark_matches(
        documents(spark, texts.items()),
        table(spark, TABLES["benchmark"], items.items()),
    )
    actual = set(rows(matches, "doc_id", "item_id"))
    assert len(actual) == len(texts) and actual == expected


def test_no_matches_without_hamming_index_candidates(monkeypatch):
    words = extract_normalized_words(pa.array([prose(1, 30)]))
    shingle_hashes = gram_hashes(words.hashes(), 5).view(np.int64)
    item = pa.table(
        {
            "shingle": shingle_hashes,
            **dict.fromkeys(
                ("item", "item_id", "weight"), [MAX_WEIGHT] * len(shingle_hashes)
            ),
        }
    )
    index = BenchmarkIndex(item, 5, MatchRule())
    assert len(list(index.matches(words, words.hashes()))) == 1
    monkeypatch.setattr(
        HammingIndex, "within_radius", lambda *_: (np.zeros(0, int), np.zeros(0, int))
    )
    assert not list(index.matches(words, words.hashes()))


def test_matches_items_with_shared_prefixes_by_weighted_similarity(spark):
    rng = random.Random(2)
    items = {
        n: f"{prose(-1 - n % 3, 10 + 8 * (n % 3))} {prose(50 + n, 35)}"
        for n in range(18)
    }
    item_frequency = Counter(
        shingle for item in items.values() for shingle in shingles(split(item))
    )
    idf = {
        shingle: log1p(len(items) / count) / log1p(len(items))
        for shingle, count in item_frequency.items()
    }

    def weighted_similarity(text: str, item: str) -> float:
        words = split(text)
        size = len(split(item))
        item_shingles = shingles(split(item))

        def total_weight(counts: Counter) -> int:
            return sum(
                n * (round(MAX_WEIGHT * idf[s]) if s in item_shingles else MAX_WEIGHT)
                for s, n in counts.items()
            )

        windows = (
            shingles(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        )
        return max(
            total_weight(window & item_shingles) / total_weight(window | item_shingles)
            for window in windows
        )

    def make_contaminated_text(doc: int) -> str:
        words = split(items[doc % 18])
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], ["other"], ["two", "more"]])
        return " ".join(["so", *words, "then"])

    texts = {doc: make_contaminated_text(doc) for doc in range(400)}
    scores = {
        (doc, item): weighted_similarity(texts[doc], items[item])
        for doc in texts
        for item in items
    }
    expected = {pair: value for pair, value in scores.items() if value >= 0.8}
    matches = find_benchmark_matches(
        documents(spark, texts.items()),
        table(spark, TABLES["benchmark"], items.items()),
    )
    actual = {
        (doc, item): value
        for doc, item, value in rows(matches, "doc_id", "item_id", "similarity")
    }
    assert actual == pytest.approx(expected) and 100 < len(expected) < 350


def test_drops_trimmed_document_when_original_is_contaminated(spark):
    item_words = split(prose(1, 60))
    prefix = prose(2, 30)
    original_docs = documents(
        spark, [(doc, " ".join([prefix, *item_words])) for doc in (1, 2, None)]
    )
    trimmed_text = " ".join([prefix, *item_words[25:]])
    docs = documents(
        spark,
        [
            (1, trimmed_text),
            (2, prose(3, 30)),
            (3, trimmed_text),
            (None, trimmed_text),
            (4, " ".join(item_words)),
        ],
    )
    clean_docs = drop_contaminated(
        docs,
        table(spark, TABLES["benchmark"], [(0, " ".join(item_words))]),
        uncut=original_docs,
    )
    assert_same(rows(clean_docs, "doc_id"), [(2,), (3,), (None,)])


def test_matching_ignores_case_and_punctuation_and_discounts_shared_instructions(spark):
    instruction = prose(1, 60)
    items = [(n, f"{instruction} {prose(10 + n, 4)}") for n in range(30)]
    items += [
        (40, "What is the capital of Île-de-France, please?"),
        (41, "Tiny item"),
        (41, "Tiny item"),
    ]
    items += [(42, None), (43, "?!"), (None, "an item that has no id")]
    texts = {
        1: "Quiz: “WHAT is the\ncapital of île de France — please”",
        2: f"{instruction} {prose(99, 4)}",
        3: f"so {items[7][1]} and a tiny item " * 300,
        4: "tiny",
        5: "item",
        6: None,
        None: "An item that has no id.",
    }
    docs = documents(spark, texts.items()).coalesce(1)
    benchmark = table(spark, TABLES["benchmark"], items)
    report = rows(
        build_contamination_report(docs, benchmark).filter("contaminated"),
        "doc_id",
        "similarity",
        "matched_items",
    )
    assert_same(report, [(1, 1.0, "40"), (3, 1.0, "7,41"), (None, 1.0, "")])
    assert_same(
        rows(drop_contaminated(docs, benchmark), "doc_id"), [(2,), (4,), (5,), (6,)]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
