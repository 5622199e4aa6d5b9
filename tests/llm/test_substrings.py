"""Tests for substring deduplication against a reference that stores every n-gram in the corpus."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddspulse.llm.substrings import cut_repeats, drop_repeated_passages
from oddspulse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import documents, prose, split
from tests.support import assert_same, rows


def reference_removal(texts: dict[int, str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        words, removed = split(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                doc_id,
                [word for pos, word in enumerate(words) if pos not in removed],
                len(removed),
            )
        )
    return results


def assert_removal_matches_reference(
    spark, texts: dict[int, str | None], window: int, **sizes: int
) -> None:
    deduped_df = cut_repeats(
        documents(spark, texts.items()).repartition(3), window, **sizes
    )
    actual = [
        (doc_id, split(text), n_removed)
        for doc_id, text, n_removed in rows(deduped_df, "doc_id", "text", "n_removed")
    ]
    assert sorted(actual) == reference_removal(texts, window)


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab", max_size=25), min_size=1, max_size=4), st.booleans())
def test_matching_statistics_use_only_earlier_text(texts, include_query):
    query_idx = len(texts) // 2
    reference = {
        (n,): " ".join(text).encode()
        for n, text in enumerate(texts)
        if include_query or n != query_idx
    }

    def longest_match_length(end: int) -> int:
        earlier_text = "|".join(
            [*texts[:query_idx], texts[query_idx][: end - 1] * include_query]
        )
        return max(
            length
            for length in range(end + 1)
            if texts[query_idx][end - length : end] in earlier_text
        )

    actual = SuffixAutomaton(reference).matching_statistics(
        (query_idx,), " ".join(texts[query_idx]).encode()
    )
    assert list(actual) == [
        longest_match_length(end + 1) for end in range(len(texts[query_idx]))
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_words": 200, "broadcast_shards": 2, "passages_per_task": 3}],
    ids=["broadcast", "many shards"],
)
def test_deduplicates_overlapping_periodic_and_frequent_passages(spark, sizes):
    rng = random.Random(1)
    source_words = split(prose(0, 6_000))

    def join_random_passages(seed: int) -> str:
        starts = [rng.randrange(400) for _ in range(3)]
        passages = (
            " ".join(source_words[start : start + rng.choice([19, 20, 21, 300])])
            for start in starts
        )
        return f" {prose(seed, 2)}\n".join(passages)

    texts = [
        None,
        "",
        "la " * 20,
        "la " * 700,
        "a b c " * 30,
        *[" ".join(source_words)] * 2,
        *[prose(1, 25)] * 30,
    ]
    texts += map(join_random_passages, range(10, 60))
    assert_removal_matches_reference(
        spark, dict(zip(rng.sample(range(-500, 500), len(texts)), texts)), 20, **sizes
    )


@pytest.mark.parametrize("window", [1, 9])
def test_deduplicates_texts_with_two_word_vocabulary(spark, window):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(40))) for doc_id in range(40)
    }
    assert_removal_matches_reference(
        spark, texts, window, shard_words=100, broadcast_shards=0
    )


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    shared = prose(1, 20)
    docs = [
        (1, shared),
        (1, shared),
        (2, f" a\tb {shared}\n\nc  d\n"),
        (3, f"\n{shared} "),
    ]
    docs += [(None, f"{shared} e"), (4, None)]
    actual = rows(
        drop_repeated_passages(documents(spark, docs)), "doc_id", "text", "n_chars"
    )
    assert_same(
        actual,
        [
            *[(1, shared, None)] * 2,
            (2, " a\tb\n\nc  d\n", 11),
            (None, "e", 1),
            (4, None, None),
        ],
    )
