"""Tests for similarity search and grouping against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddspulse.operators import comovement, matching
from oddspulse.operators.components import connected_components
from oddspulse.queries.ticks import comoving_markets
from oddspulse.schemas import MARKET, PRICE_TICK
from tests.support import NAN, NOW, assert_same, frame, market, rows, run_sql, tick

HOURLY_CHANGES_SQL = """
WITH closes AS (
    SELECT market_uid, floor(epoch(ts - TIMESTAMPTZ '2024-01-24 00:00:00+00') / 3600)::INT AS hour,
           arg_max(price, ts) AS close
    FROM price_tick WHERE price BETWEEN 0 AND 1 AND hour BETWEEN 0 AND 167 GROUP BY 1, 2)
SELECT a.market_uid, a.hour, a.close - b.close
FROM closes a JOIN closes b ON a.market_uid = b.market_uid AND a.hour = b.hour + 1 AND a.close <> b.close
QUALIFY count(*) OVER (PARTITION BY a.market_uid) >= 24"""


def make_markets_with_questions(spark, questions: dict[str, set[str]]):
    return frame(
        spark,
        MARKET,
        [market(uid, question=" ".join(words)) for uid, words in questions.items()],
    )


def generate_similar_word_sets(seed: int) -> dict[str, set[str]]:
    """Generate clusters of near-duplicate word sets, sized around each boundary where signature length changes."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    questions = {"empty": set()}
    for size in (1, 2, 4, 5, 9, 10, 14, 29, 33, 118, 130):
        base = rng.sample(vocabulary, size)
        for variant in range(14):
            dropped, added = (rng.randint(0, 1 + size // 8) for _ in range(2))
            questions[f"{size}-{variant}"] = {
                *rng.sample(base, size - dropped),
                *rng.sample(vocabulary, added),
            }
    return questions


def reference_similar_pairs(
    questions: dict[str, set[str]], threshold: Fraction
) -> list[tuple]:
    non_empty = sorted((uid, words) for uid, words in questions.items() if words)
    pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(non_empty, 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= threshold
    ]


def reference_connected_components(nodes, edges) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(2, 3)])
def test_finds_all_similar_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(matching, "COPIES_PER_PART", 2)
    questions = generate_similar_word_sets(1)
    actual = matching.find_similar_questions(
        make_markets_with_questions(spark, questions), threshold
    )
    assert_same(rows(actual), reference_similar_pairs(questions, threshold))


def test_pairs_for_heavily_duplicated_question_are_spread_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "COPIES_PER_PART", 5)
    pairs = matching.find_similar_questions(
        make_markets_with_questions(spark, {f"m{i}": {"same"} for i in range(400)})
    )
    pairs_per_task = [
        count for _, count in rows(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(pairs_per_task) == 400 * 399 / 2
        and max(pairs_per_task) < sum(pairs_per_task) / 3
    )


def test_many_near_duplicates_are_grouped_without_all_pairs_comparison(
    spark, monkeypatch
):
    template = {f"t{i}" for i in range(9)}
    variants = {f"family-{i}": template | {f"own{i}"} for i in range(600)}
    near_misses = {f"miss-{i}": template | {f"x{i}", f"y{i}"} for i in range(200)}
    questions = {
        **generate_similar_word_sets(2),
        **variants,
        **near_misses,
        "via-one": template | {"own7", "more"},
    }
    candidate_counts = []
    original_verify = matching._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(matching, "_verified", count_and_verify)
    grouped = matching.group_related_markets(
        make_markets_with_questions(spark, questions)
    )
    assert_same(
        rows(grouped),
        reference_connected_components(
            questions, reference_similar_pairs(questions, matching.SIMILARITY_THRESHOLD)
        ),
    )
    assert sum(candidate_counts) < len(variants) ** 2 / 20


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (600, 601),
        (601, 600),
        (700, 700),
    ]
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    expected = [
        (node, component_id)
        for node, component_id, _ in reference_connected_components(nodes, edges[:-1])
    ]
    assert_same(
        rows(connected_components(spark.createDataFrame(edges, "a long, b long"))),
        expected,
    )


def assert_cosine_similarities_match(
    actual: list[tuple], vectors: dict[str, np.ndarray]
) -> None:
    uids = sorted(vectors)
    unit_vectors = np.array(
        [vectors[uid] / np.linalg.norm(vectors[uid]) for uid in uids]
    )
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = {
        (uids[a], uids[b]): cosines[a, b] for a, b in zip(*np.nonzero(cosines >= 0.7))
    }
    assert (
        len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.95 * len(expected) > 0
    )
    assert all(
        similarity == pytest.approx(expected[a, b], abs=1e-12)
        for a, b, similarity in actual
    )


def test_comoving_markets_on_sample_tables(spark, large_tables):
    vectors = {}
    for uid, hour, change in rows(run_sql(HOURLY_CHANGES_SQL, large_tables)):
        vectors.setdefault(uid, np.zeros(168))[hour] = change
    assert_cosine_similarities_match(
        rows(comoving_markets(spark, large_tables)), vectors
    )


def test_comoving_markets_with_split_bucket(spark):
    rng = np.random.default_rng(4)
    base_signal = rng.normal(size=41)
    prices = {
        f"m{i}": 0.5 + 0.02 * (base_signal + rng.normal(size=41) * i / 30)
        for i in range(40)
    }
    ticks = [
        tick(uid, hour - 41, price)
        for uid, series in prices.items()
        for hour, price in enumerate(series)
    ]
    ticks += [
        tick("short", hour - 41, price) for hour, price in enumerate(prices["m0"][:24])
    ]
    ticks += [
        tick("m1", -5.5, NAN),
        tick("m1", -6.5, 55.0),
        tick("m1", -7.5, None),
        tick("m1", 0, 1.0),
    ]
    actual = comovement.find_comoving_markets(
        frame(spark, PRICE_TICK, ticks), NOW, max_block=6
    )
    assert_cosine_similarities_match(
        rows(actual), {uid: np.diff(series) for uid, series in prices.items()}
    )
