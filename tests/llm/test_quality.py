"""Tests for quality metrics against a reference implementation, and for adaptive per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddspulse.llm import quantiles
from oddspulse.llm.quality import (
    SHRINKAGE_HALF_LIFE_DOCS,
    RULES,
    drop_low_quality,
    judge_quality,
    compute_quality_metrics,
    compute_thresholds,
)
from tests.llm.support import documents, prose, split
from tests.support import assert_same, rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def make_symbol_heavy_text(seed: int) -> str:
    return prose(seed, 60).replace(" ", "# ", 30)


def test_counts_match_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "a\na\n a\n\n\na\r\na",
        "📈\xa0<b> #1|",
        "w " * 8,
        "w " * 9,
        prose(1, 19),
        prose(1, 20),
    ]
    texts += [
        f"{prose(2, 9)} {prose(3, n_words)} {prose(2, 9)}" for n_words in (41, 42)
    ]
    texts += [
        "".join(rng.choice("ab") + rng.choice(" \n") for _ in range(60))
        for _ in range(20)
    ]
    quality_df = judge_quality(documents(spark, enumerate(texts)))
    assert_same(
        rows(quality_df, "doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_applies_thresholds_per_group(spark):
    clean_rows = [(n, prose(n, 60), "en", "news") for n in range(200)]
    code_rows = [
        (n, make_symbol_heavy_text(n), lang, "code")
        for lang in ("en", None)
        for n in range(200, 260)
    ]
    expected_kept = {
        ("en", "news"): False,
        ("en", "tiny"): False,
        (None, "tiny"): True,
        ("xx", None): False,
    }
    docs_df = documents(
        spark,
        [
            *clean_rows,
            *code_rows,
            *((999, make_symbol_heavy_text(999), *group) for group in expected_kept),
        ],
    )
    rejected = rows(
        judge_quality(docs_df).filter("NOT kept"), "lang", "source", "failed_rules"
    )
    assert_same(
        rejected,
        [(*group, ["symbols"]) for group, kept in expected_kept.items() if not kept],
    )
    assert rows(drop_low_quality(docs_df).filter("doc_id = 999"), "lang", "source") == [
        (None, "tiny")
    ]


def test_similarly_sized_sources_get_similar_thresholds(spark):
    clean_rows = [(n, prose(n, 60), "en", "news") for n in range(500)]
    code_rows = [
        (n, make_symbol_heavy_text(n), "en", f"{size} files")
        for size in (49, 50)
        for n in range(size)
    ]
    docs_df = documents(spark, [*clean_rows, *code_rows])
    upper_bounds = dict(
        rows(
            compute_thresholds(compute_quality_metrics(docs_df)).select(
                "source", "fences.symbols.high"
            )
        )
    )
    assert upper_bounds["49 files"] == pytest.approx(upper_bounds["50 files"], rel=0.01)
    assert judge_quality(docs_df).filter("NOT kept").isEmpty()


def test_filter_decisions_match_exact_quartile_reference(spark):
    rng = random.Random(4)
    group_sizes = {
        ("en", "a"): 150,
        ("en", "b"): 12,
        ("en", None): 2,
        ("de", "a"): 30,
        (None, "c"): 1,
    }

    def make_text(noise_rate: float) -> str:
        def add_noise(word: str) -> str:
            return (
                rng.choice([f"{word}#", word.upper(), word * 4])
                if rng.random() < noise_rate
                else word
            )

        lines = [
            " ".join(map(add_noise, split(prose(rng.getrandbits(32), 7))))
            for _ in range(rng.randint(2, 9))
        ]
        return "\n".join(lines + ["ok"] * rng.choice([0] * 9 + [9]))

    def compute_ratios(text: str) -> np.ndarray:
        n_words, n_chars, n_symbols, n_dup_lines, n_repeated, _ = reference_counts(text)
        uppercase_ratio = sum(map(str.isupper, text)) / n_chars
        return np.array(
            [
                n_chars / n_words,
                n_symbols / n_words,
                uppercase_ratio,
                n_dup_lines / len(text.split("\n")),
                n_repeated / n_words,
            ]
        )

    groups = [group for group, size in group_sizes.items() for _ in range(size)]
    texts = [
        make_text(rng.random() ** (1 if lang == "de" else 8)) for lang, _ in groups
    ]
    passing_ratios = {
        doc_id: compute_ratios(texts[doc_id])
        for doc_id in range(len(texts))
        if not reference_counts(texts[doc_id])[-1]
    }

    def compute_excess(doc_id: int) -> float:
        """Return how far the document's worst ratio lies beyond its threshold, as a multiple of the margin."""
        quartiles = None
        for depth in range(3):
            group_ratios = [
                passing_ratios[other]
                for other in passing_ratios
                if groups[other][:depth] == groups[doc_id][:depth]
            ]
            group_quartiles = np.quantile(
                group_ratios, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
            )
            quartiles = (
                group_quartiles
                + 2 ** (-len(group_ratios) / SHRINKAGE_HALF_LIFE_DOCS)
                * (quartiles - group_quartiles)
                if depth
                else group_quartiles
            )
        margin = 3.5 * np.maximum(
            2 * np.diff(quartiles, axis=0).min(axis=0),
            [rule.least_spread for rule in RULES],
        )
        distance = (passing_ratios[doc_id] - quartiles[1]) / margin
        return (
            np.where(
                [rule.two_sided for rule in RULES], np.abs(distance), distance
            ).max()
            - 1
        )

    quality_df = judge_quality(
        documents(
            spark,
            [(doc_id, texts[doc_id], *groups[doc_id]) for doc_id in range(len(texts))],
        )
    )
    kept = dict(rows(quality_df, "doc_id", "kept"))
    expected = {
        doc_id: compute_excess(doc_id) < 0
        for doc_id in passing_ratios
        if abs(compute_excess(doc_id)) > 0.05
    }
    assert {doc_id: kept[doc_id] for doc_id in expected} == expected and not any(
        kept[doc_id] for doc_id in kept.keys() - passing_ratios.keys()
    )
    assert (
        len(expected) > 0.9 * len(passing_ratios)
        and list(expected.values()).count(False) > 10
    )


def test_merged_sketches_approximate_global_quantiles(spark):
    values_df = spark.range(5_000).selectExpr(
        "id % 7 AS part", "0 AS all", "pow(id, 2) AS v"
    )
    merged_df = quantiles.merge(
        quantiles.sketch(values_df, ["all", "part"], F.col("v")), ["all"]
    )
    ((count, estimates),) = rows(
        quantiles.quantiles(merged_df, ["all"], [0.0001, 0.25, 1.0]),
        "count",
        "quantiles",
    )
    exact = np.quantile(
        np.arange(5_000.0) ** 2, [0.0001, 0.25, 1.0], method="inverted_cdf"
    )
    assert count == 5_000 and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )
