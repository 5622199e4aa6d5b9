"""Tests for license detection: mentions against a naive search, and notices by their key phrases."""

import random
import re
from collections import Counter
from math import log1p

from oddspulse.llm.license_templates import MENTIONS, NOTICES, Template, license_words
from oddspulse.llm.licenses import scan_licenses
from tests.llm.support import documents, prose
from tests.support import assert_same, rows


def reference_mentions(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, m.label)
        for m in MENTIONS
        for pos in range(len(words))
        if words[pos : pos + len(m.words)] == m.words
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_mentions_match_naive_search(spark):
    rng = random.Random(1)
    fragments = "MIT mit License license licensé Apache general general_PUBLIC public MİT x1".split()
    texts = [
        None,
        "",
        "...",
        "mit license",
        "license mit",
        "public license",
        "mit\xa0license",
    ]
    texts += ["x".join(map(chr, range(300))), "📈 \U0010ffff mit📈 license"]
    texts += [
        "".join(rng.choice(fragments) + rng.choice(" -\n") for _ in range(n))
        for n in range(80)
    ]
    actual = rows(scan_licenses(documents(spark, enumerate(texts))))
    assert_same(
        [row[:6] for row in actual],
        [(doc_id, *reference_mentions(text)) for doc_id, text in enumerate(texts)],
    )


def test_detects_every_notice_at_expected_offset(spark):
    texts = [
        f"{prose(n, n)} {notice.wording.upper()} {prose(-n, 5)}"
        for n, notice in enumerate(NOTICES)
    ]
    for doc_id, notices in rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "notices"
    ):
        assert {
            "label": NOTICES[doc_id].label,
            "first_word": doc_id,
            "score": 1.0,
        } in notices


def test_requires_key_phrases_near_expected_offsets(spark):
    grant = "Permission is hereby granted, free of charge,"
    texts = {
        1: f"{grant} to any company or person who obtains a copy of this software",
        2: f"{grant} to any person obtaining a copy of this book",
        3: f"{grant} {prose(1, 30)} this software",
        4: "GNU Lesser General Public License. All rights reserved.",
        5: "reserved rights all",
    }
    scanned_df = scan_licenses(documents(spark, texts.items()))
    actual = {
        doc_id: rest for doc_id, *rest in rows(scanned_df, "doc_id", "labels", "score")
    }
    assert [actual[doc_id][0] for doc_id in texts] == [
        "mit",
        "",
        "",
        "all-rights-reserved,gpl,lgpl",
        "",
    ]
    assert 0.8 < actual[1][1] < 1 and actual[2][1] == 0


EXPECTED_LABELS = {
    "// SPDX-License-Identifier: AGPL-3.0-only": "agpl-3.0,agpl-3.0-only",
    "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1,lgpl-2.1-or-later",
    "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    "SPDX-License-Identifier: MIT OR GPL-3.0": "gpl-3.0,mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: (Zlib AND ISC) OR Apache-2.0 WITH LLVM-exception": "apache-2.0,isc,llvm-exception,zlib",
    "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa,cc-by-sa-4.0",
    "Harvard or MIT? SPDX-License-Identifier: Unlicense": "unlicense",
    "Licensed under a Creative Commons Attribution 3.0 Unported License": "cc-by,cc-by-3.0",
    "Creative Commons Attribution-NonCommercial-NoDerivs 2.5": "cc-by-nc-nd,cc-by-nc-nd-2.5",
    "Photo: CC BY-NC-ND": "cc-by-nc-nd",
    "I will cc by mail": "",
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of it": (
        "gpl,lgpl,lgpl-2.1"
    ),
}


def test_labels_spdx_tags_expressions_and_license_variants(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(EXPECTED_LABELS)))
    assert_same(
        rows(scanned_df, "doc_id", "labels"), list(enumerate(EXPECTED_LABELS.values()))
    )


def reference_scan(texts: list[str]) -> list[tuple]:
    """Compute the labels and score of each text by trying every template at every position."""
    doc_frequencies = Counter(
        word for text in texts for word in set(license_words(text))
    )

    def sum_idf(words: set[str]) -> float:
        return sum(
            log1p((len(texts) + 1) / (doc_frequencies[word] + 1)) for word in words
        )

    def score_matches(template: Template, words: list[str]) -> list[float]:
        phrases = template.key_phrases
        slack = template.slack
        length = template.length

        def phrase_matches(index: int, pos: int) -> bool:
            end = pos + len(phrases[index][1])
            forbidden_next = template.not_before if index == len(phrases) - 1 else ()
            return (
                pos >= 0
                and words[pos:end] == phrases[index][1]
                and not set(words[end : end + 1]) & set(forbidden_next)
            )

        def template_matches(start: int) -> bool:
            shifts = [[0], *[range(-slack, slack + 1)] * len(phrases)]
            return all(
                any(
                    phrase_matches(n, start + phrases[n][0] + shift)
                    for shift in shifts[n]
                )
                for n in range(len(phrases))
            )

        starts = filter(template_matches, range(-length, len(words)))
        regions = (
            set(words[max(start - slack, 0) : start + length + slack])
            for start in starts
        )
        return [
            sum_idf(region & set(template.words)) / sum_idf(set(template.words))
            for region in regions
        ]

    results = []
    for doc_id, words in enumerate(map(license_words, texts)):
        scores = {
            template: score_matches(template, words)
            for template in (*MENTIONS, *NOTICES)
        }
        labels = ",".join(
            sorted({template.label for template in scores if scores[template]})
        )
        results.append(
            (
                doc_id,
                labels,
                max(
                    (score for notice in NOTICES for score in scores[notice]),
                    default=0.0,
                ),
            )
        )
    return results


def test_labels_and_scores_match_brute_force_scan(spark):
    rng = random.Random(2)
    snippets = [
        *EXPECTED_LABELS,
        *(notice.wording for notice in (*NOTICES[:25], *NOTICES[::9])),
    ]

    def add_noise(text: str) -> str:
        return " ".join(
            rng.choices([word, "", f"{word} {prose(1, 3)}"], [18, 1, 1])[0]
            for word in text.split()
        )

    texts = [add_noise(" ".join(rng.sample(snippets, 3))) for _ in range(80)]
    texts += [add_noise(notice.wording) for notice in NOTICES[:25] * 2] + [
        "SPDX-License-Identifier: none"
    ] * 40
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    expected = reference_scan(texts)
    assert_same(rows(scanned_df, "doc_id", "labels", "score"), expected, tolerance=1e-6)
    assert sum(0 < score < 0.99 for _, _, score in expected) > 5
