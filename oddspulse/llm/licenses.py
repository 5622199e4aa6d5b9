"""Licence scanning with a positional index of rare words.

A first pass computes the document frequency of each licence word. For every template, the index stores the two
highest-IDF words of its rarest key phrase with their positions. The key phrases are verified only where a document
contains both words at the same relative offset as the template. Since key phrases are required, the index has no
false negatives. It is embedded in the query plan, so the scan needs no shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from itertools import starmap
from math import log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.evaluation import prevent_inlining
from oddspulse.llm.corpus import lower_ascii, text_or_empty, split_words
from oddspulse.llm.expressions import let, positions, total
from oddspulse.llm.license_templates import LICENSE_WORD, MENTIONS, NOTICES, Template

# `reach` is the maximum distance of the indexed phrase from its expected position.
POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int, reach: int, partner: string, distance: int>>>"
TEMPLATES_SCHEMA = """array<struct<
    label: string, slack: int, length: int,
    phrases: array<struct<position: int, reach: int, words: array<string>, not_before: array<string>>>,
    shares: array<struct<word: string, share: double>>
>>"""


def scan_licenses(docs: DataFrame, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """Return one row per row of `docs` with its doc_id, n_words and licence matches.

    n_base counts the bare mentions, first_word and last_word are their minimum and maximum start positions (null
    if there are none), and base_labels lists their labels. labels also includes the notice labels; both are
    deduplicated, sorted and comma-separated. `notices` lists each matched notice as (label, first_word, score),
    where the score is the IDF-weighted fraction of its wording present. `score` is the highest of these, or 0.

    Null text is treated as empty, and each text is scanned in full in a single task, regardless of length. Rows are
    scanned independently, whatever their id and including duplicates. Other columns are ignored, and empty input
    produces empty output.
    """
    templates = [*MENTIONS, *notices]
    words = split_words(lower_ascii(text_or_empty()), LICENSE_WORD)
    idf = _compute_idf(docs.select(words.alias("words")), templates)

    def scan_words(words: Column) -> Column:
        matches = _verified(
            words,
            _candidates(words, _build_postings(templates, idf)),
            _templates_literal(templates, idf),
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), matches.alias("found")
        )

    def format_labels(matches: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(matches["label"])))

    scanned_df = docs.select(
        "doc_id", prevent_inlining(let(words, scan_words)).alias("scan")
    )
    mention_matches = F.filter(
        "scan.found", lambda match: match["template"] < len(MENTIONS)
    )
    notice_matches = F.filter(
        "scan.found", lambda match: match["template"] >= len(MENTIONS)
    )
    return scanned_df.select(
        "doc_id",
        "scan.n_words",
        F.size(mention_matches).cast("bigint").alias("n_base"),
        F.array_min(mention_matches["first_word"]).alias("first_word"),
        F.array_max(mention_matches["first_word"]).alias("last_word"),
        format_labels(mention_matches).alias("base_labels"),
        format_labels(F.col("scan.found")).alias("labels"),
        F.coalesce(F.array_max(notice_matches["score"]), F.lit(0.0)).alias("score"),
        F.transform(notice_matches, lambda match: match.dropFields("template")).alias(
            "notices"
        ),
    )


def _compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Compute each template word's IDF over all documents. The template vocabulary bounds the size of the collect."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_terms = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # Append an empty-string sentinel to every document to get the document count from the same aggregation.
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: log1p((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[Template], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Index each template by its rarest word, with the second rarest as `partner`. A single word pairs with itself."""

    def get_rarest_pair(start: int, phrase: list[str]) -> list[tuple[int, str]]:
        return (sorted(enumerate(phrase, start), key=lambda entry: -idf[entry[1]]) * 2)[
            :2
        ]

    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        pairs = list(starmap(get_rarest_pair, template.key_phrases))
        rarest = max(pairs, key=lambda pair: sum(idf[word] for _, word in set(pair)))
        (position, word), (partner_position, partner) = rarest
        posting = {
            "template": template_id,
            "position": position,
            "reach": 0 if rarest is pairs[0] else template.slack,
        }
        postings[word].append(
            posting | {"partner": partner, "distance": partner_position - position}
        )
    return postings


def _templates_literal(templates: Sequence[Template], idf: dict[str, float]) -> Column:
    def to_dict(template: Template) -> dict:
        distinct_words = sorted(set(template.words))
        total_idf = sum(idf[word] for word in distinct_words)
        phrases = [
            {
                "position": start,
                "reach": template.slack,
                "words": phrase,
                "not_before": [],
            }
            for start, phrase in template.key_phrases
        ]
        phrases[0]["reach"], phrases[-1]["not_before"] = 0, template.not_before
        shares = [
            {"word": word, "share": idf[word] / total_idf} for word in distinct_words
        ]
        sizes = {"slack": template.slack, "length": template.length}
        return {"label": template.label, **sizes, "phrases": phrases, "shares": shares}

    return F.from_json(F.lit(json.dumps([*map(to_dict, templates)])), TEMPLATES_SCHEMA)


def _positions_around(centre: Column, radius: Column) -> Column:
    return F.sequence(centre - radius, centre + radius)


def _candidates(words: Column, postings: dict[str, list[dict]]) -> Column:
    """Return the distinct (start position, template id) candidates where both indexed words match."""
    index = F.from_json(F.lit(json.dumps(postings)), POSTINGS_SCHEMA)

    def find_candidates_at(pos: Column) -> Column:
        def expand_posting(posting: Column) -> Column:
            starts = _positions_around(pos - posting["position"], posting["reach"])
            return F.transform(
                starts,
                lambda start: F.struct(
                    start.alias("origin"), posting["template"].alias("id")
                ),
            )

        matching_postings = F.filter(
            index[words[pos]],
            lambda posting: F.get(words, pos + posting["distance"])
            == posting["partner"],
        )
        return F.flatten(F.transform(matching_postings, expand_posting))

    hit_positions = F.filter(positions(words), lambda pos: words[pos].isin(*postings))
    return let(
        F.sort_array(F.flatten(F.transform(hit_positions, find_candidates_at))),
        _deduplicate_sorted,
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    return F.filter(
        ordered, lambda item, index: ~item.eqNullSafe(F.get(ordered, index - 1))
    )


def _verified(words: Column, candidates: Column, templates: Column) -> Column:
    """Return the candidates that match all their key phrases, as (template, label, first_word, score)."""

    def word_at(position: Column) -> Column:
        return F.coalesce(F.get(words, position), F.lit(""))

    def matches_at(phrase: Column, pos: Column) -> Column:
        words_match = F.forall(
            positions(phrase["words"]),
            lambda offset: word_at(pos + offset) == phrase["words"][offset],
        )
        has_excluded_suffix = F.array_contains(
            phrase["not_before"], word_at(pos + F.size(phrase["words"]))
        )
        return (word_at(pos) == phrase["words"][0]) & words_match & ~has_excluded_suffix

    def match_template(candidate: Column, template: Column) -> Column:
        origin = candidate["origin"]

        def has_phrase(phrase: Column) -> Column:
            return F.exists(
                _positions_around(origin + phrase["position"], phrase["reach"]),
                lambda pos: matches_at(phrase, pos),
            )

        def score_window(window_words: Column) -> Column:
            matched_terms = F.filter(
                template["shares"],
                lambda term: F.array_contains(window_words, term["word"]),
            )
            return total(matched_terms["share"], "double")

        window_positions = F.sequence(
            origin - template["slack"],
            origin + template["length"] + template["slack"] - 1,
        )
        match = F.struct(
            candidate["id"].alias("template"),
            template["label"].alias("label"),
            F.greatest(origin, F.lit(0)).cast("bigint").alias("first_word"),
            F.round(let(F.transform(window_positions, word_at), score_window), 6).alias(
                "score"
            ),
        )
        return F.when(F.forall(template["phrases"], has_phrase), match)

    def verify_candidate(candidate: Column) -> Column:
        return let(
            templates[candidate["id"]],
            lambda template: match_template(candidate, template),
        )

    return F.array_compact(F.transform(candidates, verify_candidate))
