"""Quality rules whose thresholds come from the corpus instead of fixed cutoffs.

Each rule measures one ratio per document. Mergeable quantile sketches per language and source give each
group's quartiles, and the thresholds are Tukey fences around them. Unlike a fixed percentile, a Tukey fence
rejects nothing from a group without outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.evaluation import prevent_inlining
from oddspulse.llm.corpus import (
    KEY_COLUMNS,
    WORD,
    document_key,
    text_or_empty,
    exclude_by_key,
    split_words,
)
from oddspulse.llm.expressions import let, positions, total
from oddspulse.llm.quantiles import merge, quantiles, sketch
from oddspulse.operators.joins import lookup
from oddspulse.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A group's quartiles are shrunk toward its parent's, whose weight halves each time the group grows by this many documents.
SHRINKAGE_HALF_LIFE_DOCS = 8
GROUP = ["lang", "source"]
# Grouping levels used for shrinkage, from most to least specific.
BACKOFF_GROUPINGS = (["lang", "source"], ["lang"], [])


@dataclass(frozen=True)
class QualityRule:
    """Outlier rule that rejects a document if `part / whole` is over `reach` spreads beyond its group's quartiles.

    The spread is twice the distance from the median to the nearer quartile, so outliers on one side
    cannot inflate it. It is floored at `least_spread`, since a ratio is often zero for most of a group.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False
    reach: float = 3.0

    @property
    def ratio(self) -> Column:
        return F.coalesce(F.try_divide(self.part, self.whole), F.lit(0.0))

    def fences(self, quartiles: Column) -> Column:
        lower, median, upper = (quartiles[index] for index in range(3))
        spread = F.greatest(
            2 * F.least(median - lower, upper - median), F.lit(self.least_spread)
        )
        margin = (self.reach + 0.5) * spread
        low = median - margin if self.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (median + margin).alias("high"))


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.7, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.04),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.07),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.08),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    halving: float = SHRINKAGE_HALF_LIFE_DOCS,
) -> DataFrame:
    """Return the metrics from `compute_quality_metrics`, `failed_rules` and a `kept` flag for each row of `docs`.

    A document is kept if it passes the base rule and is within its group's inclusive thresholds (see
    `compute_thresholds`). A null language or source is a regular group value. Each text is processed in full by
    one task, regardless of length. Duplicate rows are all counted and get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(docs, rules, halving).drop(*KEY_COLUMNS)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    halving: float = SHRINKAGE_HALF_LIFE_DOCS,
) -> DataFrame:
    """Return the documents that pass `judge_quality`, preserving all columns."""
    return exclude_by_key(
        docs,
        _apply_quality_rules(docs, rules, halving).filter(~F.col("kept")),
        _group_key(),
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's id, key, language, source, count metrics and `base_failed` flag.

    word_chars counts the code points in words, n_lines the non-blank lines, and n_dup_lines those that
    duplicate an earlier line. n_repeat_words counts the words covered by an 8-gram that repeats in the text.
    The base rule requires at least 20 words, at most 30% of them repeated. Null text is treated as empty.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    nested_metrics_df = docs.select(
        "doc_id",
        *GROUP,
        *document_key(_group_key()),
        let(split_words(text), _word_counts).alias("words"),
        let(lines, _line_counts).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )
    nested_metrics_df = nested_metrics_df.select(
        prevent_inlining(F.struct("*")).alias("counted")
    ).select("counted.*")
    metrics_df = nested_metrics_df.select("*", "words.*", "lines.*").drop(
        "words", "lines"
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def compute_thresholds(
    metrics_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    halving: float = SHRINKAGE_HALF_LIFE_DOCS,
) -> DataFrame:
    """Compute every rule's (low, high) thresholds per language and source, returned in the `fences` column.

    Quartiles come from the documents that pass the base rule. Estimates for small groups are noisy, so a source's
    quartiles are shrunk toward its language's, and those toward the corpus's. The parent's weight is
    2^(-documents / halving), which decays smoothly and avoids a hard cutoff on group size.
    """
    ratios = F.posexplode(F.array(*(rule.ratio for rule in rules))).alias(
        "rule", "ratio"
    )
    sketches_df = sketch(
        metrics_df.filter(~F.col("base_failed")).select(*GROUP, ratios),
        [*GROUP, "rule"],
        F.col("ratio"),
    )
    backoff_keys = F.posexplode(F.array(*map(_group_key, BACKOFF_GROUPINGS))).alias(
        "level", "lender"
    )
    quartiles_df = quantiles(
        merge(sketches_df.select("*", backoff_keys), ["lender", "rule"]),
        ["lender", "rule"],
        [0.25, 0.5, 0.75],
    )
    backoff_df = lookup(
        metrics_df.select(*GROUP).distinct().select("*", backoff_keys),
        quartiles_df,
        "lender",
    )
    coarsest_first = F.sort_array(
        F.collect_list(F.struct("level", "rule", "count", "quantiles")), asc=False
    )

    def apply_shrinkage(parent_quartiles: Column, group: Column) -> Column:
        parent_weight = F.pow(2.0, -group["count"] / halving)
        smoothed = F.zip_with(
            group["quantiles"],
            parent_quartiles,
            lambda child, parent: child + parent_weight * (parent - child),
        )
        return F.coalesce(smoothed, group["quantiles"])

    def compute_rule_thresholds(rule_index: int, rule: QualityRule) -> Column:
        groups = F.filter("groups", lambda group: group["rule"] == rule_index)
        return F.aggregate(
            groups, F.lit(None).cast("array<double>"), apply_shrinkage, rule.fences
        ).alias(rule.name)

    grouped_df = backoff_df.groupBy(*GROUP).agg(coarsest_first.alias("groups"))
    return grouped_df.select(
        *GROUP,
        F.struct(*starmap(compute_rule_thresholds, enumerate(rules))).alias("fences"),
    )


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule], halving: float
) -> DataFrame:
    metrics_df = materialize(compute_quality_metrics(docs))
    thresholds_df = compute_thresholds(metrics_df, rules, halving).select(
        _group_key().alias("group"), "fences"
    )
    joined_df = metrics_df.withColumn("group", _group_key()).join(
        materialize(thresholds_df), "group", "left"
    )
    violations = [
        F.when(
            ~rule.ratio.between(
                F.col("fences")[rule.name]["low"], F.col("fences")[rule.name]["high"]
            ),
            rule.name,
        )
        for rule in rules
    ]
    evaluated_df = joined_df.select(
        *metrics_df.columns, F.array_compact(F.array(*violations)).alias("failed_rules")
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _group_key(columns: Sequence[str] = GROUP) -> Column:
    """Serialize the values of `columns` into a single non-null string key."""
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in columns)).cast("array<string>")
    )


def _line_counts(lines: Column) -> Column:
    count = F.size(lines).cast("bigint")
    return F.struct(
        count.alias("n_lines"),
        (count - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
    )


def _word_counts(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        _count_repeated_words(words).alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. The sort is skipped for texts with no duplicate n-gram hash."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, index - 1)["words"],
                F.get(sorted_ngrams, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            F.transform(
                duplicate_starts,
                lambda start, i: F.least(
                    F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    starts = positions(words, short_by=REPEAT_WINDOW - 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(starts), exact_count
    ).otherwise(0)
