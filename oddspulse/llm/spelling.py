"""Group rare spelling variants under frequent words at edit distance one.

Words of each length are indexed in a k-d tree over their letter counts (see `letter_trees`). Its upper levels are
fitted on a sample and broadcast, and they partition the vocabulary into cells. Every word is a member of one cell,
and a query in each cell of the same length, or one less, whose bounding box is within range. Tasks build and search
the lower levels. The sample affects only load balancing, never the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import mark_run_starts, split_by_weight
from oddspulse.llm.broadcasts import share
from oddspulse.llm.corpus import lower_ascii, sanitize_text, split_words
from oddspulse.llm.letter_trees import (
    KdTree,
    to_code_points,
    build_count_vectors,
    find_one_edit_pairs,
    select_informative_planes,
)
from oddspulse.session import task_count
from oddspulse.sources.scratch import materialize, materialize_observed, staged

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
# Target number of letters that a task indexes per cell. Its queries may total a few times as many.
LETTERS_PER_CELL = 500_000
# Lower bound when the cell size is reduced to give every task a cell.
MIN_CELL_SIZE = 2_000
QUERIES_PER_MEMBER = 3
SAMPLE_WORDS_PER_CELL = 100
# Maximum letters sampled to fit the upper tree levels, which bounds the data collected and broadcast.
SAMPLE_LETTERS = 10_000_000
ROUTING_BATCH_SIZE = 100_000

ROUTED_SCHEMA = "word string, n bigint, length int, cell bigint, is_member boolean"
NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"
CELL_KEY = ["length", "cell"]


@dataclass(frozen=True)
class VariantRule:
    """Word eligibility thresholds and the minimum frequency ratio of a preferred spelling to its variant."""

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10

    def __post_init__(self):
        if self.min_length < 1 or self.min_count < 1 or self.ratio < 2:
            raise ValueError(
                "words need a length and a count of at least 1, and forms a ratio of at least 2"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a (doc_id, word) row for each maximal run of at least `min_length` Latin-1 letters.

    Only A-Z are lowercased. Null text produces no rows.
    """
    words_df = docs.select(
        "doc_id",
        F.explode(
            split_words(F.col("text"), f"{LETTER_PATTERN}{{{min_length},}}+")
        ).alias("word"),
    )
    return words_df.withColumn("word", lower_ascii(F.col("word")))


def find_spelling_variants(
    docs: DataFrame, rule: VariantRule = VariantRule()
) -> DataFrame:
    """Apply `group_spellings` to the output of `extract_words`. Each text is split in one task, regardless of length."""
    return group_spellings(extract_words(docs, rule.min_length), rule)


def group_spellings(
    occurrences_df: DataFrame,
    rule: VariantRule = VariantRule(),
    letters_per_cell: int = LETTERS_PER_CELL,
) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for each distinct `word` eligible under `rule`.

    n is the word's row count, including duplicates. n_near counts its neighbours: eligible words that differ by
    exactly one inserted, deleted or substituted code point. form is the most frequent neighbour, with ties broken
    by code-point order, if it is at least `rule.ratio` times as frequent; otherwise form and form_n are null. root
    is the end of the chain of form links, or the word itself if it has no form.

    Null and empty words are excluded, and a word may be as long as a whole text. Other columns are ignored, and
    empty input produces empty output. `letters_per_cell` affects only the execution plan.
    """
    word_counts_df = occurrences_df.groupBy(sanitize_text("word")).agg(
        F.count("*").alias("n")
    )
    eligible_df = word_counts_df.filter(
        (F.length("word") >= rule.min_length) & (F.col("n") >= rule.min_count)
    )
    words_df, metrics = materialize_observed(
        eligible_df, most=F.max("n"), letters=F.sum(F.length("word"))
    )
    letters_per_cell = min(
        letters_per_cell,
        max((metrics.letters or 0) // task_count(words_df.sparkSession), MIN_CELL_SIZE),
    )
    best_neighbour = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best")).alias(
        "strongest"
    )
    neighbours_df = (
        _find_neighbours(words_df, letters_per_cell)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour)
    )
    has_form = -F.col("strongest.rarity") >= rule.ratio * F.col("n")
    forms_df = materialize(
        words_df.join(neighbours_df, "word", "left").select(
            "word",
            F.when(has_form, F.col("strongest.best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("strongest.rarity")).alias("form_n"),
        )
    )
    resolved_df = forms_df.join(
        _find_roots(forms_df, rule, metrics.most or 0), "word", "left"
    )
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_roots(forms_df: DataFrame, rule: VariantRule, max_count: int) -> DataFrame:
    """Resolve the root of each word that has a form, using pointer doubling.

    Counts grow by a factor of at least `rule.ratio` per link, so `max_count` bounds the chain length.
    """
    roots_df = forms_df.dropna(subset="form").select(
        "word", F.col("form").alias("root")
    )
    hops = 1
    while rule.min_count * rule.ratio ** (hops + 1) <= max_count:
        joined_df = roots_df.join(roots_df.toDF("root", "further"), "root", "left")
        roots_df = materialize(
            joined_df.select("word", F.coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return roots_df


def _find_neighbours(words_df: DataFrame, letters_per_cell: int) -> DataFrame:
    """Return each word's neighbour count and most frequent neighbour, per block in which it has a match.

    Cells can be skewed: no tree split separates anagrams, and a rare length may receive queries from a common one.
    Cells with too many members or queries are therefore salted by word hash, and every query partition is paired
    with every member partition.
    """
    spark = words_df.sparkSession
    is_member = F.col("is_member")
    broadcast_trees = share(spark, _build_partition_trees(words_df, letters_per_cell))

    def count_partitions(condition: Column, max_letters: int) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, F.length("word"))) / max_letters),
            F.count_if(condition),
        )

    def salt_or_replicate(count_column: str, should_salt: Column) -> Column:
        all_salts = F.sequence(F.lit(0), F.col(count_column) - 1)
        return F.explode(
            F.when(
                should_salt, F.array(F.pmod(F.xxhash64("word"), count_column))
            ).otherwise(all_salts)
        )

    with staged(
        words_df.mapInArrow(
            partial(_route_to_cells, cuts=broadcast_trees), ROUTED_SCHEMA
        )
    ) as routed_df:
        partition_counts_df = routed_df.groupBy(*CELL_KEY).agg(
            count_partitions(is_member, 2 * letters_per_cell).alias("member_parts"),
            count_partitions(~is_member, QUERIES_PER_MEMBER * letters_per_cell).alias(
                "query_parts"
            ),
        )
        block_count = F.col("member_parts") * F.col("query_parts")
        partition_counts_df, metrics = materialize_observed(
            partition_counts_df.filter(block_count > 0), blocks=F.sum(block_count)
        )
        salted_df = routed_df.join(partition_counts_df, CELL_KEY).withColumn(
            "member_part", salt_or_replicate("member_parts", is_member)
        )
        salted_df = salted_df.withColumn(
            "query_part", salt_or_replicate("query_parts", ~is_member)
        ).drop("member_parts", "query_parts")
        block_key = [*CELL_KEY, "member_part", "query_part"]
        repartitioned_df = salted_df.repartition(
            max(task_count(spark), (metrics.blocks or 0) // 2), *block_key
        )
        return materialize(
            repartitioned_df.groupBy(*block_key).applyInArrow(
                _search_block, NEIGHBOURS_SCHEMA
            )
        )


def _build_partition_trees(
    words_df: DataFrame, letters_per_cell: int
) -> dict[int, tuple[np.ndarray, KdTree]]:
    """Fit the planes and k-d tree for each word length that needs multiple cells. Each leaf is one cell."""
    length_column = F.length("word").alias("length")
    length_counts_df = words_df.groupBy(length_column).count()
    counts = dict(
        length_counts_df.filter(
            (F.col("count") > 1) & (F.col("count") * F.col("length") > letters_per_cell)
        ).collect()
    )
    if not counts:
        return {}
    max_fraction = min(
        1.0, SAMPLE_LETTERS / sum(length * count for length, count in counts.items())
    )
    fractions = {
        length: min(max_fraction, SAMPLE_WORDS_PER_CELL * length / letters_per_cell)
        for length in counts
    }
    sample = (
        words_df.select("word", length_column)
        .sampleBy("length", fractions, seed=0)
        .toArrow()
    )
    trees = {}
    for length, length_group in _group_by_length(sample):
        code_points = to_code_points(length_group["word"].to_pylist(), length)
        planes = select_informative_planes(code_points)
        leaf_size = round(fractions[length] * letters_per_cell / length)
        trees[length] = planes, KdTree(
            build_count_vectors(code_points, planes), leaf_size, covering=True
        )
    return trees


def _group_by_length(
    words: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    lengths = pc.utf8_length(words["word"])
    return (
        (length, words.filter(pc.equal(lengths, length)))
        for length in lengths.unique().to_pylist()
    )


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], cuts: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Emit each word as a member of its own cell and as a query for every cell that could contain a neighbour."""
    for length, length_group in (
        group for batch in batches for group in _group_by_length(batch)
    ):
        for chunk in (
            length_group[chunk_slice]
            for chunk_slice in split_by_weight(
                np.full(len(length_group), length), ROUTING_BATCH_SIZE
            )
        ):
            code_points = to_code_points(chunk["word"].to_pylist(), length)
            for target_length, max_removed, max_added in (
                (length, 0, 0),
                (length, 1, 1),
                (length - 1, 1, 0),
            ):
                rows = np.arange(len(chunk))
                cells = np.zeros(len(chunk), np.int64)
                if target_length in cuts.value:
                    planes, tree = cuts.value[target_length]
                    rows, cells = tree.leaves_in_range(
                        build_count_vectors(code_points, planes), max_removed, max_added
                    )
                routing_columns = (
                    np.full(len(rows), target_length, np.int32),
                    cells,
                    np.full(len(rows), max_removed == 0),
                )
                yield pa.record_batch(
                    [*chunk.take(rows).columns, *routing_columns],
                    ["word", "n", *CELL_KEY, "is_member"],
                )


def _search_block(block: pa.Table) -> pa.Table:
    """Compute the `_find_neighbours` rows for one block.

    Words are sorted by descending frequency, so the lowest row index is the best neighbour.
    """
    block = block.sort_by([("n", "descending"), ("word", "ascending")])
    # Deduplicate words so that one appearing as both a member and a query is counted in a single row.
    run_starts = mark_run_starts(
        block["word"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    block, words = block.append_column(
        "row", pa.array(np.cumsum(run_starts) - 1)
    ), block.filter(run_starts)
    members = block.filter(block["is_member"])
    neighbour_counts = np.zeros(len(words), np.int64)
    best_rows = np.full(len(words), len(words))
    if len(members):
        member_code_points = to_code_points(
            members["word"].to_pylist(), block["length"][0].as_py()
        )
        for length, queries in _group_by_length(
            block.filter(pc.invert(block["is_member"]))
        ):
            query_rows = queries["row"].to_numpy()
            member_rows = members["row"].to_numpy()
            for query_indices, member_indices in find_one_edit_pairs(
                to_code_points(queries["word"].to_pylist(), length), member_code_points
            ):
                edges = query_rows[query_indices], member_rows[member_indices]
                for src, dst in (edges, edges[::-1]):
                    np.add.at(neighbour_counts, src, 1)
                    np.minimum.at(best_rows, src, dst)
    matched_rows = np.flatnonzero(neighbour_counts)
    best_neighbours = words.take(best_rows[matched_rows])
    columns = (
        words["word"].take(matched_rows),
        neighbour_counts[matched_rows],
        best_neighbours["word"],
        best_neighbours["n"],
    )
    return pa.table(list(columns), ["word", "n_near", "best", "best_n"])
