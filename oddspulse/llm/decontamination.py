"""Detect and remove documents that contain exact or near-duplicate copies of benchmark items.

The benchmark is indexed (see `benchmark_index`) and broadcast, so documents are scanned without a shuffle.
A benchmark that exceeds the broadcast limit is split into blocks of items, with one scan per block.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import gram_hashes, rebatch_by_bytes
from oddspulse.llm.benchmark_index import (
    MAX_WEIGHT,
    BenchmarkIndex,
    MatchRule,
    extract_normalized_words,
)
from oddspulse.llm.broadcasts import share
from oddspulse.llm.corpus import (
    KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    sanitize_text,
    exclude_by_key,
    split_words,
)
from oddspulse.llm.expressions import let
from oddspulse.operators.joins import lookup
from oddspulse.sources.scratch import materialize, staged

MAX_BLOCK_SHINGLES = 2_000_000
MATCH_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("row", "item_id", "first_word", "n_words"), pa.int64())
    | {"similarity": pa.float64()}
)
MATCH_SCHEMA = """doc_id bigint, rank bigint, digest bigint,
    item_id bigint, first_word bigint, n_words bigint, similarity double"""


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_shingles: int = MAX_BLOCK_SHINGLES,
) -> DataFrame:
    """Return each matching (document, item) pair with the first_word, n_words and similarity of its best window.

    Matching ignores case and punctuation. A window has as many words as the item, or spans the whole text if
    that is shorter; ties go to the earliest window. Shingles are weighted by inverse item frequency, so an
    instruction shared by all items does not match any of them. An item shorter than a shingle must occur in
    full. Texts and items that are null or have no words never match. Items are deduplicated, while duplicate
    documents each get their own rows. Each text is scanned whole in one task, regardless of length. Other columns
    are ignored, and no rows are returned if either input is empty.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), sanitize_text())
    match_dfs = []
    with staged(_compute_weighted_shingles(items, rule.shingle_words)) as shingles:
        for block in _split_into_blocks(shingles, block_shingles):
            indexes = share(
                docs.sparkSession, _build_indexes(block.toArrow().sort_by("item"), rule)
            )
            match_dfs.append(
                materialize(
                    select_keyed_texts(docs).mapInArrow(
                        _make_scanner(indexes), MATCH_SCHEMA
                    )
                )
            )
            indexes.unpersist()
    return reduce(DataFrame.unionByName, match_dfs)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return doc_id, a `contaminated` flag and the highest `similarity` (0 if unmatched) for each row of `docs`.

    `matched_items` holds the comma-separated ids of the matching items. See `find_benchmark_matches` for edge cases.
    """
    item_ids = F.concat_ws(
        ",", F.sort_array(F.collect_set("item_id")).cast("array<string>")
    ).alias("matched_items")
    matches_df = (
        find_benchmark_matches(docs, benchmark, rule)
        .groupBy(*KEY_COLUMNS)
        .agg(F.max("similarity").alias("similarity"), item_ids)
    )
    report = lookup(
        docs.select("doc_id", *document_key()), matches_df, KEY_COLUMNS, "left"
    )
    report = report.fillna({"similarity": 0.0, "matched_items": ""})
    return report.select(
        "doc_id",
        (F.col("similarity") > 0).alias("contaminated"),
        "similarity",
        "matched_items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches`, preserving all columns.

    Removing passages from a text can leave too little of an item to match, but still enough to leak. If the `uncut`
    originals are provided, a document is also dropped when its words are a subsequence of a contaminated original
    with the same id. Documents with a null id are checked on their own text only.
    """
    excluded_df = find_benchmark_matches(docs, benchmark, rule).select(KEY_COLUMNS)
    if uncut is not None:
        contaminated_df = select_keyed_texts(uncut).join(
            find_benchmark_matches(uncut, benchmark, rule).select(KEY_COLUMNS),
            KEY_COLUMNS,
            "semi",
        )
        excluded_df = materialize(
            excluded_df.union(
                _find_subsequence_keys(docs, materialize(contaminated_df.distinct()))
            )
        )
    return exclude_by_key(docs, excluded_df)


def _find_subsequence_keys(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the keys of documents whose words are a subsequence of an original with the same doc_id."""

    def is_subsequence(words: Column) -> Column:
        def advance(num_matched: Column, word: Column) -> Column:
            return num_matched + F.get(words, num_matched).eqNullSafe(word).cast("int")

        return F.aggregate(split_words(F.col("original")), F.lit(0), advance) == F.size(
            words
        )

    # Materialize the ids separately so Spark knows their size and can broadcast a small set instead of shuffling all texts.
    candidates_df = select_keyed_texts(docs).join(
        materialize(originals.select("doc_id")), "doc_id", "semi"
    )
    pairs_df = candidates_df.join(
        originals.select("doc_id", F.col("text").alias("original")), "doc_id"
    )
    return pairs_df.filter(let(split_words(F.col("text")), is_subsequence)).select(
        KEY_COLUMNS
    )


def _compute_weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle of each item, weighted by inverse document frequency over the distinct texts."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            words = extract_normalized_words(chunk["text"])
            lengths = np.minimum(words.counts, shingle_words)
            hashes_by_item = map(
                gram_hashes, np.split(words.hashes(), words.offsets[1:-1]), lengths
            )
            shingles = pa.array(
                [hashes.view(np.int64) for hashes in hashes_by_item],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch(
                [chunk["item_id"], lengths, shingles],
                ["item_id", "shingle_words", "shingles"],
            )

    shingled_df = items.mapInArrow(
        compute_shingles, "item_id bigint, shingle_words bigint, shingles array<bigint>"
    )
    shingled_df = materialize(shingled_df.filter(F.size("shingles") > 0).distinct())
    shingled_df = shingled_df.withColumn("content", F.xxhash64("shingles"))
    exploded_df = shingled_df.select(
        "item_id", "shingle_words", "content", F.explode("shingles").alias("shingle")
    )
    num_distinct_texts = shingled_df.select("content").distinct().count()
    normalized_idf = F.log1p(num_distinct_texts / F.count_distinct("content")) / log1p(
        max(num_distinct_texts, 1)
    )
    weight = F.greatest(F.round(MAX_WEIGHT * normalized_idf), F.lit(1)).cast("int")
    weights_df = exploded_df.groupBy("shingle").agg(weight.alias("weight"))
    return (
        lookup(exploded_df, weights_df, "shingle")
        .withColumn("item", F.xxhash64("item_id", "content"))
        .drop("content")
    )


def _split_into_blocks(
    shingles: DataFrame, max_shingles: int, modulus: int = 1, remainder: int = 0
) -> Iterator[DataFrame]:
    """Recursively split the items by hash until each block has at most `max_shingles` shingles or a single item."""
    block = shingles.filter(F.pmod("item", F.lit(modulus)) == remainder)
    num_shingles, has_multiple_items = block.agg(
        F.count("*"), F.min("item") < F.max("item")
    ).first()
    if num_shingles > max_shingles and has_multiple_items:
        yield from _split_into_blocks(shingles, max_shingles, 2 * modulus, remainder)
        yield from _split_into_blocks(
            shingles, max_shingles, 2 * modulus, remainder + modulus
        )
    elif num_shingles or modulus == 1:
        yield block


def _build_indexes(rows: pa.Table, rule: MatchRule) -> list[BenchmarkIndex]:
    """Build one index per shingle length. Only items shorter than `rule.shingle_words` use a different length."""
    lengths = rows["shingle_words"].unique().to_pylist()
    return [
        BenchmarkIndex(rows.filter(pc.field("shingle_words") == length), length, rule)
        for length in lengths
    ]


def _make_scanner(indexes: Broadcast) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            words = extract_normalized_words(chunk["text"])
            hashes = words.hashes()
            if matches := [
                match
                for index in indexes.value
                for match in index.matches(words, hashes)
            ]:
                row_idx, *match_columns = pa.record_batch(
                    list(zip(*matches)), MATCH_ARROW_SCHEMA
                ).columns
                doc_keys = chunk.drop_columns("text").take(row_idx)
                yield pa.record_batch(
                    doc_keys.columns + match_columns,
                    doc_keys.column_names + MATCH_ARROW_SCHEMA.names[1:],
                )

    return scan
