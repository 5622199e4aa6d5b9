"""Substring deduplication: remove passages seen earlier in the corpus, using sharded suffix automata.

The reference is the text that later passages may duplicate (see `passages`). It is split into shards of
bounded size, with one suffix automaton per shard. Passages are streamed through the automata of their
sources to compute matching statistics, and maximal spans that meet the minimum length are removed.

The hottest automata are broadcast to avoid skew from passages that many documents share. The broadcast
size is capped because the reference grows with the corpus. All other shards are shuffled only to the
tasks that match passages against them.
"""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from oddspulse.llm.arrays import Words, get_string_buffers, rebatch_by_bytes
from oddspulse.llm.broadcasts import share
from oddspulse.llm.corpus import (
    KEY_COLUMNS,
    document_key,
    pack_keyed_rows,
    text_or_empty,
)
from oddspulse.llm.passages import (
    LOCATION_COLUMNS,
    SOURCE_COLUMNS,
    link_passages_to_sources,
    find_recurring_passages,
)
from oddspulse.llm.suffix_automaton import SuffixAutomaton
from oddspulse.operators.joins import lookup
from oddspulse.session import task_count
from oddspulse.sources.scratch import materialize, staged

MIN_WORDS = 20
SHARD_WORDS = 25_000
BROADCAST_SHARDS = 8
PASSAGES_PER_TASK = 5_000
COPIES_PER_TASK = 8
# A document's passages are sharded in blocks of this many words, so matching a duplicate needs few automata.
BLOCK_WORDS = 4_096
SPANS_SCHEMA = "rank bigint, digest bigint, first bigint, end bigint"
CUT_RESULT_SCHEMA = "struct<text: string, removed_spans: array<struct<first: bigint, end: bigint>>, n_removed: bigint>"


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS, **sizes: int) -> DataFrame:
    """Return doc_id, deduplicated `text`, `removed_spans` (word ranges [first, end)) and n_removed for each row.

    A word is removed if it is in a window of `min_words` words that also occurs earlier, either in a document
    with a smaller id or in the same document. Windows are evaluated on the original input. Words are compared
    exactly, and whitespace between retained words is preserved.

    Null, empty and short texts are unchanged. Null ids sort last, and a hash breaks ties between different texts
    with the same id. Duplicate rows count as one document and get identical results. Each text, however long, is
    processed whole by one task, which needs tens of times the text's size in memory. Other columns are ignored,
    and empty input gives empty output. `sizes` is forwarded to `repeated_spans`.
    """
    return _with_repeats_removed(
        docs.select("doc_id", "text"), min_words, sizes
    ).select("row.doc_id", "cut.*")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, **sizes: int
) -> DataFrame:
    """Deduplicate each document's text as in `cut_repeats`, updating `n_chars` if that column exists.

    Documents that have all their words removed are dropped. All other columns are unchanged.
    """
    updated_row = F.col("row").withField("text", F.col("cut.text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("cut.n_removed") == 0
    retained_df = _with_repeats_removed(docs, min_words, sizes).filter(
        is_unchanged | (F.col("cut.text") != "")
    )
    return retained_df.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_shards: int = BROADCAST_SHARDS,
    passages_per_task: int = PASSAGES_PER_TASK,
) -> DataFrame:
    """Return spans (key, first, end) covering the words to remove. The three sizing options affect only the plan."""
    if min_words < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    with (
        staged(find_recurring_passages(texts, min_words)) as passages,
        staged(link_passages_to_sources(passages, min_words)) as links,
        staged(
            passages.join(
                links.select(SOURCE_COLUMNS).toDF(*LOCATION_COLUMNS).distinct(),
                LOCATION_COLUMNS,
            ).distinct()
        ) as reference_df,
    ):
        num_shards = (
            reference_df.agg(F.sum("weight")).first()[0] or 0
        ) // shard_words + 1

        def assign_shard(rank_col: str, digest_col: str, start_col: str) -> Column:
            return F.pmod(
                F.xxhash64(
                    rank_col, digest_col, F.floor(F.col(start_col) / BLOCK_WORDS)
                ),
                F.lit(num_shards),
            ).alias("shard")

        reference_df = reference_df.select("*", assign_shard(*LOCATION_COLUMNS))
        passage_shards = links.select(
            *LOCATION_COLUMNS, assign_shard(*SOURCE_COLUMNS)
        ).distinct()
        probe_df = lookup(passages, passage_shards, LOCATION_COLUMNS)
        shard_weights = reference_df.groupBy("shard").agg(
            F.sum("weight").alias("weight")
        )
        with staged(
            probe_df.groupBy("shard")
            .agg(F.count("*").alias("demand"))
            .join(shard_weights, "shard")
        ) as shard_stats:
            broadcast_candidates = shard_stats.filter(
                F.col("weight") <= 2 * shard_words
            ).orderBy(F.desc("demand"), "shard")
            is_broadcast = F.col("shard").isin(
                [row.shard for row in broadcast_candidates.take(broadcast_shards)]
            )
            replica_counts = shard_stats.select(
                "shard", F.ceil(F.col("demand") / passages_per_task).alias("copies")
            )
            broadcast_spans = _match_by_broadcast(
                probe_df.filter(is_broadcast),
                reference_df.filter(is_broadcast),
                min_words,
            )
            shuffle_spans = _match_by_shuffle(
                probe_df.filter(~is_broadcast),
                reference_df.filter(~is_broadcast),
                replica_counts,
                min_words,
            )
            return materialize(broadcast_spans.unionByName(shuffle_spans))


def _iter_passages(
    passages: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[tuple[int, ...], bytes]]:
    return zip(
        zip(*(passages[name].to_pylist() for name in LOCATION_COLUMNS)),
        passages["text"].to_pylist(),
    )


def _find_repeated_spans(
    passages: pa.Table | pa.RecordBatch,
    automata: dict[int, SuffixAutomaton],
    min_words: int,
) -> pa.Table:
    spans = [
        (*location[:2], location[2] + first, location[2] + end)
        for shard_id, (location, text) in zip(
            passages["shard"].to_pylist(), _iter_passages(passages)
        )
        for first, end in automata[shard_id].repeated_spans(location, text, min_words)
    ]
    return pa.table(
        list(np.array(spans, np.int64).reshape(-1, 4).T.copy()),
        [*KEY_COLUMNS, "first", "end"],
    )


def _match_by_broadcast(
    probe_df: DataFrame, reference_df: DataFrame, min_words: int
) -> DataFrame:
    """Build automata on the executors and broadcast them to match the probe passages without shuffling them."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(dict(_iter_passages(shard)))
        return pa.table(
            {"shard": shard["shard"][:1], "automaton": [cloudpickle.dumps(automaton)]}
        )

    automata_df = reference_df.groupBy("shard").applyInArrow(
        build_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = share(probe_df.sparkSession, dict(automata_df.collect()))

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {}
        for batch in batches:
            for shard_id in set(batch["shard"].to_pylist()) - set(automata):
                automata[shard_id] = pickle.loads(broadcast_automata.value[shard_id])
            yield from _find_repeated_spans(batch, automata, min_words).to_batches()

    return probe_df.mapInArrow(match_partition, SPANS_SCHEMA)


def _match_by_shuffle(
    probe_df: DataFrame,
    reference_df: DataFrame,
    replica_counts: DataFrame,
    min_words: int,
) -> DataFrame:
    """Match passages by cogrouping them with their shards. Hot shards are replicated and salted to reduce skew."""

    def match_group(passages: pa.Table, shard: pa.Table) -> pa.Table:
        return _find_repeated_spans(
            passages,
            {shard["shard"][0].as_py(): SuffixAutomaton(dict(_iter_passages(shard)))},
            min_words,
        )

    # Each replica requires building an automaton, which costs far more than its size in bytes suggests.
    num_partitions = max(
        task_count(replica_counts.sparkSession),
        (replica_counts.agg(F.sum("copies")).first()[0] or 0) // COPIES_PER_TASK,
    )

    def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
        # Both sides of the cogroup share lineage, so alias the columns to avoid ambiguous references.
        columns = (
            F.col(name).alias(name) for name in ["shard", *LOCATION_COLUMNS, "text"]
        )
        salted_df = df.join(replica_counts, "shard").select(*columns, salt)
        return salted_df.repartition(num_partitions, "shard", "copy").groupBy(
            "shard", "copy"
        )

    probe_salt = F.pmod(F.xxhash64(*LOCATION_COLUMNS), "copies").alias("copy")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return (
        group_by_salted_shard(probe_df, probe_salt)
        .cogroup(group_by_salted_shard(reference_df, all_salts))
        .applyInArrow(match_group, SPANS_SCHEMA)
    )


def _with_repeats_removed(
    docs: DataFrame, min_words: int, sizes: dict[str, int]
) -> DataFrame:
    """Return each original document as `row`, with its deduplicated text and removal details as `cut`."""
    spans = repeated_spans(docs, min_words, **sizes)
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.array("first", "end"))).alias("spans")
    )
    joined_df = lookup(pack_keyed_rows(docs), spans_by_doc, KEY_COLUMNS, "left")
    has_spans = F.col("spans").isNotNull()
    # Texts without spans are not sent to Python. asNondeterministic stops the optimiser copying the UDF into a filter.
    removal_result = F.arrow_udf(
        _remove_spans_batch, CUT_RESULT_SCHEMA
    ).asNondeterministic()(F.when(has_spans, F.col("row.text")).otherwise(""), "spans")
    unchanged_result = F.col("cut").withField("text", F.col("row.text"))
    return joined_df.withColumn("cut", removal_result).select(
        "row", F.when(has_spans, F.col("cut")).otherwise(unchanged_result).alias("cut")
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining_texts, removed_spans = [], []
    for batch in rebatch_by_bytes([pa.record_batch([texts, spans], ["text", "spans"])]):
        words = Words.split(batch["text"])
        data = words.data.tobytes()
        text_offsets = get_string_buffers(batch["text"])[1].tolist()
        for row_idx, row_spans in enumerate(batch["spans"].to_pylist()):
            word_slice = slice(words.offsets[row_idx], words.offsets[row_idx + 1])
            removed_spans.append(_merge_spans(row_spans or []))
            remaining_texts.append(
                _remove_spans(
                    data,
                    text_offsets[row_idx : row_idx + 2],
                    words.starts[word_slice],
                    words.ends[word_slice],
                    removed_spans[-1],
                )
            )
    span_type = pa.struct([("first", pa.int64()), ("end", pa.int64())])
    columns = {
        "text": pa.array(remaining_texts, pa.binary()).view(pa.string()),
        "removed_spans": pa.array(removed_spans, pa.list_(span_type)),
        "n_removed": pa.array(
            [
                sum(end - first for first, end in doc_spans)
                for doc_spans in removed_spans
            ],
            pa.int64(),
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for first, end in spans:
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def _remove_spans(
    data: bytes,
    text_bounds: list[int],
    word_starts: np.ndarray,
    word_ends: np.ndarray,
    spans: list,
) -> bytes:
    """Remove spans from the text within `text_bounds`. Of the two gaps around a span, keep the one with more newlines."""
    segments, (cursor, text_end) = [], text_bounds
    for first, end in spans:
        if first:
            segments.append(data[cursor : word_ends[first - 1]])
        if first and end < len(word_starts):
            gaps = (
                data[word_ends[first - 1] : word_starts[first]],
                data[word_ends[end - 1] : word_starts[end]],
            )
            segments.append(max(gaps, key=lambda gap: gap.count(b"\n")))
        cursor = word_starts[end] if end < len(word_starts) else text_end
    return b"".join([*segments, data[cursor:text_end]])
