"""BPE encoding using a lookup table of distinct words, and decoding using a lookup table of token pieces.

A corpus has far fewer distinct words than word occurrences, so each word is encoded once and its ids are
joined back to its positions. Word frequencies make that join heavily skewed, so a bounded number of frequent
words is broadcast, and only occurrences of the remaining words are shuffled.

Decoding is a broadcast hash join of the ids with the piece table. It runs on the flattened id lists of each
Arrow batch, because exploding to one Spark row per token would cost several times as much as all other work.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.llm.arrays import (
    CHUNK_BYTES,
    binary_array,
    hash_spans,
    list_array,
    lengths_to_offsets,
    split_by_weight,
    get_string_buffers,
    rebatch_by_bytes,
)
from oddspulse.llm.broadcasts import share
from oddspulse.llm.corpus import KEY_COLUMNS, select_keyed_texts
from oddspulse.llm.vocabularies import load_vocabulary
from oddspulse.sources.scratch import materialize, staged

MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_WORD_BYTES = 24
WORD_COUNT_BATCH_SIZE = 2 << 20
OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    output_columns: Sequence[str] = ("ids",),
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return doc_id and tokens for each row of `docs`, matching the tokenizer's native library on the full text.

    `output_columns` selects from `ids` (a list), `packed_ids` (little-endian 32-bit integers) and `decoded`
    (the same text as `decode_ids` produces, without a second pass).

    No BOS or EOS token is added. Null and empty texts produce no ids, and invalid UTF-8 bytes are treated
    as U+FFFD. Every row gets the ids of its own text, regardless of its doc_id or any duplicates. Other
    columns are ignored, and empty input returns no rows. Each text is processed whole by one task, which
    needs tens of times the text's size in memory. `broadcast_words` affects only the query plan.
    """
    spark = docs.sparkSession
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} {OUTPUT_TYPES[name]}" for name in output_columns)]
    )
    vocabulary = share(spark, load_vocabulary(tokenizer_file))
    pieces = (
        _broadcast_piece_table(spark, tokenizer_file)
        if "decoded" in output_columns
        else None
    )
    texts = select_keyed_texts(docs)
    with staged(build_word_table(texts, vocabulary)) as word_table:
        frequent_words = share(
            spark,
            _FrequentWords(
                _select_frequent_words(word_table, broadcast_words).toArrow()
            ),
        )
        pa.default_memory_pool().release_unused()
        rare_words_df = _extract_rare_words(texts, vocabulary, frequent_words).join(
            word_table, "word"
        )
        ids_by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))
        grouped_df = rare_words_df.groupBy(*KEY_COLUMNS).agg(
            ids_by_position.alias("rare")
        )
        rare_ids_df = materialize(
            grouped_df.select(
                *KEY_COLUMNS, F.col("rare.position").alias("positions"), "rare.ids"
            )
        )

    def assemble_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        converters = {
            "ids": lambda ids: ids,
            "packed_ids": _pack_ids,
            "decoded": lambda ids: _decode_batch(ids, pieces.value),
        }
        for chunk in _decompress_texts(batches):
            words, occurrences, offsets = vocabulary.value.distinct_words(chunk["text"])
            frequent_ids = frequent_words.value.ids_of(words)
            rare_ids = chunk["ids"].flatten()
            starts = np.repeat(
                offsets[:-1], chunk["positions"].value_lengths().fill_null(0).to_numpy()
            )
            source_idx = occurrences.copy()
            source_idx[starts + chunk["positions"].flatten().to_numpy()] = len(
                words
            ) + np.arange(len(rare_ids))
            ids_by_word = pa.concat_arrays(
                [frequent_ids, rare_ids.cast(frequent_ids.type)]
            ).take(source_idx)
            ids = list_array(
                ids_by_word.flatten(),
                lengths_to_offsets(ids_by_word.value_lengths().to_numpy())[offsets],
            )
            yield pa.record_batch(
                [chunk["doc_id"], *(converters[name](ids) for name in output_columns)],
                ["doc_id", *output_columns],
            )

    return (
        _compress_texts(texts)
        .join(rare_ids_df, KEY_COLUMNS, "left")
        .mapInArrow(assemble_tokens, schema)
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens, without a shuffle.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 bytes become U+FFFD.
    Null and empty lists decode to an empty string. An existing `decoded` column is replaced.
    """
    pieces = _broadcast_piece_table(encoded_df.sparkSession, tokenizer_file)

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(ids, pieces.value)

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("ids").try_cast("array<int>"))
    )


def build_word_table(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return one row per distinct `word`, with its number of `occurrences` and its token `ids`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, WORD_COUNT_BATCH_SIZE):
            word_counts = vocabulary.value.split(chunk["text"])[0].value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "occurrences"])

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, column="word"):
            yield chunk.append_column("ids", vocabulary.value.encode(chunk["word"]))

    partial_counts_df = texts.select("text").mapInArrow(
        count_words, "word binary, occurrences bigint"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return word_counts_df.mapInArrow(
        encode_words, "word binary, occurrences bigint, ids array<int>"
    )


class _FrequentWords:
    """Broadcast lookup table from frequent words to their token ids."""

    def __init__(self, table: pa.Table):
        self.words, self.ids = (column.combine_chunks() for column in table.columns)

    @cached_property
    def _index(self) -> tuple[pd.Index, pa.Array]:
        """Hash-to-row index, built on each worker. On a hash collision, later words fall back to the join."""
        hashes, row_idx = np.unique(self._hashes(self.words), return_index=True)
        return pd.Index(hashes), pa.array(row_idx)

    @staticmethod
    def _hashes(words: pa.Array) -> np.ndarray:
        data, offsets = get_string_buffers(words)
        return hash_spans(data, offsets[:-1], offsets[1:])

    def rows_of(self, words: pa.Array) -> pa.Array:
        """Return each word's row index in this table, or null if it is missing."""
        hashes, row_idx = self._index
        hash_idx = hashes.get_indexer(self._hashes(words))
        row_idx = row_idx.take(pa.array(hash_idx, mask=hash_idx < 0))
        return pc.if_else(pc.equal(self.words.take(row_idx), words), row_idx, None)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        return self.ids.take(self.rows_of(words))


def _select_frequent_words(table: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` of the most frequent short, repeated words, using a count histogram to avoid a sort."""
    candidates_df = table.where(
        (F.col("occurrences") > 1)
        & (F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    )
    frequency_bucket = F.floor(4 * F.log2("occurrences"))
    for bucket, num_words in sorted(
        candidates_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= num_words
        if limit < 0:
            return candidates_df.where(frequency_bucket > bucket).select("word", "ids")
    return candidates_df.select("word", "ids")


def _extract_rare_words(
    texts: DataFrame, vocabulary: Broadcast, frequent_words: Broadcast
) -> DataFrame:
    """Return the document key, `position` and `word` for each occurrence of a word missing from the broadcast lookup."""

    def find_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches):
            words, occurrences, offsets = vocabulary.value.distinct_words(chunk["text"])
            rare_idx = np.flatnonzero(
                frequent_words.value.rows_of(words)
                .is_null()
                .to_numpy(zero_copy_only=False)[occurrences]
            )
            doc_idx = np.searchsorted(offsets, rare_idx, "right") - 1
            positions = (rare_idx - offsets[doc_idx]).astype(np.int32)
            keys = [chunk[name].take(doc_idx) for name in KEY_COLUMNS]
            yield pa.record_batch(
                [*keys, positions, words.take(occurrences[rare_idx])],
                [*KEY_COLUMNS, "position", "word"],
            )

    return texts.drop("doc_id").mapInArrow(
        find_rare_words, "rank bigint, digest bigint, position int, word binary"
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress each text with zstd, which halves the shuffle size compared with Spark's fast shuffle codec alone."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for chunk in rebatch_by_bytes(batches):
            compressed = pa.array(
                map(compress, chunk["text"].cast(pa.binary()).to_pylist()), pa.binary()
            )
            yield chunk.drop_columns("text").append_column("packed", compressed)

    sized_df = texts.withColumn("size", F.octet_length("text"))
    return sized_df.mapInArrow(
        compress_batches,
        "doc_id bigint, rank bigint, digest bigint, size int, packed binary",
    )


def _decompress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore the `text` column, yielding chunks of bounded decompressed size."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in split_by_weight(batch["size"].to_numpy(), CHUNK_BYTES):
            texts = pa.array(
                map(decompress, batch["packed"][row_slice].to_pylist()), pa.binary()
            )
            yield batch[row_slice].append_column("text", texts)


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return binary_array(
        ids.flatten().to_numpy().astype("<u4"),
        4 * lengths_to_offsets(ids.value_lengths().to_numpy()),
    )


def _broadcast_piece_table(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the (id, piece) table, which is bounded by the vocabulary size."""
    pieces = load_vocabulary(tokenizer_file).pieces
    if pieces is None:
        raise ValueError("only byte-level vocabularies can be decoded")
    return share(spark, pieces)


def _decode_batch(ids: pa.ListArray, pieces: pa.Table) -> pa.Array:
    """Decode id lists by looking up each id's piece and splitting the concatenated bytes at the list boundaries."""
    token_bytes = (
        pieces["piece"]
        .combine_chunks()
        .take(pc.index_in(ids.flatten(), pieces["id"]))
        .fill_null(b"")
    )
    data, offsets = get_string_buffers(token_bytes)
    texts = binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
