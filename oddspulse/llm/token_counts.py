"""Shuffle-free token counting: each task BPE-encodes the distinct words of a whole batch of texts at once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import sum_segments, rebatch_by_bytes
from oddspulse.llm.broadcasts import share
from oddspulse.llm.corpus import text_or_empty, sanitize_text
from oddspulse.llm.vocabularies import load_vocabulary

CONTEXT_TOKENS = 4_096
# Larger batches have a higher fraction of duplicate words, which are only encoded once.
BATCH_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8), n_tokens and an `over_limit` flag for each row of `docs`.

    Counts match those of the tokenizer's own library on the full text, excluding BOS and EOS tokens.
    Null and empty texts have zero tokens, and invalid UTF-8 bytes count as U+FFFD. Rows are counted independently,
    regardless of id or duplicates. Other columns are ignored, and empty input gives empty output. Each text,
    however long, is processed whole by one task, which needs tens of times the text's size in memory.
    """
    broadcast_vocab = share(docs.sparkSession, load_vocabulary(tokenizer_file))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            words, word_indices, offsets = broadcast_vocab.value.distinct_words(
                batch["text"]
            )
            tokens_per_word = (
                broadcast_vocab.value.encode(words).value_lengths().to_numpy()
            )
            token_counts = sum_segments(tokens_per_word[word_indices], offsets)
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(token_counts)
            )

    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    texts = docs.select(F.col("doc_id").cast("bigint"), n_bytes, sanitize_text())
    counts_df = texts.mapInArrow(
        count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
