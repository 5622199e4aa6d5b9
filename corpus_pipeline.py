"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination and BPE.

Each stage's output is written to the shared scratch directory before the next stage reads it.
All stages except the last preserve the input columns. See the individual operators for the handling of
nulls, ties and duplicate rows. An empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.llm.bpe import encode_texts
from oddspulse.llm.corpus import read_corpus_table
from oddspulse.llm.decontamination import drop_contaminated
from oddspulse.llm.quality import drop_low_quality
from oddspulse.llm.queries import BYTE_TOKENIZER
from oddspulse.llm.simhash import drop_near_duplicates
from oddspulse.llm.substrings import drop_repeated_passages
from oddspulse.llm.vocabularies import resolve_tokenizer_path
from oddspulse.sources.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or the thresholds for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents with no words left."""
    return drop_repeated_passages(docs, min_words=20)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, before or after substring deduplication."""
    benchmark, original_docs = (
        read_corpus_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return drop_contaminated(docs, benchmark, uncut=original_docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids`, `n_tokens` and the decoded tokens as `text`."""
    encoded = encode_texts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), ("ids", "decoded")
    ).toDF("doc_id", "token_ids", "text")
    return encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "text",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_items),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(path)
        docs = spark.read.parquet(path)
    return docs
