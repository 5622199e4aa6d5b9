"""Predefined queries that apply each operator to a full table in a dataset directory and return per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.llm.bpe import encode_texts
from oddspulse.llm.chat import ChatTemplate
from oddspulse.llm.corpus import read_corpus_table, text_or_empty, split_words
from oddspulse.llm.decontamination import build_contamination_report
from oddspulse.llm.html_extraction import extract_main_text
from oddspulse.llm.licenses import scan_licenses
from oddspulse.llm.pii import detect_pii, format_spans
from oddspulse.llm.quality import judge_quality
from oddspulse.llm.sharding import assign_shards, make_shard_names
from oddspulse.llm.simhash import near_duplicate_groups
from oddspulse.llm.substrings import cut_repeats
from oddspulse.llm.token_counts import count_tokens
from oddspulse.llm.vocabularies import resolve_tokenizer_path
from oddspulse.llm.whitening import fit_whitening, whiten

SHARD_COUNT = 256
REPORTED_COMPONENTS = 4
BASE_PII_TYPES = ("email", "ip", "card", "phone")
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, sf_dir, "documents"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents with their slot and shard assignments."""
    return assign_shards(
        read_corpus_table(spark, sf_dir, "documents"), make_shard_names(SHARD_COUNT)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the thresholds for its language and source."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = judge_quality(read_corpus_table(spark, sf_dir, "documents"))
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def conversation_digests(
    parts_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and hash each conversation's turns and the text in its loss spans.

    Unlike formatting, hashing requires aggregating a whole conversation into one row.
    """
    turns = template.turns(F.col("formatted"))
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = template.text_under(F.col("loss_spans"), F.col("formatted"))
    parsed_part = F.struct(
        "part",
        F.concat_ws("", serialized_turns).alias("listed"),
        loss_text.alias("loss"),
    )
    conversations_df = (
        parts_df.withColumn("turns", turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(parsed_part)).alias("read"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
        )
    )
    return conversations_df.withColumn("loss", F.concat_ws("", "read.loss")).select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "read.listed"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's total and removed word counts and a hash of the remaining words."""
    deduplicated_df = cut_repeats(
        read_corpus_table(spark, sf_dir, "documents")
    ).withColumn("kept", split_words(text_or_empty()))
    return deduplicated_df.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return build_contamination_report(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or is released under."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents")).drop("notices")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and in SentencePiece tokens."""
    return count_tokens(
        read_corpus_table(spark, sf_dir, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_TOKENIZER, tokenizer_dir),
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and hashes of its token ids and decoded text."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return encode_texts(
        read_corpus_table(spark, sf_dir, "documents"), path, ("packed_ids", "decoded")
    ).select(
        "doc_id",
        F.expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per valid embedding and leading whitened component, with goodness-of-fit metrics.

    `deviation` grows quadratically with n and is null on 64-bit overflow, so `deviation_digits` holds it as a string.
    """
    embeddings_df = read_corpus_table(spark, sf_dir, "embeddings")
    model = fit_whitening(embeddings_df, REPORTED_COMPONENTS)
    components_df = whiten(embeddings_df, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    )
    return components_df.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
        components_df["deviation"].cast("string").alias("deviation_digits"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base span counts by PII type, a hash of the base spans, and all its PII spans."""
    pii_df = detect_pii(read_corpus_table(spark, sf_dir, "documents"))
    pii_df = pii_df.withColumn("base", F.filter("spans", lambda span: span["is_base"]))
    other_type_counts = {
        kind: F.size(F.array_remove(F.col("base.kind"), kind))
        for kind in BASE_PII_TYPES
    }
    return pii_df.select(
        "doc_id",
        *(
            (F.size("base") - other_type_counts[kind]).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
