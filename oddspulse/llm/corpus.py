"""Corpus table schemas, plus the word splitting and document key definitions shared by all operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
WORD = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
KEY_COLUMNS = ["rank", "digest"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of `TABLES` from `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(column, F.lit(""))


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, keeping the column name."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column, pattern: str = WORD) -> Column:
    """Extract the words matching `pattern`. The default splits on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key(*content_columns: Column) -> list[Column]:
    """Build the non-null `KEY_COLUMNS` that identify a document.

    `rank` is the doc_id, with nulls sorting last. `digest` is a hash of the text and any `content_columns`,
    and distinguishes rows with a shared or null id. Duplicate rows have the same key.
    """
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return [
        rank.alias("rank"),
        F.xxhash64(text_or_empty(), *content_columns).alias("digest"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only doc_id, the document key and the text cleaned by `sanitize_text`."""
    return docs.select(F.col("doc_id").cast("bigint"), *document_key(), sanitize_text())


def pack_keyed_rows(docs: DataFrame, *content_columns: Column) -> DataFrame:
    """Select the document key and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*document_key(*content_columns), F.struct("*").alias("row"))


def exclude_by_key(
    docs: DataFrame, excluded_df: DataFrame, *content_columns: Column
) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on the document key, preserving all columns."""
    return (
        pack_keyed_rows(docs, *content_columns)
        .join(excluded_df.select(KEY_COLUMNS), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )
