"""Tests for the predefined queries on the sample tables."""

import hashlib
import html
import re

import pyarrow.parquet as pq
import pytest

from oddspulse.llm import queries, queries_sql
from tests.llm.support import assert_matches_sql
from tests.support import assert_same, rows


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return rows(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_substrings, queries_sql.KEPT_WORDS_SQL),
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS_SQL),
    ],
    ids=["substrings", "quality"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    assert_matches_sql(query(spark, sample_tables), sql, sample_tables)


def test_page_text_matches_article_element(spark, sample_tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, extract_article(page))
        for page_id, page in stored(sample_tables, "pages", "page_id", "html")
    ]
    assert_same(
        rows(queries.page_texts(spark, sample_tables), "page_id", "text"), expected
    )


def test_flags_only_documents_containing_benchmark_items(spark, sample_tables):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = [
        normalize(text) for (text,) in stored(sample_tables, "benchmark", "text")
    ]
    texts = stored(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize(text).__contains__, benchmark_items)))
        for doc_id, text in texts
    ]
    assert_same(
        rows(
            queries.benchmark_contamination(spark, sample_tables),
            "doc_id",
            "contaminated",
        ),
        expected,
    )


def test_bpe_round_trip_preserves_every_document(spark, sample_tables):
    texts = stored(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert_same(
        rows(queries.bpe_round_trip(spark, sample_tables), "doc_id", "decoded_sha256"),
        expected,
    )


@pytest.mark.parametrize("query", [queries.sharded_documents, queries.license_labels])
def test_sharding_and_license_scan_avoid_shuffles_and_python_udfs(
    spark, sample_tables, capsys, query
):
    query(spark, sample_tables).explain()
    assert not re.search(
        "hashpartitioning|Python|Arrow|RDD|NestedLoop", capsys.readouterr().out
    )
