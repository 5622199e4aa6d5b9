"""Test every operator and stage with nulls, duplicates, very long texts, column name collisions and empty input."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from oddspulse.llm.bpe import encode_texts
from oddspulse.llm.chat import turns_to_events, format_chats
from oddspulse.llm.corpus import TABLES
from oddspulse.llm.decontamination import build_contamination_report
from oddspulse.llm.html_extraction import extract_main_text
from oddspulse.llm.licenses import scan_licenses
from oddspulse.llm.quality import judge_quality
from oddspulse.llm.queries import BYTE_TOKENIZER, SENTENCEPIECE_TOKENIZER
from oddspulse.llm.sharding import assign_shards
from oddspulse.llm.simhash import near_duplicate_groups
from oddspulse.llm.substrings import cut_repeats
from oddspulse.llm.token_counts import count_tokens
from oddspulse.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import documents, prose, split, table
from tests.llm.test_quality import reference_counts
from tests.llm.test_simhash import plain_fingerprint
from tests.llm.test_tokenizing import library
from tests.support import assert_same, rows

CONFLICTING_COLUMNS = """rank digest row cut spans runs words lines first group fences fingerprint slot shard kept n_words
    scan host slots texts ids rare packed part event similarity labels page count weird.name""".split()
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (1, "", "en", "a", 0),
    (2, " \n", None, "a"),
    *[(3, prose(3, 40), "en", None)] * 2,
    (3, prose(4, 40), "en", "a"),
    (None, prose(5, 40), "en", "a"),
    (6, prose(6, 100_000), "en", "a"),
]


def docs_to_pages(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.col("source"), "html": F.col("text")}
    )


def docs_to_turns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {"conv_id": F.col("doc_id"), "turn": F.col("n_chars"), "role": F.col("lang")}
    )


# Each operator and its expected output row count for `EDGE_CASE_ROWS`.
OPERATORS = {
    "simhash": (near_duplicate_groups, 8),
    "sharding": (lambda docs: assign_shards(docs, "abc"), 8),
    "quality": (judge_quality, 8),
    "chat": (
        lambda docs: format_chats(
            add_conflicting_columns(turns_to_events(docs_to_turns(docs)))
        ),
        5,
    ),
    "substrings": (cut_repeats, 8),
    "html": (lambda docs: extract_main_text(docs_to_pages(docs)), 8),
    "decontamination": (
        lambda docs: build_contamination_report(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        8,
    ),
    "licenses": (scan_licenses, 8),
    "token counts": (
        lambda docs: count_tokens(
            docs, resolve_tokenizer_path(SENTENCEPIECE_TOKENIZER)
        ),
        8,
    ),
    "bpe": (lambda docs: encode_texts(docs, resolve_tokenizer_path(BYTE_TOKENIZER)), 8),
}
# Output columns to check, and a function mapping input text to their expected values. Null text is passed as "".
EXPECTED_VALUES = {
    "simhash": (["fingerprint"], lambda text: [f"{plain_fingerprint(text):016x}"]),
    "quality": (
        ["n_words", "word_chars", "kept"],
        lambda text: [*reference_counts(text)[:2], bool(split(text))],
    ),
    "substrings": (["n_removed"], lambda text: [0]),
    "html": (["text"], lambda text: [text.strip()]),
    "decontamination": (["similarity"], lambda text: [float(bool(split(text)))]),
    "licenses": (["n_words", "labels"], lambda text: [len(split(text)), ""]),
    "token counts": (
        ["n_bytes", "n_tokens"],
        lambda text: [len(text.encode()), len(library(SENTENCEPIECE_TOKENIZER)(text))],
    ),
    "bpe": (["ids"], lambda text: [library(BYTE_TOKENIZER)(text)]),
}
# Indices of the `EDGE_CASE_ROWS` that each stage retains.
ROWS_AFTER_STAGE = dict(
    zip(
        dict(corpus_pipeline.STAGES),
        [[3, 4, 5, 6, 7], [1, 3, 5, 6, 7], *[range(8)] * 3],
    )
)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def results(spark, sample_tables):
    """Run the jobs concurrently and yield their futures, since a single job leaves most cores idle."""
    jobs = {name: operator for name, (operator, _) in OPERATORS.items()}
    jobs |= {
        name: partial(stage, spark, sf_dir=sample_tables)
        for name, stage in corpus_pipeline.STAGES
    }

    def run_job(name: str, records: list[tuple]):
        return jobs[name](add_conflicting_columns(documents(spark, records))).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: [
                pool.submit(run_job, name, records) for records in (EDGE_CASE_ROWS, [])
            ]
            for name in jobs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_and_empty_input(results, name):
    edge_result, empty_result = (future.result() for future in results[name])
    assert (len(edge_result), len(empty_result)) == (OPERATORS[name][1], 0)
    assert (
        edge_result.column_names
        == empty_result.column_names
        == list(dict.fromkeys(empty_result.column_names))
    )


@pytest.mark.parametrize("name", EXPECTED_VALUES)
def test_operator_returns_expected_values(results, name):
    columns, compute_expected = EXPECTED_VALUES[name]
    expected = [
        (doc_id, *compute_expected(text or "")) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    result = results[name][0].result()
    assert_same(rows(result, result.column_names[0], *columns), expected)


def test_sharding_and_chat_formatting_preserve_text(results):
    assert_same(
        rows(results["sharding"][0].result(), "doc_id", "text"),
        [row[:2] for row in EDGE_CASE_ROWS],
    )
    formatted = dict(rows(results["chat"][0].result(), "conv_id", "formatted"))
    for doc_id, text, role, *_ in EDGE_CASE_ROWS:
        turn = f"<|im_start|>{role or ''}<|im_sep|>{text or ''}<|im_end|>"
        assert formatted[doc_id].count(turn) == [
            row[:2] for row in EDGE_CASE_ROWS
        ].count((doc_id, text))


@pytest.mark.parametrize("name", ROWS_AFTER_STAGE)
def test_stage_handles_edge_cases_and_empty_input(results, name):
    edge_result, empty_result = (future.result() for future in results[name])
    retained_rows = [EDGE_CASE_ROWS[index][:2] for index in ROWS_AFTER_STAGE[name]]
    assert len(empty_result) == 0
    if name == corpus_pipeline.STAGES[-1][0]:
        expected = [
            (doc_id, text or "", library(BYTE_TOKENIZER)(text or ""))
            for doc_id, text in retained_rows
        ]
        assert_same(rows(edge_result, "doc_id", "text", "token_ids"), expected)
    else:
        assert_same(rows(edge_result, "doc_id", "text"), retained_rows)
        assert edge_result.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert set(rows(edge_result, *CONFLICTING_COLUMNS)) == {
            ("own",) * len(CONFLICTING_COLUMNS)
        }


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = prose(1, 60)
    item = prose(2, 15)
    long_item = prose(3, 60)
    texts = {
        1: f"{prose(11, 50)}\n{passage}",
        2: "too short",
        3: prose(13, 80).replace(" ", "### "),
        4: f"{prose(11, 50)}\n{passage}".replace("a", "A"),
        5: f"{prose(15, 90)}\n{passage}",
        6: f"{prose(16, 50)} {item}",
        7: prose(17, 50),
        8: f"{prose(18, 50)} {' '.join(long_item.split()[:25])}",
        9: f"{prose(19, 50)} {long_item}",
    }
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, TABLES["benchmark"], [(0, item), (1, long_item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert_same(
        rows(result, "doc_id", "text"),
        [(1, texts[1]), (5, prose(15, 90)), (7, texts[7]), (8, texts[8])],
    )
    assert all(
        len(token_ids) == n_tokens > 50
        for token_ids, n_tokens in rows(result, "token_ids", "n_tokens")
    )
