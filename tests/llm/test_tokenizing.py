"""Tests for pre-tokenization, BPE merges, token counts, encoding and decoding against the tokenizer libraries."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddspulse.llm.bpe import decode_ids, encode_texts
from oddspulse.llm.queries import BYTE_TOKENIZER, SENTENCEPIECE_TOKENIZER
from oddspulse.llm.token_counts import count_tokens
from oddspulse.llm.vocabularies import load_vocabulary, resolve_tokenizer_path
from tests.llm.support import documents, prose
from tests.support import assert_same, rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0　▁'sdtmea1²é漢📈.<",
    "  ",
    "'ll",
    "'re",
    "'S",
    " the",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "</s>", "<0x41>"]
TEXTS = [None, "", " ", "It's  <|endoftext|>\n\n we'LL 12345 📈𐀀 "]
TEXTS += ["a" * 5_000, " " * 700 + "x", "漢字" * 400, prose(1, 3_000)]


@cache
def byte_library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@cache
def library(name: str):
    if name == SENTENCEPIECE_TOKENIZER:
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    return lambda text: byte_library().encode(text, add_special_tokens=False).ids


def assert_encoding_matches_library(name: str, texts: list[str]) -> None:
    vocabulary = load_vocabulary(resolve_tokenizer_path(name))
    words, offsets = vocabulary.split(pa.array(texts, pa.string()))
    ids = vocabulary.encode(words)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].flatten().to_pylist() == library(name)(text)


@pytest.mark.parametrize("name", [SENTENCEPIECE_TOKENIZER, BYTE_TOKENIZER])
@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
            max_size=30,
        ).map("".join),
        max_size=8,
    )
)
def test_batch_encoding_matches_library(name, texts):
    assert_encoding_matches_library(name, texts)


@pytest.mark.parametrize("name", [SENTENCEPIECE_TOKENIZER, BYTE_TOKENIZER])
def test_unicode_character_classes_match_library(name):
    code_points = [cp for cp in range(0x33000) if not 0xD800 <= cp <= 0xDFFF]
    assert_encoding_matches_library(
        name,
        [
            "".join(f"{chr(cp)}'s" for cp in code_points[start::500])
            for start in range(500)
        ],
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("name", [SENTENCEPIECE_TOKENIZER, BYTE_TOKENIZER])
def test_counts_tokens_and_flags_documents_over_limit(spark, name):
    counts = [len(library(name)(text or "")) for text in TEXTS]
    counts_df = count_tokens(
        documents(spark, enumerate(TEXTS)),
        resolve_tokenizer_path(name),
        limit=counts[3],
    )
    expected = [
        (n, len((text or "").encode()), counts[n], counts[n] > counts[3])
        for n, text in enumerate(TEXTS)
    ]
    assert_same(rows(counts_df), expected)


@pytest.mark.parametrize("broadcast_words", [0, 10, 1_000_000])
def test_encoding_matches_library_and_round_trips(spark, broadcast_words):
    docs = [
        *enumerate(TEXTS),
        (3, TEXTS[3]),
        (3, "the same id"),
        (None, "no id"),
        (None, "no id either"),
    ]
    output_columns = ("ids", "packed_ids", "decoded")
    encoded_df = encode_texts(
        documents(spark, docs),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        output_columns,
        broadcast_words,
    )
    id_lists = [library(BYTE_TOKENIZER)(text or "") for _, text in docs]
    packed = [b"".join(id_.to_bytes(4, "little") for id_ in ids) for ids in id_lists]
    assert_same(
        rows(encoded_df),
        [
            (doc_id, *encodings, text or "")
            for (doc_id, text), *encodings in zip(docs, id_lists, packed)
        ],
    )


def test_decoding_arbitrary_ids_matches_library(spark):
    id_lists = [
        None,
        [],
        [50256, 13],
        [8582, 32],
        [32, 60_000, 33],
        list(range(0, 50_257, 7)),
    ]
    records = [(n, ids, "old") for n, ids in enumerate(id_lists)]
    encoded_df = spark.createDataFrame(records, "n int, ids array<int>, decoded string")
    expected = [
        (n, byte_library().decode(ids or [], skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert_same(
        rows(
            decode_ids(encoded_df, resolve_tokenizer_path(BYTE_TOKENIZER)),
            "n",
            "decoded",
        ),
        expected,
    )
