"""Trained BPE vocabularies, stored as arrays for vectorised encoding of text batches.

The tokenizer libraries are only used to load the files. Pre-tokenization and merging are implemented here and in
`merging`, and match the libraries' output without BOS/EOS tokens, truncation or padding.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.normalizers import Replace

from oddspulse.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)
from oddspulse.llm.merging import MergeTable

OTHER, LETTER, NUMBER, BLANK = range(4)
CHARACTER_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", BLANK: r"\s"}
# Unicode has no letters, numbers or whitespace beyond its first four planes.
CLASSIFIED_CODE_POINTS = 0x40000
CODE_POINTS = 0x110000
# Suffixes that byte-level BPE keeps attached to a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SPACE_MARK = "▁"


class Vocabulary(ABC):
    """Pre-tokenizes texts into words and encodes them. BPE merges never cross word boundaries."""

    merges: MergeTable
    pieces: pa.Table | None = None

    @abstractmethod
    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts as bytes, and the offsets delimiting each text's words."""

    @abstractmethod
    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ids before merging, and the offsets delimiting each word's symbols."""

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        return list_array(*self.merges.merge(*self._symbols(words)))

    def distinct_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words, the dictionary index of each occurrence, and the per-text offsets."""
        words, offsets = self.split(texts)
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), offsets


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE vocabulary in `tokenizers` format. Special tokens in the text are encoded as their own ids."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(model.get, options),
        ]
        unsupported += [
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ]
        if (
            any(unsupported)
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
            chr(256 + n): b for n, b in enumerate(unprintable)
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self.byte_ids = np.array(
            [
                vocab[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ]
        )
        self.special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        pieces = {id_: content for content, id_ in self.special_ids.items()}
        pieces |= {
            id_: bytes(map(char_to_byte.get, token))
            for token, id_ in vocab.items()
            if id_ not in pieces
        }
        self.pieces = pa.table(
            {
                "id": pa.array(pieces, pa.int32()),
                "piece": pa.array(pieces.values(), pa.binary()),
            }
        )
        self.classes = _character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into contractions and runs of letters, numbers, other symbols or whitespace.

        The last whitespace character before non-whitespace is its own word, or prefixes the next word if it is a space.
        """
        data, text_offsets = get_string_buffers(texts)
        code_points, byte_offsets = _decode_utf8(data)
        char_classes = self.classes[code_points]
        special_spans = np.searchsorted(byte_offsets, self._special_spans(data))
        is_hard_boundary = np.zeros(len(byte_offsets), bool)
        is_hard_boundary[np.searchsorted(byte_offsets, text_offsets)] = (
            is_hard_boundary[special_spans.ravel()]
        ) = True
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_word_start[:-2] |= (
            (char_classes[:-1] == BLANK)
            & (char_classes[1:] != BLANK)
            & ~is_hard_boundary[1:-1]
        )
        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_word_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return _split_at_offsets(data, byte_offsets[is_word_start], text_offsets)

    def _special_spans(self, data: np.ndarray) -> np.ndarray:
        pattern = b"|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        matches = re.finditer(pattern, data.data) if pattern else []
        return np.array([match.span() for match in matches], np.int64).reshape(-1, 2)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_string_buffers(words)
        symbols = self.byte_ids[data]
        lengths = np.diff(offsets)
        special_token_idx = (
            pc.index_in(words, pa.array(self.special_ids, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        special_word_idx = np.flatnonzero(special_token_idx >= 0)
        symbols[offsets[special_word_idx]], lengths[special_word_idx] = (
            np.array([*self.special_ids.values()])[special_token_idx[special_word_idx]],
            1,
        )
        return symbols[concat_ranges(offsets[:-1], lengths)], lengths_to_offsets(
            lengths
        )


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece BPE model with byte fallback. Special tokens in the text are encoded as ordinary text."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(id_): id_
            for id_ in range(len(model))
            if not any(check(id_) for check in reserved_checks)
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        probe = " ﬁ  A\t\n"
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
        has_multiword_pieces = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab
        )
        if (
            has_multiword_pieces
            or not preserves_text
            or not all(map(model.is_byte, self.byte_ids.tolist()))
        ):
            raise ValueError(
                f"{path} is not a SentencePiece BPE model with byte fallback and no normalisation"
            )
        # Higher scores merge first. Equal scores share a rank, so ties go to the leftmost pair.
        _, ranks = np.unique(
            [-model.get_score(id_) for id_ in vocab.values()], return_inverse=True
        )
        self.merges = MergeTable(
            {
                (vocab[piece[:split_idx]], vocab[piece[split_idx:]]): (rank, id_)
                for (piece, id_), rank in zip(vocab.items(), ranks.tolist())
                for split_idx in range(1, len(piece))
                if piece[:split_idx] in vocab and piece[split_idx:] in vocab
            }
        )
        self.character_ids = np.full(CODE_POINTS, -1, np.int32)
        for piece, id_ in vocab.items():
            if len(piece) == 1:
                self.character_ids[ord(piece.replace(SPACE_MARK, " "))] = id_

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space, then start a new word at each run of spaces."""
        texts = texts.cast(pa.string())
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        data, text_offsets = get_string_buffers(
            pc.binary_join_element_wise(
                prefix, pc.replace_substring(texts, SPACE_MARK, " "), ""
            )
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[text_offsets] = True
        return _split_at_offsets(data, np.flatnonzero(is_word_start), text_offsets)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_string_buffers(words)
        code_points, byte_offsets = _decode_utf8(data)
        char_ids = self.character_ids[code_points]
        symbols = self.byte_ids[data]
        keep_mask = np.repeat(char_ids < 0, np.diff(byte_offsets))
        in_vocab_offsets = byte_offsets[:-1][char_ids >= 0]
        symbols[in_vocab_offsets], keep_mask[in_vocab_offsets] = (
            char_ids[char_ids >= 0],
            True,
        )
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a `.model` (SentencePiece) or `.json` (tokenizers) file. Executors never open the file."""
    return (
        SentencePieceVocabulary(path)
        if path.endswith(".model")
        else ByteLevelVocabulary(path)
    )


def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version differs from Python's."""
    all_chars = "".join(
        chr(code_point)
        for code_point in range(CLASSIFIED_CODE_POINTS)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    classes = np.full(CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in CHARACTER_CLASSES.items():
        class_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and the byte offsets that delimit them."""
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<i4")
    return code_points, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _split_at_offsets(
    data: np.ndarray, cuts: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return binary_array(data, cuts), np.searchsorted(cuts, text_offsets)
