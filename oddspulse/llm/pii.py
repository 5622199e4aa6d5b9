"""PII detection and redaction using weak supervision, with no labeled examples.

Labelers vote on every candidate span in the corpus (see `pii_candidates`). Spark counts the vote patterns, and
expectation-maximization estimates each labeler's precision from those counts. The resulting soft labels train a
span classifier (see `weak_supervision`), which is broadcast to score candidates in a second pass over the texts.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from oddspulse.llm.broadcasts import share
from oddspulse.llm.corpus import sanitize_text
from oddspulse.llm.pii_candidates import KINDS, Candidate, candidates
from oddspulse.llm.weak_supervision import Classifier, LabelModel
from oddspulse.sources.scratch import staged

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5
# Weight of each example's vote-masked copy, which trains the word and shape features to predict without votes.
BLIND_WEIGHT = 0.25
CANDIDATE_BATCH_SIZE = 10_000
SHAPE_CHARS = 40

KIND_IDS = {kind.name: kind_id for kind_id, kind in enumerate(KINDS)}
MAX_LABELERS = max(len(kind.labelers) for kind in KINDS)
SHAPE_PATTERNS = [
    (re.compile(pattern), symbol)
    for pattern, symbol in (("[a-zß-ÿ]+", "a"), ("[A-ZÀ-Þ]+", "A"), ("[0-9]", "9"))
]
VOTES_ARROW_SCHEMA = pa.schema(
    {"kind": pa.int32(), "votes": pa.int32(), "features": pa.list_(pa.int64())}
)
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean, probability: double>>"
SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "probability": pa.float64(),
    }
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


@dataclass(frozen=True)
class PiiModel:
    """A fitted label model for each of `KINDS`, and the span classifier trained on their soft labels."""

    label_models: tuple[LabelModel, ...]
    classifier: Classifier

    def reliabilities(self) -> dict[tuple[str, str], float]:
        """Return each labeler's estimated precision, keyed by (kind name, labeler name)."""
        return {
            (kind.name, labeler.name): float(precision)
            for kind_id, kind in enumerate(KINDS)
            for labeler, precision in zip(
                kind.labelers,
                self.label_models[kind_id].precisions(_labeler_polarities(kind_id)),
            )
        }


def fit_pii_model(docs_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiModel:
    """Fit a model on the votes for all candidates in `docs_df`. Duplicate candidates with the same context count once.

    Labeler precisions use all candidates. The classifier is fitted on at most `max_examples`, sampled by hash and
    stratified evenly by vote pattern. If there are no candidates, the model detects only base spans.
    """
    candidates_df = docs_df.select(sanitize_text()).mapInArrow(
        _apply_labelers, "kind int, votes int, features array<bigint>"
    )
    with staged(candidates_df.distinct()) as votes_df:
        # Safe to collect: the number of vote patterns is bounded by the labelers, regardless of corpus size.
        counts = {
            (row.kind, row.votes): row["count"]
            for row in votes_df.groupBy("kind", "votes").count().collect()
        }
        sample = _stratified_sample(votes_df, counts, max_examples)
    label_models = tuple(
        _fit_label_model(kind_id, counts) for kind_id in range(len(KINDS))
    )
    return PiiModel(label_models, _fit_span_classifier(sample, counts, label_models))


def detect_pii(
    docs_df: DataFrame, model: PiiModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's doc_id and PII `spans` (kind, start, end, is_base, probability), with code point offsets.

    Base spans are always kept: email addresses, IPv4 addresses, Luhn-valid card numbers and international
    phone numbers. Other spans are kept if they score above `threshold` and are not nested in another span.
    Spans are sorted by start, then in `KINDS` order. If `model` is omitted, one is fitted on `docs_df`.

    Null text is treated as empty. Each text is scanned in full by one task, regardless of length. Rows are scored
    independently, including duplicate rows and IDs. Other columns are ignored, and empty input gives empty output.
    """
    spans_udf = F.arrow_udf(_make_span_finder(docs_df, model, threshold), SPANS_SCHEMA)
    return docs_df.select("doc_id", spans_udf(sanitize_text()).alias("spans"))


def redact(
    docs_df: DataFrame, model: PiiModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace each span found by `detect_pii` with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged. `n_chars` is recomputed if present, null text stays null, and all other
    columns are unchanged. The documents are not shuffled.
    """
    find_spans = _make_span_finder(docs_df, model, threshold)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), find_spans(texts).to_pylist()),
            pa.string(),
        )

    redacted_df = docs_df.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(),
            F.arrow_udf(redact_batch, "string")(sanitize_text()),
        ),
    )
    if "n_chars" in docs_df.columns:
        return redacted_df.withColumn(
            "n_chars", F.length("text").cast(docs_df.schema["n_chars"].dataType)
        )
    return redacted_df


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end values."""
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def _extract_features(candidate: Candidate) -> list[int]:
    """Return a fixed-length list of hashed features. Votes come first, with 0 for an abstention."""
    shape = candidate.value[:SHAPE_CHARS]
    text = candidate.text
    for pattern, symbol in SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    features = [
        *(
            "vote" if candidate.votes >> bit & 1 else None
            for bit in range(MAX_LABELERS)
        ),
        "any",
        shape,
        min(len(candidate.digits), SHAPE_CHARS),
        candidate.digits[:2] or candidate.words[0],
        candidate.words[-1],
        candidate.value,
        *(candidate.before + [""] * 3)[:3],
        *(candidate.after + [""] * 2)[:2],
        text[max(candidate.start - 2, 0) : candidate.start].strip()[-1:].isalnum(),
        text[candidate.end : candidate.end + 1],
    ]
    keys = (
        feature is not None and f"{candidate.kind.name} {index} {feature}"
        for index, feature in enumerate(features)
    )
    return [xxh64_intdigest(key.encode()) >> 1 if key else 0 for key in keys]


def _iter_candidate_batches(texts: pa.Array) -> Iterator[list[tuple[int, Candidate]]]:
    """Yield (row index, candidate) pairs in batches of at most `CANDIDATE_BATCH_SIZE`."""
    indexed_candidates = (
        (row, candidate)
        for row, text in enumerate(texts)
        for candidate in candidates(text.as_py())
    )
    while candidate_batch := list(islice(indexed_candidates, CANDIDATE_BATCH_SIZE)):
        yield candidate_batch


def _apply_labelers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for candidate_batch in (
        candidate_batch
        for batch in batches
        for candidate_batch in _iter_candidate_batches(batch["text"])
    ):
        rows = [
            (
                KIND_IDS[candidate.kind.name],
                candidate.votes,
                _extract_features(candidate),
            )
            for _, candidate in candidate_batch
        ]
        yield pa.record_batch(list(zip(*rows)), VOTES_ARROW_SCHEMA)


def _labeler_polarities(kind_id: int) -> np.ndarray:
    return np.array([labeler.votes_for for labeler in KINDS[kind_id].labelers])


def _unpack_vote_patterns(kind_id: int, patterns: list[int]) -> np.ndarray:
    return (
        np.array(patterns, np.int64)[:, None] >> np.arange(len(KINDS[kind_id].labelers))
        & 1
        > 0
    )


def _fit_label_model(kind_id: int, counts: dict[tuple[int, int], int]) -> LabelModel:
    pattern_counts = {
        votes: count
        for (pattern_kind_id, votes), count in sorted(counts.items())
        if pattern_kind_id == kind_id
    }
    return LabelModel.fit(
        _unpack_vote_patterns(kind_id, list(pattern_counts)),
        np.array(list(pattern_counts.values())),
        _labeler_polarities(kind_id),
    )


def _stratified_sample(
    votes_df: DataFrame, counts: dict[tuple[int, int], int], max_examples: int
) -> pa.Table:
    """Sample with an equal quota per vote pattern, redistributing the unused quota of rare patterns."""
    rates = [1.0] * (len(KINDS) << MAX_LABELERS)
    remaining = max_examples
    for index, ((kind_id, votes), count) in enumerate(
        sorted(counts.items(), key=itemgetter(1, 0))
    ):
        quota = min(count, remaining / (len(counts) - index))
        rates[kind_id << MAX_LABELERS | votes] = quota / count
        remaining -= quota
    rate = F.lit(rates)[F.shiftleft("kind", MAX_LABELERS) + F.col("votes")]
    sample_key = F.try_divide(
        F.pmod(F.xxhash64("features"), F.lit(2**40)) / 2**40, rate
    )
    return (
        votes_df.filter(sample_key < 1)
        .orderBy(sample_key)
        .limit(max_examples)
        .toArrow()
    )


def _fit_span_classifier(
    sample: pa.Table,
    counts: dict[tuple[int, int], int],
    label_models: tuple[LabelModel, ...],
) -> Classifier:
    """Fit the classifier, weighting examples by their pattern's inverse sampling rate, scaled to mean 1 per kind."""
    if not len(sample):
        return Classifier(np.zeros(1, np.int64), np.zeros(1))
    kind_ids = sample["kind"].to_numpy()
    votes = sample["votes"].to_numpy()
    patterns, pattern_indices, sample_counts = np.unique(
        np.c_[kind_ids, votes], axis=0, return_inverse=True, return_counts=True
    )
    labels = np.concatenate(
        [
            label_models[kind_id].probabilities(_unpack_vote_patterns(kind_id, [bits]))
            for kind_id, bits in patterns
        ]
    )[pattern_indices]
    weights = (
        np.array([counts[kind_id, bits] for kind_id, bits in patterns.tolist()])
        / sample_counts
    )[pattern_indices]
    weights *= (
        np.bincount(kind_ids)[kind_ids] / np.bincount(kind_ids, weights)[kind_ids]
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    masked_features = np.where(np.arange(features.shape[1]) < MAX_LABELERS, 0, features)
    return Classifier.fit(
        np.r_[features, masked_features],
        np.r_[labels, labels],
        np.r_[weights, BLIND_WEIGHT * weights],
    )


def _make_span_finder(
    docs_df: DataFrame, model: PiiModel | None, threshold: float
) -> Callable[[pa.Array], pa.Array]:
    broadcast_classifier = share(
        docs_df.sparkSession, (model or fit_pii_model(docs_df)).classifier
    )

    def iter_accepted_spans(texts: pa.Array) -> Iterator[tuple]:
        for candidate_batch in _iter_candidate_batches(texts):
            scores = broadcast_classifier.value.probabilities(
                np.array(
                    [_extract_features(candidate) for _, candidate in candidate_batch]
                )
            )
            for (row, candidate), score in zip(candidate_batch, scores.tolist()):
                if candidate.is_base or score > threshold:
                    yield row, Span(
                        candidate.kind.name,
                        candidate.start,
                        candidate.end,
                        candidate.is_base,
                        score,
                    )

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: _drop_nested_spans([span for _, span in group])
            for row, group in groupby(iter_accepted_spans(texts), itemgetter(0))
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(SPAN_ARROW_TYPE),
        )

    return find_spans


def _drop_nested_spans(spans: list[Span]) -> list[Span]:
    """Drop non-base spans nested in another span. For identical ranges, prefer base spans, then the highest probability."""
    retained_spans, max_end = [], 0
    for span in sorted(
        spans,
        key=lambda span: (span.start, -span.end, not span.is_base, -span.probability),
    ):
        if span.is_base or span.end > max_end:
            retained_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(
        retained_spans, key=lambda span: (span.start, KIND_IDS[span.kind], span.end)
    )


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
