"""Near-duplicate detection with SimHash (Charikar, 2002).

A fingerprint bit is set if it is set in more than half of a text's shingle hashes, so similar texts have
fingerprints with a small Hamming distance. `hamming_balls` finds those pairs, and each connected component
is a near-duplicate group.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.llm.arrays import unpack_bits, pack_bits, rebatch_by_bytes
from oddspulse.llm.corpus import (
    KEY_COLUMNS,
    MAX_DOC_ID,
    pack_keyed_rows,
    select_keyed_texts,
    exclude_by_key,
)
from oddspulse.llm.hamming_balls import find_edges_within_radius
from oddspulse.operators.components import connected_components
from oddspulse.operators.joins import lookup
from oddspulse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# The largest batch whose per-bit vote counts cannot overflow uint16.
MAX_VOTES_PER_BATCH = 2**16 - 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits), component_id and is_first for each row of `docs`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words
    is a single shingle. Null and blank texts have fingerprint zero and are matched like any other.

    Fingerprints within Hamming distance `max_distance` are connected. component_id is the minimum doc_id
    in the connected component, and is null only if all its ids are null. is_first flags that document.
    Ties on doc_id are broken by a hash of the text, and duplicate rows get identical results.

    Other columns are ignored, and empty input produces empty output. Each text is processed in full by
    one task, which needs tens of times the text's size in memory.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("first.rank") != MAX_DOC_ID, F.col("first.rank"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        "is_first",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group from `near_duplicate_groups`, preserving all columns.

    If several rows share that document's id and text, a hash of the other columns breaks the tie.
    """
    duplicates_df = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        ~F.col("is_first") | (F.col("copies") > 1)
    )
    key_counts_df = duplicates_df.groupBy(*KEY_COLUMNS, "is_first").count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_df = exclude_by_key(docs, duplicate_keys_df)
    tied_keys_df = duplicate_keys_df.filter("is_first")
    if tied_keys_df.isEmpty():
        return unique_df
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    return unique_df.union(
        pack_keyed_rows(docs)
        .join(tied_keys_df, KEY_COLUMNS, "semi")
        .groupBy(*KEY_COLUMNS)
        .agg(min_hash_row)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash. Each shingle's words are joined by single spaces and hashed with XXH64."""
    normalized = b" ".join(text.split())
    if not normalized:
        return 0
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == 0x20),
            [len(normalized)],
        ]
    )
    shingle_size = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-shingle_size] + 1
    ends = boundaries[shingle_size:]
    votes = np.zeros(64, np.int64)
    for offset in range(0, len(starts), MAX_VOTES_PER_BATCH):
        batch_slice = slice(offset, offset + MAX_VOTES_PER_BATCH)
        shingles = [
            normalized[start:end]
            for start, end in zip(
                starts[batch_slice].tolist(), ends[batch_slice].tolist()
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )
        votes += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
    return int(pack_bits(2 * votes > len(starts))[0])


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            texts = pc.ascii_lower(batch["text"]).cast(pa.binary()).to_pylist()
            fingerprints = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    schema = "doc_id bigint, rank bigint, digest bigint, fingerprint bigint"
    return select_keyed_texts(docs).mapInArrow(add_fingerprints, schema)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's key, fingerprint, fingerprint frequency (`copies`) and its group's minimum key (`first`)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints_df = materialize(_with_fingerprints(docs, shingle_words))
    # Deduplicate fingerprints so that exact duplicates add nothing to the search cost.
    first_key = F.min(F.struct(*KEY_COLUMNS)).alias("first")
    row_count = F.count("*").alias("copies")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(first_key, row_count)
    )
    components_df = connected_components(
        find_edges_within_radius(distinct_df.select("fingerprint"), max_distance)
    )
    labelled_df = distinct_df.join(
        components_df.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    labelled_df = labelled_df.withColumn("group", F.coalesce("group", "fingerprint"))
    first_keys_df = lookup(
        labelled_df.drop("first"),
        labelled_df.groupBy("group").agg(F.min("first").alias("first")),
        "group",
    )
    return lookup(fingerprints_df, first_keys_df, "fingerprint").withColumn(
        "is_first", F.struct(*KEY_COLUMNS) == F.col("first")
    )
