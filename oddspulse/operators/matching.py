"""Near-duplicate market detection using the Jaccard similarity of question word sets.

The similarity join is exact, and identical questions are deduplicated first. It uses prefix filtering:
with words sorted by ascending frequency, two similar sets must share several words within a short prefix.
A set's signatures are word combinations from that prefix, and only sets that share a signature are
compared. Multi-word signatures keep buckets small even when each individual word appears in millions
of questions.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.text import word_set
from oddspulse.operators.components import connected_components
from oddspulse.operators.joins import lookup
from oddspulse.session import task_count
from oddspulse.sources.scratch import materialize

SIMILARITY_THRESHOLD = Fraction(4, 5)

# Maximum set size -> words per signature. Larger sets use one word to limit the number of signatures.
SIGNATURE_WORDS = {30: 3, 120: 2}
LARGE_BUCKET_SIZE = 64
PIVOT_PASSES = 3
COPIES_PER_PART = 200


def find_similar_questions(
    markets: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all market pairs with a Jaccard similarity of at least `threshold`, with `market_a < market_b`.

    The output is quadratic in the number of duplicates of a question. Pair generation is distributed
    across tasks, but prefer `group_related_markets` for heavily duplicated data.
    """
    questions, sets = _build_word_sets(markets)
    similar_pairs = _verified(
        _candidates(_generate_signatures(sets, threshold), threshold), sets, threshold
    )
    identical_pairs = sets.filter("copies > 1").select("id", "id", F.lit(1.0))
    return _expand_to_market_pairs(
        similar_pairs.union(identical_pairs), questions.join(sets, "words"), sets
    )


def group_related_markets(
    markets: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Label each market with the minimum id and size of its connected component in the similarity graph.

    Pairs already known to be connected need no comparison. Each large bucket is first compared against
    a single pivot, which connects a large cluster of near-duplicates in linear time. The exact search
    then skips pairs within the same component.
    """
    questions, sets = _build_word_sets(markets)
    signatures = _generate_signatures(sets, threshold)
    components = sets.select("id", F.col("id").alias("component")).limit(0)

    def extend_components(candidates: DataFrame) -> DataFrame:
        edges = (
            _verified(candidates, sets, threshold).select("a", "b").union(components)
        )
        return connected_components(edges).toDF("id", "component")

    for attempt in range(PIVOT_PASSES):
        large_buckets = _summarise_buckets(
            signatures.filter("component IS NULL"), attempt
        ).filter(F.col("members") > LARGE_BUCKET_SIZE)
        if large_buckets.isEmpty():
            break
        components = extend_components(
            _probe(signatures, large_buckets, threshold)
            .select("pivot", "id")
            .toDF("a", "b")
        )
        signatures = signatures.drop("component").join(components, "id", "left")

    components = extend_components(_candidates(signatures, threshold))
    labelled = sets.join(components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    groups = labelled.groupBy("component").agg(
        F.min("first_uid").alias("group_uid"), F.sum("copies").alias("group_size")
    )
    return questions.join(
        lookup(labelled, groups, "component"), "words", "left"
    ).select(
        "market_uid",
        F.coalesce("group_uid", "market_uid").alias("group_uid"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _build_word_sets(markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each market's word set, and the distinct non-empty sets with an `id` and a `copies` count."""
    questions = markets.select("market_uid", word_set("question").alias("words"))
    sets = questions.groupBy("words").agg(
        F.min("market_uid").alias("first_uid"), F.count("*").alias("copies")
    )
    return questions, materialize(
        sets.withColumn("id", F.monotonically_increasing_id()).filter(
            F.size("words") > 0
        )
    )


def _expand_to_market_pairs(
    set_pairs: DataFrame, members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand pairs of word sets to pairs of markets.

    To limit skew, duplicates on both sides are salted, and rows are repartitioned before each fan-out.
    """
    num_partitions = task_count(members.sparkSession)
    num_salts = F.ceil(F.col("copies") / COPIES_PER_PART)
    by_salt = members.groupBy(
        "id", F.pmod(F.xxhash64("market_uid"), num_salts).alias("part")
    )
    uids = materialize(by_salt.agg(F.collect_list("market_uid").alias("uids")))
    pairs = set_pairs
    for side in "ab":
        pairs = pairs.join(
            sets.select("id", num_salts).toDF(side, f"parts_{side}"), side
        )
    for side in "ab":
        pairs = pairs.withColumn(
            f"part_{side}", F.explode(F.sequence(F.lit(0), F.col(f"parts_{side}") - 1))
        )
        join_keys = [side, f"part_{side}"]
        pairs = pairs.repartition(num_partitions, *join_keys).join(
            uids.toDF(*join_keys, f"uids_{side}"), join_keys
        )
    return (
        pairs.repartition(num_partitions, "a", "part_a", "b", "part_b")
        .withColumn("one", F.explode("uids_a"))
        .withColumn("other", F.explode("uids_b"))
        .filter("a != b OR one < other")
        .select(
            F.least("one", "other").alias("market_a"),
            F.greatest("one", "other").alias("market_b"),
            "similarity",
        )
    )


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    """Compute `ceil(share * size)` using exact integer arithmetic."""
    scaled = size.cast("long") * share.numerator + share.denominator - 1
    return F.call_function("div", scaled, F.lit(share.denominator)).cast("int")


def _min_overlap(size_a: Column, size_b: Column, threshold: Fraction) -> Column:
    return _ceil_fraction(threshold / (1 + threshold), size_a + size_b)


def _generate_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate one row per set and signature, with the number of rarer words `skipped` to build it.

    The larger set of a pair probes for the smaller one, using the smaller set's signature length. Every
    row acts as a probe, but only `indexed` rows are needed on the index side. `component` is null until
    the set is assigned to a connected component.
    """
    if not Fraction(1, 2) <= threshold <= 1:
        raise ValueError("the similarity threshold must be between 1/2 and 1")
    size = F.col("size")
    length = F.col("length")
    skipped = F.col("skipped")

    def get_signature_length(set_size: Column) -> Column:
        tier = F.greatest(
            F.lit(1),
            *(
                F.when(set_size <= limit, count)
                for limit, count in SIGNATURE_WORDS.items()
            ),
        )
        return F.least(tier, _min_overlap(set_size, set_size, threshold))

    # Hash collisions only add false positives, which are removed by verifying against the original words.
    tokens = sets.select("id", F.explode("words").alias("word")).withColumn(
        "word", F.xxhash64("word")
    )
    sorted_sets = (
        lookup(tokens, tokens.groupBy("word").count(), "word")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
        .withColumn("size", F.size("words"))
    )
    min_match_size = _ceil_fraction(threshold, size)
    lengths = F.array_distinct(
        F.transform(F.sequence(min_match_size, size), get_signature_length)
    )
    combinations = sorted_sets.withColumns(
        {"length": F.explode(lengths), "skipped": F.lit(0), "signature": F.lit(0)}
    )
    for word_index in range(max(SIGNATURE_WORDS.values())):
        prefix_words = F.slice(
            "words", skipped + word_index + 1, size - min_match_size - skipped + 1
        )
        choices = F.when(length > word_index, prefix_words).otherwise(F.lit([0]))
        combinations = (
            combinations.select("*", F.posexplode(choices).alias("passed", "word"))
            .withColumns(
                {
                    "skipped": skipped + F.col("passed"),
                    "signature": F.xxhash64("signature", "word"),
                }
            )
            .drop("passed", "word")
        )
    is_indexed = (length == get_signature_length(size)) & (
        size - skipped >= _min_overlap(size, size, threshold)
    )
    signatures = materialize(
        combinations.select(
            "signature", "id", "size", "skipped", is_indexed.alias("indexed")
        )
    )
    return signatures.withColumn("component", F.lit(None).cast("long"))


def _index(signatures: DataFrame) -> DataFrame:
    """Build the inverted index by signature and bucket. A probe matches all members of a bucket or none."""
    return signatures.filter("indexed").select(
        "signature",
        F.struct("size", "skipped", "component").alias("bucket"),
        F.col("id").alias("member"),
    )


def _summarise_buckets(signatures: DataFrame, seed: int = 0) -> DataFrame:
    return (
        _index(signatures)
        .groupBy("signature", "bucket")
        .agg(
            F.count("*").alias("members"),
            F.min_by("member", F.xxhash64("member", F.lit(seed))).alias("pivot"),
        )
    )


def _probe(signatures: DataFrame, buckets: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each set to the buckets whose members could still reach the minimum overlap with it."""
    size, bucket = F.col("size"), F.col("bucket")
    max_overlap = F.least(size - F.col("skipped"), bucket["size"] - bucket["skipped"])
    is_candidate = (bucket["size"] <= size) & (
        max_overlap >= _min_overlap(size, bucket["size"], threshold)
    )
    is_connected = (F.col("component") == bucket["component"]).eqNullSafe(True)
    is_self_match = (F.col("members") == 1) & (F.col("pivot") == F.col("id"))
    return signatures.join(buckets, "signature").filter(
        is_candidate & ~is_connected & ~is_self_match
    )


def _candidates(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    pairs = _probe(signatures, _summarise_buckets(signatures), threshold).join(
        _index(signatures), ["signature", "bucket"]
    )
    return pairs.select(
        F.least("member", "id").alias("a"), F.greatest("member", "id").alias("b")
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct candidate pairs that meet the threshold, with their exact `similarity`."""
    size_a = F.size("words_a")
    size_b = F.size("words_b")
    overlap = F.col("shared")
    return (
        candidates.filter("a != b")
        .distinct()
        .join(sets.select("id", "words").toDF("a", "words_a"), "a")
        .join(sets.select("id", "words").toDF("b", "words_b"), "b")
        .withColumn("shared", F.size(F.array_intersect("words_a", "words_b")))
        .filter(overlap >= _min_overlap(size_a, size_b, threshold))
        .select("a", "b", (overlap / (size_a + size_b - overlap)).alias("similarity"))
    )
