"""Cluster market questions into topics with k-means and compute each topic's momentum."""

from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddspulse.functions.text import word_set
from oddspulse.models.clustering import cluster
from oddspulse.operators.joins import lookup
from oddspulse.operators.rollups import (
    compute_daily_totals,
    mean_columns,
    with_momentum,
)
from oddspulse.sources.scratch import materialize

# Number of hashed features. Hashing keeps the model size fixed without dropping any term.
DIMENSIONS = 8_192
MIN_QUESTIONS_PER_TERM = 3
LABEL_TERMS = 4
NO_TOPIC = -1

# Treated as stop words: most questions mention a deadline, which is unrelated to their topic.
MONTHS = "january february march april may june july august september october november december".split()


def assign_topics(markets: DataFrame, topics: int = 24) -> DataFrame:
    """Assign each market a `topic_id` and that topic's top `terms`. Questions with no frequent term get `NO_TOPIC`.

    Term sets are deduplicated before clustering so that repeated questions cannot bias a centroid.
    """
    stop_words = F.split(
        F.lit(" ".join([*StopWordsRemover.loadDefaultStopWords("english"), *MONTHS])),
        " ",
    )
    terms = F.filter(
        F.array_except(word_set("question"), stop_words),
        lambda word: word.rlike(r"\p{L}"),
    )
    questions = markets.select("market_uid", terms.alias("words"))
    distinct_questions = (
        questions.select("words").filter(F.size("words") > 0).distinct()
    )
    return (
        questions.join(_cluster_questions(distinct_questions, topics), "words", "left")
        .fillna({"topic_id": NO_TOPIC, "terms": ""})
        .select("market_uid", "topic_id", "terms")
    )


def compute_topic_momentum(
    markets: DataFrame, scores: DataFrame, topics: int = 24
) -> DataFrame:
    """Return the terms, market count, mean score and momentum for each topic and UTC date with scores."""
    assignments = materialize(assign_topics(markets, topics))
    topic_sizes = assignments.groupBy("topic_id", "terms").agg(
        F.count("*").alias("market_count")
    )
    daily = compute_daily_totals(scores, assignments, by="topic_id").select(
        "day", "topic_id", "score_count", *mean_columns()
    )
    return (
        with_momentum(daily, by="topic_id")
        .join(topic_sizes, "topic_id")
        .select(
            "topic_id",
            "terms",
            "market_count",
            "date",
            "score_count",
            "avg_trend_score",
            "momentum_7d",
        )
    )


def _cluster_questions(questions: DataFrame, topics: int) -> DataFrame:
    indexed = materialize(questions.withColumn("id", F.monotonically_increasing_id()))
    tokens = indexed.select("id", F.explode("words").alias("term"))
    vocabulary = (
        tokens.groupBy("term").count().filter(F.col("count") >= MIN_QUESTIONS_PER_TERM)
    )
    documents = (
        lookup(tokens, vocabulary, "term")
        .groupBy("id")
        .agg(F.collect_list("term").alias("shared"))
    )
    # Skip IDF weighting: rare terms are mostly names and should not get extra weight.
    term_counts = HashingTF(
        inputCol="shared", outputCol="counts", numFeatures=DIMENSIONS
    ).transform(documents)
    vectors = materialize(
        Normalizer(inputCol="counts", outputCol="features")
        .transform(term_counts)
        .drop("counts")
    )
    if vectors.isEmpty():
        return questions.withColumns({"topic_id": F.lit(NO_TOPIC), "terms": F.lit("")})
    assignments, _ = cluster(vectors, topics, small_clusters=4 * topics)
    assignments = materialize(
        assignments.select("id", "shared", F.col("cluster_id").alias("topic_id"))
    )
    labelled = assignments.join(F.broadcast(_label_topics(assignments)), "topic_id")
    return indexed.join(labelled, "id").select("words", "topic_id", "terms")


def _label_topics(assignments: DataFrame) -> DataFrame:
    """Label each topic with its most frequent terms, keeping those above a third of the top term's count."""
    by_frequency = Window.partitionBy("topic_id").orderBy(F.desc("count"), "term")
    counts = (
        assignments.select("topic_id", F.explode("shared").alias("term"))
        .groupBy("topic_id", "term")
        .count()
    )
    top_terms = counts.withColumn("place", F.row_number().over(by_frequency)).filter(
        F.col("place") <= LABEL_TERMS
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "count", "term")))
    ranked = top_terms.groupBy("topic_id").agg(sorted_terms.alias("top"))
    label_terms = F.filter(
        "top", lambda entry: 3 * entry["count"] > F.col("top")[0]["count"]
    )
    return ranked.select(
        "topic_id", F.concat_ws(" ", label_terms["term"]).alias("terms")
    )
