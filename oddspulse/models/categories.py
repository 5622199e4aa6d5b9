"""A naive Bayes classifier that predicts a market's category from the words in its question.

The model is a table of word counts applied with a join, so it scales to any vocabulary size.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.text import word_set
from oddspulse.functions.time import timestamp_literal
from oddspulse.operators.joins import lookup
from oddspulse.sources.scratch import materialize

SMOOTHING = 1.0
MIN_QUESTIONS_PER_WORD = 2
# Sentinel token added to every question. It holds the class priors, so even an empty question gets a prediction.
CLASS_PRIOR_TOKEN = ""


def predict_categories(markets: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on the labelled markets created before `training_cutoff`, and predict a category for all others."""
    is_training = F.col("category").isNotNull() & (
        F.col("created_at") < timestamp_literal(training_cutoff)
    )
    questions = markets.withColumn(
        "words", F.array_prepend(word_set("question"), CLASS_PRIOR_TOKEN)
    )
    model_df = _fit_naive_bayes(questions.filter(is_training))
    inference_df = questions.filter(~is_training).withColumn(
        "question_key", F.md5(F.array_join("words", " "))
    )
    predictions = _classify(
        inference_df.select("question_key", "words").distinct(), model_df
    )
    return lookup(inference_df, predictions, "question_key", "left").select(
        "market_uid", "category", "predicted_category", "confidence"
    )


def _fit_naive_bayes(training_df: DataFrame) -> DataFrame:
    """Fit the model, returning one row per observed (word, category) pair.

    `unseen`, set on the `CLASS_PRIOR_TOKEN` rows, is the log probability of a word never seen in the category.
    A word's `gain` is its log probability relative to that baseline, so unobserved pairs need no rows.
    """
    tokens = training_df.select("category", F.explode("words").alias("word"))
    counts = materialize(tokens.groupBy("word", "category").count())
    is_prior = F.col("word") == CLASS_PRIOR_TOKEN
    vocabulary = counts.groupBy("word").agg(F.sum("count").alias("questions"))
    vocabulary = vocabulary.filter(
        is_prior | (F.col("questions") >= MIN_QUESTIONS_PER_WORD)
    )
    in_vocab_counts = counts.join(vocabulary, "word", "semi")
    priors = in_vocab_counts.groupBy("category").agg(
        F.lit(CLASS_PRIOR_TOKEN).alias("word"),
        F.log(F.max("count")).alias("gain"),
        (-F.log(F.sum("count") / SMOOTHING + vocabulary.count())).alias("unseen"),
    )
    word_gains = in_vocab_counts.filter(~is_prior).select(
        "category", "word", F.log1p(F.col("count") / SMOOTHING).alias("gain")
    )
    return materialize(priors.unionByName(word_gains, allowMissingColumns=True))


def _classify(questions: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the most likely category for each question, with its posterior probability as `confidence`."""
    tokens = questions.select("question_key", F.explode("words").alias("word"))
    known_word_counts = (
        lookup(tokens, model_df.select("word").distinct(), "word")
        .groupBy("question_key")
        .count()
    )
    log_probs = materialize(
        tokens.join(model_df, "word")
        .groupBy("question_key", "category")
        .agg(F.sum("gain").alias("gain"), F.max("unseen").alias("unseen"))
        .join(known_word_counts, "question_key")
        .select(
            "question_key",
            "category",
            (F.col("gain") + (F.col("count") - 1) * F.col("unseen")).alias("log_p"),
        )
    )
    best_categories = log_probs.groupBy("question_key").agg(
        F.max(F.struct("log_p", "category")).alias("best")
    )
    return (
        log_probs.join(best_categories, "question_key")
        .groupBy("question_key", F.col("best.category").alias("predicted_category"))
        .agg(
            (1 / F.sum(F.exp(F.col("log_p") - F.col("best.log_p")))).alias("confidence")
        )
    )
