"""Predict the probability that a market is trending in the next run using logistic regression."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.numeric import clamp, finite_or_null, is_finite
from oddspulse.functions.score import (
    POINTS_PER_UNIT,
    STANDARD,
    capped_deltas,
    is_trending,
)
from oddspulse.functions.time import DAY, hours_between, timestamp_literal
from oddspulse.models.regression import LinearModel
from oddspulse.operators.trends import number_runs
from oddspulse.sources.scratch import materialize

# Nested feature sets, from the score alone to its underlying inputs. One is selected on a time-based holdout.
FEATURES = ("level", "trending", "compared", "dvol_24h", "dprice_24h", "dliq_24h")
FEATURE_SETS = (FEATURES[:1], FEATURES[:3], FEATURES)
VALIDATION_PERIOD = 3 * DAY
# Sample weights decay with age because labels from before a schedule change reflect a different run interval.
MEMORY_HOURS = 168.0


def predict_trending(scores: DataFrame, trained_before: datetime) -> DataFrame:
    """Train on labels before `trained_before`, then return a `probability` and label for each score row from then on."""
    cutoff = timestamp_literal(trained_before)
    labelled = materialize(_build_labelled_examples(scores))
    weight = F.greatest(
        F.exp(-hours_between("run_at", cutoff) / MEMORY_HOURS), F.lit(1e-6)
    )
    examples = labelled.filter(
        F.col("trending_next").isNotNull() & (F.col("next_run") < cutoff)
    )
    examples = examples.withColumn("weight", weight)
    probability = _fit(
        examples,
        _select_best_features(
            examples, timestamp_literal(trained_before - VALIDATION_PERIOD)
        ),
    )
    inference_df = labelled.filter(F.col("run_at") >= cutoff)
    return inference_df.select(
        "market_uid", "run_at", "trending_next", probability.alias("probability")
    )


def _select_best_features(examples: DataFrame, split: Column) -> tuple[str, ...]:
    """Train before `split` and return the feature set with the lowest holdout squared error. Ties go to the smallest."""
    is_train = F.col("next_run") < split
    label = F.col("trending_next").cast("double")
    errors = (
        F.sum(F.pow(_fit(examples.filter(is_train), features) - label, 2))
        for features in FEATURE_SETS
    )
    losses = [loss or 0.0 for loss in examples.filter(~is_train).agg(*errors).first()]
    return FEATURE_SETS[losses.index(min(losses))]


def _build_labelled_examples(scores: DataFrame) -> DataFrame:
    """Build features from each row's own run and label it with whether its market is trending in the next run."""
    labels = scores.filter(is_finite("trend_score")).select(
        "market_uid",
        F.col("run_at").alias("next_run"),
        is_trending(F.col("trend_score")).alias("trending_next"),
    )
    features = {
        "level": clamp(
            F.coalesce(finite_or_null("trend_score") / POINTS_PER_UNIT - 1, F.lit(0.0)),
            -1.0,
            1.0,
        ),
        "trending": is_trending(F.col("trend_score")).cast("double"),
        "compared": (finite_or_null("dvol_24h") != 0).eqNullSafe(True).cast("double"),
        **capped_deltas(STANDARD.column()),
    }
    return (
        scores.withColumns(features)
        .join(number_runs(scores), "run_at")
        .join(labels, ["market_uid", "next_run"], "left")
        .select("market_uid", "run_at", "next_run", "trending_next", *FEATURES)
    )


def _fit(examples: DataFrame, feature_cols: tuple[str, ...]) -> Column:
    """Fit a model and return its probability column. Use the smoothed base rate if there are fewer than two classes."""
    total, positives = examples.agg(F.count("*"), F.count_if("trending_next")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    label = F.col("trending_next").cast("double").alias("label")
    train_df = examples.select(
        label, "weight", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(train_df)
    log_odds = LinearModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    ).predict()
    return 1 / (1 + F.exp(-log_odds))
