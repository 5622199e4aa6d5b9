"""Regress the next day's absolute price change on the score's four inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspulse.functions.score import STANDARD, capped_deltas
from oddspulse.functions.time import HOUR, shift_time
from oddspulse.models.regression import fit_least_squares
from oddspulse.operators.ordered import as_of_join
from oddspulse.schemas import DELTAS
from oddspulse.sources.scratch import materialize

FEATURES = (*DELTAS, "freshness")
EARLIEST_OUTCOME = 23 * HOUR
LATEST_OUTCOME = 25 * HOUR


def build_training_examples(signals: DataFrame) -> DataFrame:
    """Cap signals as in scoring and label each with `move`, its market's absolute price change about a day later."""
    inputs = signals.filter(F.col("freshness").between(0, 1)).withColumns(
        capped_deltas(STANDARD.column())
    )
    labels = signals.select("market_uid", "run_at", "dprice_24h")
    min_label_time = shift_time("run_at", EARLIEST_OUTCOME)
    matched = as_of_join(
        inputs,
        labels,
        ["market_uid"],
        probe_time=min_label_time,
        fact_time="run_at",
        forward=True,
    )
    is_valid = (F.col("match.run_at") <= shift_time("run_at", LATEST_OUTCOME)) & F.col(
        "match.dprice_24h"
    ).between(-1, 1)
    return matched.filter(is_valid).select(
        *FEATURES, F.abs("match.dprice_24h").alias("move")
    )


def fit_score_weights(signals: DataFrame) -> DataFrame:
    """Fit a least-squares model and return one row per coefficient, with the example count and RMSE."""
    examples = materialize(build_training_examples(signals))
    model = fit_least_squares(examples, FEATURES, "move")
    coefficients = {"intercept": model.intercept, **model.weights}
    weights = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    )
    rmse = F.sqrt(F.avg((F.col("move") - model.predict()) ** 2))
    metrics = examples.agg(
        F.count("*").alias("example_count"), rmse.alias("rmse")
    ).filter("example_count > 0")
    return metrics.select(
        F.explode(weights).alias("term", "weight"), "example_count", "rmse"
    )
