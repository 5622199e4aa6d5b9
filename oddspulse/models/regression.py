"""Ordinary least squares regression using a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], target_col: str
) -> LinearModel:
    """Fit an unregularised linear model with an intercept. Empty input yields a model that predicts 0.

    Spark aggregates the means and covariances, and only the resulting small system is solved on the
    driver. Constant and collinear features get the exact minimum-norm solution, whereas MLlib would fall
    back to an iterative approximation.
    """
    columns = [*feature_cols, target_col]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, covariances = examples.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in index_pairs)),
    ).first()
    if count == 0:
        return LinearModel(0.0, dict.fromkeys(feature_cols, 0.0))

    cov_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = value
    stddev = np.sqrt(np.diag(cov_matrix)[:-1])
    scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    corr_matrix = cov_matrix[:-1, :-1] * np.outer(scale, scale)
    weights = (
        scale
        * np.linalg.lstsq(corr_matrix, scale * cov_matrix[:-1, -1], rcond=1e-12)[0]
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(feature_cols, weights.tolist())),
    )
