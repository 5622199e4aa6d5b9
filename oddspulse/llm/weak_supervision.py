"""Weak supervision from noisy labeler votes (based on Dawid and Skene, 1979, and Ratner et al., 2016).

Each labeler casts a positive or negative vote on a candidate, or abstains. Votes are assumed to be conditionally
independent given the true class, so labeler accuracy can be estimated from agreement alone. The resulting
probabilistic labels then train a classifier that also uses features the labelers ignore.
"""

from dataclasses import dataclass

import numpy as np

EM_STEPS = 200
# Prior for the fraction of a type's true candidates on which at least one positive labeler votes.
EXPECTED_COVERAGE = 0.9
# Prior for the rate at which each positive labeler votes on a false candidate.
EXPECTED_FALSE_POSITIVE_RATE = 0.04
# Priors for the rates at which a negative labeler votes on false and true candidates, respectively.
EXPECTED_NEGATIVE_VOTE_RATES = (0.4, 0.005)
# Prior strength as a pseudo-count of candidates. The priors dominate when the corpus has almost no candidates.
PRIOR_CANDIDATES = 20
# Labelers must beat chance: the error rate is capped at this value and at half the rate of correct votes.
MAX_ERROR_RATE = 0.2
SWEEPS = 40
PENALTY = 1.0


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior `share`, and `rates[c, j]`: labeler j's vote rate on negatives (0) and positives (1)."""

    share: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_patterns: np.ndarray,
        counts: np.ndarray,
        is_positive_labeler: np.ndarray,
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct `vote_patterns`, weighted by their candidate `counts`."""
        positive_labeler_priors = EXPECTED_FALSE_POSITIVE_RATE, 1 - (
            1 - EXPECTED_COVERAGE
        ) ** (1 / is_positive_labeler.sum())
        prior_rates = np.where(
            is_positive_labeler,
            np.vstack(positive_labeler_priors),
            np.vstack(EXPECTED_NEGATIVE_VOTE_RATES),
        )
        error_mask = np.stack([is_positive_labeler, ~is_positive_labeler])
        model = cls(0.5, prior_rates)
        for _ in range(EM_STEPS):
            posteriors = model.probabilities(vote_patterns)
            weights = np.stack([1 - posteriors, posteriors]) * counts
            class_totals = weights.sum(axis=1) + PRIOR_CANDIDATES
            rates = (
                weights @ vote_patterns + PRIOR_CANDIDATES * prior_rates
            ) / class_totals[:, None]
            rates = np.where(
                error_mask,
                np.minimum(rates, np.minimum(rates[::-1] / 2, MAX_ERROR_RATE)),
                rates,
            )
            model = cls(class_totals[1] / class_totals.sum(), rates)
        return model

    def probabilities(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        log_lik_negative, log_lik_positive = np.log(
            np.where(vote_patterns[None], self.rates[:, None], 1 - self.rates[:, None])
        ).sum(axis=2)
        return logistic(
            np.log(self.share / (1 - self.share)) + log_lik_positive - log_lik_negative
        )

    def precisions(self, is_positive_labeler: np.ndarray) -> np.ndarray:
        """Return each labeler's estimated precision, excluding abstentions."""
        joint_negative, joint_positive = self.rates * np.vstack(
            [1 - self.share, self.share]
        )
        return np.where(is_positive_labeler, joint_positive, joint_negative) / (
            joint_negative + joint_positive
        )


@dataclass(frozen=True)
class Classifier:
    """A logistic regression on sorted, hashed `features`. Feature 0 denotes a missing feature."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "Classifier":
        """Fit to soft `labels`. Features in a column are mutually exclusive, so each takes an independent Newton step."""
        features = np.unique(np.append(examples, 0))
        columns = [
            np.unique(np.searchsorted(features, column), return_inverse=True)
            for column in examples.T
        ]
        weights = np.zeros(len(features))
        logits = np.zeros(len(labels))
        for _ in range(SWEEPS):
            for feature_idx, inverse_idx in columns:
                predicted = logistic(logits)
                gradient = (
                    np.bincount(
                        inverse_idx,
                        sample_weights * (labels - predicted),
                        len(feature_idx),
                    )
                    - PENALTY * weights[feature_idx]
                )
                hessian_diag = (
                    np.bincount(
                        inverse_idx,
                        sample_weights * predicted * (1 - predicted),
                        len(feature_idx),
                    )
                    + PENALTY
                )
                step = np.where(
                    features[feature_idx] == 0,
                    0.0,
                    np.clip(gradient / hessian_diag, -1.0, 1.0),
                )
                weights[feature_idx] += step
                logits += step[inverse_idx]
        return cls(features, weights)

    def probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of features. Unknown features are ignored."""
        feature_idx = np.minimum(
            np.searchsorted(self.features, examples), len(self.features) - 1
        )
        return logistic(
            np.where(
                self.features[feature_idx] == examples, self.weights[feature_idx], 0.0
            ).sum(axis=1)
        )
