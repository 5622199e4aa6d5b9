"""The trend score formula."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspulse.functions.numeric import clamp, finite_or_null, is_finite

RATIO_FLOOR = -0.95
POINTS_PER_UNIT = 50.0
TRENDING_THRESHOLD = 70.0


@dataclass(frozen=True)
class ScoreProfile:
    """Parameters for a scoring run.

    `decay_hours` is the time constant of the freshness decay, not its half-life. `ratio_cap` is the upper
    bound on volume and liquidity changes, and `price_cap` bounds the price change in both directions.
    Setting `min_liq` to 0 disables the liquidity filter.
    """

    w_vol: float = 0.4
    w_price: float = 0.3
    w_liq: float = 0.2
    w_fresh: float = 0.1
    decay_hours: float = 72.0
    ratio_cap: float = 5.0
    price_cap: float = 0.25
    min_liq: float = 0.0

    def column(self) -> Column:
        """Return the parameters as the struct literal that the scoring functions expect."""
        return F.struct(
            *(F.lit(float(value)).alias(name) for name, value in asdict(self).items())
        )


STANDARD = ScoreProfile()


def is_valid_profile(profile: Column) -> Column:
    """Check that all profile parameters are finite and that the decay time and caps are positive."""
    are_positive = (
        F.least(profile["decay_hours"], profile["ratio_cap"], profile["price_cap"]) > 0
    )
    return are_positive & F.forall(
        F.array(*(profile[name] for name in asdict(STANDARD))), is_finite
    )


def relative_change(current: Column, baseline: Column) -> Column:
    """Return `current / baseline - 1`, or null if either is null or zero. A drop to zero is treated as unknown."""
    return F.when((current != 0) & (baseline != 0), current / baseline - 1.0)


def freshness(age_hours: Column, profile: Column) -> Column:
    """Compute freshness, which starts at 1 for a new market and decays exponentially towards 0."""
    return F.exp(-age_hours / profile["decay_hours"])


def delta_caps(profile: Column) -> dict[str, tuple[Column, Column]]:
    """Return the lower and upper bounds applied to each 24-hour delta when scoring."""
    ratio_bounds = (F.lit(RATIO_FLOOR), profile["ratio_cap"])
    return {
        "dvol_24h": ratio_bounds,
        "dprice_24h": (-profile["price_cap"], profile["price_cap"]),
        "dliq_24h": ratio_bounds,
    }


def delta_weights(profile: Column) -> dict[str, Column]:
    """Return the weight of each 24-hour delta."""
    return {
        "dvol_24h": profile["w_vol"],
        "dprice_24h": profile["w_price"],
        "dliq_24h": profile["w_liq"],
    }


def capped_deltas(profile: Column) -> dict[str, Column]:
    """Clamp the three delta columns to their bounds, after replacing null and non-finite values with 0."""
    return {
        name: clamp(F.coalesce(finite_or_null(name), F.lit(0.0)), low, high)
        for name, (low, high) in delta_caps(profile).items()
    }


def trend_score(profile: Column) -> Column:
    """Compute the 0-100 score from the three deltas and `freshness`. An old market with zero deltas scores 50."""
    weights = delta_weights(profile)
    volume_term, price_term, liquidity_term = (
        weights[name] * delta for name, delta in capped_deltas(profile).items()
    )
    # Freshness is infinite for a creation time years in the future, and 0 times infinity would be NaN.
    freshness_term = F.when(
        profile["w_fresh"] != 0, profile["w_fresh"] * F.col("freshness")
    ).otherwise(0.0)
    return clamp(
        (volume_term + price_term + liquidity_term + freshness_term + 1.0)
        * POINTS_PER_UNIT,
        0.0,
        100.0,
    )


def is_liquid(liquidity: Column, profile: Column) -> Column:
    """Check whether liquidity passes the `min_liq` filter. When the filter is enabled, null fails and NaN passes."""
    return (profile["min_liq"] == 0) | (liquidity >= profile["min_liq"])


def is_trending(score: Column) -> Column:
    """Check whether a score is finite and meets the trending threshold."""
    return is_finite(score) & (score >= TRENDING_THRESHOLD)
