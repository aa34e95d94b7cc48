"""Beta-binomial shrinkage as column expressions, with priors estimated from the data."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide, when

# Bounds on prior strength, in pseudo-observations. The cap lets a large group's own data outweigh
# the prior even when all other groups have similar rates.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 200.0


@dataclass(frozen=True)
class Beta:
    """A beta distribution over a failure rate, with ``bad`` and ``good`` (pseudo-)counts."""

    bad: Column
    good: Column

    @classmethod
    def around(cls, mean: Column, strength: float) -> Beta:
        """Create a prior with the given ``mean`` and ``strength`` pseudo-observations."""
        return cls(strength * mean, strength * (1 - mean))

    def after(self, failures: Column, trials: Column) -> Beta:
        """Return the posterior after observing ``failures`` out of ``trials``."""
        return Beta(self.bad + failures, self.good + trials - failures)

    @property
    def mean(self) -> Column:
        return self.bad / (self.bad + self.good)

    def lower_bound(self, confidence: float) -> Column:
        """Return the one-sided lower credible bound on the rate at level ``confidence``.

        Uses Paulson's cube-root approximation. Returns 0 if there are too few failures for the
        approximation to have a solution.
        """
        z = NormalDist().inv_cdf(confidence)
        good = greatest(self.good, lit(0.5))
        u, v = 1 / (9 * self.bad), 1 / (9 * good)
        margin = (1 - u) ** 2 - z**2 * u
        root = margin / ((1 - u) * (1 - v) + z * sqrt(v * margin + u * (1 - v) ** 2))
        odds = root**3 * self.bad / good
        return when((u < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def prior_mean(groups: DataFrame) -> float:
    """Estimate the prior mean, strictly between 0 and 1, from ``failures`` and ``trials`` columns.

    A group's weight saturates with its size, so one very large group cannot dominate the prior.
    """
    weight = col("trials") / (1 + col("trials") / MAX_STRENGTH)
    rate = try_divide("failures", "trials")
    failures, trials = groups.agg(F.sum(weight * rate), F.sum(weight)).first()
    return ((failures or 0) + 0.5) / ((trials or 0) + 1)


def prior_strength(groups: DataFrame, mean: Column) -> float:
    """Estimate the prior's concentration around ``mean`` by the method of moments.

    The variance of the observed rates combines sampling noise and true between-group variance.
    The less variance remains after subtracting the noise, the stronger the prior.
    """
    trials = col("trials")
    variance = mean * (1 - mean)
    excess_variance = (col("failures") / trials - mean) ** 2 - variance / trials
    sums = groups.where(trials > 1).agg(
        F.sum(excess_variance), F.sum(variance * (1 - 1 / trials))
    )
    observed_excess, max_excess = sums.first()
    if not observed_excess or observed_excess < 0:
        return MAX_STRENGTH
    return min(max(max_excess / observed_excess - 1, MIN_STRENGTH), MAX_STRENGTH)
