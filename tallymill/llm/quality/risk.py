"""Exact confidence bounds for a binomial proportion."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the binomial probability ``P(X <= failures)``, assuming ``rate`` exceeds the observed rate.

    Terms are summed in descending order. Those over 40 standard deviations away are too small for a float and skipped.
    """
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    largest_term = math.exp(
        log_binom_coeff
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    counts = np.arange(failures, max(failures - 40 * math.isqrt(failures) - 40, 0), -1)
    return largest_term * (
        1 + np.cumprod(counts * (1 - rate) / ((trials - counts + 1) * rate)).sum()
    )


def upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at confidence level ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _binomial_cdf(failures, trials, mid) > alpha else (low, mid)
        )
    return high


def upper_bounds(failures: Column, trials: Column, alpha: float) -> Column:
    """Apply ``upper_bound`` to the ``failures`` and ``trials`` columns using an Arrow UDF."""

    def compute_bounds(failure_counts: pa.Array, trial_counts: pa.Array) -> pa.Array:
        pairs = zip(failure_counts.to_pylist(), trial_counts.to_pylist())
        return pa.array([upper_bound(*pair, alpha) for pair in pairs], pa.float64())

    return F.arrow_udf(compute_bounds, "double")(failures, trials)
