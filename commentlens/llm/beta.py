"""Beta distribution quantiles, which Spark has no built-in function for.

A posterior based on only a few pages is far from normal, so quantiles are computed by bisection on the CDF.
The CDF is evaluated with continued fraction 8.17.22 from the NIST Digital Library of Mathematical Functions.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BISECTIONS = 32
PRECISION = 1e-12


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Return the given quantile of Beta(alpha, beta) to nine decimal places. Neither shape parameter may be null."""
    if not 0 < probability < 1:
        raise ValueError("a probability must lie between 0 and 1")

    def quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        unique_params, inverse_indices = np.unique(
            np.maximum([alphas, betas], PRECISION), axis=1, return_inverse=True
        )
        return pa.array(
            _compute_quantiles(*unique_params, probability)[inverse_indices.ravel()]
        )

    return F.arrow_udf(quantiles, "double")(alpha.cast("double"), beta.cast("double"))


def _compute_quantiles(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_scale = log_gamma(a + b) - log_gamma(a) - log_gamma(b)
    low = np.zeros(len(a))
    for step in range(1, BISECTIONS + 1):
        x = low + 0.5**step
        # The continued fraction only converges quickly below the mean; above it, evaluate the upper tail instead.
        is_below = x < (a + 1) / (a + b + 2)
        tail = np.exp(log_scale + a * np.log(x) + b * np.log1p(-x))
        tail *= _continued_fraction(*np.where(is_below, [a, b, x], [b, a, 1 - x]))
        low = np.where(np.where(is_below, tail, 1 - tail) <= probability, x, low)
    return low


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction with Lentz's method, iterating each element only until it converges."""
    c, d = np.ones(len(x)), 1 / (1 - (a + b) * x / (a + 1))
    result, active, m = d / a, np.arange(len(x)), 0
    while len(active):
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for numerator in (even, odd):
            c, d = 1 + numerator / c, 1 / (1 + numerator * d)
            result[active] *= c * d
        not_converged = np.abs(c * d - 1) > PRECISION
        active, a, b, x, c, d = (
            values[not_converged] for values in (active, a, b, x, c, d)
        )
    return result
