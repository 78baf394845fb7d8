"""Special functions used by the popularity fits.

``normal_quantile`` is a Spark column expression (Acklam's rational
approximation, relative error about 1e-9). The Hurwitz zeta function and the
power-law fit are vectorised NumPy helpers evaluated inside Arrow-batched
pandas UDFs, one batch of candidate rows at a time.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Acklam's inverse normal CDF approximation (central region a, b;
# tails c, d) and the boundary of the lower tail region.
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00]
_P_LOW = 0.02425


def _horner(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def normal_quantile(p: Column) -> Column:
    """Inverse of the standard normal CDF for ``0 < p < 1``."""
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    q_mid = p - F.lit(0.5)
    r = q_mid * q_mid
    low = _horner(_C, q_low) / (_horner(_D, q_low) * q_low + F.lit(1.0))
    high = -_horner(_C, q_high) / (_horner(_D, q_high) * q_high + F.lit(1.0))
    mid = _horner(_A, r) * q_mid / (_horner(_B, r) * r + F.lit(1.0))
    return (F.when(p < _P_LOW, low)
            .when(p > 1 - _P_LOW, high)
            .otherwise(mid))


# Bernoulli numbers B2, B4, ..., B14 for the Euler-Maclaurin tail.
_BERNOULLI = [1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6]
_DIRECT_TERMS = 12
#: The steepest power law that is searched for.
MAX_ALPHA = 1e6


def hurwitz_zeta(s, q) -> np.ndarray:
    """Hurwitz zeta ``sum_k (q + k)^-s`` for ``s > 1``, ``q > 0`` (arrays broadcast)."""
    return np.exp(log_hurwitz_zeta(s, q))


def log_hurwitz_zeta(s, q) -> np.ndarray:
    """The logarithm of the Hurwitz zeta function, also where the function itself is too small for a double."""
    s, q = np.broadcast_arrays(np.asarray(s, dtype=float), np.asarray(q, dtype=float))
    total = np.zeros(s.shape)  # of terms relative to the first one, q^-s
    for k in range(_DIRECT_TERMS):
        total += (1 + k / q) ** (-s)
    a = q + _DIRECT_TERMS
    rest = (a / q) ** (-s)
    total += rest * (a / (s - 1) + 0.5)
    rising, power = s.copy(), 1 / a
    for j, bern in enumerate(_BERNOULLI, start=1):
        if j > 1:
            rising = rising * (s + 2 * j - 3) * (s + 2 * j - 2)
            power = power / (a * a)
        total += bern / math.factorial(2 * j) * rising * power * rest
    return np.log(total) - s * np.log(q)


def powerlaw_alpha(xmin, n, sum_log, lo: float = 1.0 + 1e-6, hi: float = 20.0,
                   iterations: int = 200) -> np.ndarray:
    """Maximum-likelihood exponent of a discrete power law with cutoff ``xmin``.

    Maximises ``-alpha * sum_log - n * ln zeta(alpha, xmin)`` by golden-section
    search, one independent search per array element. Where the likelihood still rises at ``hi``, the
    search goes on beyond it, up to ``MAX_ALPHA``, which only tails of equal values reach.
    """
    xmin = np.asarray(xmin, dtype=float)
    n = np.asarray(n, dtype=float)
    sum_log = np.asarray(sum_log, dtype=float)

    def loglik(alpha):
        return -alpha * sum_log - n * log_hurwitz_zeta(alpha, xmin)

    ratio = (math.sqrt(5) - 1) / 2
    a = np.full(xmin.shape, lo)
    b = np.full(xmin.shape, hi)
    while (rising := (loglik(b) > loglik(b * 0.99)) & (b < MAX_ALPHA)).any():
        b = np.where(rising, 2 * b, b)
    c = b - ratio * (b - a)
    d = a + ratio * (b - a)
    fc, fd = loglik(c), loglik(d)
    for _ in range(iterations):
        left = fc > fd
        b = np.where(left, d, b)
        a = np.where(left, a, c)
        new_c = b - ratio * (b - a)
        new_d = a + ratio * (b - a)
        c, d = np.where(left, new_c, d), np.where(left, c, new_d)
        fc, fd = np.where(left, loglik(c), fd), np.where(left, fc, loglik(d))
        if np.all(b - a < 1e-12):
            break
    return (a + b) / 2


def powerlaw_cdf(alpha, xmin, x) -> np.ndarray:
    """``P(X <= x)`` of a discrete power law with exponent ``alpha`` above ``xmin``."""
    return 1.0 - np.exp(log_hurwitz_zeta(alpha, np.asarray(x, dtype=float) + 1.0) - log_hurwitz_zeta(alpha, xmin))


# Ship this module's code with the pandas functions that use it, so executors
# need no separate installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
