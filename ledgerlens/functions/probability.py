"""Probability helpers applied to aggregated rows (a few numbers, never data)."""

from __future__ import annotations

import math

import numpy as np


def log_hypergeom_sf(k: int, N: int, K: int, n: int) -> float:
    """Natural log of ``P(X >= k)`` for ``X ~ Hypergeometric(N, K, n)``.

    Terms are added from the largest one outwards until they no longer count, so
    the work grows with the spread of ``X``, not with the counts.
    """
    lo, hi = max(k, 0, n - (N - K)), min(n, K)
    if lo > hi:
        return float("-inf")
    peak = min(max((n + 1) * (K + 1) // (N + 2), lo), hi)
    log_comb = lambda a, b: math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
    total = 1.0
    for step, end in ((1, hi), (-1, lo)):
        x, term = peak, 1.0
        while x != end and term > 1e-18 * total:
            low = min(x, x + step)
            growth = (K - low) * (n - low) / ((low + 1) * (N - K - n + low + 1))
            term *= growth if step > 0 else 1 / growth
            total += term
            x += step
    return log_comb(K, peak) + log_comb(N - K, n - peak) - log_comb(N, n) + math.log(total)


def normal_sf(z: float) -> float:
    """Upper tail of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def student_t_two_sided(t: float, df: int) -> float:
    """Two-sided p-value of Student's t through the regularised incomplete beta."""
    if df <= 0 or not math.isfinite(t):
        return float("nan") if not math.isfinite(t) and not math.isinf(t) else 0.0
    x = df / (df + t * t)
    return _betainc(df / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta ``I_x(a, b)`` by continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1e-300 if abs(d) < 1e-300 else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = 1e-300 if abs(c) < 1e-300 else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-14:
            break
    return front * (f - 1.0) / a


def rint_dp(x, dp: int):
    """Round half to even at ``dp`` decimals, as :func:`ledgerlens.functions.numeric.round_dp`."""
    if x is None or (isinstance(x, float) and not math.isfinite(x)):
        return x
    m = 10.0 ** dp
    return float(np.rint(x * m) / m)
