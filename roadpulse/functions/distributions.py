"""Scalar distribution functions used by tiny vectorised helpers on one-row results.

Pure Python (no Spark imports), so Python workers can load it cheaply.
"""

from __future__ import annotations

import math


def normal_cdf(v):
    """Standard normal CDF via erfc, accurate in both tails; NULL/NaN in, None out."""
    if v is None or v != v:
        return None
    return 0.5 * math.erfc(-v / math.sqrt(2.0))


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series / continued fraction)."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(10_000):
            ap += 1
            d *= x / ap
            s += d
            if abs(d) < abs(s) * 1e-16:
                break
        return max(0.0, 1.0 - s * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def chi2_sf(x, dof):
    """Upper tail of the chi-square distribution; None for missing input."""
    if x is None or dof is None or x != x or dof != dof or dof <= 0:
        return None
    return gamma_q(dof / 2.0, x / 2.0)
