"""The exact sign test: could two versions differ this much by chance?"""

from __future__ import annotations

import math

import numpy as np

_STEPS_AT_ONCE = 1 << 16


def _log_factorial_rest(n: int) -> float:
    """What Stirling's formula for ``log(n!)`` leaves out."""
    if n < 16:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi)
    square = n * n
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square) / n


def _deviance(count: int, expected: float) -> float:
    """``count * log(count / expected) - count + expected``, without the loss of digits when they are close."""
    difference = (count - expected) / expected
    if abs(difference) > 0.1:
        return count * math.log(count / expected) - count + expected
    # expected * ((1 + d) * log(1 + d) - d) as a series in d.
    total, power = 0.0, difference
    for k in range(2, 40):
        power *= -difference
        total -= power / (k * (k - 1))
    return expected * total


def _half_binomial(n: int, k: int) -> float:
    """``C(n, k) / 2^n`` with a small relative error for any ``n``."""
    if k == 0:
        return math.exp(-n * math.log(2))
    log_share = _log_factorial_rest(n) - _log_factorial_rest(k) - _log_factorial_rest(n - k)
    log_share -= _deviance(k, n / 2) + _deviance(n - k, n / 2)
    return math.exp(log_share) * math.sqrt(n / (2 * math.pi * k * (n - k)))


def sign_test(wins: int, losses: int) -> float:
    """Two-sided p-value of ``wins`` against ``losses``, ties left out; 1 when there are neither.

    The smaller count's tail is added up from its largest term downwards until further terms don't matter.
    """
    n, k = wins + losses, min(wins, losses)
    if n == 0 or wins == losses:
        return 1.0
    total = term = 1.0
    while k > 0 and term > 1e-18 * total:
        counts = np.arange(k, max(k - _STEPS_AT_ONCE, 0), -1, dtype=np.float64)
        terms = term * np.cumprod(counts / (n - counts + 1))
        total += float(terms.sum())
        term, k = float(terms[-1]), k - len(counts)
    return min(1.0, 2 * total * _half_binomial(n, min(wins, losses)))
