"""Tail probabilities for the drift tests, as vectorised pandas UDFs.

Spark has no error function or incomplete gamma function, so the few p-values the
drift tests need are computed here in Python. They only ever run on aggregated
tables (one row per column and window), never on row-level data.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kolmogorov_sf(x: float) -> float:
    """P(K > x) for the Kolmogorov distribution: 2 sum_{j>=1} (-1)^(j-1) exp(-2 j^2 x^2).

    For small x the alternating series converges slowly, so the equivalent theta-function
    form 1 - sqrt(2 pi)/x sum_{j>=1} exp(-(2j-1)^2 pi^2 / (8 x^2)) is used there.
    """
    if x <= 0.0:
        return 1.0
    if x < 1.18:
        y = -(math.pi ** 2) / (8.0 * x * x)
        s = 0.0
        for j in range(1, 50):
            term = math.exp((2 * j - 1) ** 2 * y)
            s += term
            if term < 1e-300:
                break
        return min(1.0, max(0.0, 1.0 - math.sqrt(2.0 * math.pi) / x * s))
    s = 0.0
    for j in range(1, 200):
        term = math.exp(-2.0 * j * j * x * x)
        s += term if j % 2 == 1 else -term
        if term < 1e-300:
            break
    return min(1.0, max(0.0, 2.0 * s))


def _gamma_p_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(100000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution: the regularised gamma Q(dof/2, stat/2)."""
    if dof <= 0:
        return 1.0 if stat <= 0 else 0.0
    if stat <= 0:
        return 1.0
    a, x = dof / 2.0, stat / 2.0
    if x < a + 1.0:
        return min(1.0, max(0.0, 1.0 - _gamma_p_series(a, x)))
    return min(1.0, max(0.0, _gamma_q_fraction(a, x)))


def _map(fn, *cols: pd.Series) -> pd.Series:
    out = np.full(len(cols[0]), np.nan)
    arrays = [c.to_numpy(dtype="float64", na_value=np.nan) for c in cols]
    for i in range(len(out)):
        args = [a[i] for a in arrays]
        if not any(math.isnan(v) for v in args):
            out[i] = fn(*args)
    return pd.Series(out).where(~np.isnan(out), None)


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided normal p-value erfc(|z| / sqrt 2)."""
    return _map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)), z)


def drift_p_value(test: str | None, stat: float, n: float, m: float, dof: float) -> float:
    """p-value of one drift test's statistic: 'ks' (D), 'chi_square' (statistic) or 'z_test' (z)."""
    if test == "ks":
        return 1.0 if stat == 0 else kolmogorov_sf(stat * math.sqrt(n * m / (n + m)))
    if test == "chi_square":
        return chi2_sf(stat, dof)
    if test == "z_test":
        return 1.0 if stat == 0 else math.erfc(abs(stat) / math.sqrt(2.0))
    return float("nan")


@F.pandas_udf(T.DoubleType())
def p_value(test: pd.Series, stat: pd.Series, n: pd.Series, m: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised ``drift_p_value``; null where the statistic is null or the test has no p-value."""
    out = np.full(len(test), np.nan)
    arrays = [c.to_numpy(dtype="float64", na_value=np.nan) for c in (stat, n, m, dof)]
    for i, name in enumerate(test.tolist()):
        args = [a[i] for a in arrays]
        if name in ("ks", "chi_square", "z_test") and not any(math.isnan(v) for v in args):
            out[i] = drift_p_value(name, *args)
    return pd.Series(out).where(~np.isnan(out), None)


def exact_ks_p(stat: float, n: int, m: int) -> float:
    """Share of all orders of ``n`` and ``m`` distinct values whose KS statistic is at least ``stat``.

    Values are drawn one by one in random order; ``alive[i]`` is the chance that ``i`` of the drawn ones
    belong to the smaller side while the gap between the two shares drawn has stayed below ``stat``. What
    leaves that band adds up to the p-value, so small p-values keep their precision.
    """
    n, m = sorted((int(n), int(m)))
    total, reach = n + m, round(stat * n * m)
    if reach <= 0:
        return 1.0
    taken = np.arange(n + 2, dtype="float64")
    alive = np.zeros(n + 2)
    alive[0], low, high, p = 1.0, 0, 0, 0.0
    for drawn in range(total):
        now = alive[low:high + 1] / (total - drawn)
        small = now * (n - taken[low:high + 1])
        alive[low:high + 1] = now * (m - drawn + taken[low:high + 1])
        alive[high + 1] = 0.0
        alive[low + 1:high + 2] += small
        first = max(low, (n * (drawn + 1) - reach) // total + 1)
        last = min(high + 1, n, -((-n * (drawn + 1) - reach) // total) - 1)
        p += alive[low:first].sum() + alive[last + 1:high + 2].sum()
        if first > last:
            break
        low, high = first, last
    return min(1.0, float(p))


@F.pandas_udf(T.DoubleType())
def small_sample_ks_p(stat: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
    """Vectorised ``exact_ks_p``; null where the statistic is null."""
    return _map(exact_ks_p, stat, n, m)
