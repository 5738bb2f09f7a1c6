"""Student's t distribution for test results.

Spark SQL has no t distribution, so p-values and critical values are computed
with NumPy inside a pandas UDF, applied to the already aggregated rows (one
per test), never to input rows. The regularised incomplete beta function uses
the continued fraction of Numerical Recipes (Lentz's method).
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


from pyspark import cloudpickle

# Ship this module's functions with the tasks, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _betacf(a, b, x, iters: int = 300):
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < 1e-15):
            break
    return h


def betainc(a, b, x):
    """Regularised incomplete beta I_x(a, b), elementwise."""
    a, b, x = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(a, b, x))
    out = np.full(x.shape, np.nan)
    lgam = np.vectorize(math.lgamma)
    ok = (x >= 0) & (x <= 1) & (a > 0) & (b > 0)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        aa, bb, xx = a[mid], b[mid], x[mid]
        lbt = lgam(aa + bb) - lgam(aa) - lgam(bb) + aa * np.log(xx) + bb * np.log1p(-xx)
        bt = np.exp(lbt)
        direct = xx < (aa + 1.0) / (aa + bb + 2.0)
        res = np.empty_like(xx)
        res[direct] = bt[direct] * _betacf(aa[direct], bb[direct], xx[direct]) / aa[direct]
        inv = ~direct
        res[inv] = 1.0 - bt[inv] * _betacf(bb[inv], aa[inv], 1.0 - xx[inv]) / bb[inv]
        out[mid] = res
    return out


def t_two_sided_p(t, df):
    """P(|T| >= |t|) for Student's t with df degrees of freedom."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    x = df / (df + t * t)
    return betainc(df / 2.0, 0.5, x)


def t_cdf(t, df):
    t = np.asarray(t, dtype=float)
    tail = 0.5 * t_two_sided_p(t, df)
    return np.where(t >= 0, 1.0 - tail, tail)


def t_pdf(t, df):
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    lg = np.vectorize(math.lgamma)
    logc = lg((df + 1) / 2) - lg(df / 2) - 0.5 * np.log(df * math.pi)
    return np.exp(logc - (df + 1) / 2 * np.log1p(t * t / df))


def t_quantile(p, df, iters: int = 60):
    """Inverse of the t CDF: bisection to bracket, then Newton steps, elementwise."""
    p, df = (np.asarray(v, dtype=float) for v in np.broadcast_arrays(p, df))
    lo = np.full(p.shape, -1e4)
    hi = np.full(p.shape, 1e4)
    for _ in range(iters):
        mid = 0.5 * (lo + hi)
        below = t_cdf(mid, df) < p
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    t = 0.5 * (lo + hi)
    for _ in range(8):
        t = t - (t_cdf(t, df) - p) / t_pdf(t, df)
    return t


@pandas_udf(T.DoubleType())
def _p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(t), np.nan)
    ok = t.notna().to_numpy() & df.notna().to_numpy() & (df.fillna(0).to_numpy() > 0)
    if ok.any():
        out[ok] = t_two_sided_p(t.to_numpy()[ok], df.to_numpy()[ok])
    return pd.Series(out)


@pandas_udf(T.DoubleType())
def _q_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    out = np.full(len(p), np.nan)
    ok = p.notna().to_numpy() & df.notna().to_numpy() & (df.fillna(0).to_numpy() > 0)
    if ok.any():
        out[ok] = t_quantile(p.to_numpy()[ok], df.to_numpy()[ok])
    return pd.Series(out)


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value column (NULL where t or df is NULL)."""
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), _p_udf(t.cast("double"), df.cast("double")))


def t_critical(alpha: float, df: Column, two_sided: bool = True) -> Column:
    """The t quantile at 1 - alpha/2 (two-sided) or 1 - alpha."""
    p = 1.0 - alpha / 2.0 if two_sided else 1.0 - alpha
    return F.when(df.isNotNull() & (df > 0), _q_udf(F.lit(p), df.cast("double")))
