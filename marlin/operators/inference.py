"""Hypothesis tests, correlations, trend lines and bootstrap intervals.

Every test first reduces its input to one aggregated row per test (counts,
means, co-moments) with built-in aggregates; only those rows meet NumPy, for
the t distribution and for bootstrap draws.
"""

from __future__ import annotations

import sys

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from marlin.functions.distributions import t_critical, t_p_value

from pyspark import cloudpickle

# Ship this module's functions with the tasks, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])



def paired_t_test(df: DataFrame, before: str, after: str, alpha: float = 0.1) -> DataFrame:
    """Two-tailed dependent-samples t-test of after - before over complete pairs."""
    d = F.col(after) - F.col(before)
    agg = df.where(F.col(before).isNotNull() & F.col(after).isNotNull()).agg(
        F.count("*").alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("sd_diff")
    )
    ok = (F.col("n") >= 2) & (F.col("sd_diff") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("sd_diff") / F.sqrt("n")))
    dfree = (F.col("n") - 1).cast("bigint")
    out = agg.select("n", "mean_diff", "sd_diff", t.alias("t"), dfree.alias("df"), F.lit(float(alpha)).alias("alpha"))
    out = out.withColumn("t_critical", F.when(ok, t_critical(alpha, F.col("df"))))
    out = out.withColumn("p_value", F.when(ok, t_p_value(F.col("t"), F.col("df"))))
    return out.select(
        "n", "mean_diff", "sd_diff", "t", "df", "alpha", "t_critical", "p_value",
        F.when(ok, F.abs("t") > F.col("t_critical")).alias("reject"),
    )


def cor_tests(df: DataFrame, pairs: Sequence[tuple[str, str]], z: float = 1.959964) -> DataFrame:
    """Pearson r, t, df, two-sided p and Fisher-z interval for each (x, y) pair, in one pass."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [F.corr(x, y).alias(f"r{i}"), F.count_if(both).alias(f"n{i}")]
    row = df.agg(*aggs)
    stack = []
    for i, (x, y) in enumerate(pairs):
        stack += [F.lit(x), F.lit(y), F.col(f"n{i}"), F.col(f"r{i}")]
    long = row.select(F.stack(F.lit(len(pairs)), *stack).alias("x", "y", "n", "r"))
    r = F.when(~F.isnan("r"), F.col("r"))
    long = long.withColumn("r", r)
    dfree = F.col("n") - 2
    defined = F.col("r").isNotNull() & (F.abs("r") < 1) & (F.col("n") >= 4)
    t = F.when(defined, F.col("r") * F.sqrt(dfree / (1 - F.col("r") * F.col("r"))))
    half = F.lit(z) / F.sqrt(F.col("n") - 3)
    out = long.select(
        "x", "y", F.col("n").cast("bigint").alias("n"), F.when(F.col("n") >= 2, F.col("r")).alias("r"),
        F.when(F.col("n") >= 2, dfree).cast("bigint").alias("df"), t.alias("t"),
        F.when(defined, F.tanh(F.atanh("r") - half)).alias("ci_low"),
        F.when(defined, F.tanh(F.atanh("r") + half)).alias("ci_high"),
    )
    out = out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_p_value(F.col("t"), F.col("df"))))
    return out.select("x", "y", "n", "r", "df", "t", "p_value", "ci_low", "ci_high")


def linear_trend(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares slope, intercept and r^2 of y on x per group (rows with x and y present)."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.covar_samp(x, y).alias("sxy"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(F.col(y).cast("double")).alias("my"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("vx"))
    r2 = F.when(ok & (F.col("vy") > 0), F.col("sxy") * F.col("sxy") / (F.col("vx") * F.col("vy")))
    return agg.select(
        *by, F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"),
    )


@pandas_udf(T.StructType([T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())]))
def _binomial_bootstrap(n: pd.Series, k: pd.Series, seed: pd.Series, reps: pd.Series, level: pd.Series) -> pd.DataFrame:
    lo, hi = [], []
    for ni, ki, si, b, lv in zip(n, k, seed, reps, level):
        rng = np.random.Generator(np.random.PCG64(int(si) & ((1 << 63) - 1)))
        draws = rng.binomial(int(ni), ki / ni, size=int(b)) / ni
        tail = (1.0 - lv) / 2.0
        lo.append(float(np.quantile(draws, tail)))
        hi.append(float(np.quantile(draws, 1.0 - tail)))
    return pd.DataFrame({"lo": lo, "hi": hi})


def bootstrap_rate_ci(df: DataFrame, by: Sequence[str], outcome: str, reps: int = 2000, seed: int = 0,
                      level: float = 0.95) -> DataFrame:
    """Group rate of a 0/1 outcome with a seeded percentile bootstrap interval.

    Resampling a group's n rows with replacement and averaging a 0/1 outcome
    gives Binomial(n, rate) / n exactly, so each replicate is drawn from the
    group's (n, successes) instead of touching its rows again. The bounds are
    clamped so that ci_low <= rate <= ci_high.
    """
    agg = df.groupBy(*by).agg(F.count("*").alias("n"), F.sum(F.col(outcome).cast("double")).alias("k"))
    gseed = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in by])
    ci = _binomial_bootstrap(F.col("n"), F.col("k"), gseed, F.lit(int(reps)), F.lit(float(level)))
    rate = F.col("k") / F.col("n")
    out = agg.select(*by, F.col("n").cast("bigint").alias("n"), rate.alias("rate"), ci.alias("ci"))
    return out.select(
        *by, "n", "rate",
        F.least(F.col("ci.lo"), F.col("rate")).alias("ci_low"),
        F.greatest(F.col("ci.hi"), F.col("rate")).alias("ci_high"),
    )


def trend_band(df: DataFrame, by: Sequence[str], x: str, y: str, grid: Sequence[float], level: float = 0.95) -> DataFrame:
    """Fitted line and its confidence band per group on an x grid.

    With residual deviation s, fit = a + b x0 and half-width
    t(1 - (1 - level)/2, n - 2) s sqrt(1/n + (x0 - mean x)^2 / Sxx). Groups with
    n < 3 or constant x give no rows.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(x).alias("mx"), F.avg(F.col(y).cast("double")).alias("my"),
        F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"), F.covar_samp(x, y).alias("sxy"),
    ).where((F.col("n") >= 3) & (F.col("vx") > 0))
    n = F.col("n")
    slope = F.col("sxy") / F.col("vx")
    sxx = F.col("vx") * (n - 1)
    sse = F.greatest((F.col("vy") - F.col("sxy") * F.col("sxy") / F.col("vx")) * (n - 1), F.lit(0.0))
    fit = agg.select(
        *by, "n", "mx", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        sxx.alias("sxx"), F.sqrt(sse / (n - 2)).alias("s"),
    ).withColumn("tq", t_critical(1.0 - level, (F.col("n") - 2).cast("double")))
    xs = F.array(*[F.lit(float(v)) for v in grid])
    g = fit.select("*", F.explode(xs).alias("x"))
    yhat = F.col("intercept") + F.col("slope") * F.col("x")
    half = F.col("tq") * F.col("s") * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("mx")) ** 2 / F.col("sxx"))
    return g.select(*by, "x", yhat.alias("fit"), (yhat - half).alias("lower"), (yhat + half).alias("upper"))


def odds_factors(df: DataFrame, outcome: str, terms: Mapping[str, Column], level: float = 1.959964) -> DataFrame:
    """Logistic regression without a penalty: what each term does to the odds of ``outcome`` while the others are held equal.

    One row per term and one for the intercept: term, n, coefficient, std_error, odds_ratio, ci_low, ci_high. All but term and n are
    NULL if the likelihood has no single finite maximum, as with a constant term or one that splits the outcomes perfectly.
    Equal rows are counted once. Each Newton step is one aggregate over these counts; terms are centred and scaled for it, so that
    large values don't blur the result.
    """
    names, p = ["intercept", *terms], len(terms) + 1
    columns = [f"__{i}" for i in range(1, p)]
    values = df.select((F.col(outcome) == 1).cast("double").alias("__y"), *(t.cast("double").alias(c) for c, t in zip(columns, terms.values())))
    counts = values.groupBy("__y", *columns).agg(F.count("*").alias("__n")).persist(StorageLevel.MEMORY_AND_DISK)
    schema = "term string, n bigint, coefficient double, std_error double, odds_ratio double, ci_low double, ci_high double"
    weighted = lambda x: F.sum(x * F.col("__n"))
    try:
        n, *totals = counts.agg(F.sum("__n"), *(weighted(F.col(c)) for c in columns)).first()
        unknown = df.sparkSession.createDataFrame([(t, n or 0, *[None] * 5) for t in names], schema)
        if not n:
            return unknown
        mean = np.array(totals) / n
        spread = counts.agg(*(weighted((F.col(c) - float(m)) ** 2) for c, m in zip(columns, mean))).first()
        scale = np.sqrt(np.array(spread) / n)
        if not np.all(scale > 1e-12 * (1 + np.abs(mean))):
            return unknown
        x = [F.lit(1.0), *((F.col(c) - float(m)) / float(s) for c, m, s in zip(columns, mean, scale))]
        upper = np.triu_indices(p)

        def slopes(theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            """Log-likelihood, its gradient and the information matrix at ``theta``."""
            margin = sum((v * float(t) for v, t in zip(x[1:], theta[1:])), F.lit(float(theta[0])))
            rows = counts.withColumn("__m", margin).withColumn("__p", 1 / (1 + F.exp(-F.col("__m"))))
            gap, bend = F.col("__y") - F.col("__p"), F.col("__p") / (1 + F.exp("__m"))
            loss = F.greatest(F.col("__m"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("__m"))) - F.col("__y") * F.col("__m")
            found = rows.agg(weighted(-loss), *(weighted(gap * v) for v in x), *(weighted(bend * x[i] * x[j]) for i, j in zip(*upper))).first()
            information = np.zeros((p, p))
            information[upper] = information[upper[::-1]] = found[p + 1 :]
            return found[0], np.array(found[1 : p + 1]), information

        theta = np.zeros(p)
        value, gradient, information = slopes(theta)
        for _ in range(60):
            # without a finite maximum the information vanishes along some direction
            if np.linalg.eigvalsh(information)[0] < 1e-10 * n:
                return unknown
            step = np.linalg.solve(information, gradient)
            if np.max(np.abs(step)) < 1e-9:
                break
            after = slopes(theta + step)
            while after[0] < value - 1e-9 * abs(value):
                step = step / 2
                after = slopes(theta + step)
            theta, (value, gradient, information) = theta + step, after
        else:
            return unknown
    finally:
        counts.unpersist()
    back = np.diag(np.r_[1.0, 1 / scale])
    back[0, 1:] = -mean / scale
    coefficient, error = back @ theta, np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    with np.errstate(over="ignore"):  # an odds ratio beyond the range of a double is infinite
        ends = [np.exp(coefficient + k * error) for k in (0, -level, level)]
    lines = zip(names, [n] * p, *(v.tolist() for v in (coefficient, error, *ends)))
    return df.sparkSession.createDataFrame(list(lines), schema)
