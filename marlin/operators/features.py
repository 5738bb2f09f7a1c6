"""Feature engineering and selection over a keyed table.

Derived columns are plain column expressions. Fitted transforms (min-max and
standard scaling, the PCA spectrum) compute their statistics in one aggregate
over the whole table and bring back only those numbers, a handful per
feature, as MLlib's own estimators do. ANOVA F scores are computed per
(feature, class) with partial aggregation, dense or sparse.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marlin.functions.columns import safe_ratio

# Ship this module's functions with the tasks, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_sums(df: DataFrame, sums: dict[str, Sequence[str]]) -> DataFrame:
    """New columns each the sum of listed columns; any NULL part gives NULL."""
    exprs = {}
    for name, parts in sums.items():
        total = None
        for p in parts:
            total = F.col(p) if total is None else total + F.col(p)
        exprs[name] = total
    return df.withColumns(exprs)


def add_ratios(df: DataFrame, specs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """New (name, numerator, denominator) ratio columns; NULL when undefined."""
    return df.withColumns({name: safe_ratio(num, den) for name, num, den in specs})


def add_squares(df: DataFrame, cols: Sequence[str], suffix: str = "_squared") -> DataFrame:
    return df.withColumns({c + suffix: F.col(c).cast("double") * F.col(c).cast("double") for c in cols})


def feature_array(cols: Sequence[str]) -> Column:
    """Listed columns as an array of doubles, NULL as 0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def drop_zero_rows(df: DataFrame, features: str = "features", mode: str = "all") -> DataFrame:
    """Drop rows whose features are all zero (mode 'all') or hold any zero (mode 'any')."""
    if mode == "all":
        return df.where(F.exists(features, lambda x: x != 0.0))
    if mode == "any":
        return df.where(F.forall(features, lambda x: x != 0.0))
    if mode == "none":
        return df
    raise ValueError(f"unknown mode {mode!r}")


def _lit_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dimension(df: DataFrame, features: str) -> int:
    row = df.select(F.max(F.array_size(features)).alias("d")).first()
    return int(row["d"] or 0)


def fit_minmax(df: DataFrame, features: str = "features", d: int | None = None) -> tuple[list, list]:
    """Per-position minimum and maximum of an array column."""
    d = dimension(df, features) if d is None else d
    row = df.agg(
        F.array(*[F.min(F.col(features)[i]) for i in range(d)]).alias("lo"),
        F.array(*[F.max(F.col(features)[i]) for i in range(d)]).alias("hi"),
    ).first()
    return list(row["lo"]), list(row["hi"])


def apply_minmax(df: DataFrame, lo, hi, features: str = "features") -> DataFrame:
    """(x - lo) / (hi - lo) per position; 0 where the feature is constant."""
    lo_a, hi_a = _lit_array(lo), _lit_array(hi)

    def scale(x, i):
        a, b = F.element_at(lo_a, i + 1), F.element_at(hi_a, i + 1)
        return F.when(b == a, F.lit(0.0)).otherwise((x - a) / (b - a))

    return df.withColumn(features, F.transform(features, scale))


def minmax_scale(df: DataFrame, features: str = "features") -> DataFrame:
    lo, hi = fit_minmax(df, features)
    return apply_minmax(df, lo, hi, features)


def fit_standard(df: DataFrame, features: str = "features", d: int | None = None) -> tuple[list, list]:
    """Per-position mean and population standard deviation."""
    d = dimension(df, features) if d is None else d
    row = df.agg(
        F.array(*[F.avg(F.col(features)[i]) for i in range(d)]).alias("m"),
        F.array(*[F.stddev_pop(F.col(features)[i]) for i in range(d)]).alias("s"),
    ).first()
    return list(row["m"]), list(row["s"])


def apply_standard(df: DataFrame, mean, sd, features: str = "features") -> DataFrame:
    m_a, s_a = _lit_array(mean), _lit_array([0.0 if s is None else s for s in sd])

    def scale(x, i):
        m, s = F.element_at(m_a, i + 1), F.element_at(s_a, i + 1)
        return F.when(s == 0, F.lit(0.0)).otherwise((x - m) / s)

    return df.withColumn(features, F.transform(features, scale))


def standard_scale(df: DataFrame, features: str = "features") -> DataFrame:
    m, s = fit_standard(df, features)
    return apply_standard(df, m, s, features)


def f_from_class_stats(cs: str, k: Column | None = None) -> Column:
    """F score from an array of per-class (n, m, ss) structs, ss the within-class squares."""
    n = F.aggregate(cs, F.lit(0.0), lambda a, x: a + x["n"])
    mean = F.aggregate(cs, F.lit(0.0), lambda a, x: a + x["n"] * x["m"]) / n
    ssb = F.aggregate(cs, F.lit(0.0), lambda a, x: a + x["n"] * (x["m"] - mean) * (x["m"] - mean))
    ssw = F.aggregate(cs, F.lit(0.0), lambda a, x: a + x["ss"])
    k = F.size(cs).cast("double") if k is None else k
    defined = (k >= 2) & (n > k) & (ssw > 0)
    return F.when(defined, (ssb / (k - 1)) / (ssw / (n - k)))


def anova_f_dense(df: DataFrame, names: Sequence[str], label: str = "label", features: str = "features") -> DataFrame:
    """One-way ANOVA F of each position of an array column against a class column.

    One aggregate per (feature, class) with Spark's stable variance, then a
    small per-feature combine. Output: feature, f_score.
    """
    name_arr = F.array(*[F.lit(n) for n in names])
    long = df.select(label, F.posexplode(features).alias("pos", "x")).withColumn(
        "feature", F.element_at(name_arr, F.col("pos") + 1)
    )
    per_class = long.groupBy("feature", label).agg(
        F.count("x").cast("double").alias("n"),
        F.avg("x").alias("m"),
        F.coalesce(F.var_samp("x") * (F.count("x") - 1), F.lit(0.0)).alias("ss"),
    )
    per_feature = per_class.groupBy("feature").agg(F.collect_list(F.struct("n", "m", "ss")).alias("cs"))
    return per_feature.select("feature", f_from_class_stats("cs").alias("f_score"))


def anova_f_sparse(entries: DataFrame, class_sizes: dict, term: str = "term", cls: str = "cls",
                   value: str = "weight") -> DataFrame:
    """ANOVA F per term when absent (row, term) pairs mean a value of 0.

    entries holds only the present values; class_sizes maps each class to its
    number of rows (present or not). One aggregate per term, pivoted over the
    known classes.
    """
    classes = sorted(class_sizes)
    aggs = []
    for i, c in enumerate(classes):
        hit = F.col(cls) == F.lit(c)
        aggs += [
            F.coalesce(F.sum(F.when(hit, F.col(value))), F.lit(0.0)).alias(f"s1_{i}"),
            F.coalesce(F.sum(F.when(hit, F.col(value) * F.col(value))), F.lit(0.0)).alias(f"s2_{i}"),
        ]
    per_term = entries.groupBy(term).agg(*aggs)
    structs = []
    for i, c in enumerate(classes):
        n_c = float(class_sizes[c])
        m = F.col(f"s1_{i}") / F.lit(n_c)
        ss = F.greatest(F.col(f"s2_{i}") - F.col(f"s1_{i}") * F.col(f"s1_{i}") / F.lit(n_c), F.lit(0.0))
        structs.append(F.struct(F.lit(n_c).alias("n"), m.alias("m"), ss.alias("ss")))
    return per_term.select(term, f_from_class_stats(F.array(*structs)).alias("f_score"))


def select_k_best(scores: DataFrame, k: int, name: str = "feature", score: str = "f_score") -> DataFrame:
    """The k best-scoring names (NULL scores last, ties by name), ranked from 1."""
    order = [F.desc_nulls_last(score), F.asc(name)]
    top = scores.dropDuplicates([name]).orderBy(*order).limit(k)
    # the window runs over at most k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), name, score)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Inverse-frequency class weights normalised to mean 1 over the classes present."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    inv = 1.0 / F.col("n")
    # the window runs over one row per class
    return counts.select(label, "n", (inv / F.avg(inv).over(Window.partitionBy())).alias("weight"))


def _moment_partials(features: str, d: int):
    """Per-partition count, mean and centred scatter matrix of an array column."""

    def run(batches):
        n, mean, m2 = 0, np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.stack(pdf[features].to_numpy()).astype(float)
            nb, mb = len(X), X.mean(axis=0)
            cb = (X - mb).T @ (X - mb)
            tot = n + nb
            delta = mb - mean
            m2 = m2 + cb + np.outer(delta, delta) * (n * nb / tot)
            mean = mean + delta * (nb / tot)
            n = tot
        if n:
            yield pd.DataFrame({"n": [n], "mean": [mean.tolist()], "m2": [m2.ravel().tolist()]})

    return run


MOMENTS_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("m2", T.ArrayType(T.DoubleType())),
])


def covariance(df: DataFrame, features: str = "features", d: int | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, sample covariance) of an array column.

    Each partition forms its count, mean and centred scatter matrix with one
    NumPy product per Arrow batch; only one (d + d^2)-number row per partition
    reaches the driver, where the partials are combined with the pairwise
    update of Chan, Golub and LeVeque.
    """
    d = dimension(df, features) if d is None else d
    parts = df.select(features).mapInPandas(_moment_partials(features, d), MOMENTS_SCHEMA).collect()
    n, mean, m2 = 0, np.zeros(d), np.zeros((d, d))
    for r in parts:
        nb, mb, cb = r["n"], np.array(r["mean"]), np.array(r["m2"]).reshape(d, d)
        tot = n + nb
        delta = mb - mean
        m2 = m2 + cb + np.outer(delta, delta) * (n * nb / tot)
        mean = mean + delta * (nb / tot)
        n = tot
    cov = m2 / (n - 1) if n > 1 else np.zeros((d, d))
    return n, mean, cov


def covariance_spectrum(df: DataFrame, features: str = "features") -> np.ndarray:
    """Eigenvalues, largest first, of the sample covariance of an array column."""
    _n, _mean, cov = covariance(df, features)
    eig = np.linalg.eigvalsh(cov)[::-1]
    return np.clip(eig, 0.0, None)


def minka_count(spectrum: np.ndarray, n: int) -> int:
    """Number of components with the highest evidence (Minka, Automatic choice of dimensionality for PCA, 2000).

    ``spectrum`` holds the eigenvalues of the covariance of ``n`` rows, largest first; those that are zero don't count.
    """
    values = spectrum[spectrum > 1e-12 * max(spectrum[0], 1e-300)]
    d, best = len(values), (-math.inf, 1)
    for k in range(1, d):
        rest = values[k:].mean()
        angles = sum(math.lgamma((d - i) / 2) - (d - i) / 2 * math.log(math.pi) for i in range(k)) - k * math.log(2)
        fit = -n / 2 * (np.log(values[:k]).sum() + (d - k) * math.log(rest))
        smoothed = np.r_[values[:k], np.full(d - k, rest)]
        curvature = 0.0
        for i in range(k):
            gaps = (1 / smoothed[i + 1 :] - 1 / smoothed[i]) * (values[i] - values[i + 1 :])
            curvature += np.log(np.maximum(gaps, 1e-300)).sum() + math.log(n) * (d - i - 1)
        free = d * k - k * (k + 1) / 2
        evidence = angles + fit + (free + k) / 2 * math.log(2 * math.pi) - curvature / 2 - k / 2 * math.log(n)
        best = max(best, (evidence, k))
    return best[1]


def component_count(spectrum: np.ndarray, wanted: str | float, n: int) -> int:
    """``wanted`` is a number of components, the share of variance that the fewest must reach (below 1), or 'mle'."""
    if wanted == "mle":
        return minka_count(spectrum, n)
    if float(wanted) >= 1:
        return min(int(wanted), len(spectrum))
    reached = np.cumsum(spectrum) >= float(wanted) * spectrum.sum() * (1 - 1e-12)
    return int(np.argmax(reached)) + 1
