"""Descriptive statistics and the numbers behind charts.

Exact quantiles are read from cumulative value counts: rows are first
collapsed to (group, value, count) with a partial aggregate, then a window
over each group's *distinct values* (sorted, spillable) gives cumulative
counts, and the value at any rank is the smallest value whose cumulative count
reaches it. Memory per task is bounded by the distinct values of a group, not
by its rows, and nothing is held in an aggregation buffer.

Quantiles interpolate linearly between order statistics: for p, with sorted
x_1..x_n, position h = 1 + (n - 1) p.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlin.session import shared_dir

_ALL = Window.unboundedPreceding
_CUR = Window.currentRow


def value_counts(df: DataFrame, by: Sequence[str], value: str, count: str | None = None) -> DataFrame:
    """(by..., value, c): rows collapsed to distinct non-NULL values with multiplicity."""
    c = F.count("*") if count is None else F.sum(count)
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(c.cast("bigint").alias("c"))


def cumulative(vc: DataFrame, by: Sequence[str], value: str, n_parts: int | None = None) -> DataFrame:
    """Add cum (rows up to and including this value) and n (group rows).

    The distinct values are range-partitioned on (group, value), so a group
    with very many distinct values is spread over several tasks. Each task
    accumulates within its slice; the slices' totals (one row per partition
    and group) give each slice its starting offset. The sliced rows are
    checkpointed so that totals and rows come from the same range assignment.
    """
    spark = vc.sparkSession
    n_parts = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(b) for b in by]
    sliced = vc.repartitionByRange(n_parts, *keys, F.col(value)).withColumn("__part", F.spark_partition_id())
    local = sliced.withColumn(
        "__lcum", F.sum("c").over(Window.partitionBy("__part", *by).orderBy(value).rowsBetween(_ALL, _CUR))
    )
    shared_dir(spark)
    local = local.checkpoint(eager=True)
    totals = local.groupBy("__part", *by).agg(F.sum("c").alias("__pt"))
    before = Window.partitionBy(*by).orderBy("__part").rowsBetween(_ALL, -1)
    offsets = totals.select(
        "__part", *[F.col(b).alias(f"__k{i}") for i, b in enumerate(by)],
        F.coalesce(F.sum("__pt").over(before), F.lit(0)).alias("__off"),
        F.sum("__pt").over(Window.partitionBy(*by)).alias("n"),
    )
    cond = [local["__part"] == offsets["__part"]] + [local[b].eqNullSafe(offsets[f"__k{i}"]) for i, b in enumerate(by)]
    # one offset row per (partition, group) slice
    joined = local.join(offsets, cond)
    return joined.select(*[local[c] for c in vc.columns], (F.col("__off") + F.col("__lcum")).alias("cum"), "n")


def _rank_value(value: str, rank: Column) -> Column:
    return F.min(F.when(F.col("cum") >= rank, F.col(value)))


def quantile_aggs(value: str, probs: Mapping[str, float]) -> list[Column]:
    """Aggregates over a cumulative table giving lower and upper order statistics per p."""
    out = []
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p))
        out += [
            _rank_value(value, F.floor(h)).alias(f"__{name}_lo"),
            _rank_value(value, F.ceil(h)).alias(f"__{name}_hi"),
        ]
    return out


def quantile_finish(df: DataFrame, probs: Mapping[str, float]) -> DataFrame:
    for name, p in probs.items():
        h = F.lit(1.0) + (F.col("n") - 1) * F.lit(float(p))
        lo, hi = F.col(f"__{name}_lo"), F.col(f"__{name}_hi")
        df = df.withColumn(name, lo + (h - F.floor(h)) * (hi - lo)).drop(f"__{name}_lo", f"__{name}_hi")
    return df


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float],
                    count: str | None = None) -> DataFrame:
    """(by..., n, <name>...) with the exact interpolated quantile for each named p."""
    cum = cumulative(value_counts(df, by, value, count), by, value)
    agg = cum.groupBy(*by, "n").agg(*quantile_aggs(value, probs))
    return quantile_finish(agg, probs)


BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_stats(df: DataFrame, by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (last values within k IQR of the box) and outlier count per group."""
    vc = value_counts(df, by, value)
    cum = cumulative(vc, by, value)
    q = quantile_finish(cum.groupBy(*by, "n").agg(*quantile_aggs(value, BOX_PROBS)), BOX_PROBS)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {"lo_fence": F.col("q1") - k * F.col("iqr"), "hi_fence": F.col("q3") + k * F.col("iqr")}
    )
    v = F.col(value)
    joined = vc.join(q, list(by))
    out = joined.groupBy(*by).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("lo_fence")) | (v > F.col("hi_fence")), F.col("c"))), F.lit(0))
        .cast("bigint").alias("n_outliers"),
    )
    return out


def fences(df: DataFrame, by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    q = exact_quantiles(df, by, value, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, (F.col("q1") - k * iqr).alias("lo_fence"), (F.col("q3") + k * iqr).alias("hi_fence"))


def box_outliers(df: DataFrame, by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """The rows whose value lies beyond their group's whiskers."""
    f = fences(df, by, value, k)
    v = F.col(value)
    return df.join(f, list(by)).where((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).drop("lo_fence", "hi_fence")


def describe_by(df: DataFrame, by: Sequence[str], value: str, trim: float = 0.1) -> DataFrame:
    """n, mean, sd, median, trimmed mean, MAD, min, max, range, skew, kurtosis, se per group.

    skew = g1 ((n-1)/n)^1.5 and kurtosis = (g2 + 3)(1 - 1/n)^2 - 3 from the
    population moments g1 = m3/m2^1.5, g2 = m4/m2^2 - 3. The trimmed mean drops
    floor(trim n) values from each end; MAD is 1.4826 times the median absolute
    deviation from the median.
    """
    vc = value_counts(df, by, value)
    cum = cumulative(vc, by, value)
    v, c = F.col(value), F.col("c")
    med = {"median": 0.5}
    base = quantile_finish(
        cum.groupBy(*by, "n").agg(
            *quantile_aggs(value, med),
            (F.sum(c * v) / F.sum(c)).alias("mean"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ),
        med,
    )
    t = F.floor(F.col("n") * trim)
    kept = F.greatest(F.lit(0), F.least(F.col("cum"), F.col("n") - t) - F.greatest(F.col("cum") - c, t))
    joined = cum.join(base.drop("n"), list(by))
    d = v - F.col("mean")
    moments = joined.groupBy(*by).agg(
        (F.sum(c * d * d) / F.sum(c)).alias("m2"),
        (F.sum(c * d * d * d) / F.sum(c)).alias("m3"),
        (F.sum(c * d * d * d * d) / F.sum(c)).alias("m4"),
        (F.sum(v * kept) / F.sum(kept)).alias("trimmed"),
    )
    absdev = joined.select(*by, F.abs(v - F.col("median")).alias("absdev"), "c")
    mad = exact_quantiles(absdev, by, "absdev", {"mad_raw": 0.5}, count="c").drop("n")
    n = F.col("n").cast("double")
    m2 = F.col("m2")
    sd = F.when(n >= 2, F.sqrt(m2 * n / (n - 1)))
    g1 = F.col("m3") / F.pow(m2, 1.5)
    g2 = F.col("m4") / (m2 * m2) - 3
    out = base.join(moments, list(by)).join(mad, list(by))
    return out.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        "mean",
        sd.alias("sd"),
        "median",
        "trimmed",
        (F.lit(1.4826) * F.col("mad_raw")).alias("mad"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        (F.col("max") - F.col("min")).cast("double").alias("range"),
        F.when(m2 > 0, g1 * F.pow((n - 1) / n, 1.5)).alias("skew"),
        F.when(m2 > 0, (g2 + 3) * F.pow(1 - 1 / n, 2) - 3).alias("kurtosis"),
        (sd / F.sqrt(n)).alias("se"),
    )


def column_stats(long: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """n, mean, median, sample sd and max per group of a long table."""
    stats = long.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"), F.max(value).alias("max"),
        F.min(value).alias("min"),
    )
    med = exact_quantiles(long, by, value, {"median": 0.5})
    return med.join(stats, list(by))


def histogram(long: DataFrame, by: str, value: str, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width bin counts per column of a long table, every bin listed.

    Bin b covers [lo + b w, lo + (b + 1) w), the last also holds the maximum;
    w = (hi - lo) / bins, and a constant column uses lo - 0.5 and hi + 0.5.
    Only the per-column minimum and maximum reach the driver.
    """
    spark = long.sparkSession
    data = long.where(F.col(value).isNotNull() & F.col(by).isin(*bins.keys()))
    rng = {r[by]: (r["lo"], r["hi"]) for r in data.groupBy(by).agg(F.min(value).alias("lo"), F.max(value).alias("hi")).collect()}
    grid, params = [], []
    for name, nb in bins.items():
        if name not in rng:
            continue
        lo, hi = rng[name]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        w = (hi - lo) / nb
        params.append((name, float(lo), float(w), int(nb)))
        grid += [(name, b, lo + b * w, lo + (b + 1) * w) for b in range(nb)]
    if not params:
        return spark.createDataFrame([], f"{by} string, bin int, bin_start double, bin_end double, n bigint")
    p = spark.createDataFrame(params, f"{by} string, lo double, w double, nb int")
    # one parameter row per binned column: a fixed, tiny table
    v, lo, w = F.col(value), F.col("lo"), F.col("w")
    near = F.floor((v - lo) / w)
    # the quotient of a value on an edge can round to the wrong side, so the edges themselves decide
    exact = F.when(v >= lo + (near + 1) * w, near + 1).when(v < lo + near * w, near - 1).otherwise(near)
    binned = data.join(F.broadcast(p), by).select(by, F.least(exact, F.col("nb") - 1).cast("int").alias("bin"))
    counts = binned.groupBy(by, "bin").agg(F.count("*").alias("n"))
    g = spark.createDataFrame(grid, f"{by} string, bin int, bin_start double, bin_end double")
    return g.join(counts, [by, "bin"], "left").select(
        by, "bin", "bin_start", "bin_end", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def kde(df: DataFrame, by: Sequence[str], value: str, grid: Sequence[float]) -> DataFrame:
    """Gaussian kernel density per group on a grid, bandwidth sd * n^(-1/5).

    Rows collapse to distinct values first; each distinct value then adds its
    weighted kernel to every grid point. Groups with n < 2 or sd = 0 give no rows.
    """
    vc = value_counts(df, by, value)
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"), F.stddev_samp(value).alias("s")
    ).where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", F.col("s") * F.pow(F.col("n"), -0.2))
    xs = F.array(*[F.lit(float(x)) for x in grid])
    z = (F.col("__grid") - F.col(value)) / F.col("h")
    contrib = vc.join(stats, list(by)).select(*by, "c", value, "h", "n", F.explode(xs).alias("__grid")).select(
        *by, "__grid", (F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))).alias("k")
    )
    return contrib.groupBy(*by, "__grid").agg(F.sum("k").alias("density")).withColumnRenamed("__grid", "x")


def kde_2d(df: DataFrame, by: Sequence[str], x: str, y: str, n_grid: int = 25, levels: int = 2) -> DataFrame:
    """Two-dimensional Gaussian density per group on an n_grid x n_grid lattice.

    Bandwidth per axis is the normal-distribution rule of thumb 4 * 1.06 min(sd, IQR/1.34)
    n^(-1/5), used with a kernel of standard deviation h/4 (as in MASS::kde2d).
    The lattice spans each group's range. ``level`` cuts the density range into
    ``levels`` equal bands for contour drawing.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    qx = exact_quantiles(pts, by, x, {"x_q1": 0.25, "x_q3": 0.75}).drop("n")
    qy = exact_quantiles(pts, by, y, {"y_q1": 0.25, "y_q3": 0.75}).drop("n")
    st = pts.groupBy(*by).agg(
        F.count("*").alias("n"), F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"),
        F.min(x).alias("x_lo"), F.max(x).alias("x_hi"), F.min(y).alias("y_lo"), F.max(y).alias("y_hi"),
    ).join(qx, list(by)).join(qy, list(by))

    def bw(s, q1, q3):
        r = F.least(F.col(s), (F.col(q3) - F.col(q1)) / 1.34)
        r = F.when(r > 0, r).otherwise(F.col(s))
        return 4 * 1.06 * r * F.pow(F.col("n"), -0.2)

    st = st.withColumns({"hx": bw("sx", "x_q1", "x_q3"), "hy": bw("sy", "y_q1", "y_q3")}).where(
        (F.col("n") >= 2) & (F.col("hx") > 0) & (F.col("hy") > 0)
    )
    steps = F.sequence(F.lit(0), F.lit(n_grid - 1))
    pc = pts.groupBy(*by, x, y).agg(F.count("*").alias("c"))
    # each distinct point adds its kernel to its own group's n_grid x n_grid lattice
    lattice = (
        pc.join(st, list(by))
        .select(*by, x, y, "c", "n", "hx", "hy", "x_lo", "x_hi", "y_lo", "y_hi", F.explode(steps).alias("i"))
        .select("*", F.explode(steps).alias("j"))
        .withColumns({
            "gx": F.col("x_lo") + F.col("i") * (F.col("x_hi") - F.col("x_lo")) / (n_grid - 1),
            "gy": F.col("y_lo") + F.col("j") * (F.col("y_hi") - F.col("y_lo")) / (n_grid - 1),
        })
    )
    zx = (F.col("gx") - F.col(x)) / (F.col("hx") / 4)
    zy = (F.col("gy") - F.col(y)) / (F.col("hy") / 4)
    k = F.col("c") * F.exp(-0.5 * (zx * zx + zy * zy)) / (2 * math.pi * (F.col("hx") / 4) * (F.col("hy") / 4))
    dens = lattice.groupBy(*by, "i", "j", "gx", "gy", "n").agg(F.sum(k).alias("s")).select(
        *by, "i", "j", F.col("gx").alias(x), F.col("gy").alias(y), (F.col("s") / F.col("n")).alias("density")
    )
    w = Window.partitionBy(*by)
    lo, hi = F.min("density").over(w), F.max("density").over(w)
    lvl = F.when(hi > lo, F.least(F.floor((F.col("density") - lo) / (hi - lo) * levels), F.lit(levels - 1))).otherwise(0)
    return dens.withColumn("level", lvl.cast("int"))
