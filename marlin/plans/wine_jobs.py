"""Wine chemistry jobs: summaries, per-grade descriptions, box plots, histograms, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.functions.columns import interval_labels, right_closed_cut
from marlin.operators.aggregate import unpivot_columns, value_counts
from marlin.operators.describe import (
    box_outliers, box_stats, describe_by, exact_quantiles, histogram, kde_2d,
)
from marlin.operators.inference import cor_tests
from marlin.operators.ordering import seeded_sample
from marlin.sources.tables import read_table

MEASURES = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides", "free_sulfur_dioxide",
    "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
)
# Bin counts used when exploring each measure.
HISTOGRAM_BINS = {
    "alcohol": 50, "ph": 100, "density": 70, "volatile_acidity": 80, "fixed_acidity": 70, "citric_acid": 80,
    "residual_sugar": 80, "sulphates": 80, "total_sulfur_dioxide": 80, "chlorides": 80, "free_sulfur_dioxide": 30,
}
# Skewed measures: the transform applied before binning, and the bin count.
SCALED_BINS = {
    "volatile_acidity": ("log10", 80), "fixed_acidity": ("log10", 70), "sulphates": ("log10", 80),
    "total_sulfur_dioxide": ("log10", 80), "chlorides": ("log10", 80), "residual_sugar": ("sqrt", 80),
    "citric_acid": ("sqrt", 80),
}
# Measure pairs tested for correlation.
COR_PAIRS = (
    ("ph", "quality"), ("alcohol", "quality"), ("density", "quality"), ("volatile_acidity", "quality"),
    ("ph", "alcohol"), ("density", "alcohol"), ("fixed_acidity", "ph"), ("ph", "citric_acid"),
)
QUALITY_BREAKS = (3, 4, 6, 9)
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _wines(spark, data_dir):
    return read_table(spark, data_dir, "wines")


def _long(spark, data_dir, cols=MEASURES, keep=("quality",)):
    return unpivot_columns(_wines(spark, data_dir), list(cols), list(keep))


def wine_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_wines(spark, data_dir), ["quality"])


def wine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unpivot_columns(_wines(spark, data_dir), list(MEASURES) + ["quality"], ["row_no"])
    q = exact_quantiles(long, ["column_name"], "value", QUARTILES)
    stats = long.groupBy("column_name").agg(F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"))
    return q.join(stats, "column_name").select("column_name", "min", "q1", "median", "mean", "q3", "max")


def wine_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketches (percentile_approx): bounded memory, rank error about 1/accuracy."""
    long = unpivot_columns(_wines(spark, data_dir), list(MEASURES) + ["quality"], ["row_no"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("column_name").agg(q.alias("q")).select(
        "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def wine_describe_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_by(_long(spark, data_dir), ["column_name", "quality"], "value")


def wine_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_long(spark, data_dir), ["column_name", "quality"], "value")


def wine_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    long = _long(spark, data_dir, keep=("row_no", "quality"))
    return box_outliers(long, ["column_name", "quality"], "value").select("row_no", "column_name", "quality", "value")


def wine_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_long(spark, data_dir, keep=("row_no",)), "column_name", "value", HISTOGRAM_BINS)


def wine_histograms_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin counts after log10 (positive values) or sqrt (non-negative values)."""
    long = _long(spark, data_dir, cols=tuple(SCALED_BINS), keep=("row_no",))
    tmap = F.create_map(*[x for c, (t, _) in SCALED_BINS.items() for x in (F.lit(c), F.lit(t))])
    t = F.element_at(tmap, F.col("column_name"))
    v = F.col("value")
    scaled = (
        long.withColumn("transform", t)
        .withColumn(
            "value",
            F.when((F.col("transform") == "log10") & (v > 0), F.log10(v))
            .when((F.col("transform") == "sqrt") & (v >= 0), F.sqrt(v)),
        )
        .where(F.col("value").isNotNull())
    )
    bins = {c: b for c, (_, b) in SCALED_BINS.items()}
    h = histogram(scaled, "column_name", "value", bins)
    return h.withColumn("transform", F.element_at(tmap, F.col("column_name"))).select(
        "column_name", "transform", "bin", "bin_start", "bin_end", "n"
    )


def wine_cor_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return cor_tests(_wines(spark, data_dir), COR_PAIRS)


def wine_summary_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unpivot_columns(_wines(spark, data_dir), ["ph", "alcohol", "density"], ["quality"], name="y_column")
    q = exact_quantiles(long, ["y_column", "quality"], "value", {"median": 0.5, "q90": 0.9})
    mean = long.groupBy("y_column", "quality").agg(F.avg("value").alias("mean"))
    return q.join(mean, ["y_column", "quality"]).select(
        "y_column", "quality", F.col("n").cast("bigint"), "mean", "median", "q90"
    )


def wine_quality_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wines(spark, data_dir).withColumn(
        "quality_group", right_closed_cut("quality", QUALITY_BREAKS, interval_labels(QUALITY_BREAKS))
    )
    return w.groupBy("quality_group").agg(
        F.avg("alcohol").alias("mean_alcohol"),
        F.avg("ph").alias("mean_pH"),
        F.avg("fixed_acidity").alias("mean_fixed_acidity"),
        F.avg("volatile_acidity").alias("mean_volatile_acidity"),
        F.avg("density").alias("mean_density"),
        F.count("*").alias("n"),
    )


def wine_scatter_sample(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 11) -> DataFrame:
    """A seeded sample with a hash-derived vertical jitter in [-0.4, 0.4]."""
    s = seeded_sample(_wines(spark, data_dir), n, seed, "row_no")
    u = (F.pmod(F.xxhash64(F.lit(seed + 1), "row_no"), F.lit(1 << 30)) / float(1 << 30)) * 0.8 - 0.4
    return s.select("row_no", "alcohol", "quality", (F.col("quality") + u).alias("quality_jitter"))


def wine_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of alcohol against volatile acidity per quality grade on a 25 x 25 lattice."""
    return kde_2d(_wines(spark, data_dir), ["quality"], "alcohol", "volatile_acidity", n_grid=25, levels=2)


# SQL (DuckDB dialect) stating what the simpler wine jobs return.
WINE_QUALITY_COUNTS_SQL = "SELECT quality, COUNT(*) AS n FROM wines GROUP BY quality"
WINE_QUALITY_GROUP_SUMMARY_SQL = """
SELECT quality_group, AVG(alcohol) AS mean_alcohol, AVG(ph) AS "mean_pH", AVG(fixed_acidity) AS mean_fixed_acidity,
       AVG(volatile_acidity) AS mean_volatile_acidity, AVG(density) AS mean_density, COUNT(*) AS n
FROM (SELECT *, CASE WHEN quality > 3 AND quality <= 4 THEN '(3,4]' WHEN quality > 4 AND quality <= 6 THEN '(4,6]'
                     WHEN quality > 6 AND quality <= 9 THEN '(6,9]' END AS quality_group FROM wines)
GROUP BY quality_group
"""
WINE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, AVG({c}) AS mean, quantile_cont({c}, 0.75) AS q3, CAST(MAX({c}) AS DOUBLE) AS max "
    f"FROM wines"
    for c in MEASURES + ("quality",)
)
WINE_SUMMARY_CURVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS y_column, quality, COUNT(*) AS n, AVG({c}) AS mean, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.9) AS q90 FROM wines GROUP BY quality"
    for c in ("ph", "alcohol", "density")
)
