"""Passenger manifest jobs: survival rates by recoded groups, profiles, chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.functions import columns as C
from marlin.operators.aggregate import group_rate, missing_profile, share_within, unpivot_columns, value_counts
from marlin.operators.describe import column_stats, histogram, kde
from marlin.operators.inference import bootstrap_rate_ci, linear_trend, odds_factors
from marlin.session import run_dir
from marlin.sources.tables import read_table

DECKS = ("A", "B", "C", "D", "E", "F", "G")
AGE_GROUP_EDGES = (0, 16, 40, 90)
AGE_GROUP_LABELS = ("Children", "Adults", "Seniors")


def _passengers(spark, data_dir):
    return read_table(spark, data_dir, "passengers")


def survival_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_rate(_passengers(spark, data_dir), ["sex"], "survived")


def survival_by_class_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_rate(_passengers(spark, data_dir), ["pclass", "sex"], "survived")


def survival_by_person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """A passenger under sixteen is a 'child'; others keep their sex."""
    p = _passengers(spark, data_dir).withColumn("person", C.override_category("sex", "age", 16, "child"))
    return group_rate(p, ["person"], "survived")


def survival_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir).withColumn("family", C.flag_by_sum(["sibsp", "parch"], "With Family", "Alone"))
    return group_rate(p, ["family"], "survived")


def survival_by_age_group_class(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir).withColumn(
        "age_group", C.right_closed_cut("age", AGE_GROUP_EDGES, AGE_GROUP_LABELS)
    )
    return group_rate(p, ["age_group", "pclass"], "survived")


def survival_by_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate by port of embarkation (missing port as its own group)."""
    return group_rate(_passengers(spark, data_dir), ["embarked"], "survived")


def survival_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sex, class, age and family each did to the odds of survival, with the others held equal."""
    terms = {
        "male": F.col("sex") == "male",
        "class_2": F.col("pclass") == 2,
        "class_3": F.col("pclass") == 3,
        "age": F.col("age"),
        "with_family": F.col("sibsp") + F.col("parch") > 0,
    }
    return odds_factors(_passengers(spark, data_dir).where("age is not null"), "survived", terms)


def survivor_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir).withColumn("survivor", C.map_values("survived", {0: "no", 1: "yes"}))
    return value_counts(p, ["survivor"])


def deck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _passengers(spark, data_dir).withColumn("deck", C.first_letter("cabin")).where(F.col("deck").isin(*DECKS))
    return value_counts(p, ["deck"]).select("deck", C.level_ordinal("deck", DECKS).alias("ordinal"), "n")


def passenger_cross_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = value_counts(_passengers(spark, data_dir), ["pclass", "sex"])
    return share_within(counts, ["pclass"])


def passenger_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unpivot_columns(_passengers(spark, data_dir), ["age", "fare"])
    return column_stats(long, ["column_name"], "value").select("column_name", "n", "mean", "median", "sd", "max")


def passenger_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_profile(_passengers(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 70) -> DataFrame:
    long = unpivot_columns(_passengers(spark, data_dir), ["age"])
    return histogram(long, "column_name", "value", {"age": bins}).drop("column_name")


def age_density_by_sex(spark: SparkSession, data_dir: str, grid_max: int = 80) -> DataFrame:
    return kde(_passengers(spark, data_dir), ["sex"], "age", [float(x) for x in range(grid_max + 1)])


def survival_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_trend(_passengers(spark, data_dir), ["sex"], "age", "survived")


def survival_age_trend_band(spark: SparkSession, data_dir: str, grid_max: int = 80) -> DataFrame:
    """Chart rows: the fitted survival line per sex with its 95% confidence band, ages 0 to grid_max."""
    from marlin.operators.inference import trend_band

    return trend_band(_passengers(spark, data_dir), ["sex"], "age", "survived", [float(a) for a in range(grid_max + 1)])


def survival_rate_ci(spark: SparkSession, data_dir: str, reps: int = 2000, seed: int = 7) -> DataFrame:
    return bootstrap_rate_ci(_passengers(spark, data_dir), ["pclass", "sex"], "survived", reps=reps, seed=seed)


def survival_percent_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per five-year age band and outcome, with the outcome's share of the band."""
    p = _passengers(spark, data_dir).withColumns(
        {"age_band": C.age_band("age"), "ordinal": C.age_band_ordinal("age")}
    )
    counts = value_counts(p, ["age_band", "ordinal", "survived"])
    out = share_within(counts, ["age_band"])
    return out.select("age_band", "ordinal", "survived", "n", "share", C.percent_label("share").alias("share_label"))


def chart_rows(passengers: DataFrame) -> DataFrame:
    """Per-passenger chart table with outcome label, gender and age class."""
    return passengers.select(
        "passenger_id",
        F.col("survived").alias("Survived"),
        C.map_values("survived", {0: "Perished", 1: "Survived"}).alias("SurvivedC"),
        F.col("sex").alias("Gender"),
        C.age_band("age").alias("AgeClass"),
        F.col("pclass").alias("Pclass"),
    )


def export_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of tab-separated files, each with a header; return it read back with the same types."""
    options = {"header": True, "sep": "\t", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**options).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**options).csv(path)


def passenger_chart_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_tsv(chart_rows(_passengers(spark, data_dir)), run_dir(spark, "passenger_chart_tsv"))


# SQL (DuckDB dialect) stating what the simpler passenger jobs return.
SURVIVAL_BY_SEX_SQL = "SELECT sex, COUNT(*) AS n, AVG(survived) AS survival_rate FROM passengers GROUP BY sex"
SURVIVAL_BY_CLASS_SEX_SQL = (
    "SELECT pclass, sex, COUNT(*) AS n, AVG(survived) AS survival_rate FROM passengers GROUP BY pclass, sex"
)
SURVIVAL_BY_PERSON_TYPE_SQL = """
SELECT person, COUNT(*) AS n, AVG(survived) AS survival_rate
FROM (SELECT CASE WHEN age < 16 THEN 'child' ELSE sex END AS person, survived FROM passengers)
GROUP BY person
"""
SURVIVAL_BY_FAMILY_SQL = """
SELECT family, COUNT(*) AS n, AVG(survived) AS survival_rate
FROM (SELECT CASE WHEN sibsp + parch > 0 THEN 'With Family' WHEN sibsp + parch = 0 THEN 'Alone' END AS family,
             survived FROM passengers)
GROUP BY family
"""
SURVIVAL_BY_AGE_GROUP_CLASS_SQL = """
SELECT age_group, pclass, COUNT(*) AS n, AVG(survived) AS survival_rate
FROM (SELECT CASE WHEN age > 0 AND age <= 16 THEN 'Children' WHEN age > 16 AND age <= 40 THEN 'Adults'
                  WHEN age > 40 AND age <= 90 THEN 'Seniors' END AS age_group, pclass, survived FROM passengers)
GROUP BY age_group, pclass
"""
SURVIVAL_BY_EMBARKED_SQL = (
    "SELECT embarked, COUNT(*) AS n, AVG(survived) AS survival_rate FROM passengers GROUP BY embarked"
)
SURVIVOR_LABEL_COUNTS_SQL = """
SELECT CASE survived WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS survivor, COUNT(*) AS n
FROM passengers GROUP BY 1
"""
DECK_COUNTS_SQL = """
SELECT deck, CAST(strpos('ABCDEFG', deck) AS INTEGER) AS ordinal, COUNT(*) AS n
FROM (SELECT substr(cabin, 1, 1) AS deck FROM passengers WHERE cabin IS NOT NULL AND length(cabin) > 0)
WHERE deck IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
GROUP BY deck
"""
PASSENGER_CROSS_COUNTS_SQL = """
SELECT pclass, sex, n, n / SUM(n) OVER (PARTITION BY pclass) AS share
FROM (SELECT pclass, sex, COUNT(*) AS n FROM passengers GROUP BY pclass, sex)
"""
PASSENGER_COLUMN_STATS_SQL = """
SELECT 'age' AS column_name, COUNT(age) AS n, AVG(age) AS mean, quantile_cont(age, 0.5) AS median,
       stddev_samp(age) AS sd, MAX(age) AS max FROM passengers
UNION ALL
SELECT 'fare', COUNT(fare), AVG(fare), quantile_cont(fare, 0.5), stddev_samp(fare), MAX(fare) FROM passengers
"""
SURVIVAL_AGE_TREND_SQL = """
SELECT sex, COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND var_samp(age) > 0 THEN regr_slope(survived, age) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND var_samp(age) > 0 THEN regr_intercept(survived, age) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND var_samp(age) > 0 AND var_samp(survived) > 0 THEN power(corr(survived, age), 2) END AS r2
FROM passengers WHERE age IS NOT NULL GROUP BY sex
"""
