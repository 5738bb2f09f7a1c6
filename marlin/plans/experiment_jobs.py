"""Small designed experiments: utensil length trials and paired reaction times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.operators.aggregate import unpivot_columns
from marlin.operators.describe import box_stats, column_stats
from marlin.operators.inference import paired_t_test
from marlin.operators.ordering import positions
from marlin.sources.tables import read_table

CONDITIONS = ("Congruent", "Incongruent")


def chopstick_mean_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "trials")
    return t.groupBy("chopstick_length").agg(
        F.count("food_pinching_efficiency").alias("n"),
        F.avg("food_pinching_efficiency").alias("mean_efficiency"),
    )


def best_chopstick_length(spark: SparkSession, data_dir: str) -> DataFrame:
    means = chopstick_mean_efficiency(spark, data_dir).where(F.col("mean_efficiency").isNotNull())
    return means.orderBy(F.desc("mean_efficiency"), F.asc("chopstick_length")).limit(1).select(
        "chopstick_length", "mean_efficiency"
    )


def _conditions(spark, data_dir):
    return unpivot_columns(read_table(spark, data_dir, "stroop"), list(CONDITIONS), ["session_id"], name="condition")


def stroop_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    s = column_stats(_conditions(spark, data_dir), ["condition"], "value")
    return s.select("condition", F.col("n").cast("bigint"), "mean", "median", "sd", "min", "max")


def stroop_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_conditions(spark, data_dir), ["condition"], "value")


def stroop_paired_t_test(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    return paired_t_test(read_table(spark, data_dir, "stroop"), "Congruent", "Incongruent", alpha)


def stroop_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "stroop")
    return positions(s, [F.col("session_id")], "participant").select(
        "participant", "session_id", "Congruent", "Incongruent"
    )


# SQL (DuckDB dialect) stating what the experiment jobs return.
CHOPSTICK_MEAN_EFFICIENCY_SQL = """
SELECT chopstick_length, COUNT(food_pinching_efficiency) AS n, AVG(food_pinching_efficiency) AS mean_efficiency
FROM trials GROUP BY chopstick_length
"""
BEST_CHOPSTICK_LENGTH_SQL = """
SELECT chopstick_length, AVG(food_pinching_efficiency) AS mean_efficiency
FROM trials GROUP BY chopstick_length HAVING AVG(food_pinching_efficiency) IS NOT NULL
ORDER BY mean_efficiency DESC, chopstick_length LIMIT 1
"""
STROOP_DESCRIPTIVES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS condition, COUNT(\"{c}\") AS n, AVG(\"{c}\") AS mean, quantile_cont(\"{c}\", 0.5) AS median, "
    f"stddev_samp(\"{c}\") AS sd, MIN(\"{c}\") AS min, MAX(\"{c}\") AS max FROM stroop"
    for c in CONDITIONS
)
STROOP_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY session_id) AS participant, session_id, "Congruent", "Incongruent" FROM stroop
"""
