"""Grouped counts, rates and column profiles.

All are hash aggregates with a partial phase before the shuffle, so a hot
group is combined on every executor before it moves. Grouping keeps NULL keys
as their own group, as Spark does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_rate(df: DataFrame, by: Sequence, outcome: str | Column, rate_name: str = "survival_rate") -> DataFrame:
    """Row count and mean outcome per group."""
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return df.groupBy(*by).agg(F.count("*").alias("n"), F.avg(o.cast("double")).alias(rate_name))


def value_counts(df: DataFrame, by: Sequence, name: str = "n") -> DataFrame:
    return df.groupBy(*by).agg(F.count("*").alias(name))


def share_within(counts: DataFrame, within: Sequence[str], n: str = "n", name: str = "share") -> DataFrame:
    """Each row's count over the total of its `within` group (on aggregated rows)."""
    return counts.withColumn(name, F.col(n) / F.sum(n).over(Window.partitionBy(*within)))


def missing_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, n_present, n_missing) for every column, in one pass."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"p{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack_args = []
    for i, c in enumerate(cols):
        stack_args += [F.lit(c), F.lit(types[c]), F.col(f"p{i}")]
    long = agg.select("__rows", F.stack(F.lit(len(cols)), *stack_args).alias("column_name", "data_type", "n_present"))
    return long.select(
        "column_name", "data_type", F.col("n_present").cast("bigint"),
        (F.col("__rows") - F.col("n_present")).cast("bigint").alias("n_missing"),
    )


def class_balance(df: DataFrame, label: str, positive=True) -> DataFrame:
    """Rows, positive rows and all other rows (negative or NULL)."""
    pos = F.col(label).eqNullSafe(F.lit(positive))
    return df.agg(
        F.count("*").alias("n_records"),
        F.count_if(pos).alias("n_poi"),
        F.count_if(~pos).alias("n_other"),
    )


def unpivot_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column_name",
                    value: str = "value") -> DataFrame:
    """Long form (keep..., name, value) of the listed numeric columns, values as doubles."""
    return df.unpivot(list(keep), [F.col(c).cast("double").alias(c) for c in cols], name, value)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of the named columns (all columns when subset is None)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def cross_counts_wide(df: DataFrame, row: str, col: str, levels: Sequence) -> DataFrame:
    """Two-way counts with one column per listed level of `col` (explicit levels: no extra pass)."""
    return df.groupBy(row).pivot(col, list(levels)).agg(F.count(F.lit(1))).na.fill(0, subset=[str(v) for v in levels])


def mean_ci(df: DataFrame, by: Sequence[str], value: str, z: float = 1.959964) -> DataFrame:
    """Group mean with a normal-approximation interval mean -/+ z sd / sqrt(n)."""
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd")
    )
    half = F.lit(z) * F.col("sd") / F.sqrt("n")
    return agg.select(*by, "n", "mean", (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))
