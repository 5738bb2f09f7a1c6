"""Seeded holdout splits that do not depend on partitioning.

Each row's draw is a hash of (seed, split, key), so the same seed gives the
same split on any cluster layout. Stratified splits rank rows by that hash
within (split, class) and take each class's allotted count, so test sizes are
exact; class allotments use largest remainders so they sum to the test size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlin.functions.columns import seeded_unit
from marlin.operators.ordering import positions


def random_split(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Add split = 'test' or 'train' by a seeded hash threshold of the key."""
    u = seeded_unit(seed, F.col(key))
    return df.withColumn("split", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def random_split_roles(df: DataFrame, key: str, test_fraction: float, seed: int, n_iter: int) -> DataFrame:
    """Rows of n_iter random splits at once, with split_id i and the role random_split(seed + i) gives."""
    rep = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_iter - 1))).alias("split_id"))
    h = F.xxhash64((F.lit(int(seed)) + F.col("split_id")).cast("int"), F.col(key))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return rep.withColumn("role", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def holding_out(key: str, test_fraction: float, seed: int, n_iter: int) -> Column:
    """The numbers, from 1, of the splits of random_split_roles that hold a row out; rows without a key are never held out."""
    unit = lambda i: F.pmod(F.xxhash64((F.lit(int(seed)) + i - 1).cast("int"), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return F.when(F.col(key).isNotNull(), F.filter(F.sequence(F.lit(1), F.lit(n_iter)), lambda i: unit(i) < test_fraction))


def class_allotment(sizes: dict, test_size: int) -> dict:
    """Test rows per class: floor or ceiling of test_size n_c / n, summing to test_size."""
    n = sum(sizes.values())
    exact = {c: test_size * s / n for c, s in sizes.items()}
    base = {c: math.floor(v) for c, v in exact.items()}
    left = test_size - sum(base.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - base[c]), str(c)))[:left]:
        base[c] += 1
    return base


def stratified_splits(
    df: DataFrame, key: str, label: str, n_splits: int, test_fraction: float, seed: int, carried: Sequence[str] = ()
) -> DataFrame:
    """(split_id, key, label and ``carried`` columns) of the test rows of each of n_splits stratified holdouts.

    Rows are replicated once per split id, and the first allotted rows of each class by a
    seeded hash are kept. Rows whose hash lies over twelve standard deviations below the
    allotted share are among them and only counted. Rows within that distance of it are ranked within
    (split_id, class) with range-sliced positions (a large class is spread over several tasks).
    """
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    n = sum(sizes.values())
    test_size = math.ceil(test_fraction * n)
    allot = class_allotment(sizes, test_size)

    def by_class(value) -> Column:
        return F.element_at(F.create_map(*[x for c, q in allot.items() for x in (F.lit(c), F.lit(value(c, q)))]), F.col(label))

    def hash_at(side: int):
        share = lambda c, q: min(1.0, max(0.0, (q + side * (12 * math.sqrt(q) + 40)) / sizes[c]))
        return by_class(lambda c, q: int(share(c, q) * (2**64 - 2**11)) - 2**63)

    bounds = by_class(lambda c, q: q).alias("__quota"), hash_at(-1).alias("__low"), hash_at(1).alias("__high")
    rep = df.select(key, label, *carried, *bounds, F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("split_id"))
    rep = rep.withColumn("__h", F.xxhash64(F.lit(int(seed)), F.col("split_id"), F.col(key)))
    first, near = rep.where("__h <= __low"), rep.where("__h > __low and __h <= __high")
    counts = first.groupBy("split_id", label).agg(F.count("*").alias("__first"))
    ranked = positions(near, [F.col("__h"), F.col(key)], "r", by=["split_id", label])
    ranked = ranked.join(F.broadcast(counts), ["split_id", label], "left")
    ranked = ranked.where(F.col("r") + F.coalesce("__first", F.lit(0)) <= F.col("__quota"))
    columns = F.col("split_id").cast("int"), key, label, *carried
    return first.select(*columns).unionAll(ranked.select(*columns))
