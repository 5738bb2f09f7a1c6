"""Seeded splits against plain rankings and draws of the same rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marlin.operators import splits


def test_numbers_of_splits_equal_random_splits(spark):
    rows = spark.range(400).select(F.when(F.col("id") > 0, F.concat(F.lit("p"), "id")).alias("key"))
    roles = splits.random_split_roles(rows.where("key is not null"), "key", 0.3, 7, 12).where("role = 'test'")
    found = rows.select("key", F.explode(splits.holding_out("key", 0.3, 7, 12)).alias("split_id"))
    assert sorted(map(tuple, found.collect())) == sorted((r.key, r.split_id + 1) for r in roles.collect())


def test_stratified_splits_equal_a_full_ranking(spark):
    rows = spark.range(30_000).select("id", (F.col("id") % 10 == 0).cast("double").alias("label"), (F.col("id") * 2).alias("twice"))
    found = splits.stratified_splits(rows, "id", "label", 4, 0.2, 3, ["twice"]).collect()
    every = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("split_id"))
    order = Window.partitionBy("split_id", "label").orderBy(F.xxhash64(F.lit(3), "split_id", "id"))
    first = every.withColumn("r", F.row_number().over(order)).where("r <= if(label = 1, 600, 5400)")
    expected = first.select("split_id", "id", "label", "twice").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected)) and len(found) == 4 * 6000


def test_only_rows_near_the_border_are_ranked(spark, monkeypatch):
    ranked, positions = [], splits.positions

    def counted(df, *args, **options):
        ranked.append(df.count())
        return positions(df, *args, **options)

    monkeypatch.setattr(splits, "positions", counted)
    rows = spark.range(200_000).select("id", F.lit(1.0).alias("label"))
    assert splits.stratified_splits(rows, "id", "label", 2, 0.5, 3).count() == 200_000
    assert sum(ranked) < 20_000
