"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlin.session import run_dir, write_table


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; ``a`` is the larger end."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node of its component.

    ``links`` has two columns of one orderable type; order and repeats don't matter, and links of a
    node to itself are left out. Every round writes its links to the shared folder, so a lost
    executor costs one round at most. The number of rounds grows with the logarithm of the longest chain.
    """
    a, b = (links[c] for c in links.columns)
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    oriented = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    links, seen, k = write_table(oriented, f"{folder}/0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select("b", "b").distinct()
            )
        seen, k = state, k + 1
        links = write_table(_small_star(_large_star(links)), f"{folder}/{k}")
