"""Networks of things that share something, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlin.session import run_dir, write_table


def joined_networks(members: DataFrame) -> DataFrame:
    """(item, network): the smallest item that each item is joined with, itself included.

    ``members`` has (item, place); items with a place in common are joined, and so are those joined to the same item.
    Repeats don't matter, and rows without an item or a place are left out.

    Each round, a network joins the smallest one that it shares a place with, and every item then follows its network's own
    item, which halves long chains. Only (item, network) pairs and places are shuffled, never pairs of items, so a place with very
    many items costs no more than its rows. Every round writes its result to the shared folder, so a lost executor costs one round at most.
    """
    folder = run_dir(members.sparkSession, "networks")
    members = write_table(members.toDF("item", "place").where("item is not null and place is not null").distinct(), f"{folder}/members")
    found = write_table(members.select("item", F.col("item").alias("network")).distinct(), f"{folder}/0")
    step = 0
    while True:
        step += 1
        least = members.join(found, "item").groupBy("place").agg(F.min("network").alias("network"))
        seen = members.join(least, "place").groupBy("item").agg(F.min("network").alias("seen"))
        moves = found.join(seen, "item").groupBy("network").agg(F.min("seen").alias("to"))
        moves = write_table(moves, f"{folder}/moves{step}")
        if moves.where("to < network").isEmpty():
            return found
        joined = write_table(found.join(moves, "network").select("item", F.col("to").alias("network")), f"{folder}/joined{step}")
        onward = joined.select(F.col("item").alias("network"), F.col("network").alias("to"))
        found = write_table(joined.join(onward, "network").select("item", F.col("to").alias("network")), f"{folder}/{step}")
