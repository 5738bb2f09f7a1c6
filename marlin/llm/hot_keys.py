"""Lookups that stay spread over all tasks when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlin.session import run_dir, write_table


def look_up(rows: DataFrame, table: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``table`` for their ``key``, null where ``table`` has no such key.

    ``table`` has each key once, and keys aren't null. Fewer than ``most`` keys can hold over 1/``most`` of
    the rows each. The entries of these keys are broadcast, so their rows stay where they are; all other
    rows are shuffled by key. Both inputs are read more than once, so they should be written tables.
    """
    n = rows.count()
    frequent = rows.groupBy(key).agg(F.count("*").alias("__n")).where(F.col("__n") * most > max(n, most)).select(key)
    hot = write_table(table.join(F.broadcast(frequent), key), run_dir(rows.sparkSession, "hot_keys"))
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(table, key, "left")
    return rest.unionByName(rows.join(F.broadcast(hot), key))
