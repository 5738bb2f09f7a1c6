"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition gives one run: the SHA-256 digests of its texts in order, each once, with the number of its
rows and the row that would stay. Runs merge in rounds. In each round, the runs whose numbers agree but for
the last digit (in base ``fan_in``) exchange their parts: every task gets one range of hashes from all of
them, merges equal digests that meet, and retains one row for each. After a logarithmic number of rounds a
single run is left, still spread over all tasks. However many copies a text has, no task of a round gets its
digest more than once from each task of the round before.

Digests are merged by Spark's sort-based aggregate, which spills. Two texts count as equal if the
lengths and the SHA-256 digests of their normalised bytes agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlin.llm.hot_keys import look_up
from marlin.session import run_dir, write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def _merge_runs(runs: DataFrame, n_runs: int, fan_in: int, folder: str) -> DataFrame:
    """One run with each digest once, from ``n_runs`` runs of (run, digest, n_bytes, best, n)."""
    level = 0
    while n_runs > 1 or not level:
        merged = runs.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest", "n_bytes")
        runs = write_table(merged.agg(F.min("best").alias("best"), F.sum("n").alias("n")), f"{folder}/level_{level}")
        n_runs, level = -(-n_runs // fan_in), level + 1
    return runs


def _groups(docs: DataFrame, largest: bool, fan_in: int) -> DataFrame:
    """duplicate_groups of a table with the columns id, row and text."""
    folder = run_dir(docs.sparkSession, "exact_dedup")
    rows = docs.select("id", "row", normalised(F.col("text")).alias("text")).select(
        "id",
        "row",
        F.spark_partition_id().alias("run"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
    )
    rows = write_table(rows, f"{folder}/rows")
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    rank = -F.col("id") if largest else F.col("id")
    best = F.struct(F.col("id").isNull().alias("missing"), rank.alias("rank"), "row", "id").alias("best")
    groups = _merge_runs(rows.select("run", "digest", "n_bytes", best, F.lit(1).alias("n")), n_runs, fan_in, folder)
    repeated = groups.where("n > 1").select(
        "digest", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), "n"
    )
    found, single = look_up(rows.select("id", "row", "digest"), repeated, "digest"), F.col("n").isNull()
    return found.select(
        "id",
        "row",
        "digest",
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
    )


def duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", largest: bool = False, fan_in: int = 16
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, digest, keep_id, group_size and kept.

    Of rows with equal texts, the one with the smallest (or ``largest``) id stays; keep_id is that id. Ids are
    numbers. A row without an id stays only if no row of its group has one. Of repeated rows with the same id
    one stays. Null and empty texts are equal. Other columns of ``docs`` aren't read, so their names can't
    clash. An empty table gives no rows.
    """
    rows = docs.select(docs[doc_id].alias("id"), F.monotonically_increasing_id().alias("row"), docs[text].alias("text"))
    return _groups(rows, largest, fan_in).drop("row").withColumnRenamed("id", doc_id)


def drop_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", largest: bool = False, fan_in: int = 16
) -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one, with all their columns."""
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    numbered = write_table(numbered, f"{run_dir(docs.sparkSession, 'exact_dedup')}/documents")
    rows = numbered.select(F.col("doc")[doc_id].alias("id"), "row", F.col("doc")[text].alias("text"))
    dropped = _groups(rows, largest, fan_in).where("not kept").select("row")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
