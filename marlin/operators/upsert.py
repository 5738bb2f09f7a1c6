"""Keeping a table of the newest version of each map element.

A store is a folder of complete table versions. An upsert merges a batch of
extract rows into the newest version, writes the result once into a new folder,
and adds a line to the store's log last. Readers follow the log, so an upsert
that stops halfway leaves the store as it was and can be run again. Winning
rows are chosen by one total order: highest version (NULL lowest), then
greatest extract, then greatest line number. Merging is a max, so batches in
any split and any order give the same table, repeated batches change nothing,
and an older version arriving late never wins.

The merge is one shuffle on the element's key, so its tasks grow with the
table. A store has one writer at a time. Folders of earlier versions stay until
their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.session import write_table
from marlin.sources.map_xml import KINDS, attr, iso_timestamp, parse_elements


def merge_elements(parsed: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Newest version of each element over stored rows and newly parsed rows."""
    ok = parsed.where(F.col("well_formed") & F.col("kind").isin(*KINDS))
    cand = ok.select(
        "kind", attr("id").try_cast("bigint").alias("id"), "extract", "line_no", "e",
        F.array_compact(F.array(attr("version").try_cast("int"))).alias("versions"),
    )
    if previous is not None:
        cand = cand.unionByName(previous.select("kind", "id", "extract", "line_no", "e", "versions"))
    v = F.col("e._version").try_cast("int")
    order = F.struct(v.isNotNull(), v, F.col("extract"), F.col("line_no"))
    merged = cand.groupBy("kind", "id").agg(
        F.max_by(F.struct("extract", "line_no", "e"), order).alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
    )
    return merged.select(
        "kind", "id", "w.extract", "w.line_no", "w.e",
        F.array_size("versions").cast("bigint").alias("n_versions"), "versions",
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _newest(spark: SparkSession, store: str):
    """The log's line (version, folder) of the last finished upsert; None for a new store."""
    if not path_exists(spark, f"{store}/log"):
        return None
    log = spark.read.schema("version bigint, folder string").parquet(f"{store}/log")
    return log.orderBy(F.desc("version")).first()


def stored_table(spark: SparkSession, store: str, name: str = "current") -> DataFrame:
    """A table of the store's newest version: ``current`` or one that was derived from it."""
    newest = _newest(spark, store)
    if newest is None:
        raise ValueError(f"{store} holds no finished upsert")
    return spark.read.parquet(f"{store}/{newest['folder']}/{name}")


def upsert_elements(
    parsed: DataFrame, store: str, derive: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None
) -> None:
    """Merge parsed extract rows into the current elements of ``store``.

    ``derive`` makes further tables from the merged elements; they are written
    with them and become visible at the same moment.
    """
    spark, newest = parsed.sparkSession, _newest(parsed.sparkSession, store)
    previous = None if newest is None else spark.read.parquet(f"{store}/{newest['folder']}/current")
    folder = uuid.uuid4().hex
    current = write_table(merge_elements(parsed, previous), f"{store}/{folder}/current")
    for name, table in (derive(current) if derive else {}).items():
        write_table(table, f"{store}/{folder}/{name}")
    line = [(0 if newest is None else newest["version"] + 1, folder)]
    spark.createDataFrame(line, "version bigint, folder string").coalesce(1).write.mode("append").parquet(f"{store}/log")


def upsert_extract_rows(raw: DataFrame, store: str) -> None:
    """upsert_elements for raw extract rows (extract, line_no, xml)."""
    upsert_elements(parse_elements(raw), store)


def current_versions_view(table: DataFrame) -> DataFrame:
    """The stored table as reported: key, winning version, time, author, position, versions seen."""
    return table.select(
        "kind", "id",
        F.col("e._version").try_cast("int").alias("version"),
        iso_timestamp(F.col("e._timestamp")).alias("timestamp"),
        F.col("e._uid").try_cast("bigint").alias("uid"),
        "extract", "line_no", "n_versions",
    )
