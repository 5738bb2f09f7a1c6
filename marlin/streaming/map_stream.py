"""Continuous loading of map extract rows with Structured Streaming.

Both jobs read extract rows from a file source (Parquet files arriving in a
folder, or a glob), keep progress in a checkpoint, and can be stopped and
restarted at any point without losing or repeating rows.

* ``start_contributor_counts``: repeated rows and boundary copies are removed
  by a streaming ``dropDuplicates`` on the edit key (kind, id, version, uid),
  whose keys live in the fault-tolerant state store; a streaming aggregate per
  uid then keeps edit counts and first/last edit times.
* ``start_map_load``: each micro-batch is merged into the newest version of
  every element, and the five map tables are written with it. All of them
  become visible at once, when the batch is finished. The merge keeps the
  highest version, so replaying a batch after a failure gives the same tables,
  and a late older version changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marlin.operators import mapdata as M
from marlin.operators.upsert import stored_table, upsert_elements
from marlin.sources.map_xml import KINDS, attr, iso_timestamp, parse_elements

RAW_SCHEMA = T.StructType(
    [
        T.StructField("extract", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("xml", T.StringType(), False),
    ]
)
TABLES = ("nodes", "nodes_tags", "ways", "ways_tags", "ways_nodes")


def read_extract_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_contributor_counts(spark: SparkSession, source: str, checkpoint: str, output: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running (uid, edits, first_edit, last_edit), rewritten to ``output`` after every batch."""
    rows = parse_elements(read_extract_stream(spark, source, max_files_per_trigger))
    edits = rows.where(F.col("well_formed") & F.col("kind").isin(*KINDS)).select(
        "kind",
        attr("id").try_cast("bigint").alias("id"),
        attr("version").try_cast("int").alias("version"),
        attr("uid").try_cast("bigint").alias("uid"),
        iso_timestamp(attr("timestamp")).alias("ts"),
    ).where(F.col("uid").isNotNull())
    counts = edits.dropDuplicates(["kind", "id", "version", "uid"]).groupBy("uid").agg(
        F.count("*").alias("edits"), F.min("ts").alias("first_edit"), F.max("ts").alias("last_edit")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_contributor_counts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(
        "uid", F.col("edits").cast("bigint"), "first_edit", "last_edit"
    )


def start_map_load(spark: SparkSession, source: str, checkpoint: str, out_dir: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current elements and the five map tables under ``out_dir`` up to date."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_elements(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parsed.where(~F.col("well_formed")).select("extract", "line_no", "xml").write.mode("overwrite").parquet(
                f"{out_dir}/rejected/batch_id={batch_id}"
            )
            upsert_elements(parsed, f"{out_dir}/tables", M.shape_map_tables)
        finally:
            parsed.unpersist()

    writer = read_extract_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now).start()


def current_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the five maintained map tables."""
    return stored_table(spark, f"{out_dir}/tables", name)


def table_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    frames = [current_table(spark, out_dir, n).select(F.lit(n).alias("table_name"), F.count("*").alias("row_count")) for n in TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
