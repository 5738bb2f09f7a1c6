"""Streaming map jobs run to completion over the extract table (available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marlin.session import run_dir
from marlin.streaming import map_stream as S


def extract_source(data_dir: str) -> str:
    """The extract table as a file-stream source (a glob naming its Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/map_xml*.parquet"


def map_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every extract row into the five map tables; report their final row counts."""
    base = run_dir(spark, "map_stream_load")
    S.start_map_load(spark, extract_source(data_dir), f"{base}/checkpoint", f"{base}/out").awaitTermination()
    return S.table_counts(spark, f"{base}/out")


def contributor_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every extract row into running per-contributor edit counts."""
    base = run_dir(spark, "contributor_counts_stream")
    q = S.start_contributor_counts(spark, extract_source(data_dir), f"{base}/checkpoint", f"{base}/counts")
    q.awaitTermination()
    return S.read_contributor_counts(spark, f"{base}/counts")
