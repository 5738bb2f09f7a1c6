"""Delimited text and keyed JSON-lines records.

Readers take an explicit schema (no inference pass over the data) and a
missing-value text; writers fix the column order. Keyed records are one JSON
object per line holding the key, the label first, then the fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   null_text: str | None = None, header: bool = True) -> DataFrame:
    """A header CSV (or TSV with sep='\\t') with an explicit schema; null_text reads as NULL."""
    r = spark.read.schema(schema).option("header", header).option("sep", sep).option("escape", '"')
    if null_text is not None:
        r = r.option("nullValue", null_text)
    return r.csv(path)


def write_keyed_records(df: DataFrame, path: str, key: str, label: str, fields: Sequence[str]) -> None:
    """One JSON object per record: the key, the label first among the values, then the fields."""
    body = F.to_json(F.struct(F.col(key), F.col(label), *[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    df.select(body.alias("value")).write.mode("overwrite").text(path)


def read_keyed_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Keyed JSON-lines records parsed with an explicit schema; malformed lines give NULL fields."""
    return spark.read.text(path).select(F.from_json("value", schema).alias("r")).select("r.*")
