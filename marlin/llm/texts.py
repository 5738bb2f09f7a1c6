"""Python work on a text column, batch by batch, beside the other columns of its rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def _values(column: pa.Array) -> list[bytes]:
    return [v.as_buffer().to_pybytes() if v.is_valid else b"" for v in column]


def parts_of(batches: Iterator[pa.RecordBatch], text: int = -1, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with up to ``most`` bytes in column number ``text``, or with one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.columns[text]), 0)
        sizes, start = np.cumsum(sizes.to_numpy(), dtype=np.int64), 0
        while start < len(sizes):
            done = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def add_columns(frame: DataFrame, keep: list[str], text: str, fields: list[T.StructField], make: Callable) -> DataFrame:
    """``keep`` columns of ``frame`` and new ``fields`` computed from its whole texts.

    ``make()`` runs once in each task and gives a function from a list of UTF-8 texts (empty for null)
    to a list of columns, each a list or numpy array.
    """
    schema = T.StructType([*(frame.schema[c] for c in keep), *fields])

    def batches(source):
        work, types = make(), [to_arrow_type(f.dataType) for f in fields]
        for batch in parts_of(source):
            made = work(_values(batch.column(batch.num_columns - 1)))
            made = [pa.array(c, t) for c, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], schema.names)

    return frame.select(*keep, frame[text].cast("string").alias("__text")).mapInArrow(batches, schema)


def keep_rows(frame: DataFrame, text: str, make: Callable) -> DataFrame:
    """The rows of ``frame`` for whose texts the function that ``make()`` gives returns True."""
    at = frame.columns.index(text)

    def batches(source):
        work = make()
        for batch in parts_of(source, at):
            stays = pa.array(work(_values(batch.column(at).cast(pa.string()))), pa.bool_())
            yield pa.RecordBatch.from_arrays([pc.filter(c, stays) for c in batch.columns], names=batch.schema.names)

    return frame.mapInArrow(batches, frame.schema)
