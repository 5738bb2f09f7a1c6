"""Broadcast hints that are given only after the size of a table was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_up_to(frame: DataFrame, rows: int) -> DataFrame:
    """``frame`` with a broadcast hint if it has at most ``rows`` rows; else as it is, so that joins shuffle it.

    The rows are counted, so ``frame`` should be a written table or cheap to make.
    """
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame
