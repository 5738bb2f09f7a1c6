"""Shard files of equal row counts along a Hilbert curve over several metadata columns.

Each column is quantised into buckets of about equal row counts, and rows are
ordered by the Hilbert index of their buckets. A shard is a run of that order,
so it covers a compact region of the metadata space, and readers that filter
on any of the columns skip most shards by their file statistics.

Where shards begin is settled from the metadata columns alone; the whole rows
are then shuffled once, each straight to the task that writes its shard. Nulls
form the lowest bucket of a column. Rows of one curve cell follow each other as
they do in the table's files, so a cell or a value that holds many rows is cut
across shards like any other.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marlin.session import run_dir, write_table

#: Rows of a file that are numbered together where a shard begins among them.
BLOCK = 1 << 12


def bucket_cuts(table: DataFrame, column: str, buckets: int, folder: str) -> list:
    """Values that cut a column into ``buckets`` of about equal row counts; a bucket ends with its cut.

    Distinct whole values are counted and put in order over all tasks, so any type that sorts will do.
    """
    counts = table.select(table[column].alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    ranged = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    running = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranged = write_table(ranged.withColumn("upto", F.sum("n").over(running)), folder)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    if not parts:
        return []
    ends = list(accumulate(p["n"] for p in parts))
    cuts = []
    for k in range(1, buckets):
        row = (k * ends[-1] - 1) // buckets  # the last row, from 0, of the first k buckets
        at = bisect_right(ends, row)
        inside = row - (ends[at] - parts[at]["n"])
        cuts.append(F.min(F.when((F.col("part") == parts[at]["part"]) & (F.col("upto") > inside), F.col("value"))))
    return list(ranged.agg(*cuts).first())


def hilbert_index(buckets: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell with ``bits`` bits in each dimension.

    Both loops run as folds over an array of the coordinates: the first undoes the rotation of the
    sub-cubes from the highest bit down, the second turns the Gray code into a position.
    """
    n = len(buckets)
    steps = [F.struct(F.lit(1 << b).alias("q"), F.lit(i + 1).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)]

    def put(x: Column, first: Column, at: Column, value: Column) -> Column:
        return F.transform(x, lambda v, k: F.when(k == 0, first).when(k == at - 1, value).otherwise(v))

    def undo(x: Column, step: Column) -> Column:
        low = step["q"] - 1
        own, first = F.element_at(x, step["i"]), F.element_at(x, 1)
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        inverted = put(x, first.bitwiseXOR(low), F.lit(1), own)
        swapped = put(x, first.bitwiseXOR(swap), step["i"], own.bitwiseXOR(swap))
        return F.when(own.bitwiseAND(step["q"]) != 0, inverted).otherwise(swapped)

    rotated = F.aggregate(F.array(*steps), F.array(*[b.cast("int") for b in buckets]), undo) if steps else F.array(*buckets)
    digits = F.flatten(
        F.transform(
            F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)),
            lambda b: F.transform(rotated, lambda v: F.call_function("shiftright", v, b).bitwiseAND(1)),
        )
    )
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("parity"))

    def add(state: Column, digit: Column) -> Column:
        parity = state["parity"].bitwiseXOR(digit)
        return F.struct((state["index"] * 2 + parity).alias("index"), parity.alias("parity"))

    return F.aggregate(digits, start, add, lambda state: state["index"])


def write_shards(table: DataFrame, path: str, by: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Write the whole rows of ``table`` as shards 0 to ``shards`` - 1 into the new folder ``path``; returns them read back.

    ``by`` names the metadata columns. Row counts of shards differ by one at most. Each shard is one Parquet
    file, ``shard=K/...``, with its rows in curve order; the result has the columns ``shard`` and ``slot``, a
    row's place in its file from 0, beside those of the table, which must not use these names.

    ``table`` must come straight from Parquet files, as rows are told apart by their file and place; write
    the result of other steps first. There are at most 2^(bits * columns) curve cells, which the driver holds.
    """
    spark, folder = table.sparkSession, run_dir(table.sparkSession, "sharding")
    cell, place = [f"__b{k}" for k in range(len(by))], ["__file", "__row"]
    buckets = []
    for k, column in enumerate(by):
        above = [F.when(table[column] > F.lit(cut), 1).otherwise(0) for cut in bucket_cuts(table, column, 1 << bits, f"{folder}/{k}")]
        buckets.append(sum(above, F.lit(0)).alias(cell[k]))
    rows = table.select("*", *buckets, F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))

    counts = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    cells = counts.withColumn("h", hilbert_index([F.col(c) for c in cell], bits)).orderBy("h").collect()
    ends = list(accumulate(c["n"] for c in cells))
    total = ends[-1] if ends else 0
    firsts = {-(-k * total // shards): k for k in range(1, shards)}  # the shard that begins with each of these rows
    firsts.pop(total, None)  # shards after the last row
    wanted = []
    for first, shard in firsts.items():
        at = bisect_right(ends, first)
        wanted.append((*[cells[at][c] for c in cell], first - ends[at] + cells[at]["n"], shard))
    begins = _find_rows(rows.select(*cell, *place), cell, wanted)

    schema = ", ".join(f"{c} int" for c in cell) + ", __h long, __first int, __begins array<struct<__file: string, __row: long, shard: int>>"
    known = []
    for c, end in zip(cells, ends):
        own = tuple(c[b] for b in cell)
        known.append((*own, c["h"], (end - c["n"]) * shards // total, begins.get(own, [])))
    passed = F.filter("__begins", lambda b: F.struct(b["__file"], b["__row"]) <= F.struct(*place))
    shard = F.coalesce(F.array_max(F.transform(passed, lambda b: b["shard"])), F.col("__first"))
    placed = rows.join(F.broadcast(spark.createDataFrame(known, schema)), cell).withColumn("shard", shard)
    placed = placed.repartitionById(shards, "shard").sortWithinPartitions("shard", "__h", *place)
    placed.select(*table.columns, "shard").write.option("maxRecordsPerFile", 0).partitionBy("shard").parquet(path)
    written = spark.read.schema(T.StructType([*table.schema, T.StructField("shard", T.IntegerType())])).parquet(path)
    return written.select("*", F.col("_metadata.row_index").alias("slot"))


def _find_rows(rows: DataFrame, cell: list[str], wanted: list[tuple]) -> dict[tuple, list[tuple]]:
    """File, place and shard, by cell, of the rows that ``wanted`` names by cell, number within the cell, and shard.

    Only the cells in question are counted by blocks of their files, and only the blocks in question row by row.
    """
    spark, block = rows.sparkSession, [*cell, "__file", "__block"]
    if not wanted:
        return {}
    wanted = spark.createDataFrame(wanted, ", ".join(f"{c} int" for c in cell) + ", number long, shard int")
    rows = rows.withColumn("__block", F.floor(F.col("__row") / BLOCK))
    blocks = rows.join(F.broadcast(wanted.select(*cell).distinct()), cell).groupBy(*block).agg(F.count("*").alias("n"))
    running = Window.partitionBy(*cell).orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn("upto", F.sum("n").over(running)).join(F.broadcast(wanted), cell)
    spots = blocks.where("number < upto and number >= upto - n").select(*block, (F.col("number") - F.col("upto") + F.col("n")).alias("k"), "shard")
    spots = spark.createDataFrame(spots.collect(), spots.schema)  # one row for each shard at most
    numbered = rows.join(F.broadcast(spots.select(*block).distinct()), block)
    numbered = numbered.withColumn("k", (F.row_number().over(Window.partitionBy(*block).orderBy("__row")) - 1).cast("long"))
    found: dict[tuple, list[tuple]] = {}
    for r in numbered.join(F.broadcast(spots), [*block, "k"]).collect():
        found.setdefault(tuple(r[c] for c in cell), []).append((r["__file"], r["__row"], r["shard"]))
    return found
