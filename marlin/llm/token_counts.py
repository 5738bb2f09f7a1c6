"""Token counts per document of flat token files that have no index.

Such a file is one long run of little-endian token ids (unsigned, 16 bits if
the end-of-document id fits into them, else 32) in which an end-of-document id follows each document. Tasks search blocks of the
files for that id with one vector comparison each. A document that crosses
blocks is stitched by a prefix scan over the blocks of its file: the last end
found before a block tells where the block's first document began. Only the number of
ends and the last end of each block are scanned, so no task holds all documents of a file.

An empty document has 0 tokens. Tokens after the last end are a document that
isn't closed. An empty table writes no tokens and gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marlin.llm.bpe import encoded_parts, flat_ids, load_ranks
from marlin.session import run_dir, write_table


def id_type(end_id: int) -> str:
    """How files with this end-of-document id store their ids."""
    return "<u2" if end_id < 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, path: str, ranks: str, end_id: int, text: str = "text") -> None:
    """Encode the whole texts of ``docs`` with a rank file into flat token files in the new folder ``path``.

    ``end_id`` follows each text and must be larger than all ids of the vocabulary. Its bytes are the line
    separator with which Spark's text writer ends each row.
    """
    tokens, kind = load_ranks(ranks), id_type(end_id)
    if end_id < len(tokens):
        raise ValueError(f"{end_id} is the id of a token")

    def batches(source):
        for part, encoded in encoded_parts(source, tokens):
            ids, bounds = flat_ids(encoded)
            buffers = [None, pa.py_buffer(bounds * int(kind[-1])), pa.py_buffer(ids.astype(kind))]
            column = pa.Array.from_buffers(pa.large_binary(), part.num_rows, buffers)
            yield pa.RecordBatch.from_arrays([column.cast(pa.binary())], ["ids"])

    ids = docs.select(docs[text].cast("string")).mapInArrow(batches, "ids binary")
    separator = np.array(end_id, kind).tobytes().decode("latin-1")
    ids.select(F.col("ids").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)


def count_tokens(spark: SparkSession, path: str, end_id: int, block_tokens: int = 1 << 21) -> DataFrame:
    """One row per document of the token files in ``path``: file, document (from 0), first_token, n_tokens, closed.

    Tasks open files through Arrow, so ``path`` needs a file system that both Spark and Arrow know.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    kind = id_type(end_id)
    width = int(kind[-1])
    starts = F.sequence(F.lit(0).cast("long"), (F.col("length") - 1).cast("long"), F.lit(width * block_tokens).cast("long"))
    blocks = files.where("length > 0").select("path", "length", F.explode(starts).alias("start"))
    blocks = blocks.repartition(max(1, blocks.count()), "path", "start")

    def search(batches):
        for batch in batches:
            for block in batch.to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(block["path"])
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(width * block_tokens, block["start"]), kind)
                first = block["start"] // width
                ends = np.flatnonzero(ids == end_id) + first
                last = block["start"] + width * len(ids) >= block["length"]
                open_end = bool(last and len(ids) and ids[-1] != end_id)
                if open_end:
                    ends = np.append(ends, first + len(ids))
                yield pa.RecordBatch.from_pylist(
                    [{"path": block["path"], "start": first, "ends": ends.tolist(), "open_end": open_end}], schema
                )

    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("ends", pa.list_(pa.int64())), ("open_end", pa.bool_())])
    found = blocks.mapInArrow(search, "path string, start long, ends array<long>, open_end boolean")
    found = write_table(found, run_dir(spark, "token_blocks"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "start", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last")).select(
        "path",
        "start",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("end_before"),
    )
    stitched = found.join(sums, ["path", "start"])
    rows = stitched.select(
        "*", F.posexplode(F.arrays_zip("ends", F.concat(F.array("end_before"), "ends").alias("previous"))).alias("k", "d")
    ).where("d.ends is not null")
    return rows.select(
        F.element_at(F.split("path", "/"), -1).alias("file"),
        (F.col("documents_before") + F.col("k")).alias("document"),
        (F.col("d.previous") + 1).alias("first_token"),
        (F.col("d.ends") - F.col("d.previous") - 1).alias("n_tokens"),
        (~(F.col("open_end") & (F.col("k") == F.size("ends") - 1))).alias("closed"),
    )
