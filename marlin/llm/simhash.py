"""Near-duplicate groups by SimHash fingerprints and anchor points.

Fingerprints that differ in few bits are found with a covering code. The
anchors are pairs of words of the perfect binary Golay code over two blocks of
23 fingerprint bits: each block lies within COVER = 3 bits of exactly one code
word. A fingerprint has that nearest anchor as its home and is also copied to
every anchor within COVER bits plus the distance threshold. Of two
fingerprints within the threshold, the second is therefore among the copies
at the first one's home, and only fingerprints that meet at an anchor are compared.

Null and empty texts have the fingerprint zero and are linked like any other.
Repeated rows get the same group. A row without an id belongs to its group but never names it.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from marlin.llm.components import connected_components
from marlin.session import run_dir, write_table

BLOCK, CHECK_BITS, COVER = 23, 11, 3
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, each counted as often as it occurs."""
    words = text.lower().split()
    if not words:
        return 0
    rows = [words[k:] for k in range(shingle)] if len(words) > shingle else [[b" ".join(words)]]
    n = len(rows[-1])
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*rows)), repeat(seed)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 3) -> DataFrame:
    """``keep`` columns of ``docs`` and the ``fingerprint`` (a long with the 64 bits) of each whole text."""

    def batches(source):
        for batch in source:
            texts = batch.column(batch.num_columns - 1)
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], bits], [*keep, "fingerprint"])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("fingerprint", T.LongType())])
    return docs.select(*keep, docs[text].cast("string").alias("__text")).mapInArrow(batches, schema)


class Anchors:
    """For 23-bit words, the code words around them: by syndrome, error patterns of up to COVER + threshold bits."""

    def __init__(self, threshold: int):
        self.threshold = threshold
        patterns = [
            sum(1 << bit for bit in bits)
            for weight in range(COVER + threshold + 1)
            for bits in combinations(range(BLOCK), weight)
        ]
        patterns = np.array(patterns, np.int64)
        excess = np.maximum(np.array([int(p).bit_count() for p in patterns]) - COVER, 0)
        syndromes = self.syndrome(patterns)
        #: For each excess over COVER: patterns in order of syndrome, first position and number by syndrome.
        self.around = []
        for extra in range(threshold + 1):
            own, at = patterns[excess == extra], syndromes[excess == extra]
            counts = np.bincount(at, minlength=1 << CHECK_BITS)
            self.around.append((own[np.argsort(at, kind="stable")], np.cumsum(counts) - counts, counts))

    @staticmethod
    def syndrome(words: np.ndarray) -> np.ndarray:
        rest = words.copy()
        for bit in range(BLOCK - 1, CHECK_BITS - 1, -1):
            rest ^= (rest >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
        return rest

    def near(self, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, anchor) for the anchors whose blocks exceed COVER by ``most`` bits in total or less."""
        blocks = [(prints >> shift) & ((1 << BLOCK) - 1) for shift in (0, BLOCK)]
        marks = [self.syndrome(b) for b in blocks]
        rows, anchors = [], []
        for one in range(most + 1):
            for two in range(most + 1 - one):
                (first, at1, n1), (second, at2, n2) = self.around[one], self.around[two]
                counts = n1[marks[0]] * n2[marks[1]]
                row = np.repeat(np.arange(len(prints)), counts)
                k = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                across = n2[marks[1]][row]
                left = blocks[0][row] ^ first[at1[marks[0]][row] + k // across]
                right = blocks[1][row] ^ second[at2[marks[1]][row] + k % across]
                rows.append(row)
                anchors.append(left >> CHECK_BITS << BLOCK - CHECK_BITS | right >> CHECK_BITS)
        return np.concatenate(rows), np.concatenate(anchors)


def _at_anchors(prints: DataFrame, threshold: int, most: int) -> DataFrame:
    """(anchor, fingerprint) rows for each of ``prints``."""

    def batches(source):
        anchors = Anchors(threshold)
        for batch in source:
            own = batch.column(0).to_numpy()
            for k in range(0, len(own), 2000):
                row, anchor = anchors.near(own[k : k + 2000], most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.astype(np.int32)), pa.array(own[k : k + 2000][row])], ["anchor", "fingerprint"]
                )

    return prints.mapInArrow(batches, "anchor int, fingerprint long")


def close_pairs(prints: DataFrame, threshold: int) -> DataFrame:
    """(a, b) for all pairs of distinct fingerprints that differ in ``threshold`` bits or fewer.

    ``prints`` has one column of distinct fingerprints. An anchor that many fingerprints share is one
    key of an inner join, whose partitions adaptive execution splits. Each fingerprint has dozens of copies, which
    Spark's estimate of their size leaves out, so the join is told to merge them and not to broadcast them.
    """
    home = _at_anchors(prints, threshold, 0).withColumnRenamed("fingerprint", "a")
    copies = _at_anchors(prints, threshold, threshold).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold)
    return home.join(copies.hint("merge"), (home["anchor"] == copies["anchor"]) & near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, threshold: int = 2
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, text_key, fingerprint and component_id.

    component_id is the smallest id that chains of fingerprints at ``threshold`` bits or fewer reach;
    text_key is xxhash64 of the text, which tells rows of one id apart.

    The written fingerprints are several times smaller than in memory. Spark goes by their files and would
    broadcast them through the driver, so they are merged with their groups.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    keyed = docs.select(docs[doc_id].alias("doc_id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    rows = write_table(fingerprints(keyed, ["doc_id", "text_key"], "text", shingle), f"{folder}/fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct = write_table(firsts, f"{folder}/distinct")
    roots = connected_components(close_pairs(distinct.select("fingerprint"), threshold))
    labelled = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = labelled.join(named, "root").select("fingerprint", "component_id")
    return rows.join(groups.hint("merge"), "fingerprint").select(
        F.col("doc_id").alias(doc_id), "text_key", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, threshold: int = 2
) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps one document, the one with the smallest id.

    Of several rows with that id, one stays. Rows without an id stay if their whole group has none;
    then one of them does. The list of kept rows grows with ``docs``, so it is merged with them and never broadcast.
    """
    groups = near_duplicate_groups(docs, doc_id, text, shingle, threshold).withColumnRenamed(doc_id, "__id")
    kept = (
        groups.where(F.col("__id").eqNullSafe(F.col("component_id")))
        .groupBy("__id", F.when(F.col("__id").isNull(), F.col("fingerprint")).alias("__print"))
        .agg(F.min("text_key").alias("__key"), F.count("*").alias("__rows"))
    )
    kept = write_table(kept.select("__id", "__key", "__rows"), f"{run_dir(docs.sparkSession, 'simhash')}/kept")
    same = lambda k: docs[doc_id].eqNullSafe(k["__id"]) & (F.xxhash64(docs[text]) == k["__key"])
    single, repeated = (kept.where(rows).hint("merge") for rows in ("__rows = 1", "__rows > 1"))
    once = docs.join(single, same(single), "left_semi")
    if repeated.isEmpty():
        return once
    return once.unionAll(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([doc_id, text]))
