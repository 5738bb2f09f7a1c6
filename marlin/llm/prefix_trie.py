"""The trie of conversation prefixes, grouped by blocks of turns before single turns.

A node is a distinct sequence of first turns; the conversations that start with it are its members. Each
conversation is cut into blocks of a fixed number of turns, and each block carries the digest of all turns
up to its end. Conversations are grouped by these digests first. Where all members of a node go on
with the same block, that block's turns are nodes with the same members, and nothing more is compared. Only
where the next blocks of siblings differ, their turns are grouped one by one to find where they part.

The smallest member of a node owns it. As member sets shrink along a conversation, a conversation owns all of
its nodes from some depth on. What it shares with smaller ones are its turns before that depth, so
sums over a node's members give the sums over its whole subtree, however deep that is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlin.llm.hot_keys import look_up
from marlin.session import run_dir, write_table

#: Key of the root: the digest of no turns.
ROOT = sha256().digest()[:16]

#: Columns of a block that follow from its exit, the key of its last turn.
BLOCK = ["exit", "entry", "depth", "keys", "bytes_before"]


def _blocks(turns: DataFrame, length: int) -> DataFrame:
    """Blocks of up to ``length`` turns from rows of (conv_id, turn, digest, n_bytes), each turn with its key.

    A key is a digest of all turns up to that one. ``last`` marks the final block of a conversation and
    n_bytes are those of all turns up to the block's end. Conversations stream through, so their length
    isn't limited by memory.
    """
    names = ["conv_id", *BLOCK, "n_bytes", "last"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.int64(), pa.bool_()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, []

        def close(last: bool) -> None:
            found.append((current, keys[-1], entry, depth, keys, before, total, last))

        for batch in batches:
            for conv, digest, size in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "digest", "n_bytes"))):
                if conv != current:
                    if current is not None:
                        close(True)
                    current, path, entry, depth, keys, before, total = conv, sha256(), ROOT, 0, [], [], 0
                elif len(keys) == length:
                    close(False)
                    entry, depth, keys, before = keys[-1], depth + length, [], []
                path.update(digest)
                keys.append(path.digest()[:16])
                before.append(total)
                total += size
            if found:
                yield _batch(found, names, types)
                found = []
        if current is not None:
            close(True)
            yield _batch(found, names, types)

    schema = (
        "conv_id long, exit binary, entry binary, depth long, keys array<binary>, bytes_before array<long>, "
        "n_bytes long, last boolean"
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    return ordered.mapInArrow(cut, schema)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _undivided(blocks: DataFrame) -> DataFrame:
    """(exit) of the blocks that have no sibling: all conversations that reach their entry go on with them."""
    exits = blocks.groupBy("entry").agg(F.min("exit").alias("exit"), F.max("exit").alias("other"))
    return exits.where("exit = other").select("exit")


def _nodes(blocks: DataFrame, undivided: DataFrame, sums: dict[str, tuple]) -> DataFrame:
    """key, parent, depth, bytes_before and sums for each node below the root.

    ``sums`` has the aggregate function and the column of each sum over the members.
    """
    paths = blocks.groupBy(*BLOCK).agg(*(f(c).alias(name) for name, (f, c) in sums.items()))
    marked = paths.join(undivided.withColumn("alone", F.lit(True)), "exit", "left")
    turns = marked.select("*", F.posexplode("keys").alias("k", "key")).select(
        "key",
        F.when(F.col("k") == 0, F.col("entry")).otherwise(F.get("keys", F.col("k") - 1)).alias("parent"),
        (F.col("depth") + F.col("k") + 1).alias("depth"),
        F.get("bytes_before", "k").alias("bytes_before"),
        "alone",
        *sums,
    )
    place = ["key", "parent", "depth", "bytes_before"]
    merged = {name: (F.min if f is F.min else F.sum)(name).alias(name) for name, (f, _) in sums.items()}
    parted = turns.where("alone is null").groupBy(*place).agg(*merged.values())
    return turns.where("alone").select(*place, *sums).unionAll(parted)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): digest of the comma-joined ids of the conversations that end at each node, in order.

    Ids travel in strings of up to 1,024 neighbouring ids and pass through a running digest, so the number of
    copies of one conversation isn't limited by memory.
    """
    near = ends.groupBy("key", F.shiftright("conv_id", 10).alias("part")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    joined = near.select("key", "part", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for batch in batches:
            for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if key == current:
                    running.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((current, running.hexdigest()))
                current, running = key, sha256(ids.encode())
            if done:
                yield _batch(done, ["key", "ends_sha256"], [pa.binary(), pa.string()])
                done = []
        if current is not None:
            yield _batch([(current, running.hexdigest())], ["key", "ends_sha256"], [pa.binary(), pa.string()])

    return joined.repartition("key").sortWithinPartitions("key", "part").mapInArrow(digest, "key binary, ends_sha256 string")


def _said(role: Column, text: Column) -> Column:
    """Digest of one turn."""
    return F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 8) -> DataFrame:
    """One row per node of the trie of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id (the smallest member) and depth (its number of turns) name a node. parent_conv_id names its parent,
    which is one turn shorter, and is null for the root, the node without turns. n_convs counts members,
    n_children child nodes and n_leaves the nodes without children in the subtree. saved_tokens is what a cache of
    prefixes saves there: for each node of the subtree, the UTF-8 bytes of its last text for every member but
    one. ends_sha256 is the digest of the ids of the conversations that end at the node.

    Turns are ordered by ``turn``, null first; turns of one number by a digest of what they say. A null role or
    text counts as empty, and repeated rows are turns of their own. Rows without a conv_id belong to no
    conversation and are left out. ``conversations`` may list ids (conv_id) so that those without turns
    count as members of the root. Other columns aren't read. Without conversations there are no rows.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix_trie")
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", _said(role, text).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    blocks = write_table(_blocks(rows, block), f"{folder}/blocks")
    undivided = write_table(_undivided(blocks), f"{folder}/undivided")
    ends = blocks.where("last").select("conv_id", F.col("exit").alias("key"), "n_bytes")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = listed.join(ends, "conv_id", "left_anti")
        ends = ends.unionAll(silent.select("conv_id", F.lit(ROOT).alias("key"), F.lit(0).cast("long").alias("n_bytes")))

    owned = write_table(_nodes(blocks, undivided, {"owner": (F.min, "conv_id")}), f"{folder}/owners")
    inner = owned.select(F.col("parent").alias("key")).distinct().withColumn("inner", F.lit(True))
    owners = owned.join(inner, "key", "left").groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("bytes_before").alias("shared"), F.count_if(F.col("inner").isNull()).alias("leaves")
    )
    members = ends.join(owners, "conv_id", "left").select(
        "conv_id", "key", F.coalesce("shared", "n_bytes").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    members = write_table(members, f"{folder}/members")

    sums = {
        "n_convs": (F.count, "conv_id"),
        "first": (F.min, F.struct("conv_id", "shared")),
        "shared": (F.sum, "shared"),
        "n_leaves": (F.sum, "leaves"),
    }
    nodes = _nodes(blocks.join(members.drop("key"), "conv_id"), undivided, sums)
    zero = F.lit(0).cast("long")
    root = members.agg(*(f(c).alias(name) for name, (f, c) in sums.items())).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("key"), F.lit(ROOT).alias("parent"), zero.alias("depth"), zero.alias("bytes_before"), *sums)
    nodes = write_table(nodes.unionAll(root), f"{folder}/nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"))
    found = look_up(nodes, parents, "parent").join(children, "key", "left").join(_digests_of_ends(members), "key", "left")
    return found.select(
        F.col("first.conv_id").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", zero).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
