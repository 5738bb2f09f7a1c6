"""Byte-level BPE encoding and decoding of text columns.

Every pre-token is merged with a queue of ranks: one bucket per merge rank
holds the positions of a linked list of tokens where a pair of that rank
starts, and a two-level bitmap of the filled buckets gives the next rank by
find-first-set. Entries whose pair has changed meanwhile are skipped when they
surface, so a pre-token of n bytes costs O(n log n) however long it is.

Null texts count as empty and give an empty list of ids. Repeated rows stay and get equal ids. A column of
the input that has the name of a new one is replaced by it.

Texts are encoded in parts of PART_BYTES. Arrow cuts them into stretches at blanks and numbers the distinct ones,
only these are split into pre-tokens, and only distinct pre-tokens are merged. Nothing but the vocabulary is kept from
one part to the next, so memory doesn't grow with the number of different words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marlin.llm.texts import parts_of

#: Splits a text into the pre-tokens that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most bytes of text that are encoded at once, unless one text is longer; the work on them takes many times their size.
PART_BYTES = 2_000_000

_BLANK_BEFORE_SPACE = regex.compile(r"\s ")
_STRETCH = regex.compile(r"\s*\S+|\s+")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class RankQueue:
    """Buckets of text positions (or of arrays of them) by merge rank, and a two-level bitmap of the filled ones."""

    def __init__(self):
        self.buckets: dict[int, list] = {}
        self.leaves: dict[int, int] = {}
        self.filled = 0  # bit k is set while leaves[k], the bitmap of ranks 256 k to 256 k + 255, isn't zero

    def put(self, rank: int, positions: list) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            bucket += positions
            return
        self.buckets[rank] = positions
        leaf = rank >> 8
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.filled |= 1 << leaf

    def take(self) -> tuple[int, list]:
        """The lowest rank and its positions, which leave the queue."""
        leaf = (self.filled & -self.filled).bit_length() - 1
        bits = self.leaves[leaf]
        rank = (leaf << 8) + (bits & -bits).bit_length() - 1
        self.leaves[leaf] = bits = bits & (bits - 1)
        if not bits:
            self.filled &= self.filled - 1
        return rank, self.buckets.pop(rank)


@lru_cache(maxsize=1)
def merge_table(tokens: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of two tokens that can merge (left id * 2^32 + right id) and the rank of the result."""
    ranks, found = {token: rank for rank, token in enumerate(tokens) if token}, []
    for rank, token in enumerate(tokens):
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                found.append((left << 32 | right, rank))
    keys, merged = np.array(sorted(found), np.int64).reshape(-1, 2).T
    return np.append(keys, 1 << 62), np.append(merged, -1)


def _joined(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbours in a large_binary array without nulls put together: each new value stops where ``ends`` tells."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[np.append(0, ends)] if len(values) else np.zeros(len(ends) + 1, np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), data or pa.py_buffer(b"")])


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    #: Pre-tokens of more bytes have a queue of their own; the others share one.
    LONG = 64

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.lengths = np.array([len(token) for token in tokens])
        self.findall = regex.compile(pattern).findall

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one pre-token: the pair of lowest rank merges first, the leftmost one among equals."""
        ranks, lengths, n = self.ranks, self.lengths.tolist(), len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = RankQueue()
        for at in range(n - 1):
            rank = ranks.get(piece[at : at + 2])
            if rank is not None:
                queue.put(rank, [at])
        while queue.filled:
            rank, bucket = queue.take()
            heapify(bucket)
            while bucket:
                at = heappop(bucket)
                middle, stop = end[at], at + lengths[rank]
                if not 0 < middle < n or end[middle] != stop:
                    continue  # one of the two tokens has merged with another
                end[at], end[middle] = stop, 0
                lower = False
                if stop < n:
                    before[stop] = at
                for left, right in ((at, end[stop] if stop < n else 0), (before[at], stop)):
                    new = ranks.get(piece[left:right]) if left >= 0 and right else None
                    if new == rank:
                        heappush(bucket, left)
                    elif new is not None:
                        queue.put(new, [left])
                        lower |= new < rank
                if lower and bucket:
                    queue.put(rank, bucket)
                    break
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : end[at]]])
            at = end[at]
        return np.array(ids, "<u4").tobytes()

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of many pre-tokens, which lie one after the other in one linked list and share one queue.

        In each step all positions of the lowest rank merge at once, but only the leftmost of each
        pre-token, as a merge there can make a pair of an even lower rank.
        """
        text = np.frombuffer(b"".join(pieces), np.uint8)
        n, sizes = len(text), np.array([len(p) for p in pieces])
        number = np.int32 if n < 1 << 30 else np.int64
        keys, merged = merge_table(tuple(self.tokens))
        owner = np.repeat(np.arange(len(pieces) + 1, dtype=number), np.append(sizes, 1))
        token = np.append(np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)[text], np.int32(0))
        end, before = np.arange(1, n + 2, dtype=number), np.arange(-1, n, dtype=number)
        alive = np.ones(n + 1, bool)
        queue = RankQueue()

        def find(left: np.ndarray, right: np.ndarray) -> None:
            """Queue the pairs that can merge; before[0] is -1, the position of the end mark."""
            same = owner[left] == owner[right]
            left, right = left[same], right[same]
            wanted = token[left].astype(np.int64) << 32 | token[right]
            at = np.searchsorted(keys, wanted)
            there = keys[at] == wanted
            found, left = merged[at[there]], left[there]
            if not len(found):
                return
            order = np.argsort(found, kind="stable")
            found, left = found[order], left[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for rank, a, b in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
                queue.put(rank, [left[a:b]])

        find(before[1:n], end[: n - 1])
        while queue.filled:
            rank, bucket = queue.take()
            at = np.concatenate(bucket)
            stop = at + self.lengths[rank]
            middle = end[at]
            at = at[alive[at] & (middle < stop) & (end[middle] == stop)]
            if len(at) > 1:
                at.sort()
                owners = owner[at]
                later = np.flatnonzero(owners[1:] == owners[:-1]) + 1
                if len(later):
                    queue.put(rank, [at[later]])
                    at = np.delete(at, later)
            if not len(at):
                continue
            stop = at + self.lengths[rank]
            alive[end[at]] = False
            token[at], end[at], before[stop] = rank, stop, at
            find(np.concatenate((at, before[at])), np.concatenate((stop, at)))
        left = alive[:n]
        ids = token[:n][left].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner[:n][left], minlength=len(pieces))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pre-tokens."""
        whole = list(map(self.ranks.get, pieces))
        short = [p for p, rank in zip(pieces, whole) if rank is None and len(p) <= self.LONG]
        merged = iter(self.merge_short(short) if short else [])
        return [
            rank.to_bytes(4, "little") if rank is not None else self.merge_long(p) if len(p) > self.LONG else next(merged)
            for p, rank in zip(pieces, whole)
        ]

    def _encode_stretches(self, stretches: list[str]) -> pa.Array:
        """Ids of distinct stretches of text.

        Those that begin with one space and end visibly are split into pre-tokens in one go, as none spans two of them.
        """
        chained = [len(s) > 1 and s[0] == " " and not s[1].isspace() and not s[-1].isspace() for s in stretches]
        chain = [s for s, c in zip(stretches, chained) if c]
        pieces = self.findall("".join(chain))
        stops = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        ends = [np.searchsorted(stops, np.cumsum(np.fromiter(map(len, chain), np.int64, len(chain)))) + 1]
        others = [self.findall(s) for s, c in zip(stretches, chained) if not c]
        ends.append(len(pieces) + np.cumsum([len(o) for o in others], dtype=np.int64))
        for other in others:
            pieces += other
        distinct = pa.array(pieces, pa.large_string()).dictionary_encode()
        ids = pa.array(self._merge(distinct.dictionary.cast(pa.large_binary()).to_pylist()), pa.large_binary())
        order = np.argsort(~np.array(chained, bool), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return _joined(ids.take(distinct.indices), np.concatenate(ends)).take(pa.array(place))

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Ids of a string array (null: empty), as a large_binary array of little-endian unsigned 32-bit integers.

        No pre-token spans a change from visible to blank characters, so texts are cut there into stretches.
        """
        texts = pc.fill_null(texts, "")
        spaced = np.array([_BLANK_BEFORE_SPACE.search(t) is not None for t in texts.to_pylist()], bool)
        if spaced.any():
            cut = [_STRETCH.findall(t) for t in texts.filter(pa.array(spaced)).to_pylist()]
            found = pa.array([s for stretches in cut for s in stretches], pa.large_string()).dictionary_encode()
            ids = self._encode_stretches(found.dictionary.to_pylist()).take(found.indices)
            ids = _joined(ids, np.cumsum([len(stretches) for stretches in cut]))
            plain = texts.filter(pa.array(~spaced))
            both = pa.concat_arrays([self.encode_array(plain), ids]) if len(plain) else ids
            place = np.empty(len(texts), np.int64)
            place[np.argsort(spaced, kind="stable")] = np.arange(len(texts))
            return both.take(pa.array(place))
        cut = pc.split_pattern(texts.cast(pa.large_string()), " ")
        ends, words = np.cumsum(pc.list_value_length(cut).to_numpy()), cut.flatten()
        starts = np.append(0, ends)[:-1]
        first, later = words.take(pa.array(starts)).dictionary_encode(), words.dictionary_encode()
        stretches = [*map(" ".__add__, later.dictionary.to_pylist()), *first.dictionary.to_pylist()]
        at = later.indices.to_numpy().copy()
        at[starts] = first.indices.to_numpy() + len(later.dictionary)
        return _joined(self._encode_stretches(stretches).take(pa.array(at)), ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.encode_array(pa.array(texts, pa.string())).to_pylist()

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a row of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encoded_parts(source: Iterator[pa.RecordBatch], tokens: list[bytes]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of record batches, each with the ids of its last column.

    Python workers outlive their tasks, so memory that Arrow keeps for later is given back after each slice.
    """
    bpe = ByteBpe(tokens)
    for part in parts_of(source, most=PART_BYTES):
        yield part, bpe.encode_array(part.column(part.num_columns - 1))
        pa.default_memory_pool().release_unused()


def flat_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all encoded texts in one array, and the bounds of the texts in it."""
    _, offsets, data = encoded.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(encoded) + 1, 8 * encoded.offset) // 4
    return np.frombuffer(data or b"", "<u4")[: bounds[-1]], bounds


def ids_column(encoded: pa.Array) -> pa.Array:
    """Encoded texts as an Arrow column of integer lists, sharing their buffer."""
    ids, bounds = flat_ids(encoded)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view("<i4")))


def encode_column(
    docs: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """``keep`` columns of ``docs`` (all but ``text`` by default) and the ids of ``text`` as array<int>.

    ``ranks`` is the path of a rank file. An existing column named ``ids`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in (text, ids)]
    tokens = load_ranks(ranks)

    def batches(source):
        for part, encoded in encoded_parts(source, tokens):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids_column(encoded)], [*keep, ids])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(ids, T.ArrayType(T.IntegerType(), False))])
    return docs.select(*keep, docs[text].cast("string").alias("__text")).mapInArrow(batches, schema)


def decode_column(frame: DataFrame, ranks: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``frame`` with the bytes that column ``ids`` stands for, in place of that column; null ids give no bytes."""
    keep = [c for c in frame.columns if c not in (ids, decoded)]
    tokens = load_ranks(ranks)

    def batches(source):
        bpe = ByteBpe(tokens)
        for batch in source:
            rows = batch.column(batch.num_columns - 1)
            out = [bpe.decode(row.values.to_numpy()) if row.is_valid else b"" for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, pa.binary())], [*keep, decoded])

    schema = T.StructType([*(frame.schema[c] for c in keep), T.StructField(decoded, T.BinaryType())])
    return frame.select(*keep, frame[ids].alias("__ids")).mapInArrow(batches, schema)


def digests(frame: DataFrame, ranks: str, ids: str = "token_ids") -> DataFrame:
    """``frame`` with n_tokens and SHA-256 digests in place of column ``ids``.

    ids_sha256 is of the ids as little-endian unsigned 32-bit integers, decoded_sha256 of the bytes they stand for.
    """
    made = ["n_tokens", "ids_sha256", "decoded_sha256"]
    keep = [c for c in frame.columns if c not in (ids, *made)]
    tokens = load_ranks(ranks)

    def batches(source):
        bpe = ByteBpe(tokens)
        for batch in source:
            rows = [row.values.to_numpy() if row.is_valid else np.empty(0, "<i4") for row in batch.column(batch.num_columns - 1)]
            columns = (
                pa.array([len(r) for r in rows], pa.int64()),
                pa.array([sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows], pa.string()),
                pa.array([sha256(bpe.decode(r)).hexdigest() for r in rows], pa.string()),
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*keep, *made])

    fields = [T.StructField("n_tokens", T.LongType()), *(T.StructField(c, T.StringType()) for c in made[1:])]
    schema = T.StructType([*(frame.schema[c] for c in keep), *fields])
    return frame.select(*keep, frame[ids].alias("__ids")).mapInArrow(batches, schema)
