"""Chat conversations as training text, with a mask of what the model learns to say.

A turn becomes ``<|turn|>role<|text|>text<|end|>``. Where a text or role itself
holds something like a control string, a backslash goes between ``<`` and
``|`` (and one more where backslashes already stand there), so control strings
never occur inside texts and the original can be restored exactly.

Arrow batches are assembled as columns of bytes: the lengths of all segments
give their offsets, and one scatter copies headers and contents into a single
buffer. Turns are sorted by conversation within each task, so the text of a conversation is a stretch of that
buffer, and the column of results is the buffer with other offsets. A conversation is
written as one row, or as several ``part`` rows once it grows beyond PART_BYTES,
so no task holds a whole long conversation.

Null texts and roles are empty ones. Turns with equal numbers follow each other by role and text, null
numbers come first, and turns without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
PART_BYTES = 8 << 20
#: Segments of at least this many bytes are copied one by one instead of through the scatter index.
LONG = 1 << 16

_PARSED = re.compile(rb"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(rb"<(\\*)\\\|")


def _column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls and the length of each value."""
    column = column.fill_null("")
    if column.offset:
        column = pa.concat_arrays([column.slice(0, 0), column])
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    content = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return content, np.diff(offsets).astype(np.int64)


def _escapes(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions in front of which a backslash goes: each | after < and any backslashes of the same value."""
    bars = np.flatnonzero(content == ord("|"))
    if not len(bars):
        return bars
    plain = np.flatnonzero(content != ord("\\"))
    before = np.searchsorted(plain, bars) - 1  # the last byte before the bar that is no backslash
    at = plain[np.maximum(before, 0)]
    same = np.searchsorted(starts, at, "right") == np.searchsorted(starts, bars, "right")
    return bars[(before >= 0) & same & (content[at] == ord("<"))]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The formatted turns in one buffer, the end of each, and where its text starts and ends there."""
    n = len(texts)
    fixed = {0: TURN, 2: TEXT, 4: END}
    sizes = np.zeros((n, 5), np.int64)
    for k, mark in fixed.items():
        sizes[:, k] = len(mark)
    contents = {}
    for k, column in ((1, roles), (3, texts)):
        content, lengths = _column_bytes(column)
        starts = np.cumsum(lengths) - lengths
        extra = _escapes(content, starts)
        owner = np.searchsorted(starts, extra, "right") - 1
        sizes[:, k] = lengths + np.bincount(owner, minlength=n)
        contents[k] = content, lengths, starts, extra
    ends = np.cumsum(sizes.ravel()).reshape(n, 5)
    begins = ends - sizes
    out = np.full(int(ends[-1, 4]) if n else 0, ord("\\"), np.uint8)
    for k, mark in fixed.items():
        out[begins[:, k, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    for k, (content, lengths, starts, extra) in contents.items():
        # a byte moves by the start of its segment and the backslashes put in before it
        shift = begins[:, k] - starts - np.searchsorted(extra, starts)
        short = lengths < LONG
        index = np.repeat(np.where(short, shift, 0), np.where(short, lengths, 0))
        source = np.flatnonzero(np.repeat(short, lengths)) if not short.all() else np.arange(len(content))
        index += source
        if len(extra):
            index += np.searchsorted(extra, source, "right")
        out[index] = content[source]
        for row in np.flatnonzero(~short):
            a, b = starts[row], starts[row] + lengths[row]
            cuts = [a, *extra[(extra >= a) & (extra < b)], b]
            for j, (x, y) in enumerate(zip(cuts, cuts[1:])):
                to = begins[row, k] + x - a + j
                out[to : to + y - x] = content[x:y]
    return out, ends[:, 4], begins[:, 3], ends[:, 3]


FORMATTED = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("n_turns", T.LongType()),
        T.StructField("formatted", T.StringType()),
        T.StructField("loss_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    ]
)


def format_conversations(
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Formatted text of each conversation: conv_id, part, n_turns, formatted, loss_spans.

    loss_spans lists [first, end) byte offsets in ``formatted`` of the texts of ``learned_role``. Parts of a
    conversation follow each other in one task.
    """
    rows = turns.select(
        turns[conv_id].alias("conv_id"), turns[turn].alias("turn"), turns[role].alias("role"), turns[text].alias("text")
    )
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = T.StructType([T.StructField("conv_id", rows.schema["conv_id"].dataType), *FORMATTED])

    def batches(source):
        held, written = [], 0  # turns that may go on in the next batch, and how many parts their conversation already has
        for batch in chain(source, [None]):
            given = held if batch is None else [*held, batch]
            if not sum(map(len, given)):
                continue
            turns = pa.Table.from_batches(given).combine_chunks()
            keys, _, roles, texts = (c.chunk(0) for c in turns.columns)
            out, ends, text_from, text_to = assemble(roles, texts)
            begins = np.r_[0, ends]
            codes = keys.dictionary_encode("encode").indices.to_numpy()
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            whose = np.searchsorted(first, np.arange(len(codes)), "right") - 1
            block = (begins[:-1] - begins[first][whose]) // PART_BYTES
            starts = np.flatnonzero((np.diff(whose, prepend=-1) != 0) | (np.diff(block, prepend=0) != 0))
            part = np.arange(len(starts)) - np.searchsorted(starts, first)[whose[starts]] + written * (whose[starts] == 0)
            n, held = len(starts), []
            if batch is not None:
                n, written = n - 1, part[-1]
                held = turns.slice(starts[n]).to_batches()
            if not n:
                continue
            edges = np.r_[starts, len(codes)][: n + 1]
            bounds = begins[edges]
            learned = np.flatnonzero(pc.equal(roles, learned_role).fill_null(False).to_numpy(zero_copy_only=False))
            learned = learned[learned < edges[-1]]
            at = bounds[np.searchsorted(edges, learned, "right") - 1]
            spans = np.stack([text_from[learned] - at, text_to[learned] - at], 1).ravel()
            pairs = pa.ListArray.from_arrays(np.arange(0, len(spans) + 1, 2, dtype=np.int32), spans)
            columns = [
                keys.take(pa.array(edges[:-1])),
                pa.array(part[:n]),
                pa.array(np.diff(edges)),
                pa.StringArray.from_buffers(n, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)),
                pa.ListArray.from_arrays(np.searchsorted(learned, edges).astype(np.int32), pairs),
            ]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(f.dataType) for f in schema]
    names = schema.names
    return rows.mapInArrow(batches, schema)


def restore(piece: bytes) -> bytes:
    """The original of an escaped text or role."""
    return _ESCAPED.sub(rb"<\1|", piece)


def parse(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation or part."""
    return [(restore(r).decode(), restore(t).decode()) for r, t in _PARSED.findall(formatted.encode())]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, one row per conversation.

    ``formatted`` is the result of ``format_conversations``, whose parts come in order. Columns: conv_id,
    n_turns, turns_sha256 (of role, newline, text, newline for each turn), loss_chars and loss_sha256
    (characters of the original text under the loss mask, and its digest), formatted_chars.
    """
    schema = T.StructType(
        [
            formatted.schema["conv_id"],
            T.StructField("n_turns", T.LongType()),
            T.StructField("turns_sha256", T.StringType()),
            T.StructField("loss_chars", T.LongType()),
            T.StructField("loss_sha256", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
        ]
    )

    def batches(source):
        state = None  # conv_id, turns, digest of turns, loss characters, digest of loss, characters
        row = lambda: dict(zip(schema.names, [*state[:2], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]))
        for batch in source:
            out = []
            for part in batch.to_pylist():
                if state is None or part["part"] == 0:
                    if state is not None:
                        out.append(row())
                    state = [part["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = part["formatted"].encode()
                for role, said in parse(part["formatted"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for first, end in part["loss_spans"]:
                    said = restore(text[first:end])
                    state[3] += len(said.decode())
                    state[4].update(said)
                state[5] += len(part["formatted"])
            if out:
                yield pa.RecordBatch.from_pylist(out, arrow)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return formatted.mapInArrow(batches, schema)
