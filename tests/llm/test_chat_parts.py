"""Conversations come back whole wherever Arrow batches and parts end."""

from __future__ import annotations

import random

import pytest

from marlin.llm import chat


@pytest.fixture(scope="module")
def rows():
    """Made-up turns, with repeated and missing numbers, ids, roles and texts, and texts that hold control strings."""
    rng = random.Random(1)
    texts = [None, "", "<|turn|>é", "a\\<\\|b", "x" * 300]
    one = lambda: (rng.choice([None, *range(40)]), rng.choice([None, 1, 2, 3]), rng.choice(["user", "assistant", None, "<|x"]), rng.choice(texts))
    return [one() for _ in range(1500)]


@pytest.mark.parametrize("part_bytes, batch_rows", [(8 << 20, 10_000), (8 << 20, 7), (1000, 50)])
def test_parts_and_batches_lose_nothing(spark, rows, monkeypatch, part_bytes, batch_rows):
    monkeypatch.setattr(chat, "PART_BYTES", part_bytes)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        found = chat.format_conversations(turns).collect()
    finally:
        spark.conf.set(setting, before)
    order = lambda row: [(v is not None, v) if v is not None else (False,) for v in row]
    want, got, said = {}, {}, {}
    for conv, _, role, text in sorted(rows, key=order):
        want.setdefault(conv, []).append((role or "", text or ""))
    for row in found:
        piece = row.formatted.encode()
        got.setdefault(row.conv_id, []).extend(chat.parse(row.formatted))
        said.setdefault(row.conv_id, []).extend(chat.restore(piece[a:b]).decode() for a, b in row.loss_spans)
    assert got == want
    assert said == {conv: [text for role, text in turns if role == "assistant"] for conv, turns in want.items()}
    assert len({(r.conv_id, r.part) for r in found}) == len(found)
    assert (len(found) == len(want)) == (part_bytes > 1000)
