"""Differences between sources against plain integer arithmetic; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from marlin.llm import source_divergence
from marlin.llm.exact_dedup import LOWER, UPPER

SCHEMA = "text string, lang string, source string, term int, rank string"


def plain_audit(rows, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(UPPER, LOWER))))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(found.keys())
    out = set()
    for lang, having in documents.items():
        kept = [t for t, n in having.items() if n >= 3]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return [1 + 10**9 * (c[t] + 1) // total for t in kept]

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            parts = {"pair": [(sum((a - b) ** 2 // b for a, b in zip(p[s], p[o])), o) for o in sources if o != s]}
            parts["term"] = [((a - b) ** 2 // b, t) for t, a, b in zip(kept, p[s], q) if sources[s][t] and a > b]
            for part, found in parts.items():
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                found = found[:top] if part == "term" else found
                out |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["River", "river,", "(stone)", "Éclair", "éclair", "a-b-a", "12x", "naïve x", "don't", "w"] + [f"rare{k}." for k in range(60)]
    rows = [
        (rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randint(0, 30))), rng.choice("xy"), rng.choice(["s", "t", "u", None]), 1, "r")
        for _ in range(150)
    ]
    # two documents with many forms of one word, and three with one form each
    rows += [('only "only" only, only;', "z", "s", 0, ""), ("only. (only) only!", "z", "t", 0, ""), ("thrice", "z", "s", 0, "")]
    rows += [("'thrice'", "z", "s", 0, ""), ("thrice?", "z", "s", 0, ""), ("alone", "v", "s", 0, ""), ("single", "v", "t", 0, "")]
    return rows + [(None, None, None, None, None), ("", "x", "empty", 0, ""), ("Stone " * 20_000, "y", "s", 0, "")] + [rows[0]] * 3


@pytest.mark.parametrize("top", [200, 3])
def test_equals_plain_arithmetic(spark, rows, top):
    found = [tuple(r) for r in source_divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(4), top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_audit(rows, top)


def test_counting_in_several_passes(rows, monkeypatch):
    texts, langs, sources = ([r[k] or "" for r in rows] for k in range(3))
    batch = pa.RecordBatch.from_pydict({"lang": langs, "source": sources, "text": texts, "row": list(range(len(rows)))})
    expected = Counter()
    for text, *group in zip(texts, langs, sources):
        expected.update((*group, chunk) for chunk in text.encode().split())
    monkeypatch.setattr(source_divergence, "PASS_BYTES", 500)
    parts = list(source_divergence._count_chunks([batch]))
    found = Counter()
    for r in (r for part in parts for r in part.to_pylist()):
        found[r["lang"], r["source"], r["chunk"]] += r["n"]
    assert len(parts) > 5 and found == expected


def test_empty_table(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_are_plain_values():
    columns = {"n": pa.array([1, 2]), "many": pa.array([True, False]), "lang": pa.array(["é", ""]), "term": pa.array([b"\xff", b""])}
    rows = list(source_divergence._rows(pa.RecordBatch.from_pydict(columns)))
    assert rows == [(1, True, "é", b"\xff"), (2, False, "", b"")] and [type(v) for v in rows[0]] == [int, bool, str, bytes]
