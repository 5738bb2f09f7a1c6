"""The corpus operators against plain computations on small tables that the tests build.

All texts are made up. Odd rows: nulls, empty and blank texts, very long texts, repeated rows and ids,
and extra columns named like an operator's own.
"""

from __future__ import annotations

import hashlib
import io
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marlin.llm import (
    bpe,
    chat,
    components,
    decontamination,
    jobs,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from marlin.llm.texts import parts_of
from marlin.session import run_dir, write_table

SCHEMA = "doc_id long, text string, fingerprint string, row int, label int"
WORDS = "river stone apple cloud train seven green Éclair house window paper light north ocean table".split()


def some_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [some_text(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += [None, None, "", "  \n ", "one", "x" * 30_000, some_text(rng, 9000), texts[3], texts[3], texts[3] + " end"]
    rows = [(k, t, "clash", k % 3, k % 2) for k, t in enumerate(texts)]
    rows += [rows[5], (6, texts[7], "clash", 0, 0), (None, texts[8], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encoder():
    return bpe.ByteBpe(bpe.load_ranks(bpe.rank_file()))


def test_bpe_equals_tiktoken(encoder):
    import tiktoken

    ranks = {t: k for k, t in enumerate(encoder.tokens)}
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    letters = "aab  \n\t'strelvmd.!1½²ⅧÉé漢字\x1c 😀\r"
    texts = ["", "a" * 20_000, " " * 500, "abc" * 3000, "x\n ", "it's they'll 'S", "the" * 15]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 90))) for _ in range(4000)]
    found = [np.frombuffer(ids, "<u4") for ids in encoder.encode(texts)]
    assert [f.tolist() for f in found] == [other.encode_ordinary(t) for t in texts]
    assert [encoder.decode(f).decode() for f in found] == texts


def test_encoder_merges_distinct_words_once_and_keeps_none(encoder, monkeypatch):
    merged, merge = [], encoder.merge_short
    monkeypatch.setattr(encoder, "merge_short", lambda pieces: merged.extend(pieces) or merge(pieces))
    held = lambda: sum(len(v) for v in vars(encoder).values() if hasattr(v, "__len__"))
    before, words = held(), " ".join(f"qzx{chr(97 + k % 26)}vjw{chr(97 + k // 26)}" for k in range(600))
    assert len(set(encoder.encode([words, f"a  {words}", "", words]))) == 3
    assert held() == before and len(merged) <= 2 * len(set(merged))


def test_parts_of_batches_are_bounded_in_bytes():
    texts = ["abc", None, "de", "x" * 50, "", "é", None]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(rows, pa.string()), "k": range(len(rows))}) for rows in (texts, [])]
    parts = [part.column("text").to_pylist() for part in parts_of(batches, 0, 4)]
    assert parts == [["abc", None], ["de"], ["x" * 50], ["", "é", None]]


def test_texts_are_encoded_in_small_parts(encoder):
    texts = [some_text(random.Random(k), 60_000) for k in range(12)] + [None]
    batch = pa.RecordBatch.from_pydict({"k": range(13), "text": pa.array(texts, pa.string())})
    parts = list(bpe.encoded_parts(iter([batch]), encoder.tokens))
    sizes = [sum(len((t or "").encode()) for t in part.column("text").to_pylist()) for part, _ in parts]
    assert max(sizes) <= 2_000_000 < sum(sizes)
    assert [ids for _, encoded in parts for ids in encoded.to_pylist()] == encoder.encode(texts)


def test_bpe_columns_round_trip(docs, nothing):
    ranks = bpe.rank_file()
    back = bpe.decode_column(bpe.encode_column(docs, ranks), ranks)
    assert back.columns == ["doc_id", "fingerprint", "row", "label", "decoded"]
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.decoded.decode()) for r in back.collect()), key=key) == sorted(
        ((r.doc_id, r.text or "") for r in docs.collect()), key=key
    )
    assert bpe.digests(bpe.encode_column(nothing, ranks), ranks).count() == 0


def test_token_files_give_back_lengths(spark, docs, nothing, encoder):
    folder = run_dir(spark, "test")
    token_counts.write_token_files(docs, folder, bpe.rank_file(), 50256)
    expected = sorted(len(ids) // 4 for ids in encoder.encode([r.text or "" for r in docs.collect()]))
    wide = run_dir(spark, "test")
    token_counts.write_token_files(docs, wide, bpe.rank_file(), 100_000)
    for path, end, block in ((folder, 50256, 7), (folder, 50256, 1 << 20), (wide, 100_000, 1000)):
        rows = token_counts.count_tokens(spark, path, end, block).collect()
        assert sorted(r.n_tokens for r in rows) == expected and all(r.closed for r in rows)
    assert len({(r.file, r.document) for r in rows}) == len(rows)
    empty = run_dir(spark, "test")
    token_counts.write_token_files(nothing, empty, bpe.rank_file(), 50256)
    assert token_counts.count_tokens(spark, empty, 50256).count() == 0


def test_anchor_pairs_equal_all_pairs(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)} | {0}
    for p in list(prints)[:80]:
        for flips in (1, 2, 3):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for threshold in (1, 2):
        found = sorted(tuple(r) for r in simhash.close_pairs(frame, threshold).collect())
        mask = (1 << 64) - 1
        assert found == sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= threshold)


def test_copies_at_anchors_are_not_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(1000).withColumnRenamed("id", "fingerprint"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lists_of_documents_are_not_broadcast(docs, capsys):
    simhash.near_duplicate_groups(docs).explain()
    assert re.findall(r"(\w+Join) ", capsys.readouterr().out)[0] == "SortMergeJoin"
    simhash.drop_near_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (200, 199), (199, 200)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    roots = {r.node: r.root for r in found}
    assert len(roots) == len(found) == 41 + 30 + 2
    assert {roots[k] for k in range(41)} == {0} and {roots[100 + k] for k in range(30)} == {100} and roots[200] == 199


def test_simhash_groups_and_what_stays(docs, nothing):
    def plain(text: str | None) -> str:
        import xxhash

        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in docs.collect() if len(r.text or "") < 20_000]
    groups = simhash.near_duplicate_groups(docs).collect()
    assert len(groups) == docs.count()
    found = {(g.doc_id, g.fingerprint % (1 << 64)) for g in groups}
    assert {(r.doc_id, plain(r.text)) for r in rows} <= found
    same = {g.doc_id: g.component_id for g in groups}
    assert same[67] == same[68] == 3 and same[60] == same[61] == same[62] == same[63] == 60
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g.component_id for g in groups})
    assert simhash.drop_near_duplicates(nothing).count() == 0


def matches_by_hand(words: list[str], items: dict[str, list[str]], width: int, slop: int) -> tuple[int, list[str]]:
    hit, found = set(), set()
    for name, item in items.items():
        size = min(width, len(item))
        for start in range(-len(item) - slop, len(words) + slop) if item else []:
            near = [
                [p for p in range(start + k - slop, start + k + slop + 1) if 0 <= p < len(words) and words[p] == w]
                for k, w in enumerate(item)
            ]
            for k in range(len(item) - size + 1):
                if all(near[k : k + size]):
                    found.add(name)
                    hit |= {p for places in near[k : k + size] for p in places}
    return len(hit), sorted(found)


@pytest.fixture(scope="module")
def leaks(spark):
    rng = random.Random(9)
    items = {str(k): " ".join(rng.choices(WORDS, k=n)) for k, n in enumerate([14, 10, 22, 3, 1, 12])}
    items |= {"none": None, "blank": " .! "}
    texts = [None, "", "the river"]
    for text in items.values():
        words = (text or "").split()
        texts += [f"begin {text} end", " ".join(words[1:12]).upper(), " ".join(words[:4] + ["new"] + words[4:]), " ".join(words[:9])]
    docs = [(k % 25, t) for k, t in enumerate(texts)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(items.items()), "item_id string, text string"),
    )


def low_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_phrases_equal_a_search_by_hand(leaks, nothing):
    docs, benchmark = leaks
    items = {r.item_id: low_words(r.text) for r in benchmark.collect()}
    expected = sorted((r.doc_id, len(low_words(r.text)), *matches_by_hand(low_words(r.text), items, 10, 0)) for r in docs.collect())
    found = decontamination.contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == expected
    assert all(r.contaminated == (r.n_hit > 0) for r in found)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in expected if not r[2])
    none = benchmark.limit(0)
    assert not decontamination.contamination(docs, none).where("contaminated").count()
    assert decontamination.contamination(nothing, benchmark).count() == 0


def test_proximity_matches(leaks):
    docs, benchmark = leaks
    places = decontamination.benchmark_items(benchmark)
    index = decontamination.build_index(docs, places)
    found = decontamination.find_phrases(index, places, slop=1)
    names = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.where("term is null").join(names, "row", "left").select("doc_id", F.coalesce("items", F.array()).alias("found"))
    items = {r.item_id: low_words(r.text) for r in benchmark.collect()}
    expected = sorted((r.doc_id, matches_by_hand(low_words(r.text), items, 10, 1)[1]) for r in docs.collect())
    assert sorted((r.doc_id, r.found) for r in rows.collect()) == expected


def test_archives_round_trip(spark, nothing):
    rng = random.Random(4)
    noise = lambda n: "".join(chr(rng.randint(32, 0x2FF)) for _ in range(n))
    page, magic = noise(3000), "\x1f\x8b\x08" * 400
    rows = [(1, "http://a/ b", page), (2, None, page), (9, "u", page), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short")]
    rows += [(7, "u", noise(400_000)), (8, "u", magic), (None, "u", page), (9, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = run_dir(spark, "test")
    warc.write_archives(pages, folder, "page_id", "url", "html")
    sha = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    expected = [(str(i), sha(t), len((t or "").encode()), "9" if t is page and i in (1, 2) else "None") for i, _, t in rows]
    for size in (501, 10_000, 1 << 25):
        found = warc.read_archives(spark, folder, range_bytes=size).collect()
        number = lambda name: str(name).removeprefix("urn:page:") or "None"
        assert sorted((number(r.record_id), r.payload_digest, r.payload_bytes, number(r.refers_to)) for r in found) == sorted(expected)
        assert all(r.complete and (r.record_type == "revisit") == (r.refers_to is not None) for r in found)
        assert {r.payload.decode() for r in found if r.payload is not None} == {t or "" for *_, t in rows}
    empty = run_dir(spark, "test")
    warc.write_archives(pages.limit(0), empty, "page_id", "url", "html")
    assert warc.read_archives(spark, empty).count() == 0


def test_cut_off_archive():
    """A deliberately damaged archive: the last record ends early."""
    import gzip

    record = lambda body: gzip.compress(f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode())
    data = record("first") + b"junk \x1f\x8b\x08 junk" + record("second") + record("third" * 500)[:-30]
    found = list(warc.scan_range(io.BytesIO(data), 0, len(data)))
    assert [(r["payload"][:4], r["complete"]) for r in found] == [(b"firs", True), (b"seco", True), (b"thir", False)]


def test_chat_round_trip(spark):
    rng = random.Random(3)
    parts = ["<", "|", "\\", "turn", "é", "\n", "<|end|>", "x"]
    rows = [
        (rng.choice([None, 1, 2, 3]), k, rng.choice(["user", "assistant", None, "<|text|>"]), "".join(rng.choices(parts, k=rng.choice([0, 3, 30]))))
        for k in range(300)
    ]
    rows += [(4, 0, "assistant", "<\\|é" * 30_000 + "<"), (4, 1, "user", "|<|"), (5, None, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(turns)
    for conv in formatted.collect():
        own = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda r: r[1] or 0) if c == conv.conv_id]
        assert chat.parse(conv.formatted) == own
        said = [chat.restore(conv.formatted.encode()[a:b]).decode() for a, b in conv.loss_spans]
        assert said == [t for r, t in own if r == "assistant"]
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        row = chat.read_back(formatted).where(F.col("conv_id").eqNullSafe(F.lit(conv.conv_id))).first()
        assert (row.turns_sha256, row.loss_chars, row.n_turns) == (digest, len("".join(said)), len(own))
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_hilbert_curve_steps_to_neighbours(spark):
    cells = spark.range(512).select(*[F.expr(f"cast((id >> {3 * k}) & 7 as int)").alias(f"d{k}") for k in range(3)])
    rows = cells.withColumn("h", sharding.hilbert_index([F.col(c) for c in cells.columns], 3)).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(spark, docs, nothing):
    table = write_table(docs, run_dir(spark, "test"))
    everything = sorted(map(str, docs.collect()))
    for n in (1, 7, 24, 100):
        placed = sharding.write_shards(table, run_dir(spark, "test"), ["fingerprint", "row", "doc_id"], n)
        slots: dict[int, list[int]] = {}
        for r in placed.collect():
            slots.setdefault(r.shard, []).append(r.slot)
        sizes = [len(slots.get(k, [])) for k in range(n)]
        assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(n))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert sorted(map(str, placed.select(*docs.columns).collect())) == everything
    empty = write_table(nothing, run_dir(spark, "test"))
    assert sharding.write_shards(empty, run_dir(spark, "test"), ["row"], 3).count() == 0


def test_shard_files_tell_apart_values_with_a_common_beginning(spark):
    rows = spark.range(4000).select("id", F.format_string("https://example.org/%d", F.col("id") % 4).alias("source"))
    table, path = write_table(rows.repartition(3), run_dir(spark, "test")), run_dir(spark, "test")
    sharding.write_shards(table, path, ["source", "id"], 16)
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(F.count_distinct("source").alias("n"), F.count("*").alias("rows"))
    assert [(r.n, r.rows) for r in files.collect()] == [(1, 250)] * 16


def test_quality_counts_equal_a_count_by_hand():
    model = quality_rules.LineModel(np.zeros(quality_rules.N_FEATURES), np.zeros((2, 2)), np.array([1.0, 0.0]))
    rng = random.Random(8)
    for n in (0, 1, 7, 8, 9, 40, 300):
        text = some_text(rng, n) + ("\n# a <b> $5\n# a <b> $5\n \n" if n % 2 else "")
        if n == 300:
            text += " " + text[:400]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        found = quality_rules.examine(text.encode(), model)
        assert found[:5] == expected
        assert found[5] == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and found[6] == (not found[5])


def labelled_texts(spark, bad_line):
    """Made-up texts, a third of which hold what ``bad_line`` gives."""
    rng = random.Random(6)
    rows = [(k, some_text(rng, 60) + (bad_line(rng) if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bad int").withColumn("good", 1 - F.col("bad"))
    return frame.where("doc_id % 5 > 0"), frame.where("doc_id % 5 = 0")


def accuracy(rows, verdict) -> float:
    return sum(verdict(r) == r.bad for r in rows) / len(rows)


def test_toxicity_of_held_out_texts(spark, docs):
    learned, rest = labelled_texts(spark, lambda rng: " " + " ".join(rng.choices(["blorghead", "snivelwit", "grubface"], k=4)))
    model = toxicity.train(learned, label="bad")
    assert accuracy(toxicity.score(rest, model, ["doc_id", "bad"]).collect(), lambda r: int(r.score >= 0.5)) > 0.95
    assert toxicity.score(docs, model, ["doc_id"]).where("score between 0 and 1").count() == docs.count()
    assert toxicity.drop_toxic(rest, model).columns == rest.columns
    untaught = toxicity.train(learned.limit(0), label="bad")
    assert toxicity.drop_toxic(docs, untaught).count() == docs.count()


def test_line_labels_of_held_out_texts(spark, docs):
    junk = lambda rng: "\n" + "\n".join(" | ".join(rng.choices(["HOME", "LOGIN", "#1", "$$$"], k=12)) for _ in range(12))
    learned, rest = labelled_texts(spark, junk)
    model = quality_rules.train(learned, label="good")
    assert accuracy(quality_rules.assess(rest, model, ["bad"]).collect(), lambda r: int(r.content_share < 0.5)) > 0.95
    assert quality_rules.assess(docs, model, ["doc_id"]).count() == docs.count()
    assert quality_rules.drop_boilerplate(docs, model).columns == docs.columns


def test_quality_scores_without_labels(spark, docs, nothing):
    learned, rest = labelled_texts(spark, lambda rng: " | *** ### " * 30)
    model = quality_model.train(learned)
    assert accuracy(quality_model.score(rest, model, ["bad"]).collect(), lambda r: int(r.score < 0.5)) > 0.9
    assert quality_model.score(docs, quality_model.train(nothing), ["doc_id"]).count() == docs.count()


def test_quality_of_texts_late_in_the_alphabet(spark):
    """Made-up texts: all bad ones and half of the good ones are Greek, the other good ones Latin."""
    rng = random.Random(11)
    greek = "ποτάμι πέτρα μήλο σύννεφο τρένο πράσινο σπίτι παράθυρο χαρτί φως βορράς τραπέζι".split()
    said = lambda words: " ".join(rng.choice(words) + rng.choice(["", "", "", "."]) for _ in range(60))
    rows = [(k, said(greek) + " | *** ### " * 4 if k % 8 == 0 else said(greek if k % 2 else WORDS[:7])) for k in range(1200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = quality_model.score(frame.where("doc_id % 2 = 1"), quality_model.train(frame, texts=200), ["doc_id"]).collect()
    assert sum(r.score >= 0.5 for r in scores) > 0.95 * len(scores)


def test_copies_of_a_toxic_text_count_once(spark):
    """Made-up texts; one toxic text has far more copies than the sample has rows."""
    learned, rest = labelled_texts(spark, lambda rng: " " + " ".join(rng.choices(["blorghead", "snivelwit", "grubface"], k=4)))
    copied = learned.where("bad = 1").orderBy(F.xxhash64("text")).limit(1).drop("doc_id").crossJoin(spark.range(1000, 1500).toDF("doc_id"))
    table = learned.unionByName(copied).persist()
    model = toxicity.train(table, label="bad", toxic_texts=100)
    assert accuracy(toxicity.score(rest, model, ["doc_id", "bad"]).collect(), lambda r: int(r.score >= 0.5)) > 0.95
    folder = run_dir(spark, "test")
    write_table(table.select("doc_id", F.col("bad").alias("toxic")), f"{folder}/labels.parquet")
    found = jobs.labelled(spark, table, folder, "toxic", rows=60).where("toxic = 1")
    assert found.select("text").distinct().count() == found.count() == 60
