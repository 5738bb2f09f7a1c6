"""Exact duplicates against grouping in plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marlin.llm import exact_dedup, hot_keys
from marlin.session import run_dir, write_table

ASCII_LOWER = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
TEXTS = ["One text", "one TEXT", "École", "école", None, "", "  ", "x" * 50_000, "X" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "clash", k) for k in range(90)]
    rows += [(100 + k, "very common", "clash", k) for k in range(300)]
    rows += [(200, "very common", "clash", 0), (None, "very common", None, 1), (None, "without an id", None, 1), (None, "without an id", None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row int").repartition(40).persist()


@pytest.mark.parametrize("largest,fan_in", [(True, 2), (False, 3), (False, 64)])
def test_groups_equal_plain_grouping(docs, largest, fan_in):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(ASCII_LOWER)].append(r.doc_id)
    expected = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, digest, keep, len(ids)) for i in ids]
    found = exact_dedup.duplicate_groups(docs, largest=largest, fan_in=fan_in).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.digest.hex(), r.keep_id, r.group_size) for r in found) == order(expected)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_keeps_one_whole_row_of_each_group(docs):
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").translate(ASCII_LOWER) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({(r.text or "").translate(ASCII_LOWER) for r in docs.collect()})


def test_empty_table(docs):
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def test_merging_sorts_runs(spark, docs):
    runs = docs.select(F.spark_partition_id().alias("run"), F.unhex(F.sha2("text", 256)).alias("digest"), F.struct("doc_id").alias("best"))
    plan = runs.groupBy("run", "digest").agg(F.min("best"))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan


def test_lookup_gives_frequent_and_rare_keys_the_same_entries(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("k"))
    table = spark.range(0, 5000, 2).unionAll(spark.range(7, 8)).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    folder = run_dir(spark, "test")
    rows, table = write_table(rows, f"{folder}/rows"), write_table(table, f"{folder}/table")
    found = hot_keys.look_up(rows, table, "k").select("id", "k", "v").collect()
    assert len(found) == 5000
    assert all(r.v == (r.k * 10 if r.k == 7 or r.k % 2 == 0 else None) for r in found)
