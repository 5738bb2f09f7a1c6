"""Named jobs of the text corpus: each applies one operator to its whole table.

Every job takes the session and the folder of the corpus tables
(``{folder}/{table}.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.llm import (
    bpe,
    decontamination,
    exact_dedup,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
    warc,
)
from marlin.session import run_dir
from marlin.sources.tables import read_table

#: Follows each document in flat token files; the first id that the vocabulary leaves free.
END_OF_DOCUMENT = 50256

N_SHARDS = 24


def archive_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all crawled pages as WARC files and list the records that the archives hold."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder, "page_id", "url", "html")
    records = warc.read_archives(spark, folder, payload=False)
    return records.select(
        warc.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_number(F.col("refers_to")).alias("refers_to"),
        "target_uri",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark in windows of ten words."""
    found = decontamination.contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def labelled(spark: SparkSession, docs: DataFrame, sf_dir: str, label: str, rows: int = 5000) -> DataFrame:
    """Texts with a label: up to ``rows`` different ones for each of its values 0 and 1, chosen by a hash of their ids.

    Leaves out the fifth of documents that is held out to measure accuracy. Copies of a text are found by
    its hash and count once. The chosen ids are few, so they are sent to the documents and no text is shuffled.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", label).where(~held_out(F.col("doc_id")))
    hashes = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(labels, "doc_id")
    different = hashes.groupBy(label, "text_hash").agg(F.min("doc_id").alias("doc_id")).select("doc_id", label)
    pick = lambda value: different.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(pick(0).unionAll(pick(1))), "doc_id")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that learns from the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(labelled(spark, docs, sf_dir, "toxic"))
    scores = toxicity.score(docs, model, ["doc_id"])
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards, with neighbours alike in language, source and length, and list what the shards hold."""
    docs = read_table(spark, sf_dir, "documents")
    written = sharding.write_shards(docs, run_dir(spark, "shards"), ["lang", "source", "n_chars"], N_SHARDS)
    text = F.coalesce(F.col("text"), F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition for every document, and whether it stays in the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return quality_rules.assess(docs, quality_rules.train(labelled(spark, docs, sf_dir, "quality")), ["doc_id"])


def token_file_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as flat token files and recover the length of each document from them."""
    folder = run_dir(spark, "tokens")
    token_counts.write_token_files(read_table(spark, sf_dir, "documents"), folder, bpe.rank_file(), END_OF_DOCUMENT)
    return token_counts.count_tokens(spark, folder, END_OF_DOCUMENT)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document by a scorer that learned from heuristic labellers alone."""
    docs = read_table(spark, sf_dir, "documents")
    scores = quality_model.score(docs, quality_model.train(docs), ["doc_id"])
    return scores.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs, ranks = read_table(spark, sf_dir, "documents"), bpe.rank_file()
    encoded = bpe.encode_column(docs.select("doc_id", "text"), ranks)
    return bpe.digests(encoded, ranks)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the newest one of the same text, which alone stays; letter case from A to Z doesn't count."""
    groups = exact_dedup.duplicate_groups(read_table(spark, sf_dir, "documents"), largest=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the words of each source are from those of the others, and the terms that mark it within its language."""
    return source_divergence.audit(read_table(spark, sf_dir, "documents"))
