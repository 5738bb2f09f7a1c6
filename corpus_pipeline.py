"""The path of a text corpus from raw documents to token ids.

Each stage is a function of (spark, docs, sf_dir) that works on all documents
its predecessor kept. ``run`` applies them in order and writes the result of each as
Parquet, which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marlin.llm import bpe, decontamination, quality_rules, simhash, toxicity
from marlin.llm.jobs import labelled
from marlin.session import run_dir, write_table
from marlin.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones, doesn't reject."""
    source = read_table(spark, sf_dir, "documents")
    return toxicity.drop_toxic(docs, toxicity.train(labelled(spark, source, sf_dir, "toxic")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and mostly content lines."""
    source = read_table(spark, sf_dir, "documents")
    return quality_rules.drop_boilerplate(docs, quality_rules.train(labelled(spark, source, sf_dir, "quality")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of ten words with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return bpe.encode_column(docs, bpe.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
