"""Benchmark decontamination with a positional inverted index of the training documents.

``build_index`` stores the postings (document row, word position) of every
benchmark word. Like a search engine's index it is spread by document: each
task writes the posting lists of its own documents in order of term, so
building it shuffles nothing and the list of a very frequent word has parts in
every file. ``find_phrases`` intersects lists after taking the words' places in
the benchmark item off the positions, beginning with the two rarest words of
each window; only alignments that both support are checked word by word.

All steps are DataFrame operations. Null and empty texts have no words.
Repeated rows are separate documents, also when they share an id.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlin.llm.sizes import broadcast_up_to
from marlin.session import run_dir, write_table

#: What lies between words once A-Z are in lower case; all other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Most rows that are sent to every executor: benchmark words, word pairs and document numbers.
BROADCAST_ROWS = 1_000_000


def _pieces(text: Column) -> Column:
    """Words of a text with A-Z in lower case; the first and last element can be empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(lower), SEPARATORS)


def benchmark_items(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item, item_id, at, term, word): each word of each item with its place; equal words share a term number."""
    folder = run_dir(benchmark.sparkSession, "decontamination")
    words = F.filter(_pieces(benchmark[text]), lambda w: w != "")
    name = F.coalesce(benchmark[item_id].cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(F.monotonically_increasing_id().alias("item"), name, words.alias("words"))
    items = write_table(items.select("item", "item_id", F.posexplode("words").alias("at", "word")), f"{folder}/items")
    terms = items.select("word").distinct().coalesce(1).select("word", F.monotonically_increasing_id().cast("int").alias("term"))
    return items.join(write_table(terms, f"{folder}/terms"), "word")


def build_index(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (row, term, pos) of the words of ``items`` in ``docs``, as a written table in order of term.

    One more posting per document has no term: it holds doc_id, text_key (xxhash64 of the text) and, as
    pos, the number of words.
    """
    pieces = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[doc_id].alias("doc_id"),
        F.xxhash64(docs[text]).alias("text_key"),
        _pieces(docs[text]).alias("pieces"),
    )
    empty = lambda at: (F.element_at("pieces", at) == "").cast("int")
    n_words = F.size("pieces") - F.greatest(empty(1) + empty(-1) - (F.size("pieces") == 1).cast("int") * empty(1), F.lit(0))
    end = F.array(F.lit(None).cast("string"))
    postings = pieces.withColumn("n_words", n_words).select(
        "row", "doc_id", "text_key", "n_words", F.posexplode(F.concat("pieces", end)).alias("pos", "word")
    )
    terms = broadcast_up_to(items.select("word", "term").distinct(), BROADCAST_ROWS)
    at_end = F.col("word").isNull()
    kept = postings.join(terms, "word", "left").where(at_end | F.col("term").isNotNull())
    columns = kept.select(
        "term",
        "row",
        F.when(at_end, F.col("n_words")).otherwise(F.col("pos")).alias("pos"),
        F.when(at_end, F.col("doc_id")).alias("doc_id"),
        F.when(at_end, F.col("text_key")).alias("text_key"),
    )
    folder = run_dir(docs.sparkSession, "decontamination")
    return write_table(columns.sortWithinPartitions("term", "row", "pos"), f"{folder}/index")


def _rarest_pairs(index: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """(item, side, term, at, pair): the two words of each window that the documents have least often."""
    counts = index.where("term is not null").groupBy("term").agg(F.count("*").alias("n"))
    places = items.join(counts, "term", "left").groupBy("item").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("p")
    )
    by_count = lambda start: F.array_sort(
        F.transform(F.slice("p", start + 1, width), lambda x: F.struct(x["n"], x["at"], x["term"]))
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("p") - width, F.lit(0)))
    windows = places.select("item", F.explode(F.transform(starts, by_count)).alias("w")).where("w[0].n > 0")
    second = F.coalesce(F.get("w", F.lit(1)), F.col("w")[0])
    pairs = windows.select("item", F.col("w")[0].alias("one"), second.alias("two")).distinct()
    sides = F.array(F.struct(F.lit(1).alias("side"), "one"), F.struct(F.lit(2).alias("side"), F.col("two").alias("one")))
    return pairs.select("item", F.struct("one.at", "two.at").alias("pair"), F.explode(sides).alias("s")).select(
        "item", F.xxhash64("pair").alias("pair"), "s.side", "s.one.at", "s.one.term"
    )


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """(row, item, item_id, first, last): stretches of documents that hold windows of benchmark items.

    A window is ``width`` consecutive words of an item, or the whole of a shorter one. With ``slop`` 0 its
    words must follow each other in the document (phrase match). Otherwise there must be a start for which
    each word lies at most ``slop`` positions from its place (proximity match). Windows that overlap at one
    start make one stretch, from position ``first`` to ``last``.
    """
    spark, folder = index.sparkSession, run_dir(index.sparkSession, "decontamination")
    postings = index.where("term is not null").select("term", "row", "pos")
    shifts = F.explode(F.sequence(F.lit(-slop), F.lit(slop))) if slop else F.lit(0)
    pairs = broadcast_up_to(write_table(_rarest_pairs(index, items, width), f"{folder}/pairs"), BROADCAST_ROWS)
    starts = postings.join(pairs, "term").select("row", "item", "pair", "side", (F.col("pos") - F.col("at")).alias("start"), shifts.alias("shift"))
    both = (
        starts.groupBy("row", "item", "pair", (F.col("start") + F.col("shift")).alias("start"))
        .agg(F.bit_or("side").alias("sides"))
        .where("sides = 3")
    )
    alignments = write_table(both.select("row", "item", "start").distinct(), f"{folder}/alignments")
    rows = broadcast_up_to(alignments.select("row").distinct(), BROADCAST_ROWS)
    places = broadcast_up_to(items.select("item", "at", "term"), BROADCAST_ROWS)
    wanted = alignments.join(places, "item").select("*", shifts.alias("shift"))
    wanted = wanted.withColumn("pos", F.col("start") + F.col("at") + F.col("shift"))
    found = wanted.join(postings.join(rows, "row", "left_semi"), ["row", "term", "pos"])
    words = found.groupBy("row", "item", "start", "at").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    in_order = Window.partitionBy("row", "item", "start").orderBy("at")
    runs = words.withColumn("run", F.col("at") - F.row_number().over(in_order)).groupBy("row", "item", "start", "run")
    runs = runs.agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    lengths = broadcast_up_to(items.groupBy("item", "item_id").agg(F.count("*").alias("length")), BROADCAST_ROWS)
    whole = F.col("n") >= F.least(F.lit(width), F.col("length"))
    return runs.join(lengths, "item").where(whole).select("row", "item", "item_id", "first", "last").distinct()


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_words, n_hit, n_items, items (sorted ids), contaminated.

    n_hit counts the words inside any phrase match; items are the ids of benchmark items with matches,
    where an item without an id counts as the empty string.
    """
    items = benchmark_items(benchmark, item_id, text)
    items = write_table(items, f"{run_dir(docs.sparkSession, 'decontamination')}/places")
    index = build_index(docs, items, doc_id, text)
    matches = write_table(find_phrases(index, items, width), f"{run_dir(docs.sparkSession, 'decontamination')}/matches")
    hit = matches.select("row", F.explode(F.sequence("first", "last")).alias("pos")).distinct()
    hit = hit.groupBy("row").agg(F.count("*").alias("n_hit"))
    ids = matches.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.where("term is null").select("row", "doc_id", "text_key", F.col("pos").cast("long").alias("n_words"))
    found = rows.join(hit.join(ids, "row"), "row", "left")
    return found.select(
        F.col("doc_id").alias(doc_id),
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    found = contamination(docs, benchmark, width, doc_id, text).where("contaminated")
    found = found.select(F.col(doc_id).alias("__id"), F.col("text_key").alias("__key"))
    found = broadcast_up_to(write_table(found, f"{run_dir(docs.sparkSession, 'decontamination')}/found"), BROADCAST_ROWS)
    same = docs[doc_id].eqNullSafe(found["__id"]) & (F.xxhash64(docs[text]) == found["__key"])
    return docs.join(found, same, "left_anti")
