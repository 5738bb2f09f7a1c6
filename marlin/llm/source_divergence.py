"""How the words of each source differ from those of other sources and of its whole language.

Texts are factored into chunks, the runs of characters between blanks. Each document's chunks are counted
in bulk and the counts meet by chunk. There each distinct chunk of the corpus is cut into terms once, and its
terms take over the counts of all sources that have it. Counts of equal terms are combined before they are shuffled.

All arithmetic is on whole numbers: a term's share is p = 1 + floor(10^9 (n + 1) / (N + V)) with n its occurrences, N those
of all kept terms and V their number, and two shares differ by floor((p - q)^2 / q).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlin.llm.sizes import broadcast_up_to
from marlin.llm.texts import parts_of
from marlin.session import run_dir, write_table

#: A run of letters in UTF-8; all characters beyond ASCII count as letters.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")

#: A term is kept if this many documents of the language have it. Where fewer do, the first and the last name all of them.
LEAST_DOCUMENTS = 3

#: Bytes of text that one pass of the counting works on, and cells of the matrix in which sources are compared.
PASS_BYTES, CELLS = 8_000_000, 1_000_000


def _counted(lang: pa.Array, source: pa.Array, rows: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """n, n_docs, first_doc and the span to the last one of each chunk in each source of a few documents."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # blanks at the ends of a text leave empty words
    chunks = words.filter(filled).cast(pa.binary()).dictionary_encode()
    order = pc.sort_indices(chunks.dictionary).to_numpy().astype(np.int64)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    size = max(len(order), 1)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[filled.to_numpy(zero_copy_only=False)]
    pairs, n = np.unique(owner * size + place[chunks.indices.to_numpy()], return_counts=True)
    doc, chunk = np.divmod(pairs, size)

    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    key = group[doc] * size + chunk
    order_of_keys = np.argsort(key, kind="stable")  # documents stay in order
    key, doc, n = key[order_of_keys], doc[order_of_keys], n[order_of_keys]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    ends = np.append(starts[1:], len(key)) - 1
    group, chunk = np.divmod(key[starts], size)
    at = rows.to_numpy()
    columns = {
        "lang": lang.dictionary.take(pa.array(group // max(len(source.dictionary), 1))),
        "source": source.dictionary.take(pa.array(group % max(len(source.dictionary), 1))),
        "chunk": chunks.dictionary.take(pa.array(order[chunk])),
        "n": pa.array(np.add.reduceat(n, starts) if len(starts) else n, pa.int64()),
        "n_docs": pa.array(ends - starts + 1, pa.int64()),
        "first_doc": pa.array(at[doc[starts]], pa.int64()),
        "span": pa.array(at[doc[ends]] - at[doc[starts]], pa.int64()),  # mostly 0, which takes no room in a shuffle
    }
    return pa.RecordBatch.from_pydict(columns)


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts_of(batches, 2, PASS_BYTES):
        yield _counted(*(part.column(c) for c in ("lang", "source", "row", "text")))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch without nulls; by way of NumPy, which makes Python values several times faster than Arrow."""
    return zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns))


def _add(states: dict, key: object, n: int, many: bool, first: int, last: int) -> None:
    """Add occurrences in some documents to a state: their number, whether the documents are many, and else which two."""
    state = states.get(key)
    if state is None:
        states[key] = [n, many, first, last]
        return
    state[0] += n
    if not state[1]:
        if many or len({state[2], state[3], first, last}) >= LEAST_DOCUMENTS:
            state[1] = True
        else:
            state[2], state[3] = min(state[2], first), max(state[3], last)


def _cut_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms from counts of chunks, which come sorted so that each distinct one is cut once."""
    current, terms = None, []
    for batch in batches:
        states = {}
        for chunk, lang, source, n, n_docs, first, last in _rows(batch):
            if chunk != current:
                current, terms = chunk, TERM.findall(chunk.lower())  # lower() changes only A to Z in bytes
            many = n_docs >= LEAST_DOCUMENTS
            for term in terms:
                _add(states, (lang, term, source), n, many, first, last)
        if states:
            spans = ((n, many, 0 if many else first, 0 if many else last - first) for n, many, first, last in states.values())
            columns = [*zip(*states), *zip(*spans)]
            types = [pa.string(), pa.binary(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            names = ["lang", "term", "source", "n", "many", "first", "span"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _keep_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each term with enough documents, from counts that come sorted by language and term."""
    current, documents, counts, found = None, {}, {}, []

    def close() -> None:
        if current is not None and documents[None][1]:
            found.append((*current, documents[None][0], list(counts), list(counts.values())))

    def flush() -> pa.RecordBatch:
        types = [pa.string(), pa.binary(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
        columns = zip(*found) if found else [[]] * len(types)
        names = ["lang", "term", "n", "sources", "counts"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for lang, term, source, n, many, first, span in _rows(batch):
            if (lang, term) != current:
                close()
                current, documents, counts = (lang, term), {}, {}
            _add(documents, None, n, many, first, first + span)
            counts[source] = counts.get(source, 0) + n
        yield flush()
        found = []
    close()
    yield flush()


def _kept_terms(docs: DataFrame) -> DataFrame:
    """lang, term, n, sources and counts of each kept term: its occurrences in the language and in each source that has it."""
    schema = "lang string, source string, chunk binary, n long, n_docs long, first_doc long, span long"
    found = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_count_chunks, schema).repartition("chunk")
    last = F.max(F.col("first_doc") + F.col("span")).alias("last")
    chunks = found.groupBy("chunk", "lang", "source").agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first"), last
    )
    schema = "lang string, term binary, source string, n long, many boolean, first long, span long"
    terms = chunks.sortWithinPartitions("chunk").mapInArrow(_cut_chunks, schema)
    terms = terms.repartition("lang", "term").sortWithinPartitions("lang", "term")
    kept = terms.mapInArrow(_keep_terms, "lang string, term binary, n long, sources array<string>, counts array<long>")
    return kept.withColumn("term", F.col("term").cast("string"))


def _share(n: Column, total: Column, kinds: Column) -> Column:
    """1 + floor(10^9 (n + 1) / (total + kinds)), exactly."""
    return F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (n + F.lit(1)), total + kinds) + 1


def _compare(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums of the differences between all sources of a language, over one slice of its kept terms."""
    names = sources["source"].to_numpy()
    whole = (sources["total"] + sources["kinds"]).tolist()
    place = dict(zip(names, range(len(names))))
    shares = np.tile(np.array([1 + 10**9 // max(w, 1) for w in whole]), (len(terms), 1))
    for row, uses, counts in zip(shares, terms["sources"], terms["counts"]):
        for source, n in zip(uses, counts.tolist()):
            k = place[source]
            row[k] = 1 + 10**9 * (n + 1) // whole[k]
    out = []
    for k, name in enumerate(names):
        other = shares[:, k : k + 1]
        value = ((shares - other) ** 2 // other).sum(axis=0)
        out.append(pd.DataFrame({"lang": key[0], "source": names, "item": name, "value": value}).drop(index=k))
    return pd.concat(out)


def audit(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of ``docs`` apart.

    Part ``pair`` has the difference to every other source of the language, summed over all kept terms. Part ``term`` has the
    ``top`` terms that the source uses more than its language does. Ranks go from the largest value down, equal
    values by item. Null texts, languages and sources count as empty strings. Every row is a document, so
    repeated rows count repeatedly. Other columns aren't read, so their names can't clash. A language without
    kept terms has differences of 0; an empty table gives no rows. The comparison of sources grows with the square of their number, as
    its result does.
    """
    folder = run_dir(docs.sparkSession, "source_divergence")
    named = {"lang": lang, "source": source, "text": text}
    docs = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for name, c in named.items()))
    kept = write_table(_kept_terms(docs), f"{folder}/kept")
    languages = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n").alias("lang_total"))
    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    cells = F.col("kinds") * F.count("*").over(Window.partitionBy("lang"))
    sources = write_table(sources.withColumn("slices", F.ceil((cells + 1) / CELLS).cast("int")), f"{folder}/sources")

    slices = broadcast_up_to(sources.select("lang", "slices").distinct(), 100_000)
    left = kept.join(slices, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices").cast("int"))
    right = sources.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    left, right = left.select("lang", "slice", "sources", "counts"), right.select("lang", "slice", "source", "total", "kinds")
    sums = left.groupBy("lang", "slice").cogroup(right.groupBy("lang", "slice"))
    sums = sums.applyInPandas(_compare, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    sized = uses.join(broadcast_up_to(sources, 100_000), ["lang", "source"])
    p = _share(F.col("n"), F.col("total"), F.col("kinds")).alias("p")
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("kinds")).alias("q")
    more = sized.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p, q).where("p > q")
    terms = more.withColumn("value", F.expr("(p - q) * (p - q) div q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank")]
    return pairs.select(*columns).unionAll(terms.select(*columns).where(F.col("rank") <= top))
