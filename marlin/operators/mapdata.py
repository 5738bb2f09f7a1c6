"""Map data: newest element versions, the five relational tables, tag audits.

The element key is ``(kind, id)``; node, way and relation ids are separate
number spaces. Choosing the newest version is one sort-based aggregate with a
partial (map-side) phase, so repeated rows and old versions collapse before the
shuffle. Tag cleaning works on each element's tag array with higher-order
functions (``filter``, ``transform``, ``exists``) before any explode, so
"nodes that carry some tag valued X" needs no self-join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlin.functions.columns import DECIMAL_NUMBER, WHOLE_NUMBER
from marlin.sources.map_xml import KINDS, attr, nds_of, parse_elements, tags_of, typed_attributes

# Language suffixes of name keys and the words they expand to on nodes.
LANGUAGE_KEYS = {
    "name:en": "name:english",
    "name:hi": "name:hindi",
    "name:de": "name:German",
    "name:ja": "name:japanese",
    "name:ko": "name:korean",
    "name:ru": "name:Russian",
    "name:kn": "name:kannada",
}

# Characters that make a tag key unusable as a column name.
PROBLEM_CHARS = r"[=+/&<>;'\"?%#$@,. \t\r\n]"
KEY_CLASSES = ("lower", "lower_colon", "problemchars", "other")

NODE_COLUMNS = ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp")
WAY_COLUMNS = ("id", "user", "uid", "version", "changeset", "timestamp")


def version_order() -> Column:
    """Order of an element's rows: highest version (NULL lowest), then extract, then line."""
    v = attr("version").try_cast("int")
    return F.struct(v.isNotNull().alias("has_version"), v.alias("v"), F.col("extract"), F.col("line_no"))


def current_elements(raw: DataFrame, kinds=KINDS, children: bool = True) -> DataFrame:
    """One row per well-formed element ``(kind, id)``: its newest row.

    Columns: kind, id, extract, line_no, e (parsed element of the winning row),
    n_versions (distinct non-NULL versions seen). Without ``children``, e has the
    attributes only, so tags and members aren't shuffled.
    """
    return current_from_parsed(parse_elements(raw), kinds, children)


def current_from_parsed(parsed: DataFrame, kinds=KINDS, children: bool = True) -> DataFrame:
    """current_elements over rows already parsed by ``parse_elements``."""
    ok = parsed.where(F.col("well_formed") & F.col("kind").isin(*kinds))
    if not children:
        ok = ok.withColumn("e", F.col("e").dropFields("tag", "nd", "member"))
    return (
        ok.withColumn("id", attr("id").try_cast("bigint"))
        .groupBy("kind", "id")
        .agg(
            F.max_by(F.struct("extract", "line_no", "e"), version_order()).alias("w"),
            F.array_size(F.collect_set(attr("version").try_cast("int"))).cast("bigint").alias("n_versions"),
        )
        .select("kind", "id", "w.extract", "w.line_no", "w.e", "n_versions")
    )


def shape_nodes(current: DataFrame) -> DataFrame:
    t = typed_attributes()
    return current.where(F.col("kind") == "node").select(*[t[c].alias(c) for c in NODE_COLUMNS])


def shape_ways(current: DataFrame) -> DataFrame:
    t = typed_attributes()
    return current.where(F.col("kind") == "way").select(*[t[c].alias(c) for c in WAY_COLUMNS])


def shape_map_tables(current: DataFrame) -> dict[str, DataFrame]:
    """The five relational tables from the current elements."""
    return {
        "nodes": shape_nodes(current),
        "nodes_tags": explode_tags(node_tag_arrays(current)),
        "ways": shape_ways(current),
        "ways_tags": explode_tags(way_tag_arrays(current)),
        "ways_nodes": way_members(current),
    }


def repair_postcodes(tags: Column, key: str = "addr:postcode", fixes: Mapping[str, str] | None = None,
                     drop_prefix: str = "2") -> Column:
    """Drop postcode tags whose value starts with drop_prefix, then apply exact fixes."""
    fixes = {"10089": "110089"} if fixes is None else fixes
    kept = F.filter(
        tags,
        lambda t: ~F.coalesce((t["_k"] == key) & t["_v"].startswith(drop_prefix), F.lit(False)),
    )

    def fix(t):
        v = t["_v"]
        for bad, good in fixes.items():
            v = F.when((t["_k"] == key) & (t["_v"] == bad), F.lit(good)).otherwise(v)
        return F.struct(t["_k"].alias("_k"), v.alias("_v"))

    return F.transform(kept, fix)


def rename_keys(tags: Column, mapping: Mapping[str, str]) -> Column:
    """Replace keys found in mapping; other keys pass through."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    return F.transform(
        tags, lambda t: F.struct(F.coalesce(F.try_element_at(m, t["_k"]), t["_k"]).alias("_k"), t["_v"].alias("_v"))
    )


def split_keys(tags: Column, default_type: str = "regular") -> Column:
    """(key, value, type): the key split at its first colon, the type before it.

    A key without a colon keeps its whole text and gets default_type.
    """

    def split(t):
        k = t["_k"]
        pos = F.instr(k, ":")
        return F.struct(
            F.when(pos > 0, k.substr(pos + 1, F.length(k))).otherwise(k).alias("key"),
            t["_v"].alias("value"),
            F.when(pos > 0, k.substr(F.lit(1), pos - 1)).otherwise(F.lit(default_type)).alias("type"),
        )

    return F.transform(tags, split)


def clean_tag_array(tags: Column, rename: Mapping[str, str] | None) -> Column:
    """Postcode repair, optional key renaming, then the namespace split."""
    tags = repair_postcodes(tags)
    if rename:
        tags = rename_keys(tags, rename)
    return split_keys(tags)


def node_tag_arrays(current: DataFrame, rename: Mapping[str, str] | None = LANGUAGE_KEYS) -> DataFrame:
    """(id, tags) with each current node's cleaned tags as an array of (key, value, type)."""
    return current.where(F.col("kind") == "node").select(
        F.col("id"), clean_tag_array(tags_of(), rename).alias("tags")
    )


def way_tag_arrays(current: DataFrame) -> DataFrame:
    return current.where(F.col("kind") == "way").select(F.col("id"), clean_tag_array(tags_of(), None).alias("tags"))


def explode_tags(tag_arrays: DataFrame) -> DataFrame:
    """One (id, key, value, type) row per tag."""
    return tag_arrays.select("id", F.inline("tags")).select("id", "key", "value", "type")


def way_members(current: DataFrame) -> DataFrame:
    """(id, node_id, position): the ordered nd children of each current way."""
    return (
        current.where(F.col("kind") == "way")
        .select("id", F.posexplode(nds_of()).alias("position", "nd"))
        .select("id", F.col("nd._ref").try_cast("bigint").alias("node_id"), F.col("position").cast("int"))
    )


def raw_tags(current: DataFrame) -> DataFrame:
    """(kind, id, k, v): raw tag children of current elements."""
    return current.select("kind", "id", F.inline(tags_of())).select("kind", "id", F.col("_k").alias("k"), F.col("_v").alias("v"))


def key_class(k: Column) -> Column:
    return (
        F.when(k.rlike(r"\A[a-z_]*\z"), F.lit("lower"))
        .when(k.rlike(r"\A[a-z_]*:[a-z_]*\z"), F.lit("lower_colon"))
        .when(k.rlike(PROBLEM_CHARS), F.lit("problemchars"))
        .otherwise(F.lit("other"))
    )


def classify_keys(current: DataFrame) -> DataFrame:
    """Tag count per key class; all four classes always present."""
    spark = current.sparkSession
    counts = raw_tags(current).groupBy(key_class(F.col("k")).alias("key_class")).agg(F.count("*").alias("n"))
    classes = spark.createDataFrame([(c,) for c in KEY_CLASSES], "key_class string")
    return classes.join(counts, "key_class", "left").select(
        "key_class", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def name_pairs(current: DataFrame) -> DataFrame:
    """Each pair of a 'name' and a 'name:en' tag on one current node."""
    nodes = current.where(F.col("kind") == "node").select("id", tags_of().alias("tags"))
    names = F.filter("tags", lambda t: t["_k"] == "name")
    en = F.filter("tags", lambda t: t["_k"] == "name:en")
    return (
        nodes.select("id", F.explode(names).alias("n"), en.alias("en"))
        .select("id", "n", F.explode("en").alias("m"))
        .select(
            "id",
            F.col("n._v").alias("name"),
            F.col("m._v").alias("name_en"),
            F.coalesce(F.col("n._v") == F.col("m._v"), F.lit(False)).alias("same"),
        )
    )


def dedupe_alias_names(current: DataFrame) -> DataFrame:
    """Raw node tags without 'name' tags that repeat the node's 'name:en' value."""
    nodes = current.where(F.col("kind") == "node").select("id", tags_of().alias("tags"))
    kept = F.filter(
        "tags",
        lambda t: ~F.coalesce(
            (t["_k"] == "name")
            & F.exists("tags", lambda u: (u["_k"] == "name:en") & (u["_v"] == t["_v"])),
            F.lit(False),  # a tag without key or value repeats nothing
        ),
    )
    return nodes.select("id", F.inline(kept)).select("id", F.col("_k").alias("k"), F.col("_v").alias("v"))


def co_tag_counts(tag_arrays: DataFrame, marker_value: str, key: str) -> DataFrame:
    """Among elements with any tag valued marker_value, (value, num) of tags with this key."""
    chosen = tag_arrays.where(F.exists("tags", lambda t: t["value"] == marker_value))
    return (
        chosen.select(F.explode("tags").alias("t"))
        .where(F.col("t.key") == key)
        .groupBy(F.col("t.value").alias("value"))
        .agg(F.count("*").alias("num"))
    )


def top_k(counts: DataFrame, k: int, count_col: str, key_col: str, key_desc: bool = False) -> DataFrame:
    """The k rows with the largest count, ties by key; rank from 1."""
    order = [F.desc(count_col), F.desc(key_col) if key_desc else F.asc(key_col)]
    top = counts.orderBy(*order).limit(k)
    from pyspark.sql import Window

    # the window runs over at most k rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key_col, count_col)


def contributions(current: DataFrame) -> DataFrame:
    """uid of each current node and way (bag union)."""
    t = typed_attributes()
    return current.where(F.col("kind").isin("node", "way")).select(t["uid"].alias("uid"))


def element_name_counts(raw: DataFrame) -> DataFrame:
    """Occurrences of each element name over well-formed rows, repeats included; comments and CDATA hold no elements."""
    parsed = parse_elements(raw).where("well_formed")
    markup = F.regexp_replace("xml", r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>", "")
    names = F.regexp_extract_all(markup, F.lit(r"<([A-Za-z_][A-Za-z0-9_.:-]*)"), 1)
    return parsed.select(F.explode(names).alias("element")).groupBy("element").agg(F.count("*").alias("n"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per extract: rows, reloaded rows, malformed, anonymous, bad coordinates, stale versions."""
    from pyspark.sql import Window

    totals = raw.groupBy("extract").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
    )
    distinct_rows = raw.dropDuplicates(["extract", "line_no"])
    parsed = parse_elements(distinct_rows)
    v = attr("version").try_cast("int")
    ok = parsed.where("well_formed").withColumn("v", v).withColumn("eid", attr("id").try_cast("bigint"))
    ok = ok.withColumn("v_max", F.max("v").over(Window.partitionBy("kind", "eid")))
    lat_ok = F.coalesce(attr("lat").rlike(DECIMAL_NUMBER), F.lit(False))
    lon_ok = F.coalesce(attr("lon").rlike(DECIMAL_NUMBER), F.lit(False))
    stale = F.col("v_max").isNotNull() & (F.col("v").isNull() | (F.col("v") < F.col("v_max")))
    good = ok.groupBy("extract").agg(
        F.count_if(attr("uid").isNull()).alias("n_anonymous"),
        F.count_if((F.col("kind") == "node") & ~(lat_ok & lon_ok)).alias("n_bad_coords"),
        F.count_if(stale).alias("n_stale"),
    )
    bad = parsed.where(~F.col("well_formed")).groupBy("extract").agg(F.count("*").alias("n_malformed"))
    return (
        totals.join(bad, "extract", "left")
        .join(good, "extract", "left")
        .select(
            "extract",
            "n_rows",
            (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_malformed", "n_anonymous", "n_bad_coords", "n_stale")],
        )
    )


TIMESTAMP_FORMAT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _check(field: str, value: Column, pattern: str | None) -> Column:
    """A (field, problem) struct or NULL for one attribute value."""
    bad = value == "" if pattern is None else ~value.rlike(pattern)
    return (
        F.when(value.isNull(), F.struct(F.lit(field).alias("field"), F.lit("missing").alias("problem")))
        .when(bad, F.struct(F.lit(field).alias("field"), F.lit("bad_type").alias("problem")))
    )


def validate_elements(raw: DataFrame) -> DataFrame:
    """Every schema violation of every distinct row: (extract, line_no, kind, field, problem)."""
    rows = parse_elements(raw.dropDuplicates(["extract", "line_no"]))
    rules = {
        "id": WHOLE_NUMBER, "lat": DECIMAL_NUMBER, "lon": DECIMAL_NUMBER, "user": None,
        "uid": WHOLE_NUMBER, "version": WHOLE_NUMBER, "changeset": WHOLE_NUMBER, "timestamp": TIMESTAMP_FORMAT,
    }
    is_node = F.col("kind") == "node"
    checks = []
    for name, pattern in rules.items():
        c = _check(name, attr(name), pattern)
        if name in ("lat", "lon"):
            c = F.when(is_node, c)
        checks.append(c)
    child_checks = [
        ("tag", "k", None, tags_of()),
        ("tag", "v", None, tags_of()),
        ("nd", "ref", WHOLE_NUMBER, nds_of()),
    ]
    def child_check(field: str, attribute: str, pattern):
        return lambda x: _check(field, x["_" + attribute], pattern)

    child_arrays = [
        F.transform(arr, child_check(f"{ch}.{a}", a, p)) for ch, a, p, arr in child_checks
    ]
    problems = F.array_distinct(
        F.filter(F.concat(F.array(*checks), *child_arrays), lambda x: x.isNotNull())
    )
    malformed = F.array(F.struct(F.lit("*").alias("field"), F.lit("malformed").alias("problem")))
    out = rows.select(
        "extract",
        "line_no",
        F.when(F.col("well_formed"), F.col("kind")).alias("kind"),
        F.when(F.col("well_formed"), problems).otherwise(malformed).alias("p"),
    )
    return out.select("extract", "line_no", "kind", F.inline("p"))
