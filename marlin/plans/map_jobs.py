"""Map extract jobs: load, audits and summary queries over ``map_xml``.

Every job reads the raw extract rows, parses them with ``from_xml`` and keeps
the newest version of each element before shaping or counting anything.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.operators import geography as G
from marlin.operators import mapdata as M
from marlin.operators.networks import joined_networks
from marlin.operators.upsert import current_versions_view, stored_table, upsert_extract_rows
from marlin.session import run_dir, shared_dir, write_table
from marlin.sources.map_xml import parse_elements
from marlin.sources.tables import read_table

MAP_TABLES = ("nodes", "nodes_tags", "ways", "ways_tags", "ways_nodes")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_xml")


def _current(spark, data_dir, kinds=M.KINDS, children=True):
    return M.current_elements(_raw(spark, data_dir), kinds, children)


def map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per current node."""
    return M.shape_nodes(_current(spark, data_dir, ("node",), children=False))


def map_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per current way."""
    return M.shape_ways(_current(spark, data_dir, ("way",), children=False))


def map_node_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tags of current nodes: postcode repair, language keys expanded, namespace split."""
    return M.explode_tags(M.node_tag_arrays(_current(spark, data_dir, ("node",))))


def map_way_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tags of current ways (no language-key expansion)."""
    return M.explode_tags(M.way_tag_arrays(_current(spark, data_dir, ("way",))))


def map_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered node membership of current ways."""
    return M.way_members(_current(spark, data_dir, ("way",)))


def shred_map_to(raw: DataFrame, out_dir: str) -> DataFrame:
    """Parse, clean and write the five map tables under out_dir, replacing earlier ones.

    Rows that are not well-formed go to ``out_dir/rejected``. The parse is
    kept for its two uses, and the current elements are written once so that
    every table is shaped from that copy: the XML is parsed a single time. Returns (table_name, row_count) of what was
    written.
    """
    spark = raw.sparkSession
    # one parse feeds both the set-aside rows and the current elements
    parsed = parse_elements(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where(~F.col("well_formed")).select("extract", "line_no", "xml").write.mode("overwrite").parquet(
            f"{out_dir}/rejected"
        )
        stage = f"{out_dir}/_current"
        M.current_from_parsed(parsed).write.mode("overwrite").parquet(stage)
    finally:
        parsed.unpersist()
    current = spark.read.parquet(stage)
    counts = []
    for name, df in M.shape_map_tables(current).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        counts.append(spark.read.parquet(f"{out_dir}/{name}").select(F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    counts.append(
        spark.read.parquet(f"{out_dir}/rejected").select(F.lit("rejected").alias("table_name"), F.count("*").alias("row_count"))
    )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def shred_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole map load into the shared folder's ``marlin/map_tables``."""
    out_dir = f"{shared_dir(spark)}/marlin/map_tables"
    return shred_map_to(_raw(spark, data_dir), out_dir)


def map_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found a current-elements table with the first extract, merge all others into it, and report it."""
    raw, store = _raw(spark, data_dir), run_dir(spark, "map_current_versions")
    first = F.col("extract").eqNullSafe(F.lit(raw.agg(F.min("extract")).first()[0]))
    for batch in (raw.where(first), raw.where(~first)):
        upsert_extract_rows(batch, store)
    return current_versions_view(stored_table(spark, store))


def map_validate_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations table: one row per broken field of each distinct row (also written)."""
    out = run_dir(spark, "map_validate_elements")
    M.validate_elements(_raw(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def map_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.quality_report(_raw(spark, data_dir))


def count_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.element_name_counts(_raw(spark, data_dir))


def classify_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classify_keys(_current(spark, data_dir))


def audit_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw postcodes with tag and element counts."""
    tags = M.raw_tags(_current(spark, data_dir, ("node", "way"))).where(F.col("k") == "addr:postcode")
    per_element = tags.groupBy(F.col("v").alias("postcode"), "kind", "id").agg(F.count("*").alias("n"))
    return per_element.groupBy("postcode").agg(
        F.sum("n").cast("bigint").alias("n"), F.count("*").cast("bigint").alias("n_elements")
    )


def audit_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.name_pairs(_current(spark, data_dir, ("node",)))


def audit_foreign_names(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = M.raw_tags(_current(spark, data_dir, ("node", "way")))
    return (
        tags.where(F.col("k").startswith("name:") & (F.col("k") != "name:en"))
        .groupBy("kind", F.col("k").alias("key"))
        .agg(F.count("*").alias("n"))
    )


def dedupe_alias_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dedupe_alias_names(_current(spark, data_dir, ("node",)))


def _contributions(spark, data_dir):
    return M.contributions(_current(spark, data_dir, ("node", "way"), children=False)).where(F.col("uid").isNotNull())


def distinct_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _contributions(spark, data_dir).agg(F.count_distinct("uid").alias("n_contributors"))


def distinct_contributors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate with 1% target error; fixed-size state per task."""
    return _contributions(spark, data_dir).agg(
        F.approx_count_distinct("uid", rsd=0.01).cast("bigint").alias("n_contributors_approx")
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _contributions(spark, data_dir).groupBy("uid").agg(F.count("*").alias("num"))
    return M.top_k(counts, 10, "num", "uid")


def single_contribution_users(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _contributions(spark, data_dir).groupBy("uid").agg(F.count("*").alias("num"))
    return counts.agg(F.count_if(F.col("num") == 1).alias("n_users"))


def _node_tag_arrays(spark, data_dir):
    return M.node_tag_arrays(_current(spark, data_dir, ("node",)))


def top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    tags = M.explode_tags(_node_tag_arrays(spark, data_dir)).where(F.col("key") == "amenity")
    return M.top_k(tags.groupBy("value").agg(F.count("*").alias("num")), 10, "num", "value")


def religion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = M.co_tag_counts(_node_tag_arrays(spark, data_dir), "place_of_worship", "religion")
    return M.top_k(counts, 20, "num", "value")


def cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.co_tag_counts(_node_tag_arrays(spark, data_dir), "restaurant", "cuisine")


def bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = M.co_tag_counts(_node_tag_arrays(spark, data_dir), "bank", "name")
    return M.top_k(counts, 5, "num", "value")


def street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from marlin.functions.columns import last_token

    tags = M.explode_tags(_node_tag_arrays(spark, data_dir))
    streets = tags.where((F.col("type") == "addr") & (F.col("key") == "street"))
    return (
        streets.select(last_token("value").alias("street_type"))
        .where(F.col("street_type").isNotNull())
        .groupBy("street_type")
        .agg(F.count("*").alias("num"))
    )


def map_way_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, box, closedness and missing nodes of every current way."""
    current = write_table(_current(spark, data_dir, ("way", "node")), run_dir(spark, "map_way_geometry"))
    return G.way_geometry(M.shape_ways(current), M.way_members(current), M.shape_nodes(current))


def map_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network of roads that each road belongs to by shared nodes, and its size; small networks are cut off from the rest.

    A road without an id joins others like any road, but gives a network its name only if it is alone.
    """
    nameless = F.lit(str(2**63)).cast("decimal(20,0)")  # above every id
    way = F.coalesce(F.col("id").cast("decimal(20,0)"), nameless)
    current = write_table(_current(spark, data_dir, ("way",)), run_dir(spark, "map_road_network"))
    is_road = F.exists("tags", lambda t: (t["type"] == "regular") & (t["key"] == "highway"))
    roads = M.way_tag_arrays(current).where(is_road).select(way.alias("item"))
    members = M.way_members(current).select(way.alias("item"), "node_id").join(roads, "item", "left_semi")
    found = roads.join(joined_networks(members), "item", "left").withColumn("network", F.coalesce("network", "item"))
    sizes = found.groupBy("network").agg(F.count("*").alias("n_roads"))
    number = lambda c: F.when(F.col(c) < nameless, F.col(c).cast("bigint"))
    return found.join(sizes, "network").select(number("item").alias("id"), number("network").alias("network_id"), "n_roads")


#: Keys whose values tell what a place is for.
PLACE_KEYS = ("amenity", "shop", "cuisine")

#: Map areas are squares of a fiftieth of a degree.
AREAS_PER_DEGREE = 50


def tagged_places(current: DataFrame) -> DataFrame:
    """(id, lat, lon, tags) of current nodes with a position; tags are the cleaned ones, each once."""
    t = M.typed_attributes()
    nodes = current.where(F.col("kind") == "node")
    tags = F.array_distinct(M.clean_tag_array(M.tags_of(), M.LANGUAGE_KEYS)).alias("tags")
    return nodes.select("id", t["lat"].alias("lat"), t["lon"].alias("lon"), tags).where("lat is not null and lon is not null")


def area_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lat_cell, lon_cell, key, value): amenities, shops and cuisines by map area, one row per node that has them."""
    listed = F.filter("tags", lambda t: t["key"].isin(*PLACE_KEYS) & t["value"].isNotNull())
    kinds = F.array_distinct(F.transform(listed, lambda t: F.struct(t["key"].alias("key"), t["value"].alias("value"))))
    cells = [G.cell(F.col(c), AREAS_PER_DEGREE).alias(f"{c}_cell") for c in ("lat", "lon")]
    return tagged_places(_current(spark, data_dir, ("node",))).select(*cells, F.inline(kinds))


def map_area_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each kind of amenity, shop and cuisine is in each map area against the whole map."""
    places = write_table(area_places(spark, data_dir), run_dir(spark, "map_area_comparison"))
    return G.area_concentration(places, ["lat_cell", "lon_cell"])


def map_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of nodes of one kind and name within fifty metres, which were probably mapped twice."""
    filled = lambda t: (t["type"] == "regular") & (t["value"] != "")
    names = F.transform(F.filter("tags", lambda t: filled(t) & (t["key"] == "name")), lambda t: F.lower(F.trim(t["value"])))
    kinds = F.filter("tags", lambda t: filled(t) & t["key"].isin("amenity", "shop"))
    places = tagged_places(_current(spark, data_dir, ("node",))).withColumns({"names": F.array_distinct(names), "kinds": kinds})
    places = places.where((F.size("names") > 0) & (F.size("kinds") > 0)).withColumn("name", F.explode("names")).where("name <> ''")
    places = places.select("id", "lat", "lon", "name", F.explode("kinds").alias("kind"))
    places = places.select("id", "lat", "lon", "name", F.col("kind.key").alias("key"), F.col("kind.value").alias("value"))
    return G.close_pairs(write_table(places, run_dir(spark, "map_duplicate_places")), ["name", "key", "value"], 50.0)
