"""Streaming map jobs: arrival in pieces with a stop between them gives the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from marlin.plans import map_jobs as J
from marlin.streaming import map_stream as S


@pytest.fixture(scope="module")
def landing(spark, odd, tmp_path_factory):
    """The extract table split into three arrival files, newest rows first."""
    base = tmp_path_factory.mktemp("landing")
    raw = spark.read.parquet(os.path.join(odd, "map_xml.parquet"))
    parts = [raw.where(F.pmod(F.col("line_no"), F.lit(3)) == i) for i in (2, 0, 1)]
    return str(base), parts


def _arrive(parts, folder, i):
    parts[i].coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_map_load_survives_restarts(spark, odd, landing, tmp_path_factory):
    folder, parts = landing
    out = str(tmp_path_factory.mktemp("load"))
    src = os.path.join(folder, "*", "*.parquet")
    for i in range(3):
        _arrive(parts, folder, i)
        S.start_map_load(spark, src, out + "/ck", out + "/tables").awaitTermination()
    # a restart with nothing new changes nothing
    S.start_map_load(spark, src, out + "/ck", out + "/tables").awaitTermination()
    batch = {"nodes": J.map_nodes, "nodes_tags": J.map_node_tags, "ways": J.map_ways, "ways_tags": J.map_way_tags,
             "ways_nodes": J.map_way_nodes}
    for name, job in batch.items():
        assert rows_of(S.current_table(spark, out + "/tables", name).collect()) == rows_of(job(spark, odd).collect()), name


def test_contributor_counts_survive_restarts(spark, odd, landing, tmp_path_factory):
    folder, parts = landing
    out = str(tmp_path_factory.mktemp("counts"))
    src = os.path.join(folder, "*", "*.parquet")
    for i in range(3):
        _arrive(parts, folder, i)
        S.start_contributor_counts(spark, src, out + "/ck", out + "/c").awaitTermination()
    got = S.read_contributor_counts(spark, out + "/c").collect()
    from marlin.sources.map_xml import KINDS, attr, iso_timestamp, parse_elements

    parsed = parse_elements(spark.read.parquet(os.path.join(odd, "map_xml.parquet")))
    cand = parsed.where(F.col("well_formed") & F.col("kind").isin(*KINDS)).select(
        "kind",
        attr("id").try_cast("bigint").alias("id"),
        attr("version").try_cast("int").alias("version"),
        attr("uid").try_cast("bigint").alias("uid"),
        iso_timestamp(attr("timestamp")).alias("timestamp"),
    ).where("uid IS NOT NULL")
    want = cand.dropDuplicates(["kind", "id", "version", "uid"]).groupBy("uid").agg(
        F.count("*"), F.min("timestamp"), F.max("timestamp")
    ).collect()
    assert rows_of(got) == rows_of(want)


def test_late_versions_and_dropped_tags(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("late"))
    out = str(tmp_path_factory.mktemp("late_out"))
    # made-up extract rows arriving in three pieces
    pieces = [
        [("a.osm", 1, '<node id="1" version="2" lat="1" lon="2" uid="3" user="u"><tag k="amenity" v="cafe"/></node>'),
         ("a.osm", 2, '<way id="9" version="1" uid="3" user="u"><nd ref="1"/><tag k="highway" v="path"/></way>')],
        [("a.osm", 3, '<node id="1" version="1" lat="5" lon="5" uid="3" user="u"><tag k="shop" v="old"/></node>'),
         ("a.osm", 4, '<way id="9" version="2" uid="3" user="u"><nd ref="1"/><nd ref="2"/></way>')],
        [("a.osm", 5, '<node id="2" version="1" lat="1" lon="1" uid="4" user="v"/>'), ("a.osm", 6, '<node id="3" ver')],
    ]
    src = os.path.join(base, "*", "*.parquet")
    for i, rows in enumerate(pieces):
        spark.createDataFrame(rows, "extract string, line_no long, xml string").coalesce(1).write.parquet(
            os.path.join(base, f"p{i}")
        )
        S.start_map_load(spark, src, out + "/ck", out + "/t").awaitTermination()
    tables = {n: rows_of(S.current_table(spark, out + "/t", n).collect()) for n in S.TABLES}
    assert [r[:3] for r in tables["nodes"]] == [(1, 1.0, 2.0), (2, 1.0, 1.0)]
    assert tables["nodes_tags"] == [(1, "amenity", "cafe", "regular")]
    assert tables["ways_tags"] == []
    assert tables["ways_nodes"] == [(9, 1, 0), (9, 2, 1)]
    assert spark.read.parquet(out + "/t/rejected").count() == 1
