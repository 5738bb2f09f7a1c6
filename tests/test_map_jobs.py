"""Map jobs against a plain-Python statement of the same rules, on the odd-rows data and hand-made rows."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import map_brute_force as R
from conftest import rows_of
from marlin.plans import map_jobs as J


@pytest.fixture(scope="module")
def raw_rows(odd):
    t = pq.read_table(os.path.join(odd, "map_xml.parquet")).to_pylist()
    return [(r["extract"], r["line_no"], r["xml"]) for r in t]


@pytest.fixture(scope="module")
def cur(raw_rows):
    return R.current(raw_rows)


def test_nodes(spark, odd, cur):
    assert rows_of(J.map_nodes(spark, odd).collect()) == rows_of(R.nodes(cur))


def test_ways(spark, odd, cur):
    assert rows_of(J.map_ways(spark, odd).collect()) == rows_of(R.ways(cur))


def test_node_tags(spark, odd, cur):
    assert rows_of(J.map_node_tags(spark, odd).collect()) == rows_of(R.tag_rows(cur, "node", True))


def test_way_tags(spark, odd, cur):
    assert rows_of(J.map_way_tags(spark, odd).collect()) == rows_of(R.tag_rows(cur, "way", False))


def test_way_nodes(spark, odd, cur):
    assert rows_of(J.map_way_nodes(spark, odd).collect()) == rows_of(R.way_nodes(cur))


def test_count_elements(spark, odd, raw_rows):
    assert rows_of(J.count_elements(spark, odd).collect()) == rows_of(R.count_elements(raw_rows))


def test_classify_keys(spark, odd, cur):
    assert rows_of(J.classify_tag_keys(spark, odd).collect()) == rows_of(R.classify(cur))


def test_contributors(spark, odd, cur):
    c = Counter(R.contributions(cur))
    assert J.distinct_contributors(spark, odd).first()[0] == len(c)
    assert J.single_contribution_users(spark, odd).first()[0] == sum(1 for v in c.values() if v == 1)
    assert rows_of(J.top_contributors(spark, odd).collect()) == rows_of(R.top(c, 10))
    approx = J.distinct_contributors_approx(spark, odd).first()[0]
    assert abs(approx - len(c)) <= 0.05 * len(c)


def test_co_tag_counts(spark, odd, cur):
    assert rows_of(J.religion_counts(spark, odd).collect()) == rows_of(R.top(R.co_tag(cur, "place_of_worship", "religion"), 20))
    assert rows_of(J.cuisine_counts(spark, odd).collect()) == rows_of(R.co_tag(cur, "restaurant", "cuisine").items())
    assert rows_of(J.bank_names(spark, odd).collect()) == rows_of(R.top(R.co_tag(cur, "bank", "name"), 5))


def test_top_amenities(spark, odd, cur):
    c = Counter(v for (_i, k, v, _t) in R.tag_rows(cur, "node", True) if k == "amenity")
    assert rows_of(J.top_amenities(spark, odd).collect()) == rows_of(R.top(c, 10))


def test_audits(spark, odd, cur, raw_rows):
    assert rows_of(J.audit_postcodes(spark, odd).collect()) == rows_of(R.postcodes(cur))
    assert rows_of(J.audit_name_pairs(spark, odd).collect()) == rows_of(R.name_pairs(cur))
    assert rows_of(J.audit_foreign_names(spark, odd).collect()) == rows_of(R.foreign_names(cur))
    assert rows_of(J.dedupe_alias_names(spark, odd).collect()) == rows_of(R.alias_dedupe(cur))
    assert rows_of(J.street_types(spark, odd).collect()) == rows_of(R.street_types(cur))
    assert rows_of(J.map_validate_elements(spark, odd).collect()) == rows_of(R.violations(raw_rows))


def test_quality_report(spark, odd, raw_rows):
    assert rows_of(J.map_quality_report(spark, odd).collect()) == rows_of(R.quality_report(raw_rows))


def test_current_versions(spark, odd, cur):
    got = {(r["kind"], r["id"]): (r["version"], r["extract"], r["line_no"], r["n_versions"]) for r in J.map_current_versions(spark, odd).collect()}
    want = {k: (R.to_int(el.get("version")), e, l, len(vs)) for k, (el, e, l, vs) in cur.items()}
    assert got == want


def test_shred_map_counts_equal_tables(spark, odd, cur, raw_rows):
    counts = {r["table_name"]: r["row_count"] for r in J.shred_map(spark, odd).collect()}
    assert counts["nodes"] == len(R.nodes(cur))
    assert counts["ways_nodes"] == len(R.way_nodes(cur))
    assert counts["rejected"] == sum(1 for _e, _l, x in raw_rows if R.parse(x) is None)


def _rows_df(spark, xmls):
    # made-up map rows for the test
    return spark.createDataFrame([("t.osm", i + 1, x) for i, x in enumerate(xmls)], "extract string, line_no long, xml string")


def test_tag_rules_on_made_up_rows(spark):
    from marlin.operators import mapdata as M

    raw = _rows_df(spark, [
        '<node id="1" version="1"><tag k="name:hi" v="x"/><tag k="addr:street:name" v="Main"/>'
        '<tag k="amenity" v="bank"/><tag k="addr:postcode" v="10089"/><tag k="addr:postcode" v="201301"/>'
        '<tag k="addr:postcode" v="110085"/></node>',
        '<way id="1" version="2"><nd ref="7"/><nd ref="8"/><nd ref="7"/><tag k="name:hi" v="y"/></way>',
        '<node id="2" version="1"/>',
        '<node id="3" versio',
    ])
    cur = M.current_elements(raw)
    nt = sorted(tuple(r) for r in M.explode_tags(M.node_tag_arrays(cur)).collect())
    assert (1, "hindi", "x", "name") in nt
    assert (1, "street:name", "Main", "addr") in nt
    assert (1, "amenity", "bank", "regular") in nt
    assert (1, "postcode", "110089", "addr") in nt
    assert (1, "postcode", "110085", "addr") in nt
    assert not any(v == "201301" for _i, _k, v, _t in nt)
    wt = [tuple(r) for r in M.explode_tags(M.way_tag_arrays(cur)).collect()]
    assert wt == [(1, "hi", "y", "name")]
    wn = sorted(tuple(r) for r in M.way_members(cur).collect())
    assert wn == [(1, 7, 0), (1, 7, 2), (1, 8, 1)]


def test_alias_dedupe_any_order(spark):
    from marlin.operators import mapdata as M

    raw = _rows_df(spark, [
        '<node id="1" version="1"><tag k="name:en" v="A"/><tag k="name" v="A"/></node>',
        '<node id="2" version="1"><tag k="name" v="A"/><tag k="name:en" v="A"/></node>',
        '<node id="3" version="1"><tag k="name" v="A"/><tag k="name:en" v="B"/></node>',
    ])
    out = sorted(tuple(r) for r in M.dedupe_alias_names(M.current_elements(raw)).collect())
    assert out == [(1, "name:en", "A"), (2, "name:en", "A"), (3, "name", "A"), (3, "name:en", "B")]


def test_validation_reports_every_field(spark):
    from marlin.operators import mapdata as M

    raw = _rows_df(spark, [
        '<node id="1" lat="x" lon="" version="1" timestamp="2020-01-01" changeset="5" uid="2" user="u"><tag k="a"/></node>',
        '<way id="2" version="1" timestamp="2020-01-01T00:00:00Z" changeset="5" uid="2" user="u"><nd ref="q"/></way>',
        '<node id="3" la',
    ])
    got = sorted(tuple(r)[1:] for r in M.validate_elements(raw).collect())
    assert got == [
        (1, "node", "lat", "bad_type"),
        (1, "node", "lon", "bad_type"),
        (1, "node", "tag.v", "missing"),
        (1, "node", "timestamp", "bad_type"),
        (2, "way", "nd.ref", "bad_type"),
        (3, None, "*", "malformed"),
    ]


def test_merge_in_any_order_gives_same_table(spark, tmp_path_factory):
    from marlin.operators.upsert import current_versions_view, stored_table, upsert_extract_rows

    xmls = [
        '<node id="1" version="2" uid="5" timestamp="2020-01-02T00:00:00Z"/>',
        '<node id="1" version="1" uid="5" timestamp="2020-01-01T00:00:00Z"/>',
        '<node id="1" uid="5"/>',
        '<way id="1" version="3" uid="6"/>',
        '<node id="7" version="1" uid="5"/>',
    ]
    raw = _rows_df(spark, xmls)

    def load(parts):
        store = str(tmp_path_factory.mktemp("m"))
        for p in parts:
            upsert_extract_rows(p, store)
        return rows_of(current_versions_view(stored_table(spark, store)).collect())

    whole = load([raw])
    assert load([raw.where("line_no <> 1"), raw.where("line_no = 1")]) == whole
    assert load([raw.where("line_no = 1"), raw.where("line_no = 2"), raw]) == whole
    node1 = [r for r in whole if r[0] == "node" and r[1] == 1][0]
    assert node1[2] == 2 and node1[-1] == 2


def test_upsert_that_stops_halfway_loses_nothing(spark, tmp_path_factory):
    from marlin.operators.mapdata import shape_map_tables
    from marlin.operators.upsert import stored_table, upsert_elements
    from marlin.sources.map_xml import parse_elements

    store = str(tmp_path_factory.mktemp("halfway"))
    # made-up elements: the second batch renews one of the first and adds another
    old = parse_elements(_rows_df(spark, ['<node id="1" version="1"><tag k="a" v="b"/></node>', '<node id="2" version="1"/>']))
    new = parse_elements(_rows_df(spark, ['<node id="1" version="2"/>', '<node id="3" version="1"/>']))

    def state():
        tables = [stored_table(spark, store, name).collect() for name in ("nodes", "nodes_tags")]
        return sorted((r["id"], r["version"]) for r in tables[0]), len(tables[1])

    def stops(current):
        failing = current.select(F.raise_error(F.lit("stopped")).cast("string").alias("x"))
        return {"nodes": shape_map_tables(current)["nodes"], "nodes_tags": failing}

    upsert_elements(old, store, shape_map_tables)
    with pytest.raises(Exception, match="stopped"):
        upsert_elements(new, store, stops)
    assert state() == ([(1, 1), (2, 1)], 1)
    for _ in range(2):  # the replay, and a repeated one
        upsert_elements(new, store, shape_map_tables)
        assert state() == ([(1, 2), (2, 1), (3, 1)], 0)
