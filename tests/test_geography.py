"""Map geometry, area and duplicate jobs against plain Python, on the odd-rows data and on made-up elements."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest

import map_brute_force as R
from conftest import rows_of
from marlin.operators import geography as G
from marlin.plans import map_jobs as J

RADIUS = 6371008.8


def metres(a, b):
    """Distance by the angle between two vectors, another formula than the library's."""
    p, q = ((math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in (map(math.radians, a), map(math.radians, b)))
    cross = math.hypot(p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0])
    return RADIUS * math.atan2(cross, sum(x * y for x, y in zip(p, q)))


def geometry(cur):
    places = {r[0]: r[1:3] for r in R.nodes(cur) if r[0] is not None and None not in r[1:3]}
    members = defaultdict(list)
    for way, node, _ in R.way_nodes(cur):
        members[way].append(node)
    out = []
    for way, *_ in R.ways(cur):
        ids = members[way]
        at = [places[i] for i in ids if i in places]
        closed = len(ids) > 1 and ids[0] is not None and ids[0] == ids[-1]
        length = sum(map(metres, at, at[1:])) + 0.0 if at else None
        box = [f(p[k] for p in at) if at else None for k in (0, 1) for f in (min, max)]
        out.append((way, len(ids), len(ids) - len(at), closed, length, *box))
    return out


def located_tags(cur):
    """(id, (lat, lon), tags) of nodes with a position."""
    at = {r[0]: r[1:3] for r in R.nodes(cur) if None not in r[1:3]}
    tags = defaultdict(set)
    for i, key, value, kind in R.tag_rows(cur, "node", True):
        tags[i].add((key, value, kind))
    return [(i, at[i], tags[i]) for i in at]


def areas(cur):
    n = Counter()
    for _, place, tags in located_tags(cur):
        cells = tuple(math.floor(Decimal(repr(x)) / Decimal("0.02")) for x in place)
        n.update({(*cells, k, v) for k, v, _ in tags if k in ("amenity", "shop", "cuisine") and v is not None})
    area, kind, whole = Counter(), Counter(), Counter()
    for (lat, lon, k, v), c in n.items():
        area[lat, lon, k] += c
        kind[k, v] += c
        whole[k] += c
    share = {r: c / area[r[:3]] for r, c in n.items()}
    return [(*r, c, share[r], share[r] / (kind[r[2:]] / whole[r[2]])) for r, c in n.items()]


def duplicates(cur):
    groups = defaultdict(list)
    for i, place, tags in located_tags(cur):
        regular = [(k, v) for k, v, t in tags if t == "regular" and v]
        names = {v.strip(" ").lower() for k, v in regular if k == "name"} - {""}
        for key in {(n, *kind) for n in names for kind in regular if kind[0] in ("amenity", "shop")}:
            groups[key].append((i, place))
    found = {}
    for places in groups.values():
        for (i, a), (j, b) in combinations(sorted(places), 2):
            if metres(a, b) <= 50:
                found[i, j] = metres(a, b)
    return [(*k, d) for k, d in found.items()]


@pytest.fixture(scope="module")
def cur(odd):
    t = pq.read_table(os.path.join(odd, "map_xml.parquet")).to_pylist()
    return R.current([(r["extract"], r["line_no"], r["xml"]) for r in t])


@pytest.mark.parametrize("job,plain", [(J.map_way_geometry, geometry), (J.map_area_comparison, areas), (J.map_duplicate_places, duplicates)])
def test_jobs_equal_plain_python(spark, odd, cur, job, plain):
    assert rows_of(job(spark, odd).collect(), 5) == rows_of(plain(cur), 5)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Elements made up for the test: an edge of a map cell, a closed way, missing nodes, twins near the date line and the pole."""
    node = lambda i, lat, lon, tags="": f'<node id="{i}" lat="{lat}" lon="{lon}" version="1">{tags}</node>'
    tag = lambda k, v: f'<tag k="{k}" v="{v}"/>'
    cafe = tag("amenity", "cafe") + tag("name", "Blue Cup")
    way = lambda i, refs: f'<way id="{i}" version="1">{"".join(f"<nd ref={chr(34)}{r}{chr(34)}/>" for r in refs)}</way>'
    xml = [
        node(1, 12.34, 77.58, cafe), node(2, 12.3401, 77.58, tag("amenity", "cafe") + tag("name", " BLUE cup ") + tag("shop", "tea")),
        node(3, 12.3399999, 77.58, tag("amenity", "cafe") * 2 + tag("name", "Red Cup")), node(4, "", 77.58, cafe),
        node(5, 0, 179.9999, cafe), node(6, 0, -179.9999, cafe), node(7, 89.9999, 0, cafe), node(8, 89.9999, 120, cafe),
        node(9, 12.3408, 77.58, cafe), way(1, [1, 2, 1]), way(2, [1, 99, 2, 4]), way(3, []), way(4, [99, 98]), way(5, [3]), way(6, ["x", "x"]),
    ]
    folder = tmp_path_factory.mktemp("map")
    spark.createDataFrame([("a", k, x) for k, x in enumerate(xml)], "extract string, line_no long, xml string").write.parquet(f"{folder}/map_xml.parquet")
    return str(folder), R.current([("a", k, x) for k, x in enumerate(xml)])


@pytest.mark.parametrize("job,plain", [(J.map_way_geometry, geometry), (J.map_area_comparison, areas), (J.map_duplicate_places, duplicates)])
def test_made_up_elements(spark, made_up, job, plain):
    folder, cur = made_up
    assert rows_of(job(spark, folder).collect(), 5) == rows_of(plain(cur), 5)


def test_made_up_elements_have_the_cases(spark, made_up):
    pairs = {(r.id_a, r.id_b) for r in J.map_duplicate_places(spark, made_up[0]).collect()}
    assert pairs == {(1, 2), (5, 6), (7, 8)}
    ways = {r.id: r for r in J.map_way_geometry(spark, made_up[0]).collect()}
    assert ways[1].closed and not ways[6].closed and ways[2].n_missing == 2 and ways[5].length_m == 0 and ways[4].length_m is None
    cells = {r.lat_cell for r in J.map_area_comparison(spark, made_up[0]).collect() if r.key == "amenity"}
    assert {616, 617} <= cells


def test_reversed_ways_have_the_same_length(spark):
    nodes = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 1.0, 2.0)], "id long, lat double, lon double")
    ways = spark.createDataFrame([(1,), (2,)], "id long")
    members = spark.createDataFrame([(1, n, k) for k, n in enumerate((1, 2, 3))] + [(2, n, k) for k, n in enumerate((3, 2, 1))], "id long, node_id long, position int")
    one, two = G.way_geometry(ways, members, nodes).orderBy("id").collect()
    assert one.length_m == pytest.approx(two.length_m) and one[5:] == two[5:]
