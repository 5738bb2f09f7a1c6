"""Networks by shared places, against a plain search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import map_brute_force as R
import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from marlin.operators.networks import joined_networks
from marlin.plans import map_jobs as J


def searched(members):
    """Smallest item that each item reaches."""
    at, of, found = defaultdict(set), defaultdict(set), {}
    for item, place in members:
        at[place].add(item)
        of[item].add(place)
    for start in sorted(of):
        todo = [] if start in found else [start]
        while todo:
            item = todo.pop()
            if item not in found:
                found[item] = start
                todo += [other for place in of[item] for other in at[place]]
    return found


def test_chains_stars_and_repeats(spark):
    rng = random.Random(4)
    names = rng.sample(range(10_000), 300)
    chain = [(k, p) for k in range(200) for p in (k, k + 1)]
    mixed = [(names[k] + 1000, p) for k in range(200) for p in (k + 1000, k + 1001)]
    star = [(20_000 + k, 5000) for k in range(300)] + [(30_000, 5001), (30_000, 5001)]
    members = chain + mixed + star
    odd = [(None, 1), (7, None), (40_000, None)]
    rows = spark.createDataFrame(members + odd, "item long, place long")
    assert dict(joined_networks(rows).collect()) == searched(members)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_roads_are_joined_by_shared_nodes(spark, data_root, folder):
    table = pq.read_table(f"{data_root}/{folder}/map_xml.parquet").to_pylist()
    cur = R.current([(r["extract"], r["line_no"], r["xml"]) for r in table])
    roads = {i for i, key, _, kind in R.tag_rows(cur, "way", False) if key == "highway" and kind == "regular"}
    found = searched([(i, node) for i, node, _ in R.way_nodes(cur) if i in roads and node is not None])
    network = {i: found.get(i, i) for i in roads}
    sizes = Counter(network.values())
    want = [(i, n, sizes[n]) for i, n in network.items()]
    assert want and rows_of(J.map_road_network(spark, f"{data_root}/{folder}").collect()) == rows_of(want)
