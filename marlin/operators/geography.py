"""Places on the map: lengths of ways, map areas and what stands in them, and places that were mapped twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6371008.8


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees (haversine, exact for short distances too)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    across = F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    half = F.sqrt(F.pow(F.sin((lat_b - lat_a) / 2), 2) + across)
    return 2 * EARTH_RADIUS * F.asin(F.when(half > 1, 1.0).otherwise(half))


def way_geometry(ways: DataFrame, members: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per way: members, missing ones, whether it is closed, its length and the box around it.

    ``ways`` has id, ``members`` (id, node_id, position), ``nodes`` (id, lat, lon). A member without a position on
    the map is passed over, so its neighbours join. The members of a way are walked in order by a window, which
    spills; only node ids and positions are shuffled.
    """
    places = nodes.where("lat is not null and lon is not null").select(F.col("id").alias("node_id"), "lat", "lon")
    located = members.join(places, "node_id", "left")
    order = Window.partitionBy("id").orderBy("position")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("lat").isNotNull(), F.struct("lat", "lon")), ignorenulls=True).over(before)
    steps = located.withColumn("last", last).withColumn(
        "step", F.when(F.col("lat").isNotNull(), F.coalesce(distance(F.col("last.lat"), F.col("last.lon"), F.col("lat"), F.col("lon")), F.lit(0.0)))
    )
    ends = F.min_by("node_id", "position") == F.max_by("node_id", "position")
    found = steps.groupBy(F.col("id").alias("__way")).agg(
        F.count("*").alias("n_members"),
        F.count_if(F.col("lat").isNull()).alias("n_missing"),
        (F.coalesce(ends, F.lit(False)) & (F.count("*") > 1)).alias("closed"),
        F.sum("step").alias("length_m"),
        *(f(c).alias(f"{name}_{c}") for c in ("lat", "lon") for name, f in (("min", F.min), ("max", F.max))),
    )
    counts = {"n_members": F.coalesce("n_members", F.lit(0)), "n_missing": F.coalesce("n_missing", F.lit(0))}
    filled = ways.select("id").join(found, F.col("id").eqNullSafe(F.col("__way")), "left").drop("__way")
    return filled.withColumns(counts | {"closed": F.coalesce("closed", F.lit(False))})


def cell(degrees: Column, per_degree: int) -> Column:
    """Number of the map cell that a coordinate falls into, exact for coordinates on an edge.

    The decimal digits of the coordinate are used: 12.34 as a binary fraction may lie just below 12.34.
    """
    return F.floor(degrees.try_cast("decimal(30,20)") * F.lit(per_degree)).cast("bigint")


def area_concentration(places: DataFrame, area: Sequence[str]) -> DataFrame:
    """How often each (key, value) stands in each area, its share there, and that share against the whole map.

    ``places`` has the columns of ``area``, key and value, with one row for each thing that is counted. Only counts are shuffled.
    """
    counts = places.groupBy(*area, "key", "value").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*area, "key"))
    whole = places.groupBy("key", "value").agg(F.count("*").alias("__n"))
    keys = places.groupBy("key").agg(F.count("*").alias("__all"))
    whole = whole.join(keys, "key").select("key", "value", (F.col("__n") / F.col("__all")).alias("__share"))
    return counts.withColumn("share", share).join(whole, ["key", "value"]).select(
        *area, "key", "value", "n", "share", (F.col("share") / F.col("__share")).alias("concentration")
    )


def close_pairs(places: DataFrame, alike: Sequence[str], metres: float) -> DataFrame:
    """(id_a, id_b, distance_m) for places that agree in all columns of ``alike`` and stand at most ``metres`` apart.

    ``places`` has id, lat, lon and ``alike``; an id may have several rows. Positions become points in space,
    which are sorted into cubes with edges of ``metres``: close places lie in the same or in neighbouring cubes, also
    at the poles and across the line where longitudes start again.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    space = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    edge = metres * 1.000001
    cubes = places.select("id", "lat", "lon", *alike, *(F.floor(c * EARTH_RADIUS / edge).alias(f"__{k}") for k, c in enumerate(space)))
    near = cubes
    for k in range(3):
        near = near.withColumn(f"__{k}", F.explode(F.sequence(F.col(f"__{k}") - 1, F.col(f"__{k}") + 1)))
    near = near.select(*(F.col(c).alias(f"{c}_b") if c in ("id", "lat", "lon") else c for c in near.columns))
    pairs = cubes.join(near, [*alike, "__0", "__1", "__2"]).where("id < id_b")
    apart = distance(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    pairs = pairs.select(F.col("id").alias("id_a"), "id_b", apart.alias("distance_m")).where(F.col("distance_m") <= metres)
    return pairs.distinct()
