"""Nearest neighbours on a sphere, exact, without comparing all pairs.

Points become unit vectors, so neither the poles nor the 180th meridian is special. Space is cut into cubes, at each level
half as wide as at the one before. Every spot first looks into its smallest cube that holds enough venues: the distance
of the last one it needs there bounds how far away its neighbours can be. That ball touches at most eight
cubes of its own width, in which all neighbours must lie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import number_or_null
from ..session import materialize

EARTH_RADIUS = 6371008.8
#: The narrowest cubes are about 12 metres wide.
FINEST = 20
#: Cubes up to this level cover the globe with fewer than 100,000, however many venues there are.
COARSEST = 6
CUBE = ["level", "x", "y", "z"]


def located(venues: DataFrame) -> DataFrame:
    """(id, latitude, longitude) of the venues whose coordinates are numbers on the globe."""
    numbers = venues.select("id", number_or_null(F.col("latitude")).alias("latitude"), number_or_null(F.col("longitude")).alias("longitude"))
    return numbers.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    square = half[0] * half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1] * half[1]
    return F.round(2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(square)))).cast("long")


def _unit_vector() -> list[Column]:
    """Each axis scaled to 0..1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [(axis + 1) / 2 for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _place(axis: Column, level: Column) -> Column:
    """Number of the cube along one axis."""
    width = F.pow(F.lit(2.0), level)
    return F.greatest(F.lit(0.0), F.least(F.floor(axis * width).cast("double"), width - 1)).cast("int")


def _closest(queries: DataFrame, cubes: DataFrame, count: int) -> DataFrame:
    """(spot, neighbour, metres): the first venues in the cubes of each query, by distance and id.

    Cubes of levels that no query looks at stay behind. The ranking is cut to ``count`` within each task before rows are
    shuffled.
    """
    queries = materialize(queries, "queries")
    used = cubes.join(F.broadcast(queries.select("level").distinct()), "level", "left_semi")
    others = used.select(*CUBE, F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "ids")
    near = queries.join(others, CUBE).select(
        "spot", distance(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("metres"), F.explode("ids").alias("neighbour")
    )
    order = Window.partitionBy("spot").orderBy("metres", "neighbour")
    return near.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= count).drop("_n")


def nearest(venues: DataFrame, count: int = 5) -> DataFrame:
    """(id, rank, neighbour_id, distance_m): the ``count`` nearest other venues of each venue, by distance and then id.

    ``venues`` has a unique id and coordinates as text; rows without usable ones take no part. Of venues at one
    spot only the smallest ids can be anyone's neighbours, so a crowded spot is searched once.
    """
    points = materialize(located(venues), "located")
    spot = Window.partitionBy("latitude", "longitude").orderBy("id")
    first = points.withColumn("_n", F.row_number().over(spot)).filter(F.col("_n") <= count + 1)
    grouped = first.groupBy("latitude", "longitude").agg(F.min("id").alias("spot"), F.collect_list("id").alias("ids"))
    spots = materialize(grouped.withColumn("u", F.array(*_unit_vector())), "spots")

    level = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    leveled = spots.select("*", level)
    cubes = materialize(
        leveled.select("spot", "latitude", "longitude", "ids", "level", *[_place(F.get("u", F.lit(n)), F.col("level")).alias(c) for n, c in enumerate("xyz")]),
        "cubes",
    )
    enough = materialize(cubes.groupBy(*CUBE).agg(F.sum(F.size("ids")).alias("n")).filter(F.col("n") > count).drop("n"), "full-cubes")
    coarse = F.col("level") <= COARSEST
    inside = [cubes.filter(coarse).join(F.broadcast(enough.filter(coarse)), CUBE), cubes.filter(~coarse).join(enough.filter(~coarse), CUBE)]
    own = inside[0].union(inside[1]).groupBy("spot").agg(F.max("level").alias("level"))
    reach = _closest(cubes.join(own, ["spot", "level"]).drop("ids"), cubes, count + 1).groupBy("spot").agg(F.max("metres").alias("reach"))

    # A metre more than the rounded distance; without enough venues the ball is the whole globe.
    angle = F.least(F.lit(math.pi), (F.coalesce("reach", F.lit(math.inf)) + 1) / EARTH_RADIUS)
    radius = F.sin(angle / 2)
    ball = spots.join(reach, "spot", "left").select(
        "spot", "latitude", "longitude", "u", (radius / 2 + 1e-12).alias("r"),
        F.greatest(F.lit(0), F.least(F.lit(FINEST), F.floor(-F.log2(radius + 1e-12)) - 1)).cast("int").alias("level"),
    )
    for n, c in enumerate("xyz"):
        ends = [_place(F.get("u", F.lit(n)) + side * F.col("r") * 2, F.col("level")) for side in (-1, 1)]
        ball = ball.withColumn(c, F.explode(F.sequence(*ends)))
    lists = _closest(ball, cubes, count + 1).groupBy("spot").agg(F.array_sort(F.collect_list(F.struct("metres", "neighbour"))).alias("near"))

    at_spot = points.join(spots.select("latitude", "longitude", "spot"), ["latitude", "longitude"]).join(lists, "spot")
    others = F.slice(F.filter("near", lambda other: other["neighbour"] != F.col("id")), 1, count)
    ranked = at_spot.select("id", F.posexplode(others).alias("place", "other"))
    return ranked.select("id", (F.col("place") + 1).alias("rank"), F.col("other.neighbour").alias("neighbour_id"), F.col("other.metres").alias("distance_m"))
