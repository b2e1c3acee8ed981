"""Finds for each query point the nearest of many later points without measuring them all.

Points are summed up by places (their coordinates) and places by tiles of five sizes: the box around
a tile's points and the newest of them. A tile with a point newer than the query has an answer no
farther than its box's farthest corner; tiles whose box begins beyond that can't hold the answer.
The largest tiles are searched first, then the smaller ones inside those that remain, down to single
places, so a query meets a few tiles of each size however many points there are. Of the points that
share the nearest place, a running value finds the first one after the query. The answer is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators.broadcast import control_join
from eventide.operators.scan import Running, range_block, running
from eventide.session import checkpoint_root

SMALLEST_TILE = 0.0001  # degrees; city coordinates, stored as floats, take a few hundred values in it at most
SIZES = 5  # each is eight times as long and wide as the one before
QUERY = ["query_id", "q_seq", "q_lon", "q_lat", "reach"]


def _places(points: DataFrame) -> DataFrame:
    """The distinct coordinates of the points with the newest point at each."""
    return points.groupBy("end_lon", "end_lat").agg(F.max("end_seq").alias("last_seq"))


def _tile(coordinate: str, size: int) -> Column:
    """Tile number along one side. It is never null, so that joins on it add no filter and all sizes share one aggregate of places."""
    return F.coalesce(F.shiftright(F.floor(F.col(coordinate).cast("double") / SMALLEST_TILE), 3 * size), F.lit(0).cast("long"))


def _tiles(places: DataFrame, size: int) -> DataFrame:
    """The tiles of one size: the box around the places, the range of the factor between degrees of longitude and distance."""
    scale = F.abs(F.cos(F.col("end_lat").cast("double")))
    box = [pick(f"end_{c}").alias(f"{side}_{c}") for side, pick in (("min", F.min), ("max", F.max)) for c in ("lon", "lat")]
    return places.groupBy(_tile("end_lon", size).alias("tile_x"), _tile("end_lat", size).alias("tile_y")).agg(
        *box, F.min(scale).alias("min_scale"), F.max(scale).alias("max_scale"), F.max("last_seq").alias("last_seq")
    )


def _bounds(c: str) -> tuple[Column, Column]:
    """The least and the greatest difference between the query's coordinate and one in the box."""
    low, high = (F.col(f"q_{c}").cast("double") - F.col(f"{side}_{c}").cast("double") for side in ("min", "max"))
    return F.greatest(F.lit(0.0), -low, high), F.greatest(F.abs(low), F.abs(high))


def _within_reach(met: DataFrame, nearest: Column, farthest: Column, keep: list[str]) -> DataFrame:
    """Of what a query meets, that which begins no farther than where an answer is certain."""
    near = met.select(*QUERY, *keep, nearest.alias("_nearest"), farthest.alias("_farthest")).where("_nearest <= reach")
    reach = F.least("reach", F.min("_farthest").over(Window.partitionBy("query_id")))
    return near.withColumn("reach", reach).where("_nearest <= reach").select(*QUERY, *keep)


def _tiles_within_reach(met: DataFrame) -> DataFrame:
    (lat, far_lat), (lon, far_lon) = _bounds("lat"), _bounds("lon")
    lon, far_lon = lon * F.col("min_scale"), far_lon * F.col("max_scale")
    nearest = F.lit(geo.KM_PER_DEGREE * (1 - 1e-6)) * F.sqrt(lat * lat + lon * lon)  # a little less and more, for rounding
    farthest = F.lit(geo.KM_PER_DEGREE * (1 + 1e-6)) * F.sqrt(far_lat * far_lat + far_lon * far_lon)
    return _within_reach(met, nearest, farthest, ["tile_x", "tile_y"])


def _search(places: DataFrame, queries: DataFrame) -> DataFrame:
    reach = F.col("reach") if "reach" in queries.columns else F.lit(float("inf"))
    asked = queries.select(*QUERY[:-1], reach.alias("reach"))
    later = F.col("last_seq") > F.col("q_seq")
    found = _tiles_within_reach(control_join(_tiles(places, SIZES - 1), asked, later))
    for size in range(SIZES - 2, -1, -1):
        inside = _tiles(places, size).withColumnsRenamed({"tile_x": "_x", "tile_y": "_y"}).withColumns(
            {"tile_x": F.shiftright("_x", 3), "tile_y": F.shiftright("_y", 3)}
        )
        met = inside.join(found, ["tile_x", "tile_y"]).where(later).drop("tile_x", "tile_y")
        found = _tiles_within_reach(met.withColumnsRenamed({"_x": "tile_x", "_y": "tile_y"}))
    return found


def tiles_to_search(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query the smallest tiles (tile_x, tile_y) that may hold its nearest later point."""
    return _search(_places(points), queries)


def nearest_places(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query the place (end_lon, end_lat) of its nearest later point, and ``km``; several if they are equally near."""
    places = _places(points)
    placed = places.withColumns({"tile_x": _tile("end_lon", 0), "tile_y": _tile("end_lat", 0)})
    met = placed.join(_search(places, queries), ["tile_x", "tile_y"]).where("last_seq > q_seq")
    met = met.withColumn("km", geo.planar_km("q_lon", "q_lat", "end_lon", "end_lat"))
    near = _within_reach(met, F.col("km") * (1 - 1e-6), F.col("km") * (1 + 1e-6), ["end_lon", "end_lat", "km"])
    least = F.min("km").over(Window.partitionBy("query_id"))
    return near.withColumn("_least", least).where("km = _least").drop("_least", "reach")


def nearest_later(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query the nearest point that came after it, the first one of equally near ones.

    ``points`` has end_seq, end_lon, end_lat and any payload, repeats included; ``queries`` has
    query_id, q_seq, q_lon and q_lat, and may have ``reach``: the km beyond which no answer is wanted.
    Returns both sides' columns and ``km``. Queries without a later point give no row.
    """
    checkpoint_root(points.sparkSession)
    nearest = nearest_places(points, queries).checkpoint()  # about one row per query, read twice below
    place = ["end_lon", "end_lat"]
    there = points.join(nearest.select(*place), place, "left_semi")
    both = there.select(*place, F.col("end_seq").alias("seq"), F.struct(*points.columns).alias("_point")).unionByName(
        nearest.select(*place, F.col("q_seq").alias("seq"), F.struct("query_id", "q_seq", "q_lon", "q_lat", "km").alias("_query")),
        allowMissingColumns=True,
    ).withColumn("_is_query", F.col("_query").isNotNull())
    block = range_block(both, "seq", source=points.select(F.col("end_seq").alias("seq")))
    # Backwards, a query comes before a point of the same number, which is not later.
    seen = running(both, place, ["seq", "_is_query"], block, [Running("_next", "last", F.col("_point"))], reverse=True)
    answers = seen.where("_query is not null").select("_query.*", "_next")
    best = answers.groupBy("query_id").agg(F.min_by(F.struct("_next", "q_seq", "q_lon", "q_lat", "km"), "_next.end_seq").alias("best"))
    return best.select("query_id", "best._next.*", "best.q_seq", "best.q_lon", "best.q_lat", "best.km")
