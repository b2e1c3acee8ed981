"""The tiled search for nearest later points against measuring every pair."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.operators.nearest import SMALLEST_TILE, nearest_later, tiles_to_search
from eventide.plans.live import until_swept


def test_nearest_later_points_equal_a_full_search(spark):
    rng = random.Random(4)
    places = [(rng.gauss(-73.97, 0.03), rng.gauss(40.75, 0.04)) for _ in range(3000)] + [(0.0, 0.0)] * 500 + [(-73.97, 39.27)] * 50 + [(120.0, -33.0)]
    rng.shuffle(places)
    points = spark.createDataFrame([(10 * i, x, y) for i, (x, y) in enumerate(places)], "end_seq long, end_lon float, end_lat float")
    points = points.unionByName(points.limit(100))  # repeated deliveries
    asked = [(n, rng.randrange(36_000), *rng.choice([(rng.gauss(-73.97, 0.05), rng.gauss(40.75, 0.05)), (0.0, 40.7), (-10.0, 10.0)])) for n in range(60)]
    queries = spark.createDataFrame([*asked, (99, 10**9, -73.9, 40.7)], "query_id long, q_seq long, q_lon float, q_lat float")
    pairs = points.join(queries, F.col("end_seq") > F.col("q_seq")).withColumn("km", geo.planar_km("q_lon", "q_lat", "end_lon", "end_lat"))
    best = pairs.groupBy("query_id").agg(F.min(F.struct("km", "end_seq")).alias("b")).select("query_id", "b.*")
    found = nearest_later(points, queries).select("query_id", "km", "end_seq")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, best.collect()))
    assert tiles_to_search(points, queries).groupBy("query_id").count().agg(F.avg("count")).first()[0] < 20  # of over a thousand


def test_a_crowded_tile_is_not_measured_whole(spark):
    rng = random.Random(5)
    crowd = [(i, rng.uniform(-73.9875, -73.9851), rng.uniform(40.7501, 40.7524)) for i in range(20_000)]
    points = spark.createDataFrame(crowd, "end_seq long, end_lon float, end_lat float")
    asked = [(n, rng.randrange(10_000), rng.uniform(-73.9875, -73.9851), rng.uniform(40.7501, 40.7524)) for n in range(30)]
    queries = spark.createDataFrame(asked, "query_id long, q_seq long, q_lon float, q_lat float")
    side = F.lit(SMALLEST_TILE)
    placed = points.select(F.floor(F.col("end_lon") / side).alias("tile_x"), F.floor(F.col("end_lat") / side).alias("tile_y"))
    assert placed.join(tiles_to_search(points, queries), ["tile_x", "tile_y"]).count() < 30 * 500


def test_only_answers_within_reach_are_looked_for(spark):
    points = spark.createDataFrame([(5, -73.9, 40.7), (6, -73.9, 40.7), (7, -73.8, 40.7)], "end_seq long, end_lon float, end_lat float")
    asked = [(1, 1, -73.91, 40.7, float("inf")), (2, 1, -73.91, 40.7, 0.5), (3, 5, -73.91, 40.7, 2.0), (4, 7, -73.91, 40.7, float("inf"))]
    queries = spark.createDataFrame(asked, "query_id long, q_seq long, q_lon float, q_lat float, reach double")
    assert sorted((r.query_id, r.end_seq) for r in nearest_later(points, queries).collect()) == [(1, 5), (3, 6)]


def test_a_query_meets_only_rides_that_arrive_while_it_is_registered(spark):
    queries = spark.createDataFrame(
        [(n, 1000 * n, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=20 * n), -73.9, 40.7) for n in range(50)],
        "query_id long, q_seq long, q_time timestamp, q_lon float, q_lat float",
    )
    late = spark.createDataFrame([(99, 25_500, dt.datetime(2024, 1, 1, 1), -73.9, 40.7)], queries.schema)  # out of order
    swept = until_swept(queries.unionByName(late), queries.unionByName(late))
    until = {r.query_id: r.q_until for r in swept.collect()}
    assert until == {n: 1000 * (n + 1) for n in range(49)} | {49: None, 99: 26_000}
    plan = swept._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan  # a running value instead of all pairs of queries
