"""Round trip of the ride message codec, and what every route must look like."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from eventide.plans.routes import route_cells
from eventide.sources.codec import decode_rides, encode_rides
from eventide.sources.tables import SCHEMAS, read_table

ELEVEN = ["ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
          "passenger_cnt", "taxi_id", "driver_id"]


def test_codec_round_trip_is_exact(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    decoded, bad = decode_rides(encode_rides(rides))
    assert bad.count() == 0
    original = rides.select("seq", *ELEVEN)
    back = decoded.select("seq", *ELEVEN)
    assert original.exceptAll(back).count() == 0
    assert back.exceptAll(original).count() == 0


def test_codec_keeps_repeats(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    assert encode_rides(rides).count() == rides.count()


def _point(lon, lat):
    """Place on the grid in cells, from the stored float coordinates."""
    return (74.05 - abs(float(np.float32(lon)))) / 0.0014, (41.0 - float(np.float32(lat))) / 0.00125


def _touches(cell, a, b, slack=1e-6):
    """Whether the line from a to b passes through the cell (clipped against its four sides)."""
    low, high = 0.0, 1.0
    for k, side in enumerate((cell % 250, cell // 250)):
        move = b[k] - a[k]
        if move == 0:
            if not side - slack <= a[k] <= side + 1 + slack:
                return False
            continue
        enter, leave = sorted(((side - slack - a[k]) / move, (side + 1 + slack - a[k]) / move))
        low, high = max(low, enter), min(high, leave)
    return low <= high


def _routes(spark, rows):
    t = dt.datetime(2024, 4, 1)
    table = [(i, start, t, t, *coords, 1, 7, 8, 2 * i + start) for i, start, coords in rows]
    got = {}
    for row in route_cells(spark.createDataFrame(table, SCHEMAS["rides"])).orderBy("ride_id", "step").collect():
        assert row.step == len(got.setdefault(row.ride_id, []))
        got[row.ride_id].append(row.cell)
    return got


def test_routes_run_from_pickup_to_drop_off(spark):
    rng = random.Random(12)
    place = lambda: (rng.uniform(-74.04, -73.71), rng.uniform(40.51, 40.99))
    lines = [(*place(), *place()) for _ in range(150)]
    lines += [(-73.9, 40.7, -73.9, 40.7), (-73.9, 40.6, -73.9, 40.8), (-73.8, 40.7, -74.0, 40.7), (-74.0, 40.9, -73.8, 40.6)]
    got = _routes(spark, [(i, i % 2 == 0, line) for i, line in enumerate(lines)])
    for i, line in enumerate(lines):
        a, b = _point(*line[:2]), _point(*line[2:])
        cells = got[i]
        assert [cells[0], cells[-1]] == [math.floor(p[0]) + 250 * math.floor(p[1]) for p in (a, b)]
        assert all(abs(d % 250 - e % 250) + abs(d // 250 - e // 250) == 1 for d, e in zip(cells, cells[1:]))
        assert all(_touches(cell, a, b) for cell in cells)


def test_routes_have_each_ride_once_and_stay_on_the_grid(spark):
    city = (-73.95, 40.75)
    got = _routes(spark, [(1, True, (*city, -73.94, 40.75)), (1, False, (*city, -73.94, 40.75)), (2, True, (*city, 0.0, 0.0)), (3, True, (0.0, 0.0, *city))])
    assert len(got[1]) == len(set(got[1]))
    assert sorted(got[2]) == sorted(got[3]) and 1 < len(got[2]) < 650
    assert all(0 <= cell < 250 * 400 for cell in got[2])
