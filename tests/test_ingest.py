"""Landed-line parsers: typed good lines, and bad lines quarantined with a reason.

Every line below is made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from eventide.sources.landing import (
    parse_car_lines,
    parse_fare_lines,
    parse_location_lines,
    parse_reading_lines,
    parse_ride_lines,
)
from eventide.sources.tables import SCHEMAS

LANDED = dt.datetime(2024, 4, 1, 12, 0)


def lines(spark, feed, texts):
    return spark.createDataFrame(
        [(feed, "f1", i, LANDED, t) for i, t in enumerate(texts, start=1)], SCHEMAS["landing_lines"]
    )


def split(pair):
    good, bad = pair
    return {r.line_no: r for r in good.collect()}, {r.line_no: r.reason for r in bad.collect()}


def test_ride_lines(spark):
    good, bad = split(parse_ride_lines(lines(spark, "rides", [
        "7,START,2024-04-01 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,2,2013000001,2013500001",
        "7,END,2024-04-01 10:20:00,2024-04-01 10:00:00,-73.99,40.75,,40.76,2,2013000001,2013500001",
        "7,END,2024-04-01 10:20:00,2024-04-01 10:00:00,-73.99,40.75,-73.98,40.76,2,2013000001,2013500001,",
        "8,start,2024-04-01 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,2,1,1",
        "9,START,2024-02-30 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,2,1,1",
        "10,START,2024-04-01 10:00:00,1970-01-01 00:00:00,-73.99,abc,-73.98,40.76,2,1,1",
        "11,START,2024-04-01 10:00:00",
        "x12,START,2024-04-01 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,2,1,1",
        "13,START,2024-04-01 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,99999,1,1",
    ])))
    assert set(good) == {1, 2, 3}
    assert good[1].is_start and good[1].start_time == dt.datetime(2024, 4, 1, 10) and good[1].passenger_cnt == 2
    assert not good[2].is_start and good[2].end_time == dt.datetime(2024, 4, 1, 10, 20)
    assert good[2].start_time == dt.datetime(2024, 4, 1, 10) and good[2].end_lon == 0.0
    assert good[3].end_lon == pytest.approx(-73.98)
    assert bad == {4: "bad_tag", 5: "bad_time", 6: "bad_coordinate", 7: "field_count", 8: "bad_id",
                   9: "bad_passenger_count"}


def test_fare_lines(spark):
    good, bad = split(parse_fare_lines(lines(spark, "fares", [
        "7,2013000001,2013500001,2024-04-01 10:00:00,CSH ,1.50,0.00,12.50",
        "8,2013000001,2013500001,2024-04-01 10:00:00,CRD,,,9.00",
        "9,2013000001,2013500001,2024-04-01 10:00:00,CRD,1.00,0.00,",
        "10,2013000001,2013500001,2024-04-01 10:00:00,CRD,one,0.00,3.00",
        "11,2013000001,2013500001,not a time,CRD,1.00,0.00,3.00",
        "12,2013000001,2013500001,2024-04-01 10:00:00,CRD,1.00,0.00,-3.00",
    ])))
    assert set(good) == {1, 2, 6}
    assert good[1].payment_type == "CSH " and str(good[1].tip) == "1.50" and str(good[1].total_fare) == "12.50"
    assert str(good[2].tip) == "0.00" and str(good[2].tolls) == "0.00"
    assert str(good[6].total_fare) == "-3.00"
    assert bad == {3: "field_count", 4: "bad_amount", 5: "bad_time"}


def _car(fields):
    return ",".join(fields)


def test_car_lines(spark):
    base = ["car-1", "id-1"] + [""] * 21
    base[7], base[9], base[12], base[19], base[20], base[21] = "3.5", "42.0", "7", "30", "-73.9", "40.7"
    zoned = list(base)
    zoned[22] = "2024-04-03T10:15:30+02:00"
    zulu = list(base)
    zulu[22] = "2024-04-03T10:15:30Z"
    compact = list(base)
    compact[22] = "2024-04-03T10:15:30+0530"
    empty_numbers = list(zoned)
    empty_numbers[7] = ""
    short = zoned[:22]
    bad_number = list(zoned)
    bad_number[9] = "fast"
    bad_time = list(zoned)
    bad_time[22] = "yesterday"
    semicolons = "; ".join(zoned)
    good, bad = split(parse_car_lines(lines(spark, "cars", [
        _car(zoned), _car(zulu), _car(compact), _car(empty_numbers), _car(short), _car(bad_number),
        _car(bad_time), semicolons,
    ])))
    assert set(good) == {1, 2, 3, 4, 8}
    assert good[1].event_time == dt.datetime(2024, 4, 3, 8, 15, 30)
    assert good[2].event_time == dt.datetime(2024, 4, 3, 10, 15, 30)
    assert good[3].event_time == dt.datetime(2024, 4, 3, 4, 45, 30)
    assert good[4].consumption == 0.0 and good[1].speed == 42.0 and good[1].car_id == "car-1"
    assert good[8].event_time == good[1].event_time
    assert bad == {5: "field_count", 6: "bad_number", 7: "bad_time"}


def test_reading_and_location_lines(spark):
    good, bad = split(parse_reading_lines(lines(spark, "readings", [
        "temp 21.50", "  Temp\t-3.2  ", "", "temp", "temp 1 2", "temp n/a",
    ])))
    assert {k: (r.key, r.value) for k, r in good.items()} == {1: ("temp", 21.5), 2: ("Temp", -3.2)}
    assert set(bad) == {3, 4, 5, 6}
    good, bad = split(parse_location_lines(lines(spark, "locations", [
        "-73.98, 40.75", "0, 0", "-73.98", "-73.98; 40.75", "north, south",
    ])))
    assert set(good) == {1, 2} and good[2].longitude == 0.0
    assert set(bad) == {3, 4, 5}
