"""Small worked examples with hand-built rows: the behaviours the jobs promise.

All rows below are made up for the tests. Times are offsets from 2000-01-01 UTC.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from eventide.plans import accounts, cars, fares, prediction, rides, trades
from eventide.plans.live import rule_pair_matches
from eventide.sources.landing import blocklist_filter, moving_average
from eventide.sources.tables import SCHEMAS

T0 = dt.datetime(2000, 1, 1)
HARBOUR = (-74.0123, 40.7031)
GARDEN = (-73.8632, 40.8611)
EPOCH = dt.datetime(1970, 1, 1)


def at(seconds: float = 0, minutes: float = 0, hours: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds, minutes=minutes, hours=hours)


def ride(spark, rows):
    """rows: (ride_id, is_start, start_time, end_time, start point, end point, seq)."""
    data = [
        (rid, is_start, st, et, sp[0], sp[1], ep[0], ep[1], 1, 10 + rid, 100 + rid, seq)
        for rid, is_start, st, et, sp, ep, seq in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["rides"])


def fare(spark, rows):
    """rows: (ride_id, driver_id, start_time, tip, seq)."""
    import decimal

    data = [
        (rid, 10 + rid, drv, st, "CSH", decimal.Decimal(tip), decimal.Decimal("0"), decimal.Decimal("10"), seq)
        for rid, drv, st, tip, seq in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["fares"])


# --- cleansing -----------------------------------------------------------------------------


def test_cleansing_keeps_rides_with_both_ends_in_the_city_box(spark):
    west, east, south, north = (-74.0499, 40.7), (-73.7001, 40.7), (-73.9, 40.5001), (-73.9, 40.9999)
    beyond = [(-74.0501, 40.7), (-73.6999, 40.7), (-73.9, 40.4999), (-73.9, 41.0001)]
    inside = [(n, True, at(), EPOCH, start, end, n) for n, (start, end) in enumerate([(west, east), (south, north), (north, west)])]
    outside = [(10 + n, n % 2 == 0, at(), EPOCH, *((point, HARBOUR) if n < 4 else (HARBOUR, point)), 10 + n) for n, point in enumerate(beyond + beyond)]
    assert sorted(r.ride_id for r in rides.ride_cleansing(ride(spark, inside + outside)).collect()) == [0, 1, 2]


def test_cells_of_landmarks(spark):
    df = ride(spark, [(1, False, at(), at(minutes=5), HARBOUR, GARDEN, 1)])
    row = rides.ride_cells(df).first()
    assert (row.start_cell, row.end_cell) == (59276, 27883)
    centers = {r.cell: (r.lon, r.lat) for r in rides.cell_centers(df).collect()}
    assert centers[27883] == pytest.approx((-73.8631, 40.860625), abs=1e-4)


# --- hourly tips -----------------------------------------------------------------------------


def _top(spark, rows):
    out = fares.hourly_top_driver(fare(spark, rows)).orderBy("window_end").collect()
    return [(int((r.window_end - T0).total_seconds() // 60), r.driver_id, float(r.tips)) for r in out]


def test_hourly_top_driver_sums_each_hour_on_its_own(spark):
    rows = [(11, 42, at(minutes=3), "2.50", 1), (12, 42, at(minutes=59), "0.75", 2), (13, 42, at(minutes=60), "4", 3)]
    assert _top(spark, rows) == [(60, 42, 3.25), (120, 42, 4.0)]


def test_hourly_top_driver_needs_the_largest_sum_not_the_largest_tip(spark):
    rows = [(21, 8, at(minutes=10), "6", 1), (22, 9, at(minutes=20), "4", 2), (23, 9, at(minutes=50), "3", 3), (24, 8, at(minutes=200), "1", 4)]
    assert _top(spark, rows) == [(60, 9, 7.0), (240, 8, 1.0)]


def test_hourly_top_driver_ties_go_to_lowest_driver(spark):
    rows = [(1, 7, at(minutes=1), "3", 1), (2, 5, at(minutes=2), "3", 2)]
    assert _top(spark, rows) == [(60, 5, 3.0)]


# --- popular places --------------------------------------------------------------------------


def test_popular_places_sliding_counts(spark):
    rows = [(i, True, at(minutes=m), EPOCH, HARBOUR, HARBOUR, i) for i, m in enumerate([0, 6, 14], start=1)]
    rows += [(10 + i, False, at(minutes=1), at(minutes=15), GARDEN, GARDEN, 10 + i) for i in range(3)]
    out = rides.popular_places(ride(spark, rows), threshold=2).collect()
    got = sorted((r.is_start, int((r.window_end - T0).total_seconds() // 60), r["count"]) for r in out)
    assert got == sorted([(True, 10, 2), (True, 15, 3), (True, 20, 2), (False, 20, 3), (False, 25, 3), (False, 30, 3)])


# --- joins -----------------------------------------------------------------------------------


def test_rides_and_fares_pairs_in_any_order(spark):
    r = ride(spark, [(1, True, at(), EPOCH, HARBOUR, GARDEN, 5), (2, True, at(), EPOCH, HARBOUR, GARDEN, 1)])
    f = fare(spark, [(1, 1, at(), "1", 2), (2, 2, at(), "1", 6)])
    got = sorted((x.ride_id, x.ride_seq, x.fare_seq) for x in fares.rides_and_fares(r, f).collect())
    assert got == [(1, 5, 2), (2, 1, 6)]


def test_expiring_join_reports_the_lonely_fare(spark):
    r = ride(spark, [(1, True, at(), EPOCH, HARBOUR, GARDEN, 1)])
    f = fare(spark, [(1, 1, at(), "1", 3), (2, 2, at(), "1", 2)])
    got = sorted((x.ride_id, x.status) for x in fares.expiring_join(r, f).collect())
    assert got == [(1, "matched"), (2, "unmatched_fare")]


def _trades(spark, trade_rows, version_rows):
    t = spark.createDataFrame(
        [(T0 + dt.timedelta(milliseconds=ms), 1, f"trade {ms}", seq) for ms, seq in trade_rows], SCHEMAS["trades"]
    )
    v = spark.createDataFrame(
        [(T0 + dt.timedelta(milliseconds=ms), 1, f"version {ms}", seq) for ms, seq in version_rows],
        SCHEMAS["customer_versions"],
    )
    return t, v


def _versions(out):
    rows = sorted(out.collect(), key=lambda r: r.seq)
    return [None if r.version_time is None else int((r.version_time - T0).total_seconds() * 1000) for r in rows]


def test_joins_look_up_by_event_time_or_by_arrival(spark):
    # a version that is valid early but arrives last counts for the event-time join only
    t, v = _trades(spark, [(300, 2), (420, 4), (90, 6), (700, 7)], [(100, 1), (400, 3), (650, 5), (250, 8)])
    assert _versions(trades.event_time_join(t, v)) == [250, 400, None, 650]
    assert _versions(trades.latest_value_join(t, v)) == [100, 400, 650, 650]


def test_event_time_join_without_any_version_keeps_the_trade(spark):
    t, v = _trades(spark, [(1000, 2)], [(5000, 1)])
    assert _versions(trades.event_time_join(t, v)) == [None]


def test_blocklist_drops_words_only_after_the_block(spark):
    lines = spark.createDataFrame(
        [
            ("blocked_words", "b1", 1, at(seconds=10), "gravel"),
            ("words", "w1", 1, at(seconds=9), "gravel"),
            ("words", "w1", 2, at(seconds=11), "gravel"),
            ("words", "w1", 3, at(seconds=11), "pebble"),
        ],
        SCHEMAS["landing_lines"],
    )
    got = [r.word for r in blocklist_filter(lines).orderBy("line_no").collect()]
    assert got == ["gravel", "pebble"]


def test_rule_pairs_consume_waiting_items(spark):
    items = spark.createDataFrame(
        [(i, "green", s, i) for i, s in enumerate(["rectangle", "circle", "rectangle", "circle", "triangle"], start=1)],
        SCHEMAS["shape_items"],
    )
    rules = spark.createDataFrame([(1, "rectangle", "triangle"), (2, "circle", "circle")], SCHEMAS["shape_rules"])
    got = sorted((r.rule_id, r.first_item_id, r.second_item_id) for r in rule_pair_matches(items, rules).collect())
    assert got == [(1, 1, 5), (1, 3, 5), (2, 2, 4)]


# --- readings, alerts and segments --------------------------------------------------------------


def test_moving_average_of_last_two(spark):
    lines = spark.createDataFrame(
        [("readings", "r", i, at(seconds=i), f"k {v}") for i, v in enumerate([2, 5, 9], start=1)],
        SCHEMAS["landing_lines"],
    )
    assert [r.average for r in moving_average(lines).orderBy("line_no").collect()] == [2.0, 3.5, 7.0]


def _txns(spark, rows):
    return spark.createDataFrame(
        [(1, at(seconds=s), amount, i) for i, (s, amount) in enumerate(rows, start=1)], SCHEMAS["account_txns"]
    )


@pytest.mark.parametrize(
    "rows, alerts",
    [
        ([(0, 0.5), (30, 600.0)], 1),
        ([(0, 0.5), (10, 20.0), (30, 600.0)], 0),
        ([(0, 1.0), (30, 600.0)], 0),
        ([(0, 0.5), (30, 500.0)], 0),
        ([(0, 0.5), (60, 600.0)], 0),
    ],
)
def test_fraud_alerts_small_then_large(spark, rows, alerts):
    assert accounts.fraud_alerts(_txns(spark, rows)).count() == alerts


def _cars(spark, speeds, throttles=None):
    throttles = throttles or [0.0] * len(speeds)
    return spark.createDataFrame(
        [("e%d" % i, "car", at(seconds=i), 0.0, 0.0, None, float(s), t, None, i)
         for i, (s, t) in enumerate(zip(speeds, throttles), start=1)],
        SCHEMAS["car_events"],
    )


def test_stop_delimited_segments_and_pattern(spark):
    df = _cars(spark, [5, 0, 7, 9, 0, 0, 4])
    seg = sorted(r.length for r in cars.driving_segments(df).collect())
    pat = sorted(r.length for r in cars.driving_segments_pattern(df).collect())
    assert seg == [1, 2]
    assert pat == [2]


@pytest.mark.parametrize("throttles, label", [([0, 4], "calm"), ([0, 5], "busy"), ([0, 10], "crazy")])
def test_segment_labels(spark, throttles, label):
    df = _cars(spark, [1, 1], [float(t) for t in throttles])
    row = cars.driving_sessions(df).first()
    assert row.label == label


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = spark.createDataFrame(
        [("e%d" % i, "car", at(seconds=s), 0.0, 0.0, None, 1.0, 0.0, None, i) for i, s in enumerate([0, 15, 31])],
        SCHEMAS["car_events"],
    )
    assert sorted(r.length for r in cars.driving_sessions(df).collect()) == [1, 2]


# --- long rides and prediction -----------------------------------------------------------------


def _long(spark, rows):
    df = ride(spark, rows)
    return (
        sorted(r.ride_id for r in rides.long_rides(df).collect()),
        sorted((r.ride_id, r.status) for r in rides.long_rides_pattern(df).collect()),
    )


def test_long_rides_end_within_limit(spark):
    assert _long(spark, [(1, True, at(), EPOCH, HARBOUR, GARDEN, 2), (1, False, at(), at(minutes=1), HARBOUR, GARDEN, 1)]) == (
        [], [(1, "completed")])


def test_long_rides_without_end(spark):
    assert _long(spark, [(1, True, at(), EPOCH, HARBOUR, GARDEN, 1)]) == ([1], [(1, "timed_out")])


def test_long_rides_end_at_exactly_two_hours(spark):
    rows = [(1, True, at(), EPOCH, HARBOUR, GARDEN, 1), (1, False, at(), at(hours=2), HARBOUR, GARDEN, 2)]
    assert _long(spark, rows) == ([], [(1, "timed_out")])


def test_lone_end_gives_nothing(spark):
    assert _long(spark, [(1, False, at(), at(minutes=1), HARBOUR, GARDEN, 1)]) == ([], [])


def test_travel_time_prediction_learns_slope(spark):
    # Two ENDs teach 3 minutes per km; a later START asks for a longer trip of the same direction.
    origin = (-73.98, 40.75)
    one_km_east = (origin[0] + 1 / (110.25 * abs(math.cos(40.75))), 40.75)
    df = ride(spark, [
        (9, True, at(minutes=0), EPOCH, origin, one_km_east, 1),
        (1, False, at(minutes=0), at(minutes=3), origin, one_km_east, 2),
        (2, False, at(minutes=10), at(minutes=13), origin, one_km_east, 3),
        (3, True, at(minutes=20), EPOCH, origin, one_km_east, 4),
    ])
    got = {r.ride_id: r.minutes for r in prediction.travel_time_prediction(df).collect()}
    assert got[9] == -1
    assert got[3] in (2, 3)
    model = prediction.travel_time_model(df).first()
    assert model.n == 2 and model.slope == pytest.approx(3.0, rel=1e-3)
