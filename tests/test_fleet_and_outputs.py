"""Forecasts stay ahead of the last hour's counts; publishing and loading twice change nothing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventide.plans.fleet import demand_forecast_hourly
from eventide.plans.rides import hourly_cell_demand
from eventide.sources.outputs import output_report, publish, route_rides_and_fares
from eventide.sources.tables import SCHEMAS, read_table
from eventide.sources.trips import load_trips


def test_forecasts_beat_the_last_hour_and_never_look_ahead(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    got = demand_forecast_hourly(rides).toPandas()
    assert len(got) and (got.forecast >= 0).all()
    demand = hourly_cell_demand(rides).toPandas()
    hours = sorted(demand.window_start.unique())
    before = dict(zip(hours[1:], hours, strict=False))
    pickups = dict(zip(zip(demand.cell, demand.window_start, strict=True), demand.pickups, strict=True))
    pairs = list(zip(got.cell, got.window_start, strict=True))
    assert list(got.actual) == [pickups.get(p, 0) for p in pairs]
    naive = [pickups.get((cell, before[hour]), 0) for cell, hour in pairs]
    assert ((got.forecast - got.actual) ** 2).mean() <= ((got.actual - naive) ** 2).mean()
    starts = rides.filter("is_start").dropDuplicates(["seq"])
    # fewer rides from the last tested hour on leave its forecasts as they were
    latest = got.window_start.max()
    last = F.lit(str(latest)).cast("timestamp")
    thinned = starts.filter((F.col("start_time") < last) | (F.col("seq") % 2 == 0))
    again = demand_forecast_hourly(thinned).toPandas()
    key = ["cell", "window_start"]
    both = got[got.window_start == latest].merge(again, on=key)
    assert len(both) and (abs(both.forecast_x - both.forecast_y) < 1e-9).all()


def test_publishing_twice_changes_nothing(spark, sf001, tmp_path):
    routed = route_rides_and_fares(read_table(spark, sf001, "rides"), read_table(spark, sf001, "fares"))
    root = str(tmp_path / "out")
    publish({name: routed[name] for name in ("late_rides", "matched")}, root)  # interrupted half-way
    publish(routed, root)
    first = sorted(output_report(spark, root).collect())
    publish(routed, root)
    assert sorted(output_report(spark, root).collect()) == first and len(first) == 6


def test_outputs_are_made_from_rows_that_were_judged_once(spark, sf001):
    routed = route_rides_and_fares(read_table(spark, sf001, "rides"), read_table(spark, sf001, "fares"))
    for rows in routed.values():
        assert "FileScan" not in rows._jdf.queryExecution().executedPlan().toString()


def test_repeats_and_gaps_are_published_as_they_came(spark, tmp_path):
    """Made-up rows: deliveries that come twice, a ride with two fares, a fare without an amount and one without a ride."""
    def ride(number, second, seq):
        at = dt.datetime(2024, 4, 1) + dt.timedelta(seconds=second)
        return (number, True, at, at, -73.9, 40.7, -73.9, 40.7, 1, 1, 1, seq)

    def fare(number, second, amount, seq):
        return (number, 1, 1, dt.datetime(2024, 4, 1) + dt.timedelta(seconds=second), "CSH", None, None, amount and Decimal(amount), seq)

    rides = [ride(1, 0, 1), ride(1, 0, 1), ride(2, 100, 2), ride(3, 0, 3), ride(4, 90, 4)]
    fares = [fare(1, 0, 5, 1), fare(1, 0, 5, 1), fare(1, 10, 7, 2), fare(9, 20, None, 3), fare(None, 30, 3, 4)]
    tables = [spark.createDataFrame(rides, SCHEMAS["rides"]), spark.createDataFrame(fares, SCHEMAS["fares"])]
    reports = []
    for root, (started, paid) in (("all", tables), ("none", [t.limit(0) for t in tables])):
        publish(route_rides_and_fares(started, paid), str(tmp_path / root))
        reports.append({r.output: (r["rows"], r.rides, r.total) for r in output_report(spark, str(tmp_path / root)).collect()})
    assert reports[0] == {
        "late_rides": (1, 1, None), "late_fares": (0, 0, 0), "matched": (2, 1, 12),
        "unmatched_rides": (2, 2, None), "unmatched_fares": (2, 1, 3), "latest_fares": (3, 2, 10),
    }
    assert reports[1] == {name: (0, 0, None if name.endswith("_rides") else 0) for name in reports[0]}


def test_loading_trips_twice_changes_nothing(spark, sf001, tmp_path):
    lines, root = read_table(spark, sf001, "landing_lines"), str(tmp_path / "trips")
    load_trips(lines, root)
    counts = [spark.read.parquet(f"{root}/{name}").count() for name in ("trips", "quarantine")]
    load_trips(lines, root)
    assert counts == [spark.read.parquet(f"{root}/{name}").count() for name in ("trips", "quarantine")] and counts[0] > 0
