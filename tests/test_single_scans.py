"""Running aggregates read and shuffle their input once: the part that carries totals between blocks reuses the rows of the other."""

from __future__ import annotations

import pytest

from eventide.plans import accounts, cars, prediction, rides, sql_views
from eventide.sources.tables import read_table

JOBS = {
    "longest_ride_per_cell": ("rides", rides.longest_ride_per_cell),
    "ride_count": ("rides", rides.ride_count),
    "late_event_split": ("rides", rides.late_event_split),
    "global_event_sort": ("rides", rides.global_event_sort),
    "travel_time_prediction": ("rides", prediction.travel_time_prediction),
    "driving_sessions": ("car_events", cars.driving_sessions),
    "driving_segments": ("car_events", cars.driving_segments),
    "keyed_event_sort": ("car_events", cars.keyed_event_sort),
    "fraud_alerts": ("account_txns", accounts.fraud_alerts),
}


@pytest.mark.parametrize("name", JOBS)
def test_input_is_scanned_once(spark, sf001, name):
    table, job = JOBS[name]
    result = job(read_table(spark, sf001, table))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows reused exchanges before it runs
    try:
        plan = result.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1


def test_popular_places_copy_counts_instead_of_rides_into_windows(spark, sf001):
    for run in (rides.run_popular_places, sql_views.run_popular_places_sql):
        plan = run(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "Expand" not in plan
