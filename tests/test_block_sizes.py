"""Running aggregates give the same answer however finely the order is cut into blocks."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from row_comparison import assert_same_rows
from eventide.operators.scan import range_block
from eventide.plans import accounts, cars, rides, trades
from eventide.sources import landing

CASES = {
    "ride_count": (rides.run_ride_count, rides.RIDE_COUNT_SQL),
    "global_event_sort": (rides.run_global_event_sort, rides.GLOBAL_EVENT_SORT_SQL),
    "event_time_join": (trades.run_event_time_join, trades.EVENT_TIME_JOIN_SQL),
    "customer_version_history": (trades.run_customer_version_history, trades.CUSTOMER_VERSION_HISTORY_SQL),
    "driving_segments": (cars.run_driving_segments, cars.DRIVING_SEGMENTS_SQL),
    "fraud_alerts": (accounts.run_fraud_alerts, accounts.FRAUD_ALERTS_SQL),
    "moving_average": (landing.run_moving_average, landing.MOVING_AVERAGE_SQL),
    "convert_raw_trips": (landing.run_convert_raw_trips, landing.CONVERT_RAW_TRIPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_tiny_blocks_change_nothing(name, spark, duck, sf001):
    job, sql = CASES[name]
    spark.conf.set("eventide.scan.block_rows", "7")
    try:
        assert_same_rows(job(spark, sf001), duck.execute(sql).df())
    finally:
        spark.conf.unset("eventide.scan.block_rows")


def test_blocks_stay_even_with_long_tails(spark):
    """Values that crowd in the middle and thin out far to both sides fill blocks of similar size."""
    angle = ((F.col("id") + 1) / F.lit(400_001) - 0.5) * F.pi()
    rows = spark.range(400_000).select((F.tan(angle) * 1e6).cast("long").alias("at"))
    spark.conf.set("eventide.scan.block_rows", "100")
    try:
        block = range_block(rows, "at")
    finally:
        spark.conf.unset("eventide.scan.block_rows")
    sizes = rows.withColumn("block", block).groupBy("block").agg(F.count("*").alias("n"), F.min("at").alias("lo"), F.max("at").alias("hi"))
    sizes = sizes.orderBy("block").toPandas()
    assert sizes["n"].sum() == 400_000
    assert (sizes["lo"].to_numpy()[1:] > sizes["hi"].to_numpy()[:-1]).all()
    assert sizes["n"].max() <= 500
