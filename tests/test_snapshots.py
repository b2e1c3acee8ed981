"""The state of the fleet at given times, on rides made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.plans.live import snapshot_as_of

RIDES = [  # seq, taxi, start of a ride, second
    (1, 7, True, 10), (2, 7, False, 20), (3, 7, True, 20), (4, 8, True, 20), (5, 7, True, 45), (6, 9, True, 90), (7, None, True, 5), (8, 8, False, None),
]
TIMES = [(1, 5), (2, 20), (3, 20), (4, 44), (5, 45), (6, 60), (7, None), (8, 1)]


def _snapshots(spark):
    rides = spark.createDataFrame(RIDES, "seq long, taxi_id long, is_start boolean, s long").withColumn("event_time", F.timestamp_seconds("s"))
    times = spark.createDataFrame(TIMES, "_qid long, s long").select("_qid", F.timestamp_seconds("s").alias("_as_of"))
    return sorted((r["_qid"], r["taxi_id"] or 0, r["seq"]) for r in snapshot_as_of(rides, times).collect())


def _by_hand():
    out = []
    for query, at in TIMES:
        for taxi in {r[1] for r in RIDES}:
            seen = [r for r in RIDES if r[1] == taxi and None not in (r[3], at) and r[3] <= at]
            if seen:
                out.append((query, taxi or 0, max(seen, key=lambda r: (r[3], not r[2], -r[0]))[0]))
    return sorted(out)


def test_each_time_sees_the_newest_row_of_every_taxi(spark):
    assert _snapshots(spark) == _by_hand()


def test_many_times_are_answered_in_parts(spark):
    spark.conf.set("eventide.broadcast.max_rows", "3")
    try:
        assert _snapshots(spark) == _by_hand()
    finally:
        spark.conf.unset("eventide.broadcast.max_rows")
