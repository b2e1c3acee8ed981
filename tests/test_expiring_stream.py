"""The streaming ride-fare join pairs rows across batches and keeps only those that can still find a partner."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs
from eventide.streaming.storage import batch_dir

T0 = dt.datetime(2024, 4, 1)


def _ride(ride, second, seq):
    return (ride, True, T0 + dt.timedelta(seconds=second), T0, -73.9, 40.7, -73.9, 40.7, 1, 1, 1, seq)


def _fare(ride, second, seq):
    return (ride, 1, 1, T0 + dt.timedelta(seconds=second), "CSH", None, None, Decimal(5), seq)


def test_only_undecided_rows_wait_for_the_next_batch(spark, tmp_path):
    root = str(tmp_path / "job")
    arrivals = [
        ([_ride(1, 0, 1), _ride(2, 0, 2)], [_fare(9, 0, 1)]),
        ([_ride(3, 600, 3)], [_fare(1, 20, 2)]),
        ([_ride(3, 600, 3)], [_fare(3, 620, 3)]),  # ride 3 is delivered twice
        ([_ride(4, 610, 4)], [_fare(3, 630, 4)]),  # ride 3 gets a second fare
    ]
    reported = []
    for number, tables in enumerate(arrivals):
        streams = []
        for name, rows in zip(("rides", "fares"), tables):
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}/{number}")
            streams.append(spark.readStream.schema(SCHEMAS[name]).parquet(f"{tmp_path}/{name}/*"))
        job = jobs.start_expiring_join_stream(spark, *streams, root, tolerance_seconds=30).await_done()
        reported.append(sorted((r.ride_id, r.status, r.fare_seq) for r in job.result().collect()))
    first, third = [(1, "matched", 2)], [(1, "matched", 2), (2, "unmatched_ride", None), (3, "matched", 3), (9, "unmatched_fare", 1)]
    assert reported == [[], first, third, sorted([*third, (3, "matched", 4)])]
    waiting = spark.read.parquet(batch_dir(f"{root}/waiting", 3))
    assert sorted((r.ride_id, r.is_ride) for r in waiting.collect()) == [(3, False), (3, False), (3, True), (4, True)]
