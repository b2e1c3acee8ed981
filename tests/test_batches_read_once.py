"""Each micro-batch is read from its source once, whatever the job does with it; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from eventide.plans.live import nearest_taxi_expiring
from eventide.sources.tables import SCHEMAS
from eventide.streaming.nearest import CITY_SCHEMA, queries_and_rides, start_nearest_taxi_expiring_stream
from row_comparison import assert_same_rows

T0 = dt.datetime(2024, 4, 1)


def _at(minute):
    return T0 + dt.timedelta(minutes=minute)


def _ride(seq, start, minute, lon, taxi=1):
    return (seq // 2, start, _at(minute) if start else None, None if start else _at(minute), -73.9, 40.7, lon, 40.7, 1, taxi, taxi, seq)


def counted(rows):
    """The rows, and a counter of how many were read."""
    read = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


def test_expiring_queries_read_each_batch_once(spark, tmp_path):
    rides = [
        _ride(2, False, 1, -73.8), _ride(3, True, 2, -73.7), _ride(5, False, 3, -73.85, taxi=None), _ride(5, False, 3, -73.85, taxi=None),
        _ride(6, False, 4, None), _ride(12, True, 600, -73.8), _ride(13, False, 601, -73.7), _ride(15, False, 590, -73.6), _ride(16, False, 602, -73.88),
    ]
    queries = [(1, _at(0), -73.9, 40.7, 1), (2, _at(1), 0.0, 40.7, 4), (3, _at(10), -73.6, 40.7, 11)]
    rides, queries = spark.createDataFrame(rides, SCHEMAS["rides"]), spark.createDataFrame(queries, SCHEMAS["location_queries"])
    arrivals, feed = queries_and_rides(queries, rides), str(tmp_path / "feed")
    for number, part in enumerate(("seq < 10", "seq >= 10")):
        arrivals.where(part).coalesce(1).write.parquet(f"{feed}/{number}")
        stream, read = counted(spark.readStream.schema(CITY_SCHEMA).parquet(f"{feed}/*"))
        job = start_nearest_taxi_expiring_stream(stream, str(tmp_path / "job")).await_done()
        assert read.value == arrivals.where(part).count()
    expected = nearest_taxi_expiring(rides, queries).toPandas()
    assert len(expected) > 3
    assert_same_rows(job.result(), expected)
