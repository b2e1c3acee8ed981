"""Deliveries that come again in a later micro-batch, or after a restart, count once; seq is only an order."""

from __future__ import annotations

import datetime as dt

from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs

T0 = dt.datetime(2024, 4, 1)


def _land(spark, rows, name, folder, number):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{number}")


def _stream(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_repeats_in_later_batches_count_once(spark, tmp_path):
    def fare(ride, minute, tip, seq):
        return (ride, 1, 5, T0 + dt.timedelta(minutes=minute), "CSH", tip, None, None, seq)

    from decimal import Decimal

    feed, root = str(tmp_path / "feed"), str(tmp_path / "job")
    first = [fare(1, 1, Decimal(3), 1), fare(2, 5, Decimal(2), 2)]
    _land(spark, first, "fares", feed, 1)
    jobs.start_hourly_top_driver_stream(spark, _stream(spark, "fares", feed), root).await_done()
    _land(spark, [first[0], fare(3, 6, Decimal(1), 3)], "fares", feed, 2)  # the first fare again, after a restart
    _land(spark, [fare(4, 600, Decimal(1), 4)], "fares", feed, 3)
    job = jobs.start_hourly_top_driver_stream(spark, _stream(spark, "fares", feed), root).await_done()
    assert [(r.driver_id, float(r.tips)) for r in job.result().collect()] == [(5, 6.0)]


def test_seq_may_be_a_plain_counter(spark, tmp_path):
    def ride(seq):
        return (seq, True, T0, T0, -73.9, 40.7, -73.9, 40.7, 1, 1, seq % 2, seq)

    feed, root = str(tmp_path / "feed"), str(tmp_path / "job")
    _land(spark, [ride(10**15), *map(ride, range(1, 20))], "rides", feed, 1)
    _land(spark, [ride(10**15), *map(ride, range(10, 30))], "rides", feed, 2)
    job = jobs.start_ride_count_stream(spark, _stream(spark, "rides", feed), root).await_done()
    assert {r.driver_id: r["count"] for r in job.result().collect()} == {0: 15, 1: 15}
