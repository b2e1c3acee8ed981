"""Outputs that jobs leave behind, read back from where they were written."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import fares, rides, users
from eventide.sources import landing
from eventide.sources.results import merge_batch, merged_table
from eventide.sources.tables import read_table


def _written(spark, job: str) -> str:
    """The folder of the job's last run."""
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    return max(glob.glob(f"{root}/{job}-*"), key=os.path.getmtime)


@pytest.mark.parametrize(("run", "job", "feed"), [
    (landing.run_ingest_rides, "ingest_rides", "rides"), (landing.run_ingest_fares, "ingest_fares", "fares"),
    (landing.run_ingest_car_events, "ingest_car_events", "cars"), (landing.run_ingest_readings, "ingest_readings", "readings"),
    (landing.run_ingest_location_lines, "ingest_location_lines", "locations"),
])
def test_every_landed_line_is_typed_or_quarantined(run, job, feed, spark, sf001):
    good = run(spark, sf001).count()
    bad = spark.read.parquet(f"{_written(spark, job)}/quarantine")
    assert {"file_name", "line_no", "reason"} <= set(bad.columns)
    assert bad.where("reason is null").count() == 0
    assert good + bad.count() == landing.feed(read_table(spark, sf001, "landing_lines"), feed).count()


@pytest.mark.parametrize(("run", "job", "names"), [
    (fares.run_expiring_join, "expiring_join", {"matched", "unmatched_ride", "unmatched_fare"}),
    (rides.run_long_rides_pattern, "long_rides_pattern", {"completed", "timed_out"}),
    (rides.run_late_event_split, "late_event_split", {"late", "on_time"}),
])
def test_rows_lie_in_the_output_of_their_status(run, job, names, spark, sf001):
    expected = {r.status: r["count"] for r in run(spark, sf001).groupBy("status").count().collect()}
    folder = _written(spark, job)
    assert set(expected) == names
    assert {n: spark.read.parquet(f"{folder}/status={n}").count() for n in names} == expected


def test_late_rows_have_an_output_of_their_own(spark, sf001):
    counted = users.run_user_event_counts(spark, sf001).agg(F.sum("count")).first()[0]
    late = spark.read.parquet(f"{_written(spark, 'user_event_counts')}/late").count()
    assert late > 0
    assert counted + late == read_table(spark, sf001, "user_events").distinct().count()
    ordered = rides.run_global_event_sort(spark, sf001).count()
    late = spark.read.parquet(f"{_written(spark, 'global_event_sort')}/late").count()
    assert late > 0
    assert ordered + late == read_table(spark, sf001, "rides").distinct().count()


def test_converted_lines_are_written_in_event_time_order(spark, sf001):
    converted = landing.run_convert_raw_trips(spark, sf001)
    files = sorted(glob.glob(f"{_written(spark, 'convert_raw_trips')}/part-*"))
    lines = [line.rstrip("\n") for file in files for line in open(file, encoding="utf-8")]
    assert sorted(lines) == sorted(r.line for r in converted.collect())
    times = [line.split(",")[2] for line in lines]
    assert times == sorted(times)


def test_tables_kept_by_key_survive_repeated_batches(spark):
    batches = [[(k, n) for k in range(n % 3, 30, 3)] for n in range(23)]

    def newest(known, changes):
        return known.unionByName(changes).groupBy("key").agg(F.max("value").alias("value"))

    frames = [spark.createDataFrame(rows, "key long, value long").coalesce(1) for rows in batches]
    table = merged_table("kept", frames[0], ["key"])
    for number, frame in enumerate(frames):
        merge_batch(table, frame, newest, number)
        if number in (10, 15):
            merge_batch(table, frame, newest, number)  # the same batch again, after a failure
    expected = {key: value for rows in batches for key, value in rows}
    assert {r.key: r.value for r in table.before(spark, len(batches)).collect()} == expected
