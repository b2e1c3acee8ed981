"""Tables maintained by merging batches by ride id: any split, and re-runs, give the same table."""

from __future__ import annotations

from pyspark.sql import functions as F

from row_comparison import assert_same_rows
from eventide.plans import fares
from eventide.sources.tables import read_table


def _batches(df, n=3):
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // n + 1
    return [df.filter((F.col("seq") >= lo + k * width) & (F.col("seq") < lo + (k + 1) * width)) for k in range(n)]


def test_ride_status_merges_in_any_split(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    parts = _batches(rides)
    state = fares.ride_status_state(parts[0])
    for part in parts[1:] + [parts[1]]:  # the last merge repeats a batch
        state = fares.merge_ride_status_state(state, part)
    assert_same_rows(fares.ride_status_view(state), fares.upsert_ride_status(rides).toPandas())


def test_ride_fare_facts_merge_in_any_split(spark, sf001):
    rides, fare_rows = read_table(spark, sf001, "rides"), read_table(spark, sf001, "fares")
    states = [fares.ride_fare_state(r, f) for r, f in zip(_batches(rides), _batches(fare_rows))]
    merged = fares.merge_ride_fare_state(*states, states[0])
    assert_same_rows(fares.ride_fare_facts_view(merged), fares.ride_fare_facts(rides, fare_rows).toPandas())
