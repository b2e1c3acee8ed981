"""Streaming nearest-taxi answers: location queries and rides arrive as one stream, in the order that they share.

A query takes effect with the next row, without a restart. Between batches only the queries
and their best answers are kept; queries that have expired are left out of what is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import ride_event_time
from eventide.operators.basics import arrival_watermark, latest_per_key
from eventide.operators.nearest import nearest_later
from eventide.plans.live import BEST_TTL_SECONDS, REGISTERED, improved_answers, location_points, until_swept
from eventide.streaming.gate import first_deliveries
from eventide.streaming.jobs import StreamJob, _trigger
from eventide.streaming.snapshots import SnapshotTable
from eventide.streaming.storage import batch_dir, exists, write_batch_once

CITY_SCHEMA = (
    "is_query BOOLEAN, seq BIGINT, query_id BIGINT, event_time TIMESTAMP, longitude FLOAT, latitude FLOAT, ride_id BIGINT, is_start BOOLEAN, "
    "start_time TIMESTAMP, end_time TIMESTAMP, end_lon FLOAT, end_lat FLOAT, taxi_id BIGINT"
)


def queries_and_rides(location_queries: DataFrame, rides: DataFrame) -> DataFrame:
    """Both inputs as one frame, told apart by ``is_query``."""
    rides = rides.select("seq", "ride_id", "is_start", "start_time", "end_time", "end_lon", "end_lat", "taxi_id", F.lit(False).alias("is_query"))
    both = location_queries.withColumn("is_query", F.lit(True)).unionByName(rides, allowMissingColumns=True)
    return both.select([c.split()[0] for c in CITY_SCHEMA.split(", ")])


def _job(stream: DataFrame, root: str, step, schema: str, trigger: dict | None, latest_by: list[str] | None = None) -> StreamJob:
    def start():
        w = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoints/nearest")
        return _trigger(w, trigger).start()

    return StreamJob(stream.sparkSession, [start], f"{root}/output", schema, latest_by=latest_by)


def start_nearest_taxi_stream(stream: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Per location query the nearest ride END so far, written whenever it changes; the result shows each query's newest answer.

    ``stream`` is made by :func:`queries_and_rides`.
    """
    schema = "query_id BIGINT, taxi_id BIGINT, ride_id BIGINT, end_seq BIGINT, km DOUBLE"
    asked = SnapshotTable(f"{root}/queries", ["query_id"], "query_id BIGINT, q_seq BIGINT, q_time TIMESTAMP, q_lon FLOAT, q_lat FLOAT")
    answered = SnapshotTable(f"{root}/answers", ["query_id"], schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = first_deliveries(batch, f"{root}/seen", batch_id).cache()
        new = location_points(rows.where("is_query"))
        ends = rows.where("not is_query and not is_start").select(F.col("seq").alias("end_seq"), "taxi_id", "ride_id", "end_lon", "end_lat")
        known = answered.before(rows.sparkSession, batch_id).select("query_id", F.col("km").alias("known_km"))
        queries = asked.before(rows.sparkSession, batch_id).unionByName(new).join(known, "query_id", "left")
        queries = queries.withColumn("reach", F.coalesce("known_km", F.lit(float("inf")))).cache()  # an END farther than the known one changes nothing
        found = nearest_later(ends, queries)
        better = found.join(queries.select("query_id", "known_km"), "query_id").where("known_km is null or km < known_km").select("query_id", "taxi_id", "ride_id", "end_seq", "km").cache()
        write_batch_once(better, f"{root}/output", batch_id)
        answered.write(better, batch_id)
        asked.write(new, batch_id)
        write_batch_once(rows.select("seq"), f"{root}/seen", batch_id)
        for frame in (better, queries, rows):
            frame.unpersist()

    return _job(stream, root, step, schema, trigger, latest_by=["query_id"])


def start_nearest_taxi_expiring_stream(stream: DataFrame, root: str, delay_seconds: float = 60.0, trigger: dict | None = None) -> StreamJob:
    """The improvements of :func:`eventide.plans.live.nearest_taxi_expiring`, each written in the batch that brings it.

    ``stream`` is made by :func:`queries_and_rides`. Registered queries are carried from batch to
    batch with their best answer and its expiry; a query that was swept is gone.
    """
    def previous(rows: DataFrame, name: str, batch_id: int, schema: str) -> DataFrame:
        spark, path = rows.sparkSession, batch_dir(f"{root}/{name}", batch_id - 1)
        return spark.read.schema(schema).parquet(path) if batch_id and exists(spark, path) else spark.createDataFrame([], schema)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()  # or every action would read it from its source again
        rows = first_deliveries(batch, f"{root}/seen", batch_id).cache()
        new = location_points(rows.where("is_query"))
        fresh = new.where("q_lon <> 0").withColumns({"best_km": F.lit(None).cast("float"), "best_until": F.lit(None).cast("long")})
        queries = until_swept(previous(rows, "registered", batch_id, REGISTERED).unionByName(fresh), new).cache()
        largest = (previous(rows, "marks", batch_id, "largest BIGINT").first() or [None])[0]
        # Of a START only its time counts, so the shuffles behind the watermark carry no other columns.
        rides = rows.where("not is_query").select("seq", "taxi_id", "ride_id", "is_start", "end_lon", "end_lat", ride_event_time().alias("end_time"))
        marked = arrival_watermark(rides, "end_time", delay_seconds, carry_micros=largest)
        better = improved_answers(marked.where("not is_start"), queries, rides).cache()
        write_batch_once(better.drop("end_us"), f"{root}/output", batch_id)
        last = latest_per_key(better.select("query_id", "end_seq", F.col("km").alias("new_km"), "end_us"), ["query_id"], [F.col("end_seq")])
        kept = queries.where("q_until is null").join(last, "query_id", "left").withColumns({
            "best_km": F.coalesce("new_km", "best_km"), "best_until": F.coalesce(F.col("end_us") + BEST_TTL_SECONDS * 1_000_000, "best_until"),
        })
        write_batch_once(kept.select([c.split()[0] for c in REGISTERED.split(", ")]), f"{root}/registered", batch_id)
        seen = rides.agg(F.max(F.unix_micros("end_time"))).first()[0]
        marks = max((v for v in (largest, seen) if v is not None), default=None)
        write_batch_once(rows.sparkSession.createDataFrame([(marks,)], "largest BIGINT"), f"{root}/marks", batch_id)
        write_batch_once(rows.select("seq"), f"{root}/seen", batch_id)
        for frame in (better, queries, rows, batch):
            frame.unpersist()

    return _job(stream, root, step, "query_id BIGINT, end_seq BIGINT, taxi_id BIGINT, ride_id BIGINT, km FLOAT", trigger)
