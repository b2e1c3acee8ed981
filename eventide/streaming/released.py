"""Streaming jobs that need their rows in event-time order.

Rows pass the arrival gate, and each batch then takes from the gate's batch folders the rows that
the watermark has reached since the batch before. All rows of one time are released together,
and none with an earlier time can follow, so a job can treat what it gets as settled. The
folders are the waiting room: nothing in them is moved or written again, and only those
recent enough to hold waiting rows are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import ride_event_time
from eventide.operators.scan import Running, range_block, running
from eventide.plans.cars import CAR_COLUMNS, SEGMENT_COLUMNS, erraticness_label
from eventide.plans.rides import trailing_arrivals
from eventide.sources.tables import SCHEMAS
from eventide.streaming.gate import ArrivalGate
from eventide.streaming.jobs import StreamJob, _trigger
from eventide.streaming.snapshots import SnapshotTable
from eventide.streaming.storage import END_OF_STREAM_SEQ, batch_dir, exists, read_batches, write_batch_once

MARKS = "until BIGINT, recent ARRAY<STRUCT<batch: BIGINT, last: BIGINT>>"


class ReleasedInOrder:
    """``foreachBatch`` step that gates a stream and hands on the rows that the watermark has reached.

    ``process(rows, since, until, batch_id)`` gets the accepted rows up to the watermark ``until``; those
    with ``event_us`` over ``since`` are new, the others lie at most ``look_back_seconds`` before it.
    """

    def __init__(
        self, root: str, schema: str, time: Callable[[], Column], delay_seconds: float,
        process: Callable[[DataFrame, int, int, int], None], look_back_seconds: int = 0,
    ) -> None:
        self.gate = ArrivalGate(f"{root}/gate", time, delay_seconds)
        self.marks_path = f"{root}/released"
        self.schema, self.process, self.look_back = schema, process, look_back_seconds * 1_000_000

    def _marks(self, spark: SparkSession, batch_id: int):
        path = batch_dir(self.marks_path, batch_id)
        return spark.read.schema(MARKS).parquet(path).first() if exists(spark, path) else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.gate(batch, batch_id)
        spark = batch.sparkSession
        before = self._marks(spark, batch_id - 1)
        since = before["until"] if before and before["until"] is not None else -(1 << 62)
        largest = self.gate.carry(batch, batch_id + 1)
        until = since if largest is None else largest - round(self.gate.delay_seconds * 1_000_000)
        recent = [(r["batch"], r["last"]) for r in (before["recent"] if before else []) if r["last"] > since - self.look_back]
        event_us = F.unix_micros(self.gate.time())
        own = batch_dir(self.gate.accepted_path, batch_id)
        if exists(spark, own):
            last = spark.read.schema(self.schema).parquet(own).agg(F.max(event_us)).first()[0]
            recent += [] if last is None else [(batch_id, last)]
        rows = spark.createDataFrame([], self.schema)
        if recent:
            rows = spark.read.schema(self.schema).parquet(*(batch_dir(self.gate.accepted_path, n) for n, _ in recent))
        rows = rows.withColumn("event_us", event_us).where((F.col("event_us") > since - self.look_back) & (F.col("event_us") <= until))
        self.process(rows.where(F.col("seq") != END_OF_STREAM_SEQ), since, until, batch_id)
        write_batch_once(spark.createDataFrame([(until, recent)], MARKS), self.marks_path, batch_id)


def _job(stream: DataFrame, root: str, step: ReleasedInOrder, output: str, schema: str, trigger: dict | None) -> StreamJob:
    def start():
        w = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoints/released")
        return _trigger(w, trigger).start()

    return StreamJob(stream.sparkSession, [start], output, schema)


def start_keyed_event_sort_stream(cars: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Car rows in event-time order with their position within the car, each released once the watermark (30 s of disorder) reaches it.

    Between batches a table keeps the number of rows that each car has had. Late rows go to the gate's side output.
    """
    out = f"{root}/output"
    placed = SnapshotTable(f"{root}/placed", ["car_id"], "car_id STRING, rows BIGINT")

    def process(rows: DataFrame, since: int, until: int, batch_id: int) -> None:
        earlier = placed.before(rows.sparkSession, batch_id)
        ranked = running(rows, ["car_id"], ["event_us", "seq"], range_block(rows, "event_us"), [Running("place", "sum", F.lit(1).cast("long"))])
        position = (F.col("place") + F.coalesce("rows", F.lit(0))).cast("long").alias("position")
        write_batch_once(ranked.join(earlier, "car_id", "left").select(*CAR_COLUMNS, position), out, batch_id)
        added = rows.groupBy("car_id").agg(F.count("*").alias("added")).join(earlier, "car_id", "left")
        placed.write(added.select("car_id", (F.col("added") + F.coalesce("rows", F.lit(0))).alias("rows")), batch_id)

    step = ReleasedInOrder(root, SCHEMAS["car_events"], lambda: F.col("event_time"), 30.0, process)
    schema = f"seq BIGINT, {SCHEMAS['car_events'].removesuffix(', seq BIGINT')}, position BIGINT"
    return _job(cars, root, step, out, schema, trigger)


def start_trailing_arrivals_stream(rides: DataFrame, root: str, minutes: int = 10, trigger: dict | None = None) -> StreamJob:
    """For each ride END, the ENDs in its drop-off cell over the last ten minutes, once the watermark (60 s of disorder) reaches it.

    Rows of the last ten minutes are read again from the batch folders; nothing else is kept.
    """
    out = f"{root}/output"

    def process(rows: DataFrame, since: int, until: int, batch_id: int) -> None:
        counted = trailing_arrivals(rows.drop("event_us"), minutes)
        write_batch_once(counted.where(F.unix_micros("event_time") > since), out, batch_id)

    step = ReleasedInOrder(root, SCHEMAS["rides"], ride_event_time, 60.0, process, look_back_seconds=60 * minutes)
    return _job(rides, root, step, out, "seq BIGINT, cell STRING, event_time TIMESTAMP, count BIGINT", trigger)


STARTED = "seq BIGINT, ride_id BIGINT, taxi_id BIGINT, start_time TIMESTAMP, event_us BIGINT, is_start BOOLEAN"


def start_long_rides_pattern_stream(rides: DataFrame, root: str, within_minutes: int = 120, trigger: dict | None = None) -> StreamJob:
    """Each START labelled ``completed`` when its ride's next event is an END within the limit, else ``timed_out``.

    A START waits until its ride's next event is released or the watermark (60 s of disorder)
    reaches its deadline, and is reported once. Only waiting STARTs are carried from batch to
    batch. Timed-out STARTs have an output of their own, ``timed_out``, late rows the gate's.
    """
    limit, schema = within_minutes * 60_000_000, "seq BIGINT, ride_id BIGINT, taxi_id BIGINT, start_time TIMESTAMP, status STRING"
    waiting_path = f"{root}/waiting"

    def process(rows: DataFrame, since: int, until: int, batch_id: int) -> None:
        spark, columns = rows.sparkSession, [c.split()[0] for c in STARTED.split(", ")]
        waiting = batch_dir(waiting_path, batch_id - 1)
        waiting = spark.read.schema(STARTED).parquet(waiting) if batch_id and exists(spark, waiting) else spark.createDataFrame([], STARTED)
        following = Window.partitionBy("ride_id").orderBy("event_us", F.col("is_start").desc(), "seq")
        both = rows.select(columns).unionByName(waiting).withColumns(
            {"next_us": F.lead("event_us").over(following), "next_is_start": F.lead("is_start").over(following)}
        )
        deadline = F.col("event_us") + limit
        completed = ~F.col("next_is_start") & (F.col("next_us") < deadline)
        status = F.when(completed, "completed").when(F.col("next_us").isNotNull() | (deadline <= until), "timed_out")
        judged = both.where("is_start").withColumn("status", status).cache()
        for name in ("completed", "timed_out"):
            write_batch_once(judged.where(F.col("status") == name).select("seq", "ride_id", "taxi_id", "start_time", "status"), f"{root}/{name}", batch_id)
        write_batch_once(judged.where("status is null").select(columns), waiting_path, batch_id)
        judged.unpersist()

    step = ReleasedInOrder(root, SCHEMAS["rides"], ride_event_time, 60.0, process)
    job = _job(rides, root, step, f"{root}/completed", schema, trigger)
    job.view = lambda completed: completed.unionByName(read_batches(job.spark, f"{root}/timed_out", schema).drop("batch"))
    return job


# sums over the rows of a segment that can be merged: squares are taken around the mean, so they lose no digits
PARTS = "car_id STRING, start_time TIMESTAMP, length BIGINT, speed FLOAT, mean DOUBLE, squares DOUBLE"


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Joins the parts of each segment; there are two at most."""
    def add(a: Column, b: Column) -> Column:
        length, apart = a["length"] + b["length"], b["mean"] - a["mean"]
        share = b["length"] / length
        return F.struct(length.alias("length"), (a["mean"] + apart * share).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["length"] * share).alias("squares"))

    sums = F.collect_list(F.struct("length", "mean", "squares"))
    grouped = parts.groupBy("car_id", *keys).agg(F.min("start_time").alias("start_time"), F.max("speed").alias("speed"), sums.alias("sums"))
    total = F.aggregate(F.slice("sums", 2, 2), F.element_at("sums", 1), add)
    return grouped.withColumn("total", total).select("car_id", *keys, "start_time", "total.length", "speed", "total.mean", "total.squares")


def start_driving_segments_stream(cars: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Each car's driving segments, reported once the watermark (30 s of disorder) reaches the stop that ends them.

    Of a segment that is still open, a table keeps one row of mergeable sums, not its rows. Late rows go to the gate's side output.
    """
    out = f"{root}/output"
    open_parts = SnapshotTable(f"{root}/open", ["car_id"], PARTS)

    def process(rows: DataFrame, since: int, until: int, batch_id: int) -> None:
        rows = rows.withColumn("is_stop", (F.col("speed") == 0).cast("int"))
        stop = F.when(F.col("is_stop") == 1, F.col("event_us"))
        ahead = running(rows, ["car_id"], ["event_us", "is_stop", "seq"], range_block(rows, "event_us"), [Running("stop", "last", stop)], reverse=True)
        throttle = F.coalesce(F.col("throttle"), F.lit(0.0)).cast("double")
        moving = ahead.where("is_stop = 0 and (stop is null or stop > event_us)").groupBy("car_id", "stop").agg(
            F.min("event_time").alias("start_time"), F.count("*").alias("length"), F.max("speed").alias("speed"),
            F.avg(throttle).alias("mean"), (F.var_pop(throttle) * F.count("*")).alias("squares"),
        )
        before = open_parts.before(rows.sparkSession, batch_id).where("length > 0")
        carried = before.join(rows.groupBy("car_id").agg(F.min(stop).alias("stop")), "car_id", "left")  # they end at the car's first new stop
        parts = _merged(moving.unionByName(carried), "stop").cache()
        erraticness = F.sqrt(F.col("squares") / F.col("length"))
        closed = parts.where("stop is not null").select("car_id", "start_time", "length", F.col("speed").cast("int").alias("max_speed"), erraticness.alias("erraticness"))
        write_batch_once(closed.withColumn("label", erraticness_label(F.col("erraticness"))).select(SEGMENT_COLUMNS), out, batch_id)
        still_open = parts.where("stop is null").drop("stop")
        ended = before.join(still_open, "car_id", "left_anti").withColumn("length", F.lit(0).cast("long"))
        open_parts.write(still_open.unionByName(ended), batch_id)
        parts.unpersist()

    step = ReleasedInOrder(root, SCHEMAS["car_events"], lambda: F.col("event_time"), 30.0, process)
    return _job(cars, root, step, out, "car_id STRING, start_time TIMESTAMP, length BIGINT, max_speed INT, erraticness DOUBLE, label STRING", trigger)
