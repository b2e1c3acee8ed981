"""Structured Streaming forms of the event jobs.

Each ``start_*`` function takes a streaming DataFrame of one event table (read
in arrival order, for example ``spark.readStream`` over landed files) and a
folder on shared storage, starts the streaming queries with checkpoints below
that folder and returns a :class:`StreamJob`. Stopping the job and starting it
again with the same folder resumes from the checkpoints with no lost or repeated
output. ``StreamJob.result()`` reads the committed output as a batch table.

Results are written per micro-batch with :func:`eventide.streaming.storage.write_batch_once`.
Jobs whose output is a running state (counts, best answers) write each batch's
updated keys; the result view keeps the newest version of every key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions import geo
from eventide.functions.times import plus_seconds, ride_event_time, window_start
from eventide.plans.cars import SEGMENT_COLUMNS, erraticness_label
from eventide.sources.tables import SCHEMAS
from eventide.streaming.gate import ArrivalGate
from eventide.streaming.storage import END_OF_STREAM_SEQ, batch_dir, make_dirs, read_batches, write_batch_once


@dataclass
class StreamJob:
    """Running streaming queries of one job and where their output lands."""

    spark: SparkSession
    stages: list = field(default_factory=list)
    output: str = ""
    output_schema: str = ""
    latest_by: list[str] | None = None
    view: object = None

    def await_done(self) -> "StreamJob":
        """Waits for every stage in order (used with the ``availableNow`` trigger)."""
        for start in self.stages:
            query = start()
            query.awaitTermination()
        return self

    def start(self) -> list:
        """Starts all stages together, for triggers that keep running; returns their queries."""
        return [start() for start in self.stages]

    def result(self) -> DataFrame:
        rows = read_batches(self.spark, self.output, self.output_schema)
        if self.view is not None:
            return self.view(rows.drop("batch"))
        if self.latest_by:
            cols = [c for c in rows.columns if c not in self.latest_by and c != "batch"]
            w = Window.partitionBy(*self.latest_by).orderBy(F.col("batch").desc())
            rows = rows.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
            return rows.select(*self.latest_by, *cols)
        return rows.drop("batch")


class BatchSink:
    """``foreachBatch`` writer committing each micro-batch once and skipping end markers."""

    def __init__(self, path: str, marker_cols: list[str] | None = None) -> None:
        self.path = path
        self.marker_cols = ["seq"] if marker_cols is None else marker_cols

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keep = batch
        for c in self.marker_cols:
            keep = keep.filter(F.col(c).isNull() | (F.col(c) != F.lit(END_OF_STREAM_SEQ)))
        write_batch_once(keep, self.path, batch_id)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _gate_stage(source: DataFrame, gate: ArrivalGate, root: str, trigger: dict | None):
    def start():
        w = source.writeStream.foreachBatch(gate).option("checkpointLocation", f"{root}/checkpoints/gate")
        return _trigger(w, trigger).start()

    return start


def _output_stage(result: DataFrame, sink: Callable[[DataFrame, int], None], root: str, mode: str, trigger: dict | None, name: str = "output"):
    def start():
        w = result.writeStream.outputMode(mode).foreachBatch(sink).option(
            "checkpointLocation", f"{root}/checkpoints/{name}"
        )
        return _trigger(w, trigger).start()

    return start


def _accepted(spark: SparkSession, gate: ArrivalGate, schema: str) -> DataFrame:
    """The gate's accepted rows as a file stream (the folder is created if missing)."""
    make_dirs(spark, gate.accepted_path)
    stream = spark.readStream.schema(f"{schema}, batch BIGINT").parquet(gate.accepted_path)
    return stream.drop("batch")


# --- ride events counted per driver -----------------------------------------------------------


def start_ride_count_stream(spark: SparkSession, rides: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Events per driver, updated every micro-batch (update mode, RocksDB-backed state).

    A delivery counts once, however late it is repeated.
    """
    dist = _each_delivery_once(rides).filter(F.col("seq") != F.lit(END_OF_STREAM_SEQ))
    counts = dist.groupBy("driver_id").agg(F.count(F.lit(1)).alias("count"))
    out = f"{root}/output"
    return StreamJob(
        spark, [_output_stage(counts, BatchSink(out, []), root, "update", trigger)], out,
        "driver_id BIGINT, count BIGINT", latest_by=["driver_id"],
    )


# --- windows ----------------------------------------------------------------------------------


def start_hourly_top_driver_stream(spark: SparkSession, fares: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Hourly top-tipped driver; each hour is emitted once, when its window closes.

    A fare is late when its hour had already closed against the arrival watermark
    (60 s of disorder); late fares go to the gate's side output. The accepted
    fares feed two chained window aggregations in append mode.
    """
    def hour_closed(marked: DataFrame):
        end = plus_seconds(window_start("_gate_time", 3600), 3600)
        return F.col("watermark").isNotNull() & (end <= F.col("watermark"))

    gate = ArrivalGate(f"{root}/gate", lambda: F.col("start_time"), 60.0, is_late=hour_closed)
    accepted = _accepted(spark, gate, SCHEMAS["fares"]).withWatermark("start_time", "60 seconds")
    per_driver = accepted.groupBy(F.window("start_time", "1 hour").alias("w"), "driver_id").agg(
        F.sum(F.coalesce(F.col("tip"), F.lit(0).cast("decimal(12,2)"))).alias("tips"),
        F.max("seq").alias("seq"),
    )
    best = per_driver.groupBy(F.window("w", "1 hour").alias("hour")).agg(
        F.max_by(F.struct("driver_id", "tips", "seq"), F.struct(F.col("tips"), -F.col("driver_id"))).alias("b")
    )
    result = best.select(
        F.col("hour.end").alias("window_end"), F.col("b.driver_id").alias("driver_id"),
        F.col("b.tips").alias("tips"), F.col("b.seq").alias("seq"),
    )
    out = f"{root}/output"
    return StreamJob(
        spark,
        [_gate_stage(fares, gate, root, trigger), _output_stage(result, BatchSink(out), root, "append", trigger)],
        out, "window_end TIMESTAMP, driver_id BIGINT, tips DECIMAL(22,2), seq BIGINT",
    )


def start_popular_places_stream(
    spark: SparkSession, rides: DataFrame, root: str, threshold: int = 20, trigger: dict | None = None
) -> StreamJob:
    """Sliding 15-minute counts of cleansed pickups and drop-offs per cell, every 5 minutes.

    A row counts in each of its windows that was still open (end after the
    arrival watermark, 60 s of disorder) when it arrived. The gate expands rows
    into their windows to judge that per window; counts are emitted in append mode
    once each window closes.
    """
    def windows(marked: DataFrame) -> DataFrame:
        w = F.window("_gate_time", "15 minutes", "5 minutes")
        return marked.withColumn("_w", w).withColumn("window_end", F.col("_w.end")).drop("_w")

    def window_closed(marked: DataFrame):
        return F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))

    gate = ArrivalGate(f"{root}/gate", ride_event_time, 60.0, is_late=window_closed, explode=windows)
    schema = SCHEMAS["rides"] + ", window_end TIMESTAMP"
    # rides outside the city move the watermark too, so they are left out only after the gate
    accepted = _accepted(spark, gate, schema).filter(geo.ride_in_box()).withWatermark("window_end", "16 minutes")
    counts = accepted.groupBy(
        F.when(F.col("is_start"), geo.cell_id("start_lon", "start_lat")).otherwise(geo.cell_id("end_lon", "end_lat")).alias("cell"),
        "is_start", "window_end",
    ).agg(F.count(F.lit(1)).alias("count"), F.max("seq").alias("seq"))
    result = counts.filter(F.col("count") >= threshold).select(
        geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat"),
        "window_end", "is_start", "count", "seq",
    )
    out = f"{root}/output"
    return StreamJob(
        spark,
        [_gate_stage(rides, gate, root, trigger), _output_stage(result, BatchSink(out), root, "append", trigger)],
        out, "lon FLOAT, lat FLOAT, window_end TIMESTAMP, is_start BOOLEAN, count BIGINT, seq BIGINT",
    )


def start_driving_sessions_stream(spark: SparkSession, cars: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Car sessions split at gaps over 15 s (Spark session windows), emitted once closed.

    Rows at or behind the arrival watermark (30 s of disorder) go to the gate's
    late output; session windows merge rows exactly 15 s apart, as required.
    """
    gate = ArrivalGate(f"{root}/gate", lambda: F.col("event_time"), 30.0)
    accepted = _accepted(spark, gate, SCHEMAS["car_events"]).withWatermark("event_time", "30 seconds")
    sessions = accepted.groupBy("car_id", F.session_window("event_time", "15 seconds")).agg(
        F.min("event_time").alias("start_time"),
        F.count(F.lit(1)).alias("length"),
        F.max("speed").cast("int").alias("max_speed"),
        F.stddev_pop(F.coalesce(F.col("throttle"), F.lit(0.0)).cast("double")).alias("erraticness"),
        F.max("seq").alias("seq"),
    )
    result = sessions.withColumn("label", erraticness_label(F.col("erraticness"))).select(*SEGMENT_COLUMNS, "seq")
    out = f"{root}/output"
    return StreamJob(
        spark,
        [_gate_stage(cars, gate, root, trigger), _output_stage(result, BatchSink(out), root, "append", trigger)],
        out, "car_id STRING, start_time TIMESTAMP, length BIGINT, max_speed INT, erraticness DOUBLE, label STRING, seq BIGINT",
    )


def start_user_event_counts_stream(spark: SparkSession, events: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Events per user in one-second windows, each emitted once, when it closes.

    An event is late when its window had closed before it arrived (no allowed disorder);
    late events go to the gate's side output.
    """
    def window_end():
        return plus_seconds(window_start("event_time", 1), 1)

    gate = ArrivalGate(f"{root}/gate", lambda: F.col("event_time"), 0.0, is_late=lambda marked: F.col("watermark").isNotNull() & (window_end() <= F.col("watermark")))
    accepted = _accepted(spark, gate, SCHEMAS["user_events"]).withWatermark("event_time", "0 seconds")
    counts = accepted.groupBy(F.window("event_time", "1 second").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("count"), F.max("seq").alias("seq"))
    out = f"{root}/output"
    return StreamJob(
        spark,
        [_gate_stage(events, gate, root, trigger),
         _output_stage(counts.select(F.col("w.end").alias("window_end"), "user_id", "count", "seq"), BatchSink(out), root, "append", trigger)],
        out, "window_end TIMESTAMP, user_id STRING, count BIGINT, seq BIGINT",
    )


# --- joins --------------------------------------------------------------------------------------


def _each_delivery_once(df: DataFrame) -> DataFrame:
    """Drops repeats by ``seq``, which only tells the order of arrival: nothing bounds how late a repeat comes.

    The state keeps one number per delivery, on disk with the RocksDB state store.
    """
    return df.dropDuplicates(["seq"])


def start_rides_and_fares_stream(
    spark: SparkSession, rides: DataFrame, fares: DataFrame, root: str, trigger: dict | None = None
) -> StreamJob:
    """Stream-stream inner join of STARTs and fares on ride id; each side waits without limit.

    Both sides keep their rows in the join's state store (RocksDB); each pair is
    emitted once. Long-running deployments should prefer the expiring join, which
    bounds that state by event time.
    """
    s = _each_delivery_once(rides.filter(F.col("is_start"))).select(
        F.col("ride_id").alias("r_ride_id"), F.col("seq").alias("ride_seq"), "taxi_id", "driver_id", "start_time"
    )
    f = _each_delivery_once(fares).select(
        F.col("ride_id").alias("f_ride_id"), F.col("seq").alias("fare_seq"), F.col("start_time").alias("f_start_time"),
        "payment_type", "tip", "tolls", "total_fare",
    )
    joined = s.join(f, F.col("r_ride_id") == F.col("f_ride_id")).select(
        F.col("r_ride_id").alias("ride_id"), "ride_seq", "fare_seq", "taxi_id", "driver_id", "start_time",
        "payment_type", "tip", "tolls", "total_fare", F.col("f_start_time").alias("fare_start_time"),
    )
    out = f"{root}/output"
    return StreamJob(
        spark, [_output_stage(joined, BatchSink(out, ["ride_seq", "fare_seq"]), root, "append", trigger)], out,
        "ride_id BIGINT, ride_seq BIGINT, fare_seq BIGINT, taxi_id BIGINT, driver_id BIGINT, start_time TIMESTAMP, "
        "payment_type STRING, tip DECIMAL(12,2), tolls DECIMAL(12,2), total_fare DECIMAL(12,2), "
        "fare_start_time TIMESTAMP",
    )


EXPIRING_ROWS = "ride_id BIGINT, seq BIGINT, time TIMESTAMP, is_ride BOOLEAN, taxi_id BIGINT, total_fare DECIMAL(12,2)"
EXPIRING_MARKS = "ride_us BIGINT, fare_us BIGINT, until BIGINT"


class ExpiringJoin:
    """``foreachBatch`` step that joins accepted STARTs and fares with those that still wait.

    The watermark is the smaller one of both sides. Once it reaches the last time that a partner
    could have, a row that is still alone is reported. Rows wait in one batch folder, which the next
    batch reads; they leave it when neither they nor any possible partner are undecided.
    """

    def __init__(self, root: str, tolerance_seconds: int, delay_seconds: float) -> None:
        self.output, self.waiting, self.marks = f"{root}/output", f"{root}/waiting", f"{root}/joined"
        self.tolerance, self.delay = tolerance_seconds * 1_000_000, round(delay_seconds * 1_000_000)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, before = batch.sparkSession, batch_dir(self.marks, batch_id - 1)
        ride_us, fare_us, since = spark.read.schema(EXPIRING_MARKS).parquet(before).first() if batch_id else (None, None, -(1 << 62))
        us = F.unix_micros("time")
        largest = batch.agg(F.max(F.when(F.col("is_ride"), us)), F.max(F.when(~F.col("is_ride"), us))).first()
        ride_us, fare_us = (max((t for t in side if t is not None), default=None) for side in zip((ride_us, fare_us), largest))
        until = since if ride_us is None or fare_us is None else max(since, min(ride_us, fare_us) - self.delay)

        rows = batch.where(F.col("seq") != F.lit(END_OF_STREAM_SEQ)).withColumn("is_new", F.lit(True))
        if batch_id:
            waiting = spark.read.schema(EXPIRING_ROWS).parquet(batch_dir(self.waiting, batch_id - 1))
            rows = rows.unionByName(waiting.withColumn("is_new", F.lit(False)))
        write_batch_once(self._joined(rows, since, until), self.output, batch_id)
        write_batch_once(rows.where(us + 2 * self.tolerance > until).drop("is_new"), self.waiting, batch_id)
        write_batch_once(spark.createDataFrame([(ride_us, fare_us, until)], EXPIRING_MARKS), self.marks, batch_id)

    def _joined(self, rows: DataFrame, since: int, until: int) -> DataFrame:
        """The pairs that a new row completes, and the rows alone whose last chance lies after ``since`` and up to ``until``."""
        r = rows.where("is_ride").select(
            F.col("ride_id").alias("r_id"), F.col("seq").alias("ride_seq"), F.col("time").alias("r_time"), "taxi_id", F.col("is_new").alias("r_new")
        )
        f = rows.where(~F.col("is_ride")).select(
            F.col("ride_id").alias("f_id"), F.col("seq").alias("fare_seq"), F.col("time").alias("f_time"), "total_fare", F.col("is_new").alias("f_new")
        )
        apart = F.abs(F.unix_micros("r_time") - F.unix_micros("f_time"))
        joined = r.join(f, (F.col("r_id") == F.col("f_id")) & (apart <= self.tolerance), "full_outer")
        status = (
            F.when(F.col("ride_seq").isNotNull() & F.col("fare_seq").isNotNull(), "matched")
            .when(F.col("ride_seq").isNotNull(), "unmatched_ride").otherwise("unmatched_fare")
        )
        last_chance = F.unix_micros(F.coalesce("r_time", "f_time")) + self.tolerance
        due = F.when(status == "matched", F.col("r_new") | F.col("f_new")).otherwise((last_chance > since) & (last_chance <= until))
        return joined.where(due).select(
            F.coalesce("r_id", "f_id").alias("ride_id"), status.alias("status"), "ride_seq", "fare_seq",
            F.coalesce("r_time", "f_time").alias("start_time"), "taxi_id", "total_fare",
        )


def start_expiring_join_stream(
    spark: SparkSession, rides: DataFrame, fares: DataFrame, root: str,
    tolerance_seconds: int = 0, trigger: dict | None = None,
) -> StreamJob:
    """Full outer join of the streams of STARTs and fares, keeping only rows that event time still allows to match.

    Each input passes its own arrival gate (60 s of disorder); the join matches on
    ride id with start times within ``tolerance_seconds`` and, once the watermark
    passes a row's time, emits it as ``unmatched_ride`` or ``unmatched_fare`` and
    lets it go. Every batch is an ordinary join, which can spill, so its size is
    not bound by memory.
    """
    ride_gate = ArrivalGate(f"{root}/ride_gate", lambda: F.col("start_time"), 60.0)
    fare_gate = ArrivalGate(f"{root}/fare_gate", lambda: F.col("start_time"), 60.0)
    starts = rides.filter(F.col("is_start"))
    r = _accepted(spark, ride_gate, SCHEMAS["rides"]).select(
        "ride_id", "seq", F.col("start_time").alias("time"), F.lit(True).alias("is_ride"), "taxi_id",
        F.lit(None).cast("decimal(12,2)").alias("total_fare"),
    )
    f = _accepted(spark, fare_gate, SCHEMAS["fares"]).select(
        "ride_id", "seq", F.col("start_time").alias("time"), F.lit(False).alias("is_ride"), F.lit(None).cast("long").alias("taxi_id"), "total_fare",
    )
    step = ExpiringJoin(root, int(tolerance_seconds), 60.0)
    return StreamJob(
        spark,
        [
            _gate_stage(starts, ride_gate, f"{root}/rides", trigger),
            _gate_stage(fares, fare_gate, f"{root}/fares", trigger),
            _output_stage(r.unionByName(f), step, root, "append", trigger),
        ],
        step.output,
        "ride_id BIGINT, status STRING, ride_seq BIGINT, fare_seq BIGINT, start_time TIMESTAMP, taxi_id BIGINT, "
        "total_fare DECIMAL(12,2)",
    )


# --- custom state: ordered buffer per key -----------------------------------------------------


FRAUD_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("small_seq", T.LongType()),
])
FRAUD_STATE = T.StructType([
    T.StructField("buf_us", T.ArrayType(T.LongType())),
    T.StructField("buf_seq", T.ArrayType(T.LongType())),
    T.StructField("buf_amount", T.ArrayType(T.DoubleType())),
    T.StructField("prev_us", T.LongType()),
    T.StructField("prev_seq", T.LongType()),
    T.StructField("prev_amount", T.DoubleType()),
])


def _fraud_step(small: float, large: float, within_us: int):
    def step(key, batches, state):
        account = key[0]
        if state.exists:
            buf_us, buf_seq, buf_amount, prev_us, prev_seq, prev_amount = state.get
            rows = pd.DataFrame({"us": list(buf_us), "seq": list(buf_seq), "amount": list(buf_amount)})
        else:
            rows = pd.DataFrame({"us": pd.Series(dtype="int64"), "seq": pd.Series(dtype="int64"), "amount": pd.Series(dtype="float64")})
            prev_us = prev_seq = prev_amount = None
        for pdf in batches:
            rows = pd.concat([rows, pd.DataFrame({"us": pdf["us"], "seq": pdf["seq"], "amount": pdf["amount"]})])
        wm_us = state.getCurrentWatermarkMs() * 1000
        rows = rows.sort_values(["us", "seq"], kind="stable")
        ready = rows[rows["us"] <= wm_us]
        waiting = rows[rows["us"] > wm_us]
        alerts = []
        for us, seq, amount in zip(ready["us"].tolist(), ready["seq"].tolist(), ready["amount"].tolist()):
            if prev_us is not None and amount > large and prev_amount < small and us < prev_us + within_us:
                alerts.append((seq, account, pd.Timestamp(us, unit="us"), amount, prev_seq))
            prev_us, prev_seq, prev_amount = us, seq, amount
        state.update((waiting["us"].tolist(), waiting["seq"].tolist(), waiting["amount"].tolist(), prev_us, prev_seq, prev_amount))
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting["us"].min() // 1000))
        yield pd.DataFrame(alerts, columns=["seq", "account_id", "event_time", "amount", "small_seq"])

    return step


def start_fraud_alerts_stream(
    spark: SparkSession, txns: DataFrame, root: str, small: float = 1.0, large: float = 500.0,
    within_seconds: int = 60, trigger: dict | None = None,
) -> StreamJob:
    """Small-then-large alerts per account over a disordered stream (60 s of disorder).

    Accepted rows are buffered per account in state and released in event-time
    order once the watermark passes them, so "directly before" means the same as
    in the batch job; each alert is emitted once.
    """
    gate = ArrivalGate(f"{root}/gate", lambda: F.col("event_time"), 60.0)
    accepted = _accepted(spark, gate, SCHEMAS["account_txns"]).withWatermark("event_time", "60 seconds")
    prepared = accepted.select("account_id", "event_time", F.unix_micros("event_time").alias("us"), "seq", "amount")
    alerts = prepared.groupBy("account_id").applyInPandasWithState(
        _fraud_step(small, large, within_seconds * 1_000_000), FRAUD_OUTPUT, FRAUD_STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    out = f"{root}/output"
    return StreamJob(
        spark,
        [_gate_stage(txns, gate, root, trigger), _output_stage(alerts, BatchSink(out, ["seq"]), root, "append", trigger)],
        out, "seq BIGINT, account_id BIGINT, event_time TIMESTAMP, amount DOUBLE, small_seq BIGINT",
    )


PREDICTION_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ride_id", T.LongType()),
    T.StructField("minutes", T.IntegerType()),
])
PREDICTION_STATE = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("sxy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()),
])


def _prediction_step():
    """The per-key step, built in a closure so it ships to Python workers by value."""

    def step(key, batches, state):
        n, sxy, sxx = state.get if state.exists else (0, 0.0, 0.0)
        rows = pd.concat(list(batches)).sort_values("seq", kind="stable")
        out = []
        for seq, ride_id, is_start, x, y in zip(rows["seq"], rows["ride_id"], rows["is_start"], rows["x"], rows["y"]):
            if is_start:
                minutes = int(sxy / sxx * x) if n >= 2 and sxx != 0 else -1
                out.append((int(seq), int(ride_id), minutes))
            else:
                n, sxy, sxx = n + 1, sxy + x * y, sxx + x * x
        state.update((int(n), float(sxy), float(sxx)))
        yield pd.DataFrame(out, columns=["seq", "ride_id", "minutes"])

    return step


def start_travel_time_prediction_stream(spark: SparkSession, rides: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Each cleansed START scored on arrival by the model of ENDs that arrived before it.

    The model per (destination cell, direction bucket) is three running sums kept
    in state; within a micro-batch a key's rows are applied in arrival order.
    """
    angle = geo.direction_angle("start_lon", "start_lat", "end_lon", "end_lat")
    kept = _each_delivery_once(rides.filter(geo.ride_in_box())).filter(F.col("seq") != F.lit(END_OF_STREAM_SEQ))
    prepared = kept.select(
        "seq", "ride_id", "is_start",
        geo.cell_id("end_lon", "end_lat").alias("end_cell"), geo.direction_bucket(angle).alias("bucket"),
        geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("x"),
        F.when(~F.col("is_start"), (F.unix_millis("end_time") - F.unix_millis("start_time")) / F.lit(60000.0)).alias("y"),
    )
    scores = prepared.groupBy("end_cell", "bucket").applyInPandasWithState(
        _prediction_step(), PREDICTION_OUTPUT, PREDICTION_STATE, "append", GroupStateTimeout.NoTimeout
    )
    out = f"{root}/output"
    return StreamJob(
        spark, [_output_stage(scores, BatchSink(out, ["seq"]), root, "append", trigger)], out,
        "seq BIGINT, ride_id BIGINT, minutes INT",
    )


# --- long-ride alerts that survive restarts ---------------------------------------------------


LONG_RIDE_STATE_SCHEMA = (
    "ride_id BIGINT, first_end TIMESTAMP, "
    "starts ARRAY<STRUCT<seq: BIGINT, taxi_id: BIGINT, driver_id: BIGINT, start_time: TIMESTAMP>>"
)


def long_ride_alerts(state: DataFrame, limit_seconds: int = 7200) -> DataFrame:
    """Alerts from the per-ride state: STARTs with no END at or before start time plus the limit."""
    merged = state.groupBy("ride_id").agg(
        F.min("first_end").alias("first_end"), F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")
    )
    rows = merged.select("ride_id", "first_end", F.explode("starts").alias("s"))
    deadline = F.timestamp_micros(F.unix_micros("s.start_time") + F.lit(limit_seconds * 1_000_000))
    alerted = rows.filter(F.col("first_end").isNull() | (F.col("first_end") > deadline))
    return alerted.select(
        F.col("s.seq").alias("seq"), "ride_id", F.col("s.taxi_id").alias("taxi_id"),
        F.col("s.driver_id").alias("driver_id"), F.col("s.start_time").alias("start_time"),
    )


def start_resumable_long_rides(spark: SparkSession, rides: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Cleansed long-ride alerts from a stream that can stop and resume at any point.

    Per ride, the state holds its distinct STARTs and its earliest END time; it is
    kept by a streaming aggregation (update mode, checkpointed) and each batch's
    changed rides are committed once per batch id. An END decides on event time
    alone, however late it arrives, so the alert table is a view of that state:
    the result does not depend on where the stream was stopped.
    """
    kept = _each_delivery_once(rides.filter(geo.ride_in_box())).filter(F.col("seq") != F.lit(END_OF_STREAM_SEQ))
    start_row = F.struct("seq", "taxi_id", "driver_id", "start_time")
    state = kept.groupBy("ride_id").agg(
        F.min(F.when(~F.col("is_start"), F.col("end_time"))).alias("first_end"),
        F.collect_set(F.when(F.col("is_start"), start_row)).alias("starts"),
    )
    out = f"{root}/ride_state"
    job = StreamJob(
        spark, [_output_stage(state, BatchSink(out, []), root, "update", trigger)], out, LONG_RIDE_STATE_SCHEMA,
    )
    job.view = long_ride_alerts
    return job
