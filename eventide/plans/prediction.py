"""Travel-time regression per destination cell and direction bucket, fitted in
batch or online (each START scored by the ENDs before it), and its error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import sql_text as q
from eventide.functions import geo
from eventide.functions.times import fractional_minutes, millis_between, ride_event_time, whole_minutes
from eventide.operators.basics import distinct_deliveries
from eventide.operators.scan import Running, range_block, running
from eventide.sources.tables import read_table


def model_inputs(rides: DataFrame) -> DataFrame:
    """Cleansed distinct ride rows with the regression's key, x (km) and y (minutes, ENDs only)."""
    kept = distinct_deliveries(rides.filter(geo.ride_in_box()))
    angle = geo.direction_angle("start_lon", "start_lat", "end_lon", "end_lat")
    return kept.select(
        "seq", "ride_id", "is_start", "start_time", "end_time",
        ride_event_time().alias("event_time"),
        geo.cell_id("end_lon", "end_lat").alias("end_cell"),
        geo.direction_bucket(angle).alias("bucket"),
        geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("x"),
        F.when(~F.col("is_start"), fractional_minutes(millis_between("start_time", "end_time"))).alias("y"),
    )


def slope(n, sxy, sxx):
    """Least-squares slope through the origin; null under 2 points or when all x are 0."""
    return F.when((n >= 2) & (sxx != 0), sxy / sxx)


def travel_time_model(rides: DataFrame) -> DataFrame:
    """One regression through the origin per (destination cell, direction bucket)."""
    ends = model_inputs(rides).filter(~F.col("is_start"))
    agg = ends.groupBy("end_cell", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    return agg.select("end_cell", "bucket", "n", slope(F.col("n"), F.col("sxy"), F.col("sxx")).alias("slope"))


def score(inputs: DataFrame, order: list[str], block_on: str, source: DataFrame | None = None) -> DataFrame:
    """Scores every START with the running model of the ENDs before it in ``order``."""
    is_end = ~F.col("is_start")
    scanned = running(
        inputs, ["end_cell", "bucket"], order, range_block(inputs, block_on, source=source),
        [
            Running("_n", "sum", is_end.cast("long"), inclusive=False),
            Running("_sxy", "sum", F.when(is_end, F.col("x") * F.col("y")).otherwise(F.lit(0.0)), inclusive=False),
            Running("_sxx", "sum", F.when(is_end, F.col("x") * F.col("x")).otherwise(F.lit(0.0)), inclusive=False),
        ],
    )
    s = slope(F.col("_n"), F.col("_sxy"), F.col("_sxx"))
    minutes = F.when(s.isNull(), F.lit(-1)).otherwise((s * F.col("x")).cast("int"))
    return scanned.filter(F.col("is_start")).select("seq", "ride_id", minutes.cast("int").alias("minutes"))


def travel_time_prediction(rides: DataFrame) -> DataFrame:
    """Each cleansed START scored by the model of ENDs earlier in event time (STARTs first on ties)."""
    inputs = model_inputs(rides).withColumn("_end_last", (~F.col("is_start")).cast("int"))
    return score(inputs, ["event_time", "_end_last", "seq"], "event_time", source=rides.withColumn("event_time", ride_event_time()))


def travel_time_prediction_error(rides: DataFrame) -> DataFrame:
    """Predicted against actual whole minutes for scored STARTs and the ENDs of their ride."""
    predicted = travel_time_prediction(rides).filter(F.col("minutes") >= 0).select(
        "ride_id", F.col("seq").alias("start_seq"), F.col("minutes").alias("predicted")
    )
    actual = distinct_deliveries(rides.filter(~F.col("is_start") & geo.ride_in_box())).select(
        "ride_id", F.col("seq").alias("end_seq"), whole_minutes(millis_between("start_time", "end_time")).alias("actual")
    )
    j = predicted.join(actual, "ride_id")
    return j.select(
        "ride_id", "start_seq", "end_seq", "predicted", "actual",
        (F.col("predicted").cast("long") - F.col("actual")).alias("error"),
    )


def _rides(spark, folder):
    return read_table(spark, folder, "rides")


def run_travel_time_model(spark: SparkSession, folder: str) -> DataFrame:
    return travel_time_model(_rides(spark, folder))


def run_travel_time_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return travel_time_prediction(_rides(spark, folder))


def run_travel_time_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    return travel_time_prediction_error(_rides(spark, folder))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

MODEL_INPUTS_SQL = f"""
(SELECT seq, ride_id, is_start, start_time, end_time, {q.EVENT_TIME} AS et,
        {q.cell('end_lon', 'end_lat')} AS end_cell,
        {q.angle('start_lon', 'start_lat', 'end_lon', 'end_lat')} // 45 AS bucket,
        {q.km('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS x,
        CASE WHEN NOT is_start THEN {q.millis('start_time', 'end_time')} / 60000.0 END AS y
 FROM (SELECT DISTINCT * FROM rides) WHERE {q.RIDE_BOX})
"""

TRAVEL_TIME_MODEL_SQL = f"""
SELECT end_cell, bucket, count(*) AS n,
       CASE WHEN count(*) >= 2 AND sum(x * x) <> 0 THEN sum(x * y) / sum(x * x) END AS slope
FROM {MODEL_INPUTS_SQL} WHERE NOT is_start GROUP BY end_cell, bucket
"""

TRAVEL_TIME_PREDICTION_SQL = f"""
SELECT seq, ride_id,
       CASE WHEN coalesce(n, 0) >= 2 AND sxx <> 0 THEN CAST(trunc(sxy / sxx * x) AS INTEGER) ELSE -1 END AS minutes
FROM (
  SELECT *, sum(CASE WHEN is_start THEN 0 ELSE 1 END) OVER w AS n,
            sum(CASE WHEN is_start THEN 0 ELSE x * y END) OVER w AS sxy,
            sum(CASE WHEN is_start THEN 0 ELSE x * x END) OVER w AS sxx
  FROM {MODEL_INPUTS_SQL}
  WINDOW w AS (PARTITION BY end_cell, bucket ORDER BY et, CASE WHEN is_start THEN 0 ELSE 1 END, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE is_start
"""

TRAVEL_TIME_PREDICTION_ERROR_SQL = f"""
SELECT p.ride_id, p.seq AS start_seq, e.seq AS end_seq, p.minutes AS predicted,
       {q.millis('e.start_time', 'e.end_time')} // 60000 AS actual,
       p.minutes - {q.millis('e.start_time', 'e.end_time')} // 60000 AS error
FROM ({TRAVEL_TIME_PREDICTION_SQL}) p
JOIN (SELECT DISTINCT * FROM rides WHERE NOT is_start AND {q.RIDE_BOX}) e ON p.ride_id = e.ride_id
WHERE p.minutes >= 0
"""
