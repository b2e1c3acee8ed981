"""Connected-car telemetry: sessions, stop-delimited segments, the stop-moving-stop
pattern, and per-car event-time ordering behind the arrival watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.basics import arrival_watermark, distinct_deliveries
from eventide.operators.scan import Running, range_block, running
from eventide.sources.tables import read_table

SEGMENT_COLUMNS = ["car_id", "start_time", "length", "max_speed", "erraticness", "label"]
# Erraticness thresholds: below the first a segment is calm, below the second busy, else crazy.
CALM_BELOW, BUSY_BELOW = 2.5, 5.0


def erraticness_label(erraticness: Column) -> Column:
    return F.when(erraticness < CALM_BELOW, "calm").when(erraticness < BUSY_BELOW, "busy").otherwise("crazy")


def summarize_segments(rows: DataFrame, keys: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Summary of each group of telemetry rows, with the keys named in ``keep``.

    Earliest time, row count, top speed truncated to int and the population
    standard deviation of throttle (null as 0), labelled calm, busy or crazy.
    """
    agg = rows.groupBy(*keys).agg(
        F.min("event_time").alias("start_time"),
        F.count(F.lit(1)).alias("length"),
        F.max("speed").cast("int").alias("max_speed"),
        F.stddev_pop(F.coalesce(F.col("throttle"), F.lit(0.0)).cast("double")).alias("erraticness"),
    )
    return agg.withColumn("label", erraticness_label(F.col("erraticness"))).select(*SEGMENT_COLUMNS, *keep)


def driving_sessions(events: DataFrame, gap_seconds: int = 15) -> DataFrame:
    """Per car, sessions split where the gap to the previous row exceeds ``gap_seconds``.

    The previous time and then each row's session start are running values per
    car, computed blockwise so a busy car is spread over many tasks.
    """
    dist = distinct_deliveries(events)
    block = range_block(dist, "event_time", source=events)
    with_prev = running(
        dist, ["car_id"], ["event_time", "seq"], block,
        [Running("_prev_time", "max", F.unix_micros("event_time"), inclusive=False)],
    )
    brk = F.col("_prev_time").isNull() | (
        F.unix_micros("event_time") - F.col("_prev_time") > F.lit(gap_seconds * 1_000_000)
    )
    flagged = with_prev.withColumn("_break_time", F.when(brk, F.col("event_time")))
    sessions = running(
        flagged, ["car_id"], ["event_time", "seq"], block,
        [Running("_session", "last", F.col("_break_time"))],
    )
    return summarize_segments(sessions, ["car_id", "_session"])


def driving_segments(events: DataFrame) -> DataFrame:
    """Per car, the moving rows strictly between consecutive distinct stop times (speed 0).

    Each moving row belongs to the first stop after it (a reverse running value);
    rows at a stop's exact time, and rows after the last stop, form no segment.
    """
    dist = distinct_deliveries(events).withColumn("_is_stop", (F.col("speed") == 0).cast("int"))
    nxt = running(
        dist, ["car_id"], ["event_time", "_is_stop", "seq"], range_block(dist, "event_time", source=events),
        [Running("_next_stop", "last", F.when(F.col("_is_stop") == 1, F.col("event_time")))],
        reverse=True,
    )
    moving = nxt.filter(
        (F.col("_is_stop") == 0) & F.col("_next_stop").isNotNull() & (F.col("_next_stop") > F.col("event_time"))
    )
    return summarize_segments(moving, ["car_id", "_next_stop"])


def driving_segments_pattern(events: DataFrame) -> DataFrame:
    """Matches of the pattern stop, moving+, stop on adjacent rows of each car.

    A running count of stops numbers the runs of moving rows; a run matches when
    it has a stop before it (count at least 1) and one after it (fewer stops so
    far than the car's total). Runs are summed up before they meet the totals, so
    a busy car's rows are never joined by car.
    """
    dist = distinct_deliveries(events).withColumn("_is_stop", (F.col("speed") == 0).cast("long"))
    counted = running(
        dist, ["car_id"], ["event_time", "seq"], range_block(dist, "event_time", source=events),
        [Running("_stops_so_far", "sum", F.col("_is_stop"))],
    )
    totals = dist.groupBy("car_id").agg(F.sum("_is_stop").alias("_stops_total"))
    moving = counted.filter((F.col("_is_stop") == 0) & (F.col("_stops_so_far") >= 1))
    runs = summarize_segments(moving, ["car_id", "_stops_so_far"], keep=("_stops_so_far",))
    return runs.join(totals, "car_id").filter(F.col("_stops_so_far") < F.col("_stops_total")).select(*SEGMENT_COLUMNS)


CAR_COLUMNS = ["seq", "id", "car_id", "event_time", "longitude", "latitude", "consumption", "speed", "throttle", "engine_load"]


def keyed_event_sort(events: DataFrame, delay_seconds: float = 30.0) -> DataFrame:
    """On-time car rows with their 1-based event-time position within the car.

    Rows at or behind the arrival watermark (any car) are dropped as late.
    """
    dist = distinct_deliveries(events)
    marked = arrival_watermark(dist, "event_time", delay_seconds, source=events)
    on_time = marked.filter(F.col("watermark").isNull() | (F.col("event_time") > F.col("watermark"))).drop("watermark")
    ranked = running(
        on_time, ["car_id"], ["event_time", "seq"], range_block(on_time, "event_time", source=events),
        [Running("position", "sum", F.lit(1).cast("long"))],
    )
    return ranked.select(*CAR_COLUMNS, F.col("position").cast("long").alias("position"))


def _cars(spark, folder):
    return read_table(spark, folder, "car_events")


def run_driving_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return driving_sessions(_cars(spark, folder))


def run_driving_segments(spark: SparkSession, folder: str) -> DataFrame:
    return driving_segments(_cars(spark, folder))


def run_driving_segments_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return driving_segments_pattern(_cars(spark, folder))


def run_keyed_event_sort(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_event_sort(_cars(spark, folder))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

_SUMMARY = """min(event_time) AS start_time, count(*) AS length, CAST(trunc(max(speed)) AS INTEGER) AS max_speed,
       stddev_pop(CAST(coalesce(throttle, 0) AS DOUBLE)) AS erraticness"""
_LABELLED = """SELECT car_id, start_time, length, max_speed, erraticness,
       CASE WHEN erraticness < 2.5 THEN 'calm' WHEN erraticness < 5 THEN 'busy' ELSE 'crazy' END AS label"""

DRIVING_SESSIONS_SQL = f"""
{_LABELLED} FROM (
  SELECT car_id, sid, {_SUMMARY} FROM (
    SELECT *, sum(brk) OVER (PARTITION BY car_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM (
      SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time, seq) IS NULL
                       OR event_time > lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time, seq)
                          + INTERVAL 15 SECOND THEN 1 ELSE 0 END AS brk
      FROM (SELECT DISTINCT * FROM car_events)))
  GROUP BY car_id, sid)
"""

DRIVING_SEGMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM car_events),
stops AS (SELECT DISTINCT car_id, event_time AS s FROM d WHERE speed = 0),
seg AS (
  SELECT d.*, (SELECT min(s) FROM stops WHERE stops.car_id = d.car_id AND stops.s >= d.event_time) AS nxt
  FROM d WHERE speed <> 0)
{_LABELLED} FROM (SELECT car_id, nxt, {_SUMMARY} FROM seg WHERE nxt > event_time GROUP BY car_id, nxt)
"""

DRIVING_SEGMENTS_PATTERN_SQL = f"""
WITH d AS (
  SELECT *, sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY car_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS k,
            sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id) AS total
  FROM (SELECT DISTINCT * FROM car_events))
{_LABELLED} FROM (SELECT car_id, k, {_SUMMARY} FROM d WHERE speed <> 0 AND k >= 1 AND k < total GROUP BY car_id, k)
"""

KEYED_EVENT_SORT_SQL = """
SELECT seq, id, car_id, event_time, longitude, latitude, consumption, speed, throttle, engine_load,
       row_number() OVER (PARTITION BY car_id ORDER BY event_time, seq) AS position
FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM (SELECT DISTINCT * FROM car_events))
WHERE pm IS NULL OR event_time > pm - INTERVAL 30 SECOND
"""
