"""Jobs over ride events: cleansing, grid cells, durations, running aggregates,
arrival watermarks, long-ride alerts, global order and demand windows.

Each job takes the rides DataFrame (schema in :mod:`eventide.sources.tables`)
and returns a DataFrame; ``run_*`` wrappers read the tables from a folder.
Filters on row content come before delivery deduplication, so they push down to
the scan and shrink the deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions import sql_text as q
from eventide.functions.times import (
    fractional_minutes,
    millis_between,
    ride_event_time,
    whole_minutes,
    window_start,
)
from eventide.operators.basics import arrival_watermark, distinct_deliveries, distinct_deliveries_by, latest_per_key
from eventide.operators.scan import Running, range_block, running
from eventide.sources.results import routed, stored
from eventide.sources.tables import read_table

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id", "seq",
]
TWO_HOURS_MS = 2 * 60 * 60 * 1000


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rides")


def ends(rides: DataFrame) -> DataFrame:
    return rides.filter(~F.col("is_start"))


def starts(rides: DataFrame) -> DataFrame:
    return rides.filter(F.col("is_start"))


def with_event_time(rides: DataFrame) -> DataFrame:
    return rides.withColumn("event_time", ride_event_time())


def event_cell() -> "F.Column":
    """Cell where the event happened: pickup cell for START, drop-off cell for END."""
    return F.when(
        F.col("is_start"), geo.cell_id("start_lon", "start_lat")
    ).otherwise(geo.cell_id("end_lon", "end_lat"))


# --- cleansing and grid -------------------------------------------------------------


def ride_cleansing(rides: DataFrame) -> DataFrame:
    """Ride events whose pickup and drop-off both lie in the city box, unchanged.

    A pure row filter: repeated deliveries stay repeated.
    """
    return rides.filter(geo.ride_in_box()).select(*RIDE_COLUMNS)


def ride_cells(rides: DataFrame) -> DataFrame:
    """Cleansed distinct ride events with the grid cells of both ends."""
    kept = distinct_deliveries(rides.filter(geo.ride_in_box()))
    return kept.select(
        "seq", "ride_id", "is_start", "taxi_id",
        geo.cell_id("start_lon", "start_lat").alias("start_cell"),
        geo.cell_id("end_lon", "end_lat").alias("end_cell"),
    )


def ride_event_cell(rides: DataFrame) -> DataFrame:
    """Cleansed distinct ride events with their event time and the cell it happened in."""
    kept = distinct_deliveries(rides.filter(geo.ride_in_box()))
    return kept.select(
        "seq", "ride_id", ride_event_time().alias("event_time"), "is_start", event_cell().alias("cell")
    )


def cell_centers(rides: DataFrame) -> DataFrame:
    """Centre coordinates of every cell touched by a cleansed ride's pickup or drop-off."""
    cells = rides.filter(geo.ride_in_box()).select(
        F.explode(F.array(geo.cell_id("start_lon", "start_lat"), geo.cell_id("end_lon", "end_lat"))).alias("cell")
    ).distinct()
    return cells.select("cell", geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat"))


# --- per-ride measures ----------------------------------------------------------------


def ride_durations(rides: DataFrame) -> DataFrame:
    """Duration of each cleansed, distinct END row in milliseconds and whole minutes."""
    kept = distinct_deliveries(ends(rides).filter(geo.ride_in_box()))
    millis = millis_between("start_time", "end_time")
    return kept.select(
        "seq", "ride_id", geo.cell_id("start_lon", "start_lat").alias("start_cell"),
        millis.alias("millis"), whole_minutes(millis).alias("minutes"),
    )


def ride_distances(rides: DataFrame) -> DataFrame:
    """Planar pickup-to-drop-off distance of every distinct END row (not cleansed)."""
    kept = distinct_deliveries(ends(rides), "ride_id", "start_lon", "start_lat", "end_lon", "end_lat")
    return kept.select("seq", "ride_id", geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"))


def ride_directions(rides: DataFrame) -> DataFrame:
    """Direction angle and 45-degree bucket of every distinct END row (drop-off to pickup)."""
    kept = distinct_deliveries(ends(rides))
    angle = geo.direction_angle("start_lon", "start_lat", "end_lon", "end_lat")
    return kept.select("seq", "ride_id", angle.alias("angle"), geo.direction_bucket(angle).alias("bucket"))


def ride_features(rides: DataFrame) -> DataFrame:
    """One feature row per cleansed, distinct END row: cells, duration, distance, direction."""
    kept = distinct_deliveries(ends(rides).filter(geo.ride_in_box()))
    angle = geo.direction_angle("start_lon", "start_lat", "end_lon", "end_lat")
    return kept.select(
        "seq", "ride_id", "taxi_id", "driver_id", "start_time", "end_time",
        geo.cell_id("start_lon", "start_lat").alias("start_cell"),
        geo.cell_id("end_lon", "end_lat").alias("end_cell"),
        millis_between("start_time", "end_time").alias("millis"),
        geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"),
        angle.alias("angle"),
        geo.direction_bucket(angle).alias("bucket"),
    )


# --- deduplication and quality --------------------------------------------------------


def dedupe_ride_events(rides: DataFrame) -> DataFrame:
    """One copy of each delivered ride event; distinct events of one ride all stay."""
    return distinct_deliveries(rides).select("seq", *[c for c in RIDE_COLUMNS if c != "seq"])


QUALITY_CHECKS = [
    "repeated_row", "zero_coordinate", "outside_box", "negative_duration",
    "long_ride", "missing_end", "missing_start", "late_60s",
]


def ride_quality_report(rides: DataFrame, late_delay_seconds: float = 60.0) -> DataFrame:
    """Number of ride events breaking each data-quality check; every check present."""
    # Repeats are identical rows: counting per row is a hash aggregate that also
    # yields each delivery once.
    dist = rides.groupBy(*RIDE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    dist = arrival_watermark(with_event_time(dist), "event_time", late_delay_seconds, source=rides)
    zero = (
        (F.col("start_lon") == 0) | (F.col("start_lat") == 0) | (F.col("end_lon") == 0) | (F.col("end_lat") == 0)
    )
    millis = millis_between("start_time", "end_time")
    is_end = ~F.col("is_start")
    row_checks = dist.agg(
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
        F.count_if(zero).alias("zero_coordinate"),
        F.count_if(~zero & ~geo.ride_in_box()).alias("outside_box"),
        F.count_if(is_end & (F.col("end_time") < F.col("start_time"))).alias("negative_duration"),
        F.count_if(is_end & (millis > TWO_HOURS_MS)).alias("long_ride"),
        F.count_if(F.col("watermark").isNotNull() & (F.col("event_time") <= F.col("watermark"))).alias("late_60s"),
    )
    per_ride = dist.groupBy("ride_id").agg(
        F.max(F.col("is_start").cast("int")).alias("has_start"),
        F.max(is_end.cast("int")).alias("has_end"),
    )
    ride_checks = per_ride.agg(
        F.count_if((F.col("has_start") == 1) & (F.col("has_end") == 0)).alias("missing_end"),
        F.count_if((F.col("has_end") == 1) & (F.col("has_start") == 0)).alias("missing_start"),
    )
    a = row_checks.select(F.expr(
        "stack(6, 'repeated_row', repeated_row, 'zero_coordinate', zero_coordinate, "
        "'outside_box', outside_box, 'negative_duration', negative_duration, "
        "'long_ride', long_ride, 'late_60s', late_60s) as (check, rows)"
    ))
    b = ride_checks.select(F.expr("stack(2, 'missing_end', missing_end, 'missing_start', missing_start) as (check, rows)"))
    return a.unionByName(b).select("check", F.coalesce(F.col("rows").cast("long"), F.lit(0)).alias("rows"))


# --- snapshots and running aggregates ------------------------------------------------


def newest_first_priority() -> list:
    """Ordering of a taxi's rows by recency: latest event time, END over START, then first arrival."""
    return [F.col("event_time"), (~F.col("is_start")).cast("int"), -F.col("seq")]


def latest_ride_per_taxi(rides: DataFrame) -> DataFrame:
    """Each taxi's newest ride event (the snapshot live queries run against)."""
    dist = with_event_time(distinct_deliveries(rides))
    latest = latest_per_key(dist, ["taxi_id"], newest_first_priority())
    return latest.select(
        "taxi_id", "seq", "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
        "end_lon", "end_lat", "passenger_cnt", "driver_id",
    )


def ride_count(rides: DataFrame) -> DataFrame:
    """Running count of ride events per driver in arrival order (a finished ride adds 2)."""
    dist = distinct_deliveries(rides, "driver_id")
    out = running(
        dist, ["driver_id"], ["seq"], range_block(dist, "seq", source=rides),
        [Running("count", "sum", F.lit(1).cast("long"))],
    )
    return out.select("seq", "driver_id", F.col("count").cast("long").alias("count"))


def longest_ride_per_cell(rides: DataFrame) -> DataFrame:
    """Running longest duration in whole minutes per pickup cell, in arrival order."""
    kept = distinct_deliveries(ends(rides).filter(geo.ride_in_box())).select(
        "seq", "ride_id",
        geo.cell_id("start_lon", "start_lat").alias("start_cell"),
        whole_minutes(millis_between("start_time", "end_time")).alias("minutes"),
    )
    out = running(
        kept, ["start_cell"], ["seq"], range_block(kept, "seq", source=rides),
        [Running("max_minutes", "max", F.col("minutes"))],
    )
    return out.select("seq", "ride_id", "start_cell", "minutes", "max_minutes")


# --- alerts -----------------------------------------------------------------------------


def long_rides(rides: DataFrame, limit_ms: int = TWO_HOURS_MS) -> DataFrame:
    """START rows with no END of the same ride at or before start time plus two hours.

    Decided on event time alone: an END that arrives first still cancels, and an
    END exactly two hours later is on time. ENDs are first reduced to the
    earliest end time per ride, so the join carries one row per ride.
    """
    dist = distinct_deliveries_by(rides, "ride_id")
    first_end = ends(dist).groupBy("ride_id").agg(F.min("end_time").alias("_first_end"))
    joined = starts(dist).join(first_end, "ride_id", "left")
    deadline = F.timestamp_micros(F.unix_micros("start_time") + F.lit(limit_ms * 1000))
    alerted = joined.filter(F.col("_first_end").isNull() | (F.col("_first_end") > deadline))
    return alerted.select("seq", *[c for c in RIDE_COLUMNS if c != "seq"])


def long_rides_pattern(rides: DataFrame, within_minutes: int = 120) -> DataFrame:
    """Label each START ``completed`` when its ride's next event is an END within the limit.

    Rows of one ride are ordered by event time, START first at equal times, then
    arrival; a ride has only a handful of rows, so the per-ride window is small.
    """
    dist = with_event_time(distinct_deliveries_by(rides, "ride_id", "is_start", "start_time", "end_time", "taxi_id"))
    w = Window.partitionBy("ride_id").orderBy(F.col("event_time"), F.col("is_start").desc(), F.col("seq"))
    nxt = dist.withColumns({
        "_next_is_start": F.lead("is_start").over(w),
        "_next_end": F.lead("end_time").over(w),
    })
    deadline = F.timestamp_micros(F.unix_micros("start_time") + F.lit(within_minutes * 60_000_000))
    completed = (F.col("_next_is_start") == F.lit(False)) & (F.col("_next_end") < deadline)
    return starts(nxt).select(
        "seq", "ride_id", "taxi_id", "start_time",
        F.when(completed, "completed").otherwise("timed_out").alias("status"),
    )


# --- arrival watermarks and order ------------------------------------------------------


def event_watermarks(rides: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Every distinct ride event with the watermark in force when it arrived."""
    dist = with_event_time(distinct_deliveries(rides, "ride_id", "is_start", "start_time", "end_time")).select(
        "seq", "ride_id", "is_start", "event_time"
    )
    return arrival_watermark(dist, "event_time", delay_seconds, source=rides).select(
        "seq", "ride_id", "is_start", "event_time", "watermark"
    )


def late_event_split(rides: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Every distinct ride event labelled ``late`` or ``on_time`` against the arrival watermark."""
    marked = event_watermarks(rides, delay_seconds)
    late = F.col("watermark").isNotNull() & (F.col("event_time") <= F.col("watermark"))
    return marked.select(
        "seq", "ride_id", "is_start", "event_time", F.when(late, "late").otherwise("on_time").alias("status")
    )


def global_event_sort(rides: DataFrame, delay_seconds: float = 1.0) -> DataFrame:
    """On-time ride events with their 1-based position in global event-time order.

    The position is a running count over (event time, seq), computed blockwise on
    event-time ranges so no single task sorts the whole stream.
    """
    on_time = late_event_split(rides, delay_seconds).filter(F.col("status") == "on_time").drop("status")
    ranked = running(
        on_time, [], ["event_time", "seq"], range_block(on_time, "event_time", source=with_event_time(rides)),
        [Running("position", "sum", F.lit(1).cast("long"))],
    )
    return ranked.select("seq", "ride_id", "is_start", "event_time", F.col("position").cast("long").alias("position"))


def global_event_sort_late(rides: DataFrame, delay_seconds: float = 1.0) -> DataFrame:
    """The late output of :func:`global_event_sort`: rows more than the delay behind."""
    return late_event_split(rides, delay_seconds).filter(F.col("status") == "late").drop("status")


# --- windows ----------------------------------------------------------------------------


def trailing_arrivals(rides: DataFrame, minutes: int = 10) -> DataFrame:
    """For each END, the ENDs of its drop-off cell in the preceding window, bounds included.

    A range frame per cell would put a busy cell into one task, so time is cut into
    blocks as long as the frame: each row is copied once into the next block as
    context, and a frame partitioned by (cell, block) then sees every row it needs.
    """
    span = minutes * 60_000_000
    dist = distinct_deliveries(ends(rides)).select(
        "seq", geo.cell_id("end_lon", "end_lat").alias("cell"), F.col("end_time").alias("event_time")
    ).withColumn("_t", F.unix_micros("event_time"))
    dist = dist.withColumn("_blk", F.floor(F.col("_t") / F.lit(span)).cast("long"))
    context = dist.withColumn("_blk", F.col("_blk") + 1).withColumn("_own", F.lit(False))
    both = dist.withColumn("_own", F.lit(True)).unionByName(context)
    w = Window.partitionBy("cell", "_blk").orderBy("_t").rangeBetween(-span, 0)
    counted = both.withColumn("count", F.count(F.lit(1)).over(w)).filter("_own")
    return counted.select("seq", F.col("cell").cast("string").alias("cell"), "event_time", F.col("count").cast("long"))


def hourly_cell_demand(rides: DataFrame) -> DataFrame:
    """Pickups and distinct taxis per pickup cell and UTC hour over cleansed STARTs."""
    kept = distinct_deliveries(starts(rides).filter(geo.ride_in_box()), "start_lon", "start_lat", "start_time", "taxi_id")
    return kept.groupBy(
        geo.cell_id("start_lon", "start_lat").alias("cell"), window_start("start_time", 3600).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("pickups"), F.count_distinct("taxi_id").alias("taxis"))


def approx_distinct_taxis_hourly(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct taxis starting rides per hour (HyperLogLog++), exact ride counts."""
    kept = distinct_deliveries(starts(rides), "start_time", "taxi_id")
    return kept.groupBy(window_start("start_time", 3600).alias("window_start")).agg(
        F.approx_count_distinct("taxi_id", rsd).cast("double").alias("taxis"),
        F.count(F.lit(1)).alias("rides"),
    )


def approx_duration_quantiles_per_cell(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ride minutes per pickup cell."""
    kept = distinct_deliveries(ends(rides).filter(geo.ride_in_box()))
    q = F.percentile_approx(fractional_minutes(millis_between("start_time", "end_time")), [0.5, 0.9], accuracy)
    agg = kept.groupBy(geo.cell_id("start_lon", "start_lat").alias("start_cell")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("start_cell", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def popular_places(rides: DataFrame, threshold: int = 20, strict: bool = False, with_start: bool = False) -> DataFrame:
    """Cells with many cleansed pickups or drop-offs in sliding 15-minute windows every 5 minutes."""
    slot = window_start(ride_event_time(), 300).alias("slot")
    kept = rides.filter(geo.ride_in_box()).select("seq", event_cell().alias("cell"), "is_start", slot).distinct()
    # Rides are counted in slots of 5 minutes. Only where enough rides lie around a slot is its count
    # copied into the three windows that hold it; all other slots are left out early.
    near = Window.partitionBy("cell", "is_start").orderBy(F.unix_seconds("slot")).rangeBetween(-600, 600)
    slots = kept.groupBy("cell", "is_start", "slot").agg(F.count(F.lit(1)).alias("n")).withColumn("around", F.sum("n").over(near))
    starts = F.array(*[F.col("slot") - F.expr(f"INTERVAL {minutes} MINUTES") for minutes in (0, 5, 10)])
    around = slots.where(F.col("around") >= threshold).withColumn("window_start", F.explode(starts))
    counted = around.groupBy("cell", "is_start", "window_start").agg(F.sum("n").alias("count"))
    keep = F.col("count") > threshold if strict else F.col("count") >= threshold
    cols = [geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat")]
    if with_start:
        cols.append("window_start")
    cols += [(F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_end"), "is_start", "count"]
    return counted.filter(keep).select(*cols)


# --- (spark, folder) entry points -------------------------------------------------------


def _job(fn, keep=None):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        result = fn(_rides(spark, folder))
        return result if keep is None else keep(fn.__name__, result)

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Reads ``rides`` from ``folder`` and runs :func:`{fn.__name__}`."
    return run


def _table(job: str, result: DataFrame) -> DataFrame:
    return stored(job, result=result)


def run_global_event_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all ride events in one event-time order, and those too late for it to an output of their own."""
    rides = _rides(spark, folder)
    return stored("global_event_sort", ordered=global_event_sort(rides).orderBy("position"), late=global_event_sort_late(rides))


run_ride_cleansing = _job(ride_cleansing, _table)
run_ride_cells = _job(ride_cells)
run_ride_event_cell = _job(ride_event_cell)
run_cell_centers = _job(cell_centers)
run_ride_durations = _job(ride_durations)
run_ride_distances = _job(ride_distances)
run_ride_directions = _job(ride_directions)
run_ride_features = _job(ride_features, _table)
run_dedupe_ride_events = _job(dedupe_ride_events, _table)
run_ride_quality_report = _job(ride_quality_report, _table)
run_latest_ride_per_taxi = _job(latest_ride_per_taxi)
run_ride_count = _job(ride_count)
run_longest_ride_per_cell = _job(longest_ride_per_cell)
run_long_rides = _job(long_rides)
run_long_rides_pattern = _job(long_rides_pattern, routed)
run_event_watermarks = _job(event_watermarks)
run_late_event_split = _job(late_event_split, routed)
run_trailing_arrivals = _job(trailing_arrivals)
run_hourly_cell_demand = _job(hourly_cell_demand)
run_approx_distinct_taxis_hourly = _job(approx_distinct_taxis_hourly)
run_approx_duration_quantiles_per_cell = _job(approx_duration_quantiles_per_cell)
run_popular_places = _job(popular_places)


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------



_DISTINCT_RIDES = "(SELECT DISTINCT * FROM rides)"

RIDE_CLEANSING_SQL = f"SELECT * FROM rides WHERE {q.RIDE_BOX}"

RIDE_CELLS_SQL = f"""
SELECT seq, ride_id, is_start, taxi_id, {q.cell('start_lon', 'start_lat')} AS start_cell,
       {q.cell('end_lon', 'end_lat')} AS end_cell
FROM {_DISTINCT_RIDES} WHERE {q.RIDE_BOX}
"""

RIDE_EVENT_CELL_SQL = f"""
SELECT seq, ride_id, {q.EVENT_TIME} AS event_time, is_start,
       CASE WHEN is_start THEN {q.cell('start_lon', 'start_lat')} ELSE {q.cell('end_lon', 'end_lat')} END AS cell
FROM {_DISTINCT_RIDES} WHERE {q.RIDE_BOX}
"""

CELL_CENTERS_SQL = f"""
WITH cells AS (
  SELECT {q.cell('start_lon', 'start_lat')} AS cell FROM rides WHERE {q.RIDE_BOX}
  UNION SELECT {q.cell('end_lon', 'end_lat')} FROM rides WHERE {q.RIDE_BOX})
SELECT cell, {q.center_lon('cell')} AS lon, {q.center_lat('cell')} AS lat FROM cells
"""

RIDE_DURATIONS_SQL = f"""
SELECT seq, ride_id, {q.cell('start_lon', 'start_lat')} AS start_cell,
       {q.millis('start_time', 'end_time')} AS millis, {q.millis('start_time', 'end_time')} // 60000 AS minutes
FROM {_DISTINCT_RIDES} WHERE NOT is_start AND {q.RIDE_BOX}
"""

RIDE_DISTANCES_SQL = f"""
SELECT seq, ride_id, {q.km('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km
FROM {_DISTINCT_RIDES} WHERE NOT is_start
"""

RIDE_DIRECTIONS_SQL = f"""
SELECT seq, ride_id, a AS angle, a // 45 AS bucket FROM (
  SELECT seq, ride_id, {q.angle('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS a
  FROM {_DISTINCT_RIDES} WHERE NOT is_start)
"""

RIDE_FEATURES_SQL = f"""
SELECT seq, ride_id, taxi_id, driver_id, start_time, end_time,
       {q.cell('start_lon', 'start_lat')} AS start_cell, {q.cell('end_lon', 'end_lat')} AS end_cell,
       {q.millis('start_time', 'end_time')} AS millis,
       {q.km('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km,
       {q.angle('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS angle,
       {q.angle('start_lon', 'start_lat', 'end_lon', 'end_lat')} // 45 AS bucket
FROM {_DISTINCT_RIDES} WHERE NOT is_start AND {q.RIDE_BOX}
"""

DEDUPE_RIDE_EVENTS_SQL = f"""
SELECT seq, ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, taxi_id, driver_id FROM {_DISTINCT_RIDES}
"""

LATEST_RIDE_PER_TAXI_SQL = f"""
SELECT taxi_id, seq, ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, driver_id
FROM {_DISTINCT_RIDES}
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY {q.EVENT_TIME} DESC, is_start ASC, seq ASC) = 1
"""

RIDE_COUNT_SQL = f"""
SELECT seq, driver_id, count(*) OVER (PARTITION BY driver_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS count
FROM {_DISTINCT_RIDES}
"""

LONGEST_RIDE_PER_CELL_SQL = f"""
SELECT seq, ride_id, start_cell, minutes,
       max(minutes) OVER (PARTITION BY start_cell ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_minutes
FROM (SELECT seq, ride_id, {q.cell('start_lon', 'start_lat')} AS start_cell,
             {q.millis('start_time', 'end_time')} // 60000 AS minutes
      FROM {_DISTINCT_RIDES} WHERE NOT is_start AND {q.RIDE_BOX})
"""

LONG_RIDES_SQL = f"""
SELECT s.seq, s.ride_id, s.is_start, s.start_time, s.end_time, s.start_lon, s.start_lat, s.end_lon,
       s.end_lat, s.passenger_cnt, s.taxi_id, s.driver_id
FROM {_DISTINCT_RIDES} s
WHERE s.is_start AND NOT EXISTS (
  SELECT 1 FROM rides e WHERE NOT e.is_start AND e.ride_id = s.ride_id
    AND e.end_time <= s.start_time + INTERVAL 2 HOUR)
"""

LONG_RIDES_PATTERN_SQL = f"""
WITH o AS (
  SELECT *, lead(is_start) OVER w AS nxt_start, lead(end_time) OVER w AS nxt_end
  FROM (SELECT *, {q.EVENT_TIME} AS et FROM {_DISTINCT_RIDES})
  WINDOW w AS (PARTITION BY ride_id ORDER BY et, is_start DESC, seq))
SELECT seq, ride_id, taxi_id, start_time,
       CASE WHEN nxt_start = false AND nxt_end < start_time + INTERVAL 120 MINUTE
            THEN 'completed' ELSE 'timed_out' END AS status
FROM o WHERE is_start
"""

_WATERMARKED_RIDES = f"""
(SELECT seq, ride_id, is_start, et AS event_time,
        max(et) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
 FROM (SELECT *, {q.EVENT_TIME} AS et FROM {_DISTINCT_RIDES}))
"""

EVENT_WATERMARKS_SQL = f"""
SELECT seq, ride_id, is_start, event_time, prev_max - INTERVAL 60 SECOND AS watermark FROM {_WATERMARKED_RIDES}
"""

LATE_EVENT_SPLIT_SQL = f"""
SELECT seq, ride_id, is_start, event_time,
       CASE WHEN event_time <= prev_max - INTERVAL 60 SECOND THEN 'late' ELSE 'on_time' END AS status
FROM {_WATERMARKED_RIDES}
"""

GLOBAL_EVENT_SORT_SQL = f"""
SELECT seq, ride_id, is_start, event_time, row_number() OVER (ORDER BY event_time, seq) AS position
FROM {_WATERMARKED_RIDES}
WHERE prev_max IS NULL OR event_time > prev_max - INTERVAL 1 SECOND
"""

TRAILING_ARRIVALS_SQL = f"""
SELECT seq, CAST(cell AS VARCHAR) AS cell, end_time AS event_time,
       count(*) OVER (PARTITION BY cell ORDER BY end_time
                      RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS count
FROM (SELECT seq, end_time, {q.cell('end_lon', 'end_lat')} AS cell FROM {_DISTINCT_RIDES} WHERE NOT is_start)
"""

HOURLY_CELL_DEMAND_SQL = f"""
SELECT {q.cell('start_lon', 'start_lat')} AS cell, {q.hour_start('start_time')} AS window_start,
       count(*) AS pickups, count(DISTINCT taxi_id) AS taxis
FROM {_DISTINCT_RIDES} WHERE is_start AND {q.RIDE_BOX} GROUP BY ALL
"""

POPULAR_PLACES_SQL = f"""
WITH ev AS (
  SELECT is_start, CAST(epoch_ms({q.EVENT_TIME}) AS BIGINT) AS t,
         CASE WHEN is_start THEN {q.cell('start_lon', 'start_lat')} ELSE {q.cell('end_lon', 'end_lat')} END AS cell
  FROM {_DISTINCT_RIDES} WHERE {q.RIDE_BOX}),
w AS (
  SELECT cell, is_start, (t // 300000 - k) * 300000 + 900000 AS end_ms
  FROM ev, (VALUES (0), (1), (2)) AS ks(k)
  WHERE t >= 0)
SELECT {q.center_lon('cell')} AS lon, {q.center_lat('cell')} AS lat, to_timestamp(end_ms / 1000) AS window_end,
       is_start, count(*) AS count
FROM w GROUP BY cell, is_start, end_ms HAVING count(*) >= 20
"""

RIDE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM rides),
wm AS (SELECT *, max({q.EVENT_TIME}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM d),
z AS (SELECT *, (start_lon = 0 OR start_lat = 0 OR end_lon = 0 OR end_lat = 0) AS zero FROM wm),
per_ride AS (SELECT ride_id, bool_or(is_start) AS hs, bool_or(NOT is_start) AS he FROM d GROUP BY ride_id)
SELECT 'repeated_row' AS "check", (SELECT count(*) FROM rides) - (SELECT count(*) FROM d) AS rows
UNION ALL SELECT 'zero_coordinate', count(*) FILTER (WHERE zero) FROM z
UNION ALL SELECT 'outside_box', count(*) FILTER (WHERE NOT zero AND NOT {q.RIDE_BOX}) FROM z
UNION ALL SELECT 'negative_duration', count(*) FILTER (WHERE NOT is_start AND end_time < start_time) FROM z
UNION ALL SELECT 'long_ride', count(*) FILTER (WHERE NOT is_start AND {q.millis('start_time', 'end_time')} > 7200000) FROM z
UNION ALL SELECT 'missing_end', count(*) FILTER (WHERE hs AND NOT he) FROM per_ride
UNION ALL SELECT 'missing_start', count(*) FILTER (WHERE he AND NOT hs) FROM per_ride
UNION ALL SELECT 'late_60s', count(*) FILTER (WHERE {q.EVENT_TIME} <= pm - INTERVAL 60 SECOND) FROM z
"""

APPROX_DISTINCT_TAXIS_HOURLY_SQL = f"""
SELECT {q.hour_start('start_time')} AS window_start, CAST(count(DISTINCT taxi_id) AS DOUBLE) AS taxis,
       count(*) AS rides
FROM {_DISTINCT_RIDES} WHERE is_start GROUP BY ALL
"""
