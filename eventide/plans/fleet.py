"""Jobs for running the fleet: how busy taxis are, which fares to audit, where demand will be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.functions import sql_text as q
from eventide.functions.times import plus_seconds, window_start
from eventide.operators.basics import distinct_deliveries, latest_per_key
from eventide.sources.tables import read_table

HOUR = 3600


def taxi_busy_share_hourly(rides: DataFrame) -> DataFrame:
    """Share of each UTC hour in which a taxi is on a ride; rides that overlap count once.

    One row per known taxi and per hour in which any taxi is busy. A ride is cut at the
    full hours first, so the union of a taxi's rides is taken hour by hour.
    """
    seen = distinct_deliveries(rides, "ride_id", "is_start", "start_time", "end_time", "taxi_id")
    ends = seen.filter(~F.col("is_start")).select("ride_id", F.col("end_time").alias("_to"))
    busy = seen.filter("is_start").select("ride_id", "taxi_id", F.col("start_time").alias("_from")).join(ends, "ride_id").filter("_to > _from")
    last = window_start(F.timestamp_micros(F.unix_micros("_to") - 1), HOUR)
    hours = busy.withColumn("hour_start", F.explode(F.sequence(window_start("_from", HOUR), last, F.expr("INTERVAL 1 HOUR"))))
    micros = lambda t: F.unix_micros(t)
    cut = hours.select(
        "taxi_id", "hour_start",
        micros(F.greatest("_from", "hour_start")).alias("_a"), micros(F.least("_to", plus_seconds(F.col("hour_start"), HOUR))).alias("_b"),
    )
    earlier = Window.partitionBy("taxi_id", "hour_start").orderBy("_a", "_b").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("_b") - F.greatest("_a", F.coalesce(F.max("_b").over(earlier), F.col("_a"))), F.lit(0))
    shares = cut.select("taxi_id", "hour_start", added.alias("_busy")).groupBy("taxi_id", "hour_start").agg(
        (F.sum("_busy") / F.lit(HOUR * 1_000_000)).alias("busy_share")
    )
    # the result has every taxi in every such hour; hours are few, one per hour of the time covered
    every = rides.select("taxi_id").distinct().crossJoin(cut.select("hour_start").distinct())
    return every.join(shares, ["taxi_id", "hour_start"], "left").select("taxi_id", "hour_start", F.coalesce("busy_share", F.lit(0.0)).alias("busy_share"))


def fare_outliers_by_distance(rides: DataFrame, fares: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Rides whose fare is further than ``deviations`` spreads from what their drop-off cell charges for the distance.

    Of each ride the newest END and the newest fare count. A cell's rate is its takings per km.
    """
    ends = latest_per_key(rides.filter(~F.col("is_start")), ["ride_id"], [F.col("seq")]).filter(geo.ride_in_box())
    paid = latest_per_key(fares.select("ride_id", "seq", "total_fare"), ["ride_id"], [F.col("seq")])
    trips = ends.select(
        "ride_id", geo.cell_id("end_lon", "end_lat").alias("end_cell"), geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km")
    ).join(paid.withColumnRenamed("seq", "fare_seq"), "ride_id")
    total = F.col("total_fare").cast("double")
    rates = trips.groupBy("end_cell").agg(F.sum("total_fare").cast("double").alias("_takings"), F.sum("km").alias("_km")).filter("_km > 0")
    priced = trips.join(rates.select("end_cell", (F.col("_takings") / F.col("_km")).alias("_rate")), "end_cell").withColumn("expected", F.col("_rate") * F.col("km"))
    off = total - F.col("expected")
    spreads = priced.groupBy("end_cell").agg(F.sqrt(F.avg(off * off)).alias("_spread"))
    return priced.join(spreads, "end_cell").filter(F.abs(off) > deviations * F.col("_spread")).select(
        "ride_id", "fare_seq", "end_cell", "km", "total_fare", "expected"
    )


def demand_forecast_hourly(rides: DataFrame) -> DataFrame:
    """Expected and actual pickups per cell for the last quarter of the hours with pickups, the newest hour left out.

    A cell's share of all earlier pickups, times the pickups of the hour before: the share is
    steadier than the cell's own last hour, and the total follows the time of day. Only
    earlier hours enter a forecast.
    """
    starts = distinct_deliveries(rides.filter(F.col("is_start") & geo.ride_in_box()), "start_time", "start_lon", "start_lat")
    counts = starts.groupBy(geo.cell_id("start_lon", "start_lat").alias("cell"), window_start("start_time", HOUR).alias("window_start")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # one row per hour: windows over all hours are small
    in_order = Window.orderBy("window_start")
    totals = counts.groupBy("window_start").agg(F.sum("_n").alias("_total")).select(
        "window_start",
        F.row_number().over(in_order).alias("_place"),
        (F.count(F.lit(1)).over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - 1).alias("_hours"),
        F.lag("_total").over(in_order).alias("_before"),
        F.sum("_total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
    )
    tested = totals.filter((F.col("_place") <= F.col("_hours")) & (F.col("_place") > F.col("_hours") - F.floor(F.col("_hours") / 4)))
    cells = counts.groupBy("cell").agg(F.min("window_start").alias("_first"))
    wanted = cells.join(tested, F.col("_first") < F.col("window_start")).select("cell", "window_start", F.lit(0).cast("long").alias("_n"), "_before", "_earlier")
    rows = counts.select("cell", "window_start", "_n", F.lit(None).cast("long").alias("_before"), F.lit(None).cast("long").alias("_earlier")).unionByName(wanted)
    hourly = rows.groupBy("cell", "window_start").agg(F.sum("_n").alias("actual"), F.max("_before").alias("_before"), F.max("_earlier").alias("_earlier"))
    so_far = F.sum("actual").over(Window.partitionBy("cell").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1))
    return hourly.withColumn("_own", so_far).filter("_earlier is not null").select(
        "cell", "window_start", (F.col("_own") * F.col("_before") / F.col("_earlier")).alias("forecast"), "actual"
    )


def run_taxi_busy_share_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Busy share of every taxi and hour."""
    return taxi_busy_share_hourly(read_table(spark, folder, "rides"))


def run_fare_outliers_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Fares to audit."""
    return fare_outliers_by_distance(read_table(spark, folder, "rides"), read_table(spark, folder, "fares"))


def run_demand_forecast_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts over all rides, with what happened."""
    return demand_forecast_hourly(read_table(spark, folder, "rides"))


# Merges a taxi's overlapping rides into stretches first and cuts those at the hours.
TAXI_BUSY_SHARE_HOURLY_SQL = """
WITH s AS (SELECT DISTINCT seq, ride_id, taxi_id, start_time FROM rides WHERE is_start),
e AS (SELECT DISTINCT seq, ride_id, end_time FROM rides WHERE NOT is_start),
p AS (SELECT taxi_id, start_time AS a, e.end_time AS b FROM s JOIN e USING (ride_id) WHERE e.end_time > start_time),
m AS (SELECT *, max(b) OVER (PARTITION BY taxi_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pb FROM p),
g AS (SELECT *, sum(CASE WHEN pb IS NULL OR a > pb THEN 1 ELSE 0 END)
        OVER (PARTITION BY taxi_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS stretch FROM m),
u AS (SELECT taxi_id, epoch_us(min(a)) AS a, epoch_us(max(b)) AS b FROM g GROUP BY taxi_id, stretch),
h AS (SELECT taxi_id, a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM u),
x AS (SELECT taxi_id, h, sum(least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / 3600000000.0 AS share FROM h GROUP BY ALL)
SELECT t.taxi_id, make_timestamp(k.h * 3600000000) AS hour_start, CAST(coalesce(share, 0) AS DOUBLE) AS busy_share
FROM (SELECT DISTINCT taxi_id FROM rides) t CROSS JOIN (SELECT DISTINCT h FROM h) k LEFT JOIN x ON x.taxi_id = t.taxi_id AND x.h = k.h
"""

FARE_OUTLIERS_BY_DISTANCE_SQL = f"""
WITH e AS (SELECT * FROM rides WHERE NOT is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1),
f AS (SELECT * FROM fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1),
t AS (SELECT e.ride_id, f.seq AS fare_seq, {q.cell('end_lon', 'end_lat')} AS end_cell,
             {q.km('start_lon', 'start_lat', 'end_lon', 'end_lat')} AS km, f.total_fare
      FROM e JOIN f ON f.ride_id = e.ride_id WHERE {q.RIDE_BOX}),
r AS (SELECT *, CAST(sum(total_fare) OVER c AS DOUBLE) / nullif(sum(km) OVER c, 0) * km AS expected FROM t WINDOW c AS (PARTITION BY end_cell)),
d AS (SELECT *, sqrt(avg((total_fare - expected) ** 2) OVER (PARTITION BY end_cell)) AS spread FROM r WHERE expected IS NOT NULL)
SELECT ride_id, fare_seq, end_cell, km, total_fare, expected FROM d WHERE abs(total_fare - expected) > 3 * spread
"""
