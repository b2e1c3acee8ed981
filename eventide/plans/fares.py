"""Jobs over fares and the ride-fare joins: tips windows, earnings, quantiles,
the START-fare equi-join, the expiring full outer join, fact and status tables.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import sql_text as q
from eventide.functions import geo
from eventide.functions.times import millis_between, plus_seconds, utc_date, utc_hour, window_start
from eventide.operators.basics import distinct_deliveries, distinct_deliveries_by, latest_per_key
from eventide.sources.results import merge_batch, merged_table, routed, stored
from eventide.sources.tables import read_table

HOUR = 3600


def hourly_tips(fares: DataFrame) -> DataFrame:
    """Exact decimal sum of tips per driver in each tumbling UTC hour (null tip as 0)."""
    dist = distinct_deliveries(fares, "start_time", "driver_id", "tip")
    ws = window_start("start_time", HOUR)
    summed = dist.groupBy(ws.alias("_ws"), "driver_id").agg(
        F.sum(F.coalesce(F.col("tip"), F.lit(0).cast("decimal(12,2)"))).alias("tips")
    )
    return summed.select(plus_seconds(F.col("_ws"), HOUR).alias("window_end"), "driver_id", "tips")


def hourly_top_driver(fares: DataFrame) -> DataFrame:
    """The driver with the highest hourly tips in each hour; ties to the lowest driver id.

    The pick is a ``max_by`` per hour after the per-driver sums, so it aggregates
    partially and never moves a whole hour into one task.
    """
    tips = hourly_tips(fares)
    best = tips.groupBy("window_end").agg(
        F.max_by(F.struct("driver_id", "tips"), F.struct(F.col("tips"), -F.col("driver_id"))).alias("b")
    )
    return best.select("window_end", F.col("b.driver_id").alias("driver_id"), F.col("b.tips").alias("tips"))


def latest_fare_per_ride(fares: DataFrame) -> DataFrame:
    """The fare with the highest ``seq`` of each ride: a correction replaces the earlier fare."""
    return latest_per_key(fares, ["ride_id"], [F.col("seq")])


def driver_daily_earnings(fares: DataFrame) -> DataFrame:
    """Fares, total takings and tips per driver and UTC day, latest fare of each ride only."""
    counted = latest_fare_per_ride(fares)
    return counted.groupBy("driver_id", utc_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("fares"),
        F.sum("total_fare").alias("total"),
        F.sum(F.coalesce(F.col("tip"), F.lit(0).cast("decimal(12,2)"))).alias("tips"),
    )


def approx_fare_quantiles_hourly(fares: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of total fare per UTC hour of day, with exact counts."""
    dist = distinct_deliveries(fares, "start_time", "total_fare")
    agg = dist.groupBy(utc_hour("start_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_fare", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "hour_of_day", "n", *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    )


def group_count(df: DataFrame, key: str = "payment_type", column: str = "tip") -> DataFrame:
    """Non-null values of ``column`` per value of ``key``; repeated deliveries once."""
    return distinct_deliveries(df, key, column).groupBy(key).agg(F.count(column).alias("cnt"))


# --- ride and fare joins ---------------------------------------------------------------


def _starts(rides: DataFrame, *columns: str) -> DataFrame:
    return distinct_deliveries_by(rides.filter(F.col("is_start")), "ride_id", *columns)


def rides_and_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Every distinct START paired with every distinct fare of its ride (inner equi-join)."""
    s = _starts(
        rides, "taxi_id", "driver_id", "start_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"
    ).withColumnRenamed("seq", "ride_seq")
    f = distinct_deliveries_by(fares, "ride_id", "payment_type", "tip", "tolls", "total_fare").withColumnRenamed(
        "seq", "fare_seq"
    )
    joined = s.join(f, "ride_id")
    return joined.select(
        "ride_id", "ride_seq", "fare_seq", "taxi_id", "driver_id", "start_time", "start_lon", "start_lat",
        "end_lon", "end_lat", "passenger_cnt", "payment_type", "tip", "tolls", "total_fare",
    )


EXPIRING_COLUMNS = ["ride_id", "status", "ride_seq", "fare_seq", "start_time", "taxi_id", "total_fare"]


def expiring_join(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Matched START-fare pairs plus STARTs and fares left without a partner.

    ``status`` routes the rows: ``matched``, ``unmatched_ride``, ``unmatched_fare``.
    """
    s = _starts(rides, "start_time", "taxi_id").select(
        "ride_id", F.col("seq").alias("ride_seq"), F.col("start_time").alias("r_time"), "taxi_id"
    )
    f = distinct_deliveries_by(fares, "ride_id", "start_time", "total_fare").select(
        "ride_id", F.col("seq").alias("fare_seq"), F.col("start_time").alias("f_time"), "total_fare"
    )
    j = s.join(f, "ride_id", "full_outer").withColumn("r_id", F.col("ride_id")).withColumn("f_id", F.col("ride_id"))
    status = (
        F.when(F.col("ride_seq").isNotNull() & F.col("fare_seq").isNotNull(), "matched")
        .when(F.col("ride_seq").isNotNull(), "unmatched_ride")
        .otherwise("unmatched_fare")
    )
    return j.select(
        F.coalesce("r_id", "f_id").alias("ride_id"), status.alias("status"), "ride_seq", "fare_seq",
        F.coalesce("r_time", "f_time").alias("start_time"), "taxi_id", "total_fare",
    )


def pending_join_rows(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """STARTs and fares still waiting for a partner after the whole input: side, ride_id, seq, start_time."""
    s = _starts(rides, "start_time")
    f = distinct_deliveries_by(fares, "ride_id", "start_time")
    waiting_rides = s.join(f.select("ride_id").distinct(), "ride_id", "left_anti").withColumn("side", F.lit("ride"))
    waiting_fares = f.join(s.select("ride_id").distinct(), "ride_id", "left_anti").withColumn("side", F.lit("fare"))
    return waiting_rides.unionByName(waiting_fares).select("side", "ride_id", "seq", "start_time")


FACT_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "end_time", "millis", "in_box", "km",
    "payment_type", "tip", "tolls", "total_fare",
]


def ride_fare_facts(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One fact row per completed ride: its latest END, measures and latest fare."""
    end_rows = latest_per_key(rides.filter(~F.col("is_start")), ["ride_id"], [F.col("seq")])
    ends = end_rows.select(
        "ride_id", "taxi_id", "driver_id", "start_time", "end_time",
        millis_between("start_time", "end_time").alias("millis"),
        geo.ride_in_box().alias("in_box"),
        geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"),
    )
    fare = latest_fare_per_ride(fares).select("ride_id", "payment_type", "tip", "tolls", "total_fare")
    return ends.join(fare, "ride_id", "left").select(*FACT_COLUMNS)


def ride_fare_state(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per ride the newest END and the newest fare seen so far (the mergeable fact state).

    Keeping the newest of each by ``seq`` is associative and idempotent: merging
    batches in any split, or merging a batch twice, gives the same state.
    """
    e = rides.filter(~F.col("is_start")).select(
        "ride_id", F.struct("seq", "taxi_id", "driver_id", "start_time", "end_time",
                            "start_lon", "start_lat", "end_lon", "end_lat").alias("e"),
        F.lit(None).cast("struct<seq:bigint,payment_type:string,tip:decimal(12,2),tolls:decimal(12,2),"
                         "total_fare:decimal(12,2)>").alias("f"),
    )
    f = fares.select(
        "ride_id", F.lit(None).cast(e.schema["e"].dataType).alias("e"),
        F.struct("seq", "payment_type", "tip", "tolls", "total_fare").alias("f"),
    )
    return merge_ride_fare_state(e.unionByName(f))


def merge_ride_fare_state(*states: DataFrame) -> DataFrame:
    """Merges fact states (from :func:`ride_fare_state`) by ride id, newest END and fare winning."""
    both = states[0]
    for st in states[1:]:
        both = both.unionByName(st)
    return both.groupBy("ride_id").agg(F.max_by("e", F.col("e.seq")).alias("e"), F.max_by("f", F.col("f.seq")).alias("f"))


def ride_fare_facts_view(state: DataFrame) -> DataFrame:
    """The fact table from the merged state: rides with an END, with their measures and latest fare."""
    done = state.filter(F.col("e").isNotNull()).select("ride_id", "e.*", F.col("f.payment_type"), F.col("f.tip"),
                                                        F.col("f.tolls"), F.col("f.total_fare"))
    return done.select(
        "ride_id", "taxi_id", "driver_id", "start_time", "end_time",
        millis_between("start_time", "end_time").alias("millis"),
        geo.ride_in_box().alias("in_box"),
        geo.planar_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"),
        "payment_type", "tip", "tolls", "total_fare",
    )


STATUS_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "end_time", "status"]


def ride_status_state(rides: DataFrame) -> DataFrame:
    """Per ride the newest START and newest END seen so far (the mergeable state).

    A START's taxi, driver and start time win over those of an END; the newest
    END gives the end time and the ``ended`` status. Taking the newest of each
    kind is associative, so merging batches in any split gives the same state.
    """
    tagged = rides.select(
        "ride_id",
        F.when(F.col("is_start"), F.struct("seq", "taxi_id", "driver_id", "start_time")).alias("s"),
        F.when(~F.col("is_start"), F.struct("seq", "taxi_id", "driver_id", "start_time", "end_time")).alias("e"),
    )
    return tagged.groupBy("ride_id").agg(
        F.max_by("s", F.col("s.seq")).alias("s"), F.max_by("e", F.col("e.seq")).alias("e")
    )


def merge_ride_status_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merges a new batch of ride rows into a state from :func:`ride_status_state`."""
    return merge_ride_status_states(state, ride_status_state(batch))


def merge_ride_status_states(*states: DataFrame) -> DataFrame:
    """Merges states of :func:`ride_status_state` by ride id, the newest START and END winning."""
    both = functools.reduce(DataFrame.unionByName, states)
    return both.groupBy("ride_id").agg(
        F.max_by("s", F.col("s.seq")).alias("s"), F.max_by("e", F.col("e.seq")).alias("e")
    )


def ride_status_view(state: DataFrame) -> DataFrame:
    """The status table shown to readers from the merge state."""
    def pick(c: str):
        return F.coalesce(F.col(f"s.{c}"), F.col(f"e.{c}")).alias(c)

    return state.select(
        "ride_id", pick("taxi_id"), pick("driver_id"), pick("start_time"), F.col("e.end_time").alias("end_time"),
        F.when(F.col("e").isNotNull(), "ended").otherwise("ongoing").alias("status"),
    )


def upsert_ride_status(rides: DataFrame) -> DataFrame:
    """Status per ride after merging all ride events: latest known state by ride id."""
    return ride_status_view(ride_status_state(rides))


def _fares(spark, folder):
    return read_table(spark, folder, "fares")


def _rides(spark, folder):
    return read_table(spark, folder, "rides")


def run_hourly_tips(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_tips(_fares(spark, folder))


def run_hourly_top_driver(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_top_driver(_fares(spark, folder))


def run_driver_daily_earnings(spark: SparkSession, folder: str) -> DataFrame:
    return driver_daily_earnings(_fares(spark, folder))


def run_approx_fare_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fare_quantiles_hourly(_fares(spark, folder))


def run_group_count(spark: SparkSession, folder: str) -> DataFrame:
    return group_count(_fares(spark, folder))


def run_rides_and_fares(spark: SparkSession, folder: str) -> DataFrame:
    return stored("rides_and_fares", joined=rides_and_fares(_rides(spark, folder), _fares(spark, folder)))


def run_expiring_join(spark: SparkSession, folder: str) -> DataFrame:
    return routed("expiring_join", expiring_join(_rides(spark, folder), _fares(spark, folder)))


def run_ride_fare_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Merges all ENDs and fares into a new fact table, as one batch, and shows it."""
    state = ride_fare_state(_rides(spark, folder), _fares(spark, folder))
    table = merged_table("ride_fare_facts", state, ["ride_id"])
    merge_batch(table, state, merge_ride_fare_state, 0)
    return ride_fare_facts_view(table.before(spark, 1))


def run_upsert_ride_status(spark: SparkSession, folder: str) -> DataFrame:
    """Merges all ride events into a new status table, as one batch, and shows it."""
    state = ride_status_state(_rides(spark, folder))
    table = merged_table("ride_status", state, ["ride_id"])
    merge_batch(table, state, merge_ride_status_states, 0)
    return ride_status_view(table.before(spark, 1))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

_DISTINCT_FARES = "(SELECT DISTINCT * FROM fares)"
_DISTINCT_STARTS = "(SELECT DISTINCT * FROM rides WHERE is_start)"

HOURLY_TIPS_SQL = f"""
SELECT {q.hour_start('start_time')} + INTERVAL 1 HOUR AS window_end, driver_id, sum(coalesce(tip, 0)) AS tips
FROM {_DISTINCT_FARES} GROUP BY ALL
"""

HOURLY_TOP_DRIVER_SQL = f"""
SELECT window_end, driver_id, tips FROM ({HOURLY_TIPS_SQL})
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY tips DESC, driver_id) = 1
"""

DRIVER_DAILY_EARNINGS_SQL = """
SELECT driver_id, CAST(start_time AS DATE) AS day, count(*) AS fares, sum(total_fare) AS total,
       sum(coalesce(tip, 0)) AS tips
FROM (SELECT * FROM fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1)
GROUP BY ALL
"""

GROUP_COUNT_SQL = f"SELECT payment_type, count(tip) AS cnt FROM {_DISTINCT_FARES} GROUP BY payment_type"

RIDES_AND_FARES_SQL = f"""
SELECT s.ride_id, s.seq AS ride_seq, f.seq AS fare_seq, s.taxi_id, s.driver_id, s.start_time, s.start_lon,
       s.start_lat, s.end_lon, s.end_lat, s.passenger_cnt, f.payment_type, f.tip, f.tolls, f.total_fare
FROM {_DISTINCT_STARTS} s JOIN {_DISTINCT_FARES} f ON s.ride_id = f.ride_id
"""

EXPIRING_JOIN_SQL = f"""
SELECT coalesce(s.ride_id, f.ride_id) AS ride_id,
       CASE WHEN s.seq IS NOT NULL AND f.seq IS NOT NULL THEN 'matched'
            WHEN s.seq IS NOT NULL THEN 'unmatched_ride' ELSE 'unmatched_fare' END AS status,
       s.seq AS ride_seq, f.seq AS fare_seq, coalesce(s.start_time, f.start_time) AS start_time,
       s.taxi_id, f.total_fare
FROM {_DISTINCT_STARTS} s FULL OUTER JOIN {_DISTINCT_FARES} f ON s.ride_id = f.ride_id
"""

PENDING_JOIN_ROWS_SQL = f"""
SELECT 'ride' AS side, ride_id, seq, start_time FROM {_DISTINCT_STARTS} s
WHERE NOT EXISTS (SELECT 1 FROM fares f WHERE f.ride_id = s.ride_id)
UNION ALL
SELECT 'fare', ride_id, seq, start_time FROM {_DISTINCT_FARES} f
WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.is_start AND r.ride_id = f.ride_id)
"""

RIDE_FARE_FACTS_SQL = f"""
WITH e AS (SELECT * FROM rides WHERE NOT is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1),
f AS (SELECT * FROM fares QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1)
SELECT e.ride_id, e.taxi_id, e.driver_id, e.start_time, e.end_time, {q.millis('e.start_time', 'e.end_time')} AS millis,
       {q.box('e.start_lon', 'e.start_lat')} AND {q.box('e.end_lon', 'e.end_lat')} AS in_box,
       {q.km('e.start_lon', 'e.start_lat', 'e.end_lon', 'e.end_lat')} AS km,
       f.payment_type, f.tip, f.tolls, f.total_fare
FROM e LEFT JOIN f ON e.ride_id = f.ride_id
"""

UPSERT_RIDE_STATUS_SQL = """
WITH s AS (SELECT * FROM rides WHERE is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1),
e AS (SELECT * FROM rides WHERE NOT is_start QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY seq DESC) = 1)
SELECT coalesce(s.ride_id, e.ride_id) AS ride_id, coalesce(s.taxi_id, e.taxi_id) AS taxi_id,
       coalesce(s.driver_id, e.driver_id) AS driver_id, coalesce(s.start_time, e.start_time) AS start_time,
       e.end_time, CASE WHEN e.ride_id IS NOT NULL THEN 'ended' ELSE 'ongoing' END AS status
FROM s FULL OUTER JOIN e ON s.ride_id = e.ride_id
"""
