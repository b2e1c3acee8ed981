"""Trip history: raw trip files joined line by line with their raw fare files into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.times import utc_date
from eventide.session import scratch_path
from eventide.sources.landing import TIME_FORMAT, feed
from eventide.sources.tables import read_table
from eventide.streaming.storage import exists

TRIP_FIELDS, FARE_FIELDS = 14, 11


def _numbered(lines: DataFrame, name: str) -> DataFrame:
    """The feed's lines with their fields and their file's place among the feed's files."""
    rows = feed(lines, name)
    files = rows.select("file_name").distinct().withColumn("file_no", F.row_number().over(Window.orderBy("file_name")))  # one row per file
    return rows.join(files, "file_name").select(
        "file_name", "file_no", "line_no", "line", F.split(F.regexp_replace("line", "\r", ""), ",", -1).alias("f")
    )


def parse_trips(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good trips, typed, and bad ones as (file_name, line_no, reason, line).

    Line n of the k-th fare file belongs to line n of the k-th trip file.
    """
    trips, paid = _numbered(lines, "trips"), _numbered(lines, "trip_fares").select("file_no", "line_no", F.col("f").alias("g"))
    both = trips.join(paid, ["file_no", "line_no"], "left")
    trip = lambda i: F.get("f", F.lit(i - 1))
    fare = lambda i: F.get("g", F.lit(i - 1))
    time = lambda text: F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    point = lambda text: F.when(text == "", F.lit(0.0)).otherwise(text.try_cast("float")).cast("float")
    columns: dict[str, Column] = {
        "taxi_id": trip(1).try_cast("bigint"), "driver_id": trip(2).try_cast("bigint"),
        "pickup_time": time(trip(6)), "dropoff_time": time(trip(7)), "passenger_cnt": trip(8).try_cast("smallint"),
        "start_lon": point(trip(11)), "start_lat": point(trip(12)), "end_lon": point(trip(13)), "end_lat": point(trip(14)),
        "payment_type": fare(5), "tip": fare(9).try_cast("decimal(12,2)"), "tolls": fare(10).try_cast("decimal(12,2)"),
        "total_fare": fare(11).try_cast("decimal(12,2)"),
    }
    typed = both.select("file_name", "line_no", "line", "f", "g", *(c.alias(n) for n, c in columns.items()))
    same = (fare(1).try_cast("bigint") == F.col("taxi_id")) & (fare(2).try_cast("bigint") == F.col("driver_id")) & (time(fare(4)) == F.col("pickup_time"))
    unread = F.lit(False)
    for name in columns:
        unread = unread | F.col(name).isNull()
    reason = (
        F.when(F.col("g").isNull(), "no fare line")
        .when((F.size("f") != TRIP_FIELDS) | (F.size("g") != FARE_FIELDS), "wrong number of fields")
        .when(unread, "a field cannot be read")
        .when(~F.coalesce(same, F.lit(False)), "trip and fare line differ")
    )
    judged = typed.withColumn("reason", reason)
    return judged.filter("reason is null").select("file_name", "line_no", *columns), judged.filter("reason is not null").select("file_name", "line_no", "reason", "line")


def load_trips(lines: DataFrame, root: str) -> None:
    """Adds trips to ``root``/trips, partitioned by pickup day, and bad lines to ``root``/quarantine.

    Lines that either table already holds are left out, so loading files again changes nothing.
    """
    spark = lines.sparkSession
    good, bad = parse_trips(lines)
    for rows, name, parts in ((good.withColumn("pickup_day", utc_date("pickup_time")), "trips", ["pickup_day"]), (bad, "quarantine", [])):
        path = f"{root}/{name}"
        if exists(spark, f"{path}/_SUCCESS"):
            held = spark.read.schema("file_name STRING, line_no BIGINT").parquet(path).select("file_name", "line_no")
            rows = rows.join(held, ["file_name", "line_no"], "left_anti")
        rows.write.mode("append").partitionBy(*parts).parquet(path)


def run_trip_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the landed trips below the shared checkpoint folder and reads the history back."""
    lines, root = read_table(spark, folder, "landing_lines"), scratch_path(spark, "trip-history")
    load_trips(lines, root)
    return spark.read.parquet(f"{root}/trips").select(parse_trips(lines)[0].columns)


TRIP_HISTORY_LOAD_SQL = """
WITH l AS (SELECT *, string_split(replace(line, chr(13), ''), ',') AS f, dense_rank() OVER (PARTITION BY feed ORDER BY file_name) AS k
           FROM landing_lines WHERE feed IN ('trips', 'trip_fares')),
j AS (SELECT t.file_name, t.line_no, t.f, p.f AS g FROM l t JOIN l p ON t.k = p.k AND t.line_no = p.line_no
      WHERE t.feed = 'trips' AND p.feed = 'trip_fares' AND len(t.f) = 14 AND len(p.f) = 11),
c AS (SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS taxi_id, TRY_CAST(f[2] AS BIGINT) AS driver_id,
        try_strptime(f[6], '%Y-%m-%d %H:%M:%S') AS pickup_time, try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS dropoff_time,
        TRY_CAST(f[8] AS SMALLINT) AS passenger_cnt,
        TRY_CAST(coalesce(nullif(f[11], ''), '0') AS FLOAT) AS start_lon, TRY_CAST(coalesce(nullif(f[12], ''), '0') AS FLOAT) AS start_lat,
        TRY_CAST(coalesce(nullif(f[13], ''), '0') AS FLOAT) AS end_lon, TRY_CAST(coalesce(nullif(f[14], ''), '0') AS FLOAT) AS end_lat,
        g[5] AS payment_type, TRY_CAST(g[9] AS DECIMAL(12,2)) AS tip, TRY_CAST(g[10] AS DECIMAL(12,2)) AS tolls,
        TRY_CAST(g[11] AS DECIMAL(12,2)) AS total_fare, g
      FROM j)
SELECT * EXCLUDE (g) FROM c
WHERE TRY_CAST(g[1] AS BIGINT) = taxi_id AND TRY_CAST(g[2] AS BIGINT) = driver_id AND try_strptime(g[4], '%Y-%m-%d %H:%M:%S') = pickup_time
  AND dropoff_time IS NOT NULL AND passenger_cnt IS NOT NULL AND start_lon IS NOT NULL AND start_lat IS NOT NULL
  AND end_lon IS NOT NULL AND end_lat IS NOT NULL AND tip IS NOT NULL AND tolls IS NOT NULL AND total_fare IS NOT NULL
"""
