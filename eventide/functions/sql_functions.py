"""SQL access to the taxi tables: views with one event-time column, and the geo
and time helpers as SQL functions.

The functions are SQL-bodied temporary functions, so Catalyst inlines them:
they run in generated code, push down, and work on streaming views too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import ride_event_time
from eventide.operators.basics import distinct_deliveries

# Bodies restate eventide.functions.geo; the D suffix keeps every constant a double.
FUNCTION_DDL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION is_in_nyc(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN
       RETURN lon BETWEEN -74.05D AND -73.7D AND lat BETWEEN 40.5D AND 41.0D""",
    """CREATE OR REPLACE TEMPORARY FUNCTION to_cell_id(lon DOUBLE, lat DOUBLE) RETURNS INT
       RETURN CAST(floor((74.05D - abs(lon)) / 0.0014D) + 250 * floor((41.0D - lat) / 0.00125D) AS INT)""",
    """CREATE OR REPLACE TEMPORARY FUNCTION to_coords(cell INT) RETURNS STRUCT<lon: FLOAT, lat: FLOAT>
       RETURN named_struct(
         'lon', CAST(-(74.05D - 0.0014D * CAST(cell % 250 AS DOUBLE) - 0.0007D) AS FLOAT),
         'lat', CAST(41.0D - 0.00125D * CAST(cell div 250 AS DOUBLE) - 0.000625D AS FLOAT))""",
    """CREATE OR REPLACE TEMPORARY FUNCTION time_diff_ms(a TIMESTAMP, b TIMESTAMP) RETURNS BIGINT
       RETURN unix_millis(b) - unix_millis(a)""",
]


def register_sql_functions(spark: SparkSession) -> None:
    """Registers is_in_nyc, to_cell_id, to_coords and time_diff_ms for this session.

    The millisecond difference is named ``time_diff_ms`` because Spark has a
    built-in ``time_diff`` that a temporary function may not replace.
    """
    for ddl in FUNCTION_DDL:
        spark.sql(ddl)


RIDE_VIEW_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
]


def taxi_sql_views(
    rides: DataFrame, fares: DataFrame, delay_seconds: int = 60, rides_view: str = "rides", fares_view: str = "fares",
    more: list[str] | None = None,
) -> DataFrame:
    """Registers the rides and fares views and returns the rides view.

    Each view has one ``event_time`` column (pickup time for START rows, drop-off
    time for END rows; a fare's start time) with ``delay_seconds`` of allowed
    disorder declared for streaming SQL. ``more`` names further columns for the rides view.
    """
    r = rides.select(*RIDE_VIEW_COLUMNS, *(more or []), ride_event_time().alias("event_time")).withWatermark(
        "event_time", f"{delay_seconds} seconds"
    )
    f = fares.select(
        "ride_id", "taxi_id", "driver_id", "payment_type", "tip", "tolls", "total_fare",
        F.col("start_time").alias("event_time"),
    ).withWatermark("event_time", f"{delay_seconds} seconds")
    r.createOrReplaceTempView(rides_view)
    f.createOrReplaceTempView(fares_view)
    return r


# Rides are counted in slots of 5 minutes. Only where enough rides lie around a slot is its count
# copied into the three windows that hold it; all other slots are left out early.
POPULAR_PLACES_QUERY = """
SELECT to_coords(cell).lon AS lon, to_coords(cell).lat AS lat,
       window_start, window_start + INTERVAL 15 MINUTES AS window_end, is_start, sum(rides) AS count
FROM (
  SELECT cell, is_start, rides, explode(array(slot, slot - INTERVAL 5 MINUTES, slot - INTERVAL 10 MINUTES)) AS window_start
  FROM (
    SELECT *, sum(rides) OVER (
      PARTITION BY cell, is_start ORDER BY slot RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND INTERVAL 10 MINUTES FOLLOWING) AS around
    FROM (
      SELECT cell, is_start, slot, count(*) AS rides
      FROM (
        SELECT DISTINCT seq, is_start, timestamp_seconds(unix_seconds(event_time) - pmod(unix_seconds(event_time), 300)) AS slot,
               CASE WHEN is_start THEN to_cell_id(start_lon, start_lat) ELSE to_cell_id(end_lon, end_lat) END AS cell
        FROM {view}
        WHERE is_in_nyc(start_lon, start_lat) AND is_in_nyc(end_lon, end_lat))
      GROUP BY cell, is_start, slot))
  WHERE around > {threshold})
GROUP BY cell, is_start, window_start
HAVING sum(rides) > {threshold}
"""


def popular_places_sql(rides: DataFrame, fares: DataFrame, threshold: int = 20) -> DataFrame:
    """Popular places written in SQL over the registered ride view and geo functions."""
    spark = rides.sparkSession
    register_sql_functions(spark)
    taxi_sql_views(rides, fares, rides_view="popular_rides", fares_view="popular_fares", more=["seq"])
    return spark.sql(POPULAR_PLACES_QUERY.format(view="popular_rides", threshold=int(threshold)))


RIDE_END_TAGS_QUERY = """
SELECT seq, ride_id, is_in_nyc(end_lon, end_lat) AS in_nyc, to_cell_id(end_lon, end_lat) AS end_cell,
       CASE WHEN is_in_nyc(end_lon, end_lat) THEN to_coords(to_cell_id(end_lon, end_lat)).lon END AS center_lon,
       CASE WHEN is_in_nyc(end_lon, end_lat) THEN to_coords(to_cell_id(end_lon, end_lat)).lat END AS center_lat,
       time_diff_ms(start_time, end_time) AS millis
FROM {view}
"""


def tag_ride_ends(rides: DataFrame) -> DataFrame:
    """Every distinct END row tagged in SQL with box membership, cell, cell centre and duration."""
    spark = rides.sparkSession
    register_sql_functions(spark)
    distinct_deliveries(rides.filter(~F.col("is_start"))).createOrReplaceTempView("ride_end_rows")
    return spark.sql(RIDE_END_TAGS_QUERY.format(view="ride_end_rows"))
