"""Jobs that go through Spark SQL: the taxi views, the SQL helper functions and
popular places written as a SQL query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions import sql_functions
from eventide.functions import sql_text as q
from eventide.sources.tables import read_table


def run_taxi_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the rides and fares views over the tables in ``folder``; returns the rides view."""
    return sql_functions.taxi_sql_views(read_table(spark, folder, "rides"), read_table(spark, folder, "fares"))


def run_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the SQL helpers and tags every distinct ride END with them."""
    return sql_functions.tag_ride_ends(read_table(spark, folder, "rides"))


def run_popular_places_sql(spark: SparkSession, folder: str) -> DataFrame:
    return sql_functions.popular_places_sql(read_table(spark, folder, "rides"), read_table(spark, folder, "fares"))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

TAXI_SQL_VIEWS_SQL = f"""
SELECT ride_id, taxi_id, driver_id, is_start, start_lon, start_lat, end_lon, end_lat, passenger_cnt,
       {q.EVENT_TIME} AS event_time FROM rides
"""

SQL_FUNCTIONS_SQL = f"""
SELECT seq, ride_id, {q.box('end_lon', 'end_lat')} AS in_nyc, {q.cell('end_lon', 'end_lat')} AS end_cell,
       CASE WHEN {q.box('end_lon', 'end_lat')} THEN {q.center_lon(q.cell('end_lon', 'end_lat'))} END AS center_lon,
       CASE WHEN {q.box('end_lon', 'end_lat')} THEN {q.center_lat(q.cell('end_lon', 'end_lat'))} END AS center_lat,
       {q.millis('start_time', 'end_time')} AS millis
FROM (SELECT DISTINCT * FROM rides) WHERE NOT is_start
"""

POPULAR_PLACES_SQL_SQL = f"""
WITH ev AS (
  SELECT is_start, CAST(epoch_ms({q.EVENT_TIME}) AS BIGINT) AS t,
         CASE WHEN is_start THEN {q.cell('start_lon', 'start_lat')} ELSE {q.cell('end_lon', 'end_lat')} END AS cell
  FROM (SELECT DISTINCT * FROM rides) WHERE {q.RIDE_BOX}),
w AS (SELECT cell, is_start, (t // 300000 - k) * 300000 AS start_ms FROM ev, (VALUES (0), (1), (2)) AS ks(k) WHERE t >= 0)
SELECT {q.center_lon('cell')} AS lon, {q.center_lat('cell')} AS lat, to_timestamp(start_ms / 1000) AS window_start,
       to_timestamp((start_ms + 900000) / 1000) AS window_end, is_start, count(*) AS count
FROM w GROUP BY cell, is_start, start_ms HAVING count(*) > 20
"""
