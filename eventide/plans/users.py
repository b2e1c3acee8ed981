"""User events from partitioned senders: per-second counts that leave out rows
whose window had closed, and the count of such late rows per arrival second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import sql_text as q
from eventide.functions.times import plus_seconds, window_start
from eventide.operators.basics import arrival_watermark, distinct_deliveries
from eventide.sources.results import stored
from eventide.sources.tables import read_table


def mark_window_lateness(events: DataFrame, window_seconds: int = 1, delay_seconds: float = 0.0) -> DataFrame:
    """Adds ``window_end`` and ``late``: the window had closed before the row arrived."""
    dist = distinct_deliveries(events)
    marked = arrival_watermark(dist, "event_time", delay_seconds, source=events)
    end = plus_seconds(window_start("event_time", window_seconds), window_seconds)
    return marked.withColumn("window_end", end).withColumn(
        "late", F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    )


def user_event_counts(events: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Events per user in tumbling event-time windows, late rows left out."""
    marked = mark_window_lateness(events, window_seconds)
    return marked.filter(~F.col("late")).groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("count"))


def user_event_late_rows(events: DataFrame, window_seconds: int = 1) -> DataFrame:
    """The side output of :func:`user_event_counts`: the rows it left out."""
    return mark_window_lateness(events, window_seconds).filter(F.col("late")).drop("late")


def late_event_counts(events: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Per second of arrival time, how many rows arrived after their window had closed."""
    late = user_event_late_rows(events, window_seconds)
    arrival_end = plus_seconds(window_start("arrival_time", window_seconds), window_seconds)
    return late.groupBy(arrival_end.alias("arrival_window_end")).agg(F.count(F.lit(1)).alias("count"))


def run_user_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts events per user and second; late events go to an output of their own."""
    events = read_table(spark, folder, "user_events")
    return stored("user_event_counts", counts=user_event_counts(events), late=user_event_late_rows(events))


def run_late_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return late_event_counts(read_table(spark, folder, "user_events"))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

_MARKED_USER_EVENTS = f"""
(SELECT *, {q.second_end('event_time')} AS window_end,
        {q.second_end('event_time')} <= max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
 FROM (SELECT DISTINCT * FROM user_events))
"""

USER_EVENT_COUNTS_SQL = f"""
SELECT window_end, user_id, count(*) AS count FROM {_MARKED_USER_EVENTS} WHERE late IS NOT TRUE GROUP BY ALL
"""

LATE_EVENT_COUNTS_SQL = f"""
SELECT {q.second_end('arrival_time')} AS arrival_window_end, count(*) AS count
FROM {_MARKED_USER_EVENTS} WHERE late GROUP BY ALL
"""
