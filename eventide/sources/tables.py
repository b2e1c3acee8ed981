"""Declared schemas of the event tables and a reader that enforces them.

Schemas are declared, never inferred: a table whose columns do not match is an
error at read time rather than a silent type change deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "rides": (
        "ride_id BIGINT, is_start BOOLEAN, start_time TIMESTAMP, end_time TIMESTAMP, "
        "start_lon FLOAT, start_lat FLOAT, end_lon FLOAT, end_lat FLOAT, "
        "passenger_cnt SMALLINT, taxi_id BIGINT, driver_id BIGINT, seq BIGINT"
    ),
    "fares": (
        "ride_id BIGINT, taxi_id BIGINT, driver_id BIGINT, start_time TIMESTAMP, "
        "payment_type STRING, tip DECIMAL(12,2), tolls DECIMAL(12,2), "
        "total_fare DECIMAL(12,2), seq BIGINT"
    ),
    "car_events": (
        "id STRING, car_id STRING, event_time TIMESTAMP, longitude FLOAT, latitude FLOAT, "
        "consumption FLOAT, speed FLOAT, throttle FLOAT, engine_load FLOAT, seq BIGINT"
    ),
    "trades": "event_time TIMESTAMP, customer_id BIGINT, trade_info STRING, seq BIGINT",
    "customer_versions": "event_time TIMESTAMP, customer_id BIGINT, customer_info STRING, seq BIGINT",
    "account_txns": "account_id BIGINT, event_time TIMESTAMP, amount DOUBLE, seq BIGINT",
    "user_events": (
        "user_id STRING, partition BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP, seq BIGINT"
    ),
    "location_queries": (
        "query_id BIGINT, event_time TIMESTAMP, longitude FLOAT, latitude FLOAT, seq BIGINT"
    ),
    "ride_queries": (
        "query_id BIGINT, kind STRING, as_of TIMESTAMP, min_minutes BIGINT, predicate STRING"
    ),
    "shape_items": "item_id BIGINT, color STRING, shape STRING, seq BIGINT",
    "shape_rules": "rule_id BIGINT, first_shape STRING, second_shape STRING",
    "landing_lines": (
        "feed STRING, file_name STRING, line_no BIGINT, received_at TIMESTAMP, line STRING"
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def ensure_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC: every time in the tables and the text feeds is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads one event table from ``folder`` with its declared schema (in a UTC session)."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Reads a folder of parquet files holding one event table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
