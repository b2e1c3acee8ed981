"""Ride events as CSV byte payloads for a message bus, and back.

The payload is one line of 11 fields in the order the ride-line parser reads:
id, START or END, this event's own time, the other time, the four coordinates,
passengers, taxi, driver. Floats are written in their shortest round-tripping
form, so decoding returns the identical float values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.landing import TIME_FORMAT, parse_ride_lines
from eventide.sources.tables import read_table

COORDINATES = ["start_lon", "start_lat", "end_lon", "end_lat"]


def encode_rides(rides: DataFrame) -> DataFrame:
    """One ``value`` payload per ride row (repeats included), keyed by ride id, tag and seq."""
    own = F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))
    other = F.when(F.col("is_start"), F.col("end_time")).otherwise(F.col("start_time"))
    line = F.concat_ws(
        ",",
        F.col("ride_id").cast("string"),
        F.when(F.col("is_start"), F.lit("START")).otherwise(F.lit("END")),
        F.date_format(own, TIME_FORMAT),
        F.date_format(other, TIME_FORMAT),
        *[F.col(c).cast("string") for c in COORDINATES],
        F.col("passenger_cnt").cast("string"),
        F.col("taxi_id").cast("string"),
        F.col("driver_id").cast("string"),
    )
    return rides.select("ride_id", "is_start", "seq", F.encode(line, "UTF-8").alias("value"))


def decode_rides(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed ride rows from payloads (with the parser's bad-line output), keeping ``seq``."""
    lines = messages.select(
        F.lit("message").alias("file_name"), F.col("seq").alias("line_no"), F.decode("value", "UTF-8").alias("line")
    )
    good, bad = parse_ride_lines(lines)
    return good.withColumnRenamed("line_no", "seq").drop("file_name"), bad


def run_ride_message_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every row of ``rides`` in ``folder`` as a message payload."""
    return encode_rides(read_table(spark, folder, "rides"))
