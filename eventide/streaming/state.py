"""Reading a streaming join's saved state as a table.

The ride-fare stream join keeps every START and fare it has seen in its state
store. Spark's state reader exposes each side of the join from the checkpoint
as rows, read-only, so the rows still waiting for a partner are an anti-join of
the two sides; the checkpoint is not changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_operator_id(spark: SparkSession, checkpoint: str) -> int:
    """The id of the stream-stream join operator recorded in the checkpoint's state metadata."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    row = meta.filter(F.col("operatorName") == "symmetricHashJoin").agg(F.min("operatorId").alias("id")).first()
    if row is None or row["id"] is None:
        raise ValueError(f"no stream-stream join state in {checkpoint}")
    return int(row["id"])


def join_side(spark: SparkSession, checkpoint: str, side: str) -> DataFrame:
    """The rows held for one side (``left`` or ``right``) of the join, as of the last batch."""
    op = join_operator_id(spark, checkpoint)
    return (
        spark.read.format("statestore").option("joinSide", side).option("operatorId", op).load(checkpoint)
        .select("key.*", "value.*")
    )


def pending_join_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """STARTs and fares in the ride-fare join's state that have no partner: side, ride_id, seq, start_time."""
    rides = join_side(spark, checkpoint, "left").select(
        F.col("r_ride_id").alias("ride_id"), F.col("ride_seq").alias("seq"), "start_time"
    )
    fares = join_side(spark, checkpoint, "right").select(
        F.col("f_ride_id").alias("ride_id"), F.col("fare_seq").alias("seq"), F.col("f_start_time").alias("start_time")
    )
    waiting_rides = rides.join(fares.select("ride_id").distinct(), "ride_id", "left_anti").withColumn("side", F.lit("ride"))
    waiting_fares = fares.join(rides.select("ride_id").distinct(), "ride_id", "left_anti").withColumn("side", F.lit("fare"))
    return waiting_rides.unionByName(waiting_fares).select("side", "ride_id", "seq", "start_time")
