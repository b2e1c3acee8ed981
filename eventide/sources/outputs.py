"""Named outputs: jobs that route rows write each kind below its own name, once per batch.

Append-only outputs hold one folder per batch. A batch that is published again, after a
failure or by mistake, finds its folders and writes nothing. An updating output is the view
of such folders in which the newest row per key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.basics import arrival_watermark, distinct_deliveries, latest_per_key
from eventide.session import checkpoint_root, scratch_path
from eventide.sources.tables import read_table
from eventide.streaming.storage import read_batches, write_batch_once

RIDE_COLUMNS = "ride_id BIGINT, ride_seq BIGINT, taxi_id BIGINT, start_time TIMESTAMP"
FARE_COLUMNS = "ride_id BIGINT, fare_seq BIGINT, start_time TIMESTAMP, total_fare DECIMAL(12,2)"
OUTPUTS = {
    "late_rides": RIDE_COLUMNS,
    "late_fares": FARE_COLUMNS,
    "matched": f"{RIDE_COLUMNS}, fare_seq BIGINT, total_fare DECIMAL(12,2)",
    "unmatched_rides": RIDE_COLUMNS,
    "unmatched_fares": FARE_COLUMNS,
    "latest_fares": FARE_COLUMNS,
}


def publish(outputs: dict[str, DataFrame], root: str, batch_id: int = 0) -> None:
    """Writes each named output of a batch below ``root``; what the batch has already written stays as it is."""
    for name, rows in outputs.items():
        write_batch_once(rows, f"{root}/{name}", batch_id)


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows an output holds; for the updating output, the newest fare of each ride."""
    rows = read_batches(spark, f"{root}/{name}", OUTPUTS[name]).drop("batch")
    return latest_per_key(rows, ["ride_id"], [F.col("fare_seq")]) if name == "latest_fares" else rows


def route_rides_and_fares(rides: DataFrame, fares: DataFrame, delay_seconds: float = 60.0) -> dict[str, DataFrame]:
    """STARTs and fares sorted into late rows, matches and rows without a partner.

    A row is late when its start_time is at or before the watermark of its own input. Both inputs are
    judged once and checkpointed, as several of the outputs are made from each.
    """
    late = F.coalesce(F.col("start_time") <= F.col("watermark"), F.lit(False))
    checkpoint_root(rides.sparkSession)
    started = rides.filter("is_start")
    starts = arrival_watermark(distinct_deliveries(started, "ride_id", "taxi_id", "start_time"), "start_time", delay_seconds, source=started)
    starts = starts.select("ride_id", F.col("seq").alias("ride_seq"), "taxi_id", "start_time", late.alias("late")).checkpoint()
    paid = arrival_watermark(distinct_deliveries(fares, "ride_id", "start_time", "total_fare"), "start_time", delay_seconds, source=fares)
    paid = paid.select("ride_id", F.col("seq").alias("fare_seq"), "start_time", "total_fare", late.alias("late")).checkpoint()
    on_time, paid_on_time = starts.filter("not late").drop("late"), paid.filter("not late").drop("late")
    return {
        "late_rides": starts.filter("late").drop("late"),
        "late_fares": paid.filter("late").drop("late"),
        "matched": on_time.join(paid_on_time.drop("start_time"), "ride_id"),
        "unmatched_rides": on_time.join(paid_on_time.select("ride_id"), "ride_id", "left_anti"),
        "unmatched_fares": paid_on_time.join(on_time.select("ride_id"), "ride_id", "left_anti"),
        "latest_fares": latest_per_key(paid_on_time, ["ride_id"], [F.col("fare_seq")]),
    }


def output_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rides and takings of every output, counted from what was written."""
    parts = []
    for name, schema in OUTPUTS.items():
        total = F.coalesce(F.sum("total_fare"), F.lit(0)) if "total_fare" in schema else F.lit(None)
        held = read_output(spark, root, name).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("ride_id").alias("rides"), total.cast("decimal(22,2)").alias("total")
        )
        parts.append(held.select(F.lit(name).alias("output"), "rows", "rides", "total"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def run_publish_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes all rides and fares below the shared checkpoint folder and reports what each output holds."""
    root = scratch_path(spark, "published")
    publish(route_rides_and_fares(read_table(spark, folder, "rides"), read_table(spark, folder, "fares")), root)
    return output_report(spark, root)


PUBLISH_RESULTS_SQL = """
WITH s0 AS (SELECT DISTINCT seq, ride_id, start_time FROM rides WHERE is_start),
f0 AS (SELECT DISTINCT seq, ride_id, start_time, total_fare FROM fares),
s AS (SELECT *, coalesce(start_time <= max(start_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 60 SECOND, false) AS late FROM s0),
f AS (SELECT *, coalesce(start_time <= max(start_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 60 SECOND, false) AS late FROM f0),
o AS (
  SELECT 'late_rides' AS output, ride_id, NULL AS fare FROM s WHERE late
  UNION ALL SELECT 'late_fares', ride_id, total_fare FROM f WHERE late
  UNION ALL SELECT 'matched', s.ride_id, total_fare FROM s, f WHERE s.ride_id = f.ride_id AND NOT s.late AND NOT f.late
  UNION ALL SELECT 'unmatched_rides', ride_id, NULL FROM s WHERE NOT late AND ride_id NOT IN (SELECT ride_id FROM f WHERE NOT late)
  UNION ALL SELECT 'unmatched_fares', ride_id, total_fare FROM f WHERE NOT late AND ride_id NOT IN (SELECT ride_id FROM s WHERE NOT late)
  UNION ALL SELECT 'latest_fares', ride_id, arg_max(total_fare, seq) FROM f WHERE NOT late GROUP BY ride_id)
SELECT n.output, count(ride_id) AS rows, count(DISTINCT ride_id) AS rides,
       CASE WHEN n.output LIKE '%_rides' THEN NULL ELSE coalesce(sum(fare), 0) END AS total
FROM (VALUES ('late_rides'), ('late_fares'), ('matched'), ('unmatched_rides'), ('unmatched_fares'), ('latest_fares')) n(output)
LEFT JOIN o USING (output) GROUP BY n.output
"""
