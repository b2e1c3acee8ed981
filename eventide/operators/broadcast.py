"""Joins of fact rows against a small control table, broadcast only behind a size check.

Control tables (location queries, ride requests, predicates, shape rules) are
joined to every fact row with a non-equi condition. When the control side is
within ``eventide.broadcast.max_rows`` it is broadcast; otherwise the same join
runs as a fragment-and-replicate shuffle join: fact rows are spread over
``n`` buckets by hash, each control row is copied into every bucket, and the
join is an equi-join on the bucket, so no task holds more than a slice of the
facts plus the control table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROWS_CONF = "eventide.broadcast.max_rows"
DEFAULT_MAX_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_ROWS_CONF, str(DEFAULT_MAX_ROWS)))


def fits_broadcast(control: DataFrame) -> bool:
    """Counts the control rows once and compares with the configured bound."""
    return control.count() <= broadcast_limit(control)


def control_join(facts: DataFrame, control: DataFrame, condition, how: str = "inner", buckets: int | None = None) -> DataFrame:
    """Joins ``facts`` to ``control`` on ``condition`` (a Column over both sides, or a callable
    taking the two DataFrames)."""
    if fits_broadcast(control):
        cond = condition(facts, F.broadcast(control)) if callable(condition) else condition
        return facts.join(F.broadcast(control), cond, how)
    n = buckets or int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = facts.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(n)))
    copies = control.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")))
    cond = condition(spread, copies) if callable(condition) else condition
    bucket_eq: Column = spread["_bucket"] == copies["_bucket"]
    return spread.join(copies, bucket_eq & cond, how).drop(spread["_bucket"]).drop(copies["_bucket"])
