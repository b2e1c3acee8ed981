"""How much disorder the streaming jobs of each event feed have to allow."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import sql_text as q
from eventide.functions.times import ride_event_time
from eventide.operators.scan import Running, range_block, running
from eventide.sources.tables import read_table

EVENT_TIMES = {
    "rides": ride_event_time, "fares": lambda: F.col("start_time"),
    **dict.fromkeys(("car_events", "trades", "customer_versions", "account_txns", "user_events"), lambda: F.col("event_time")),
}
LATE_PER_THOUSAND = (10, 1, 0)


def watermark_advice(feeds: dict[str, DataFrame], targets: tuple[int, ...] = LATE_PER_THOUSAND) -> DataFrame:
    """Per feed and target the smallest delay in whole seconds at which at most that many rows of a thousand come late.

    With a delay of d seconds a row is late when its event time lies d seconds or more before the
    largest one that came earlier. Rows are counted once by the whole seconds they lie behind; the
    late rows of every delay are sums over these few counts.
    """
    rows = functools.reduce(DataFrame.unionByName, (
        table.select(F.lit(name).alias("feed"), "seq", F.unix_micros(EVENT_TIMES[name]()).alias("time")) for name, table in feeds.items()
    )).dropDuplicates(["feed", "seq"])
    marked = running(rows, ["feed"], ["seq"], range_block(rows, "seq"), [Running("largest", "max", F.col("time"), inclusive=False)])
    behind = F.coalesce(F.greatest(F.floor((F.col("largest") - F.col("time")) / 1_000_000), F.lit(-1)), F.lit(-1)).cast("long")
    counts = marked.groupBy("feed", behind.alias("behind")).agg(F.count("*").alias("n"))
    feed = Window.partitionBy("feed")
    further = F.coalesce(F.sum("n").over(feed.orderBy(F.col("behind").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    delays = counts.select("feed", (F.col("behind") + 1).alias("delay"), further.alias("late"), F.sum("n").over(feed).alias("total"))
    # a delay of 0 is a candidate also where no row lies less than a second behind
    none = counts.groupBy("feed").agg(F.lit(0).cast("long").alias("delay"), F.sum(F.when(F.col("behind") >= 0, F.col("n")).otherwise(0)).alias("late"), F.sum("n").alias("total"))
    allowed = delays.unionByName(none).withColumn("late_per_thousand", F.explode(F.array(*map(F.lit, targets)))).where("late * 1000 <= total * late_per_thousand")
    return allowed.groupBy("feed", "late_per_thousand").agg(F.min("delay").alias("delay_seconds"), F.min_by("late", "delay").alias("late_rows"))


def run_watermark_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Advice for all event feeds."""
    return watermark_advice({name: read_table(spark, folder, name) for name in EVENT_TIMES})


_FEEDS = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS feed, seq, {dict(rides=q.EVENT_TIME, fares='start_time').get(name, 'event_time')} AS et FROM {name}" for name in EVENT_TIMES
)
WATERMARK_ADVICE_SQL = f"""
WITH l AS (
  SELECT feed, epoch_us(max(et) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(et) AS lag
  FROM ({_FEEDS})),
d AS (SELECT DISTINCT feed, 0 AS d FROM l UNION SELECT DISTINCT feed, lag // 1000000 + 1 FROM l WHERE lag >= 0),
c AS (SELECT d.feed, d.d, count(l.feed) AS late FROM d LEFT JOIN l ON l.feed = d.feed AND l.lag >= d.d * 1000000 GROUP BY ALL),
n AS (SELECT feed, count(*) AS total FROM l GROUP BY feed)
SELECT feed, t AS late_per_thousand, min(d) AS delay_seconds, arg_min(late, d) AS late_rows
FROM c JOIN n USING (feed), (VALUES (10), (1), (0)) AS targets(t) WHERE late * 1000 <= total * t GROUP BY ALL
"""
