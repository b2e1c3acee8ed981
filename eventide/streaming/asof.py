"""Streaming as-of enrichment of trades with customer record versions.

Trades and versions arrive as one stream in arrival order. The joint watermark is the smaller
of the two inputs' largest event times so far (no allowed disorder). A trade at or before the
watermark that stood before it arrived is late and goes to a side output; versions are never
dropped. A trade is released by the first row that brings the watermark to its time. It then
takes the newest version at or before its time that has arrived, and nothing changes it later.

Every version therefore has a time from which trades can see it: its own, or, if it came late,
just after the watermark it found, since trades up to there had been released. In the order of
these times each trade's answer is a running maximum of the versions before it. This doesn't
depend on how the stream is cut into batches.

Between batches only two things are kept: rows that the watermark has not reached, and for each
customer the one version that later trades can still take (see :mod:`eventide.streaming.snapshots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Running, range_block, running
from eventide.streaming.gate import first_deliveries
from eventide.streaming.jobs import StreamJob, _trigger
from eventide.streaming.snapshots import SnapshotTable
from eventide.streaming.storage import END_OF_STREAM_SEQ, batch_dir, exists, write_batch_once

TAGGED_SCHEMA = (
    "kind STRING, event_time TIMESTAMP, customer_id BIGINT, trade_info STRING, customer_info STRING, seq BIGINT"
)
VERSION_SCHEMA = "customer_id BIGINT, version STRUCT<version_time: TIMESTAMP, version_seq: BIGINT, customer_info: STRING>"
ANSWER_SCHEMA = (
    "seq BIGINT, event_time TIMESTAMP, customer_id BIGINT, trade_info STRING, version_time TIMESTAMP, "
    "customer_info STRING, version_seq BIGINT"
)


def tag_inputs(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Trades and versions as one frame with a ``kind`` column (``trade`` or ``version``)."""
    t = trades.select(F.lit("trade").alias("kind"), "event_time", "customer_id", "trade_info",
                      F.lit(None).cast("string").alias("customer_info"), "seq")
    v = versions.select(F.lit("version").alias("kind"), "event_time", "customer_id",
                        F.lit(None).cast("string").alias("trade_info"), "customer_info", "seq")
    return t.unionByName(v)


class AsOfEnrichment:
    """``foreachBatch`` step of the streaming as-of join."""

    def __init__(self, root: str) -> None:
        self.root = root
        self.newest = SnapshotTable(self.path("versions"), ["customer_id"], VERSION_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _previous(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        """What the batch before wrote under ``name``; nothing for the first batch."""
        path = batch_dir(self.path(name), batch_id - 1)
        return spark.read.schema(schema).parquet(path) if batch_id and exists(spark, path) else spark.createDataFrame([], schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = first_deliveries(batch, self.path("seen"), batch_id).cache()
        try:
            self._step(rows, batch_id)
        finally:
            rows.unpersist()

    def _step(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        marks = self._previous(spark, "marks", batch_id, "trade BIGINT, version BIGINT").first() or (None, None)
        time, is_trade = F.unix_micros("event_time"), F.col("kind") == "trade"
        marked = running(rows, [], ["seq"], range_block(rows, "seq"), [
            Running("_trade", "max", F.when(is_trade, time), inclusive=False), Running("_version", "max", F.when(~is_trade, time), inclusive=False),
        ])
        largest = [F.greatest(F.col(c), F.lit(m).cast("long")) for c, m in zip(("_trade", "_version"), marks, strict=True)]
        reached = F.when(largest[0].isNotNull() & largest[1].isNotNull(), F.least(*largest))
        marked = marked.withColumn("reached", reached).withColumn("late", F.coalesce(is_trade & (time <= F.col("reached")), F.lit(False))).cache()
        write_batch_once(marked.where("late").select(rows.columns), self.path("late"), batch_id)

        seen = rows.agg(F.max(F.when(is_trade, time)), F.max(F.when(~is_trade, time))).first()
        now = [max((v for v in pair if v is not None), default=None) for pair in zip(marks, seen, strict=True)]
        since, until = (None if None in pair else min(pair) for pair in (tuple(marks), tuple(now)))
        visible = F.when(is_trade, time).otherwise(F.greatest(time, F.col("reached") + 1))
        kept = marked.where("not late").select(*rows.columns, visible.alias("visible"))
        kept = kept.unionByName(self._previous(spark, "waiting", batch_id, f"{TAGGED_SCHEMA}, visible BIGINT"))
        released = F.lit(False) if until is None else F.col("visible") <= until
        write_batch_once(kept.where(~released), self.path("waiting"), batch_id)
        self._answer(kept.where(released), since, batch_id)
        write_batch_once(rows.select("seq"), self.path("seen"), batch_id)
        write_batch_once(spark.createDataFrame([tuple(now)], "trade BIGINT, version BIGINT"), self.path("marks"), batch_id)
        marked.unpersist()

    def _answer(self, released: DataFrame, since: int | None, batch_id: int) -> None:
        """Writes the answers of the released trades and, for their customers, the version that comes next into question."""
        own = F.struct(F.col("event_time").alias("version_time"), F.col("seq").alias("version_seq"), "customer_info")
        released = released.withColumn("version", F.when(F.col("kind") == "version", own)).cache()
        known = self.newest.before(released.sparkSession, batch_id).join(released.select("customer_id").distinct(), "customer_id", "left_semi")
        earlier = known.select("customer_id", "version", F.lit("version").alias("kind"), F.lit(since or 0).cast("long").alias("visible"))
        every = released.unionByName(earlier, allowMissingColumns=True).withColumn("is_trade", F.col("kind") == "trade")
        found = running(every, ["customer_id"], ["visible", "is_trade", "seq"], range_block(every, "visible"), [Running("found", "max", F.col("version"))])
        answers = found.where(F.col("is_trade") & (F.col("seq") < END_OF_STREAM_SEQ - 1))
        write_batch_once(answers.select("seq", "event_time", "customer_id", "trade_info", "found.version_time", "found.customer_info", "found.version_seq"),
                         self.path("answers"), batch_id)
        self.newest.write(every.where("version is not null").groupBy("customer_id").agg(F.max("version").alias("version")), batch_id)
        released.unpersist()


def start_event_time_join_stream(spark: SparkSession, tagged: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """As-of enrichment of a tagged trade and version stream (see :func:`tag_inputs`)."""
    step = AsOfEnrichment(root)

    def start():
        w = tagged.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoints/asof")
        return _trigger(w, trigger).start()

    return StreamJob(spark, [start], step.path("answers"), ANSWER_SCHEMA)
