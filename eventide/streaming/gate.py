"""The arrival gate: exact per-row watermarks on a stream, with late rows kept aside.

Spark advances a stream's watermark once per micro-batch. The jobs here define
lateness per row instead: a row is late when its event time is at or before the
largest event time among rows that arrived earlier (lower ``seq``), minus the
allowed disorder. The gate runs as a ``foreachBatch`` step:

1. it drops deliveries that the batch repeats or that an earlier batch already held,
2. computes every row's watermark with a blockwise prefix maximum, seeded with
   the largest event time of all earlier batches (each batch commits one
   ``marks`` row holding the running maximum, so the next batch reads one row),
3. writes the late rows to a side output and the accepted rows to the main one.

Every output is committed once per batch id, so a retried batch writes nothing
twice. Downstream stateful queries read the accepted rows as a file stream and
keep Spark's own watermark for state eviction; that watermark never passes the
gate's, so it never drops an accepted row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.basics import distinct_deliveries
from eventide.operators.scan import range_block
from eventide.streaming.storage import batch_dir, exists, read_batches, write_batch_once


def _unseen(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The batch's rows that no earlier batch held. If none can have come before, no row is shuffled to find that out."""
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return batch
    earlier = read_batches(batch.sparkSession, seen_path, "seq BIGINT").filter(
        (F.col("batch") < batch_id) & F.col("seq").between(low, high)
    )
    return batch if earlier.isEmpty() else batch.join(earlier.select("seq"), "seq", "left_anti").select(batch.columns)


def first_deliveries(batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The batch's rows without repeats, within the batch and of earlier batches.

    Each batch records its ``seq`` values. Only values between the batch's smallest and
    largest are read back, so batches in arrival order read next to nothing. What a batch
    recorded itself is left aside, so a retried batch comes out the same.
    """
    return distinct_deliveries(_unseen(batch, seen_path, batch_id))


def _watermarked(rows: DataFrame, delay_seconds: float, carried: int | None) -> DataFrame:
    """The first copy of every delivery with the watermark in force when it arrived.

    The watermark is that of :func:`eventide.operators.basics.arrival_watermark`. The largest time of
    every block of arrivals is read first and broadcast, as there are few blocks. The rows themselves
    are then shuffled and sorted once, which brings repeats together too.
    """
    micros = F.unix_micros("_gate_time")
    blocked = rows.withColumn("_block", F.coalesce(range_block(rows, "seq"), F.lit(-1).cast("long")))
    blocks_before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocked.groupBy("_block").agg(F.max(micros).alias("_largest")).select(
        "_block", F.max("_largest").over(blocks_before).alias("_earlier")
    )
    arrivals = Window.partitionBy("_block").orderBy("seq")
    before = F.max(micros).over(arrivals.rowsBetween(Window.unboundedPreceding, -1))
    marked = blocked.withColumns({"_before": before, "_last_seq": F.lag("seq").over(arrivals)})
    first = marked.where(F.col("_last_seq").isNull() | (F.col("_last_seq") != F.col("seq")))
    largest = F.greatest("_earlier", "_before", F.lit(carried).cast("long"))
    watermark = F.timestamp_micros(largest - F.lit(round(delay_seconds * 1_000_000)))
    return first.join(F.broadcast(earlier), "_block").select(*rows.columns, watermark.alias("watermark"))


def _default_late(marked: DataFrame) -> Column:
    return F.col("watermark").isNotNull() & (F.col("_gate_time") <= F.col("watermark"))


class ArrivalGate:
    """``foreachBatch`` function splitting a stream into accepted and late rows.

    ``time`` gives each row's event time; ``is_late`` decides lateness from the
    ``watermark`` column (default: event time at or before it); ``explode``
    optionally expands rows first (for example into their sliding windows) so
    lateness can be judged per expanded row; with ``annotate`` the accepted rows
    keep their ``event_time`` and ``watermark``.
    """

    def __init__(
        self,
        root: str,
        time: Callable[[], Column],
        delay_seconds: float,
        is_late: Callable[[DataFrame], Column] | None = None,
        explode: Callable[[DataFrame], DataFrame] | None = None,
        annotate: bool = False,
    ) -> None:
        self.root = root
        self.time = time
        self.delay_seconds = delay_seconds
        self.is_late = is_late or _default_late
        self.explode = explode
        self.annotate = annotate

    @property
    def accepted_path(self) -> str:
        return f"{self.root}/accepted"

    @property
    def late_path(self) -> str:
        return f"{self.root}/late"

    @property
    def seen_path(self) -> str:
        return f"{self.root}/seen"

    @property
    def marks_path(self) -> str:
        return f"{self.root}/marks"

    def carry(self, batch: DataFrame, batch_id: int) -> int | None:
        """Largest event time of all earlier batches.

        Each batch records the running maximum, so only the previous batch's
        row is read; older folders are read only if that one is missing.
        """
        spark = batch.sparkSession
        if batch_id > 0 and exists(spark, batch_dir(self.marks_path, batch_id - 1)):
            row = spark.read.parquet(batch_dir(self.marks_path, batch_id - 1)).first()
            return None if row is None else row["max_time"]
        marks = read_batches(spark, self.marks_path, "max_time BIGINT")
        row = marks.filter(F.col("batch") < batch_id).agg(F.max("max_time").alias("m")).first()
        return None if row is None else row["m"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = self.carry(batch, batch_id)
        unseen = _unseen(batch, self.seen_path, batch_id).withColumn("_gate_time", self.time())
        marked = _watermarked(unseen, self.delay_seconds, carried).cache()
        try:
            seen = marked.agg(F.max(F.unix_micros("_gate_time")).alias("m")).first()["m"]
            running_max = max((v for v in (carried, seen) if v is not None), default=None)
            marks = spark.createDataFrame([(running_max,)], "max_time BIGINT")
            if seen is not None:
                judged = marked if self.explode is None else self.explode(marked)
                flagged = judged.withColumn("_late", self.is_late(judged))
                write_batch_once(flagged.filter("_late").drop("_late", "_gate_time"), self.late_path, batch_id)
                accepted = flagged.filter(~F.col("_late")).drop("_late")
                if self.annotate:
                    accepted = accepted.withColumnRenamed("_gate_time", "event_time")
                else:
                    accepted = accepted.drop("_gate_time", "watermark")
                write_batch_once(accepted, self.accepted_path, batch_id)
                write_batch_once(marked.select("seq"), self.seen_path, batch_id)
            write_batch_once(marks, self.marks_path, batch_id)
        finally:
            marked.unpersist()
