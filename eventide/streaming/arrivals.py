"""Streaming jobs that follow the order of arrival: every row is answered in the batch that brings it.

What later rows can still need is kept between batches: the newest version of each customer,
the words blocked so far, the items without a partner. Event times play no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.basics import latest_per_key
from eventide.operators.scan import Running, range_block, running
from eventide.plans.live import items_by_rule, with_next_partner
from eventide.sources.landing import feed
from eventide.streaming.asof import ANSWER_SCHEMA
from eventide.streaming.gate import first_deliveries
from eventide.streaming.jobs import StreamJob, _trigger
from eventide.streaming.snapshots import SnapshotTable
from eventide.streaming.storage import batch_dir, exists, write_batch_once


def _job(stream: DataFrame, root: str, step: Callable[[DataFrame, int], None], schema: str, trigger: dict | None) -> StreamJob:
    def start():
        w = stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoints/arrivals")
        return _trigger(w, trigger).start()

    return StreamJob(stream.sparkSession, [start], f"{root}/output", schema)


def start_latest_value_join_stream(tagged: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Each trade with the version of its customer that arrived last before it.

    ``tagged`` holds both inputs in arrival order (see :func:`eventide.streaming.asof.tag_inputs`).
    A table keeps each customer's newest version; its text may be null and still counts.
    """
    newest = SnapshotTable(f"{root}/newest", ["customer_id"], "customer_id BIGINT, version_time TIMESTAMP, customer_info STRING, seq BIGINT")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = first_deliveries(batch, f"{root}/seen", batch_id).cache()
        versions = rows.where("kind = 'version'").select("customer_id", F.col("event_time").alias("version_time"), "customer_info", "seq")
        known = newest.before(rows.sparkSession, batch_id).join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
        version = F.struct("version_time", "customer_info", F.col("seq").alias("version_seq")).alias("version")
        trades = rows.where("kind = 'trade'").select("customer_id", "seq", "event_time", "trade_info", F.lit(True).alias("is_trade"))
        every = trades.unionByName(versions.unionByName(known).select("customer_id", "seq", version), allowMissingColumns=True)
        found = running(every, ["customer_id"], ["seq"], range_block(every, "seq"), [Running("found", "last", F.col("version"))]).where("is_trade")
        answers = found.select("seq", "event_time", "customer_id", "trade_info", "found.version_time", "found.customer_info", "found.version_seq")
        write_batch_once(answers, f"{root}/output", batch_id)
        newest.write(latest_per_key(versions, ["customer_id"], [F.col("seq")]), batch_id)
        write_batch_once(rows.select("seq"), f"{root}/seen", batch_id)
        rows.unpersist()

    return _job(tagged, root, step, ANSWER_SCHEMA, trigger)


def start_blocklist_filter_stream(lines: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Word lines that nothing has blocked before they came; blocks take effect while the stream runs.

    ``lines`` are landed lines in the order of their ``received_at``, of the feeds ``words`` and
    ``blocked_words``. A table keeps for each blocked word when it was first blocked.
    """
    blocked = SnapshotTable(f"{root}/blocked", ["word"], "word STRING, blocked_at TIMESTAMP")

    def step(batch: DataFrame, batch_id: int) -> None:
        new = feed(batch, "blocked_words").select(F.col("line").alias("word"), F.col("received_at").alias("blocked_at"))
        known = blocked.before(batch.sparkSession, batch_id)
        blocks = known.unionByName(new).groupBy("word").agg(F.min("blocked_at").alias("blocked_at"))
        words = feed(batch, "words").select("file_name", "line_no", F.col("line").alias("word"), "received_at")
        passing = words.join(blocks, "word", "left").where("blocked_at is null or blocked_at >= received_at")
        write_batch_once(passing.select("file_name", "line_no", "word"), f"{root}/output", batch_id)
        blocked.write(blocks.join(new.select("word").distinct(), "word", "left_semi"), batch_id)

    return _job(lines, root, step, "file_name STRING, line_no BIGINT, word STRING", trigger)


def start_rule_pair_matches_stream(items: DataFrame, rules: DataFrame, root: str, trigger: dict | None = None) -> StreamJob:
    """Pairs of items by shape rules (see :func:`eventide.plans.live.rule_pair_matches`), each reported when its second item arrives.

    Items that wait for a partner are carried from batch to batch, under each rule by itself.
    """
    waits = "rule_id BIGINT, color STRING, item_id BIGINT, seq BIGINT, is_first BOOLEAN, is_second BOOLEAN"

    def step(batch: DataFrame, batch_id: int) -> None:
        rows, before = first_deliveries(batch, f"{root}/seen", batch_id), batch_dir(f"{root}/waiting", batch_id - 1)
        tagged = items_by_rule(rows, rules)
        if batch_id and exists(batch.sparkSession, before):
            tagged = tagged.unionByName(batch.sparkSession.read.schema(waits).parquet(before))
        first = with_next_partner(tagged).where("is_first").cache()
        pairs = first.where("partner is not null").select("rule_id", "color", F.col("item_id").alias("first_item_id"), F.col("partner").alias("second_item_id"))
        write_batch_once(pairs, f"{root}/output", batch_id)
        # one that waits has seen every second item so far, and counts as none for those still to come
        write_batch_once(first.where("partner is null").drop("partner").withColumn("is_second", F.lit(False)), f"{root}/waiting", batch_id)
        write_batch_once(rows.select("seq"), f"{root}/seen", batch_id)
        first.unpersist()

    return _job(items, root, step, "rule_id BIGINT, color STRING, first_item_id BIGINT, second_item_id BIGINT", trigger)
