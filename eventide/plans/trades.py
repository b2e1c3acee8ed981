"""Trade enrichment with customer record versions: event-time (as-of) and
arrival-order lookups, and the versioned customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.asof import asof_lookup
from eventide.operators.basics import distinct_deliveries, latest_per_key
from eventide.operators.scan import Running, range_block, running
from eventide.sources.results import stored
from eventide.sources.tables import read_table

ENRICHED_COLUMNS = ["seq", "event_time", "customer_id", "trade_info", "version_time", "customer_info", "version_seq"]


def _versions(customer_versions: DataFrame) -> DataFrame:
    return distinct_deliveries(customer_versions).select(
        "customer_id", "seq", "event_time",
        F.col("event_time").alias("version_time"), "customer_info", F.col("seq").alias("version_seq"),
    )


def _flatten(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "seq", "event_time", "customer_id", "trade_info",
        F.col("ref.version_time").alias("version_time"),
        F.col("ref.customer_info").alias("customer_info"),
        F.col("ref.version_seq").alias("version_seq"),
    )


def event_time_join(trades: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Left as-of join: each trade with the customer version valid at its event time.

    The version with the greatest event time not after the trade's wins, the
    highest ``seq`` among equal times; late versions count, every trade is kept.
    """
    t = distinct_deliveries(trades)
    v = _versions(customer_versions)
    out = asof_lookup(
        t, v, "customer_id", ["event_time", "seq"], ["version_time", "customer_info", "version_seq"], "event_time"
    )
    return _flatten(out)


def latest_value_join(trades: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Arrival-order lookup: each trade with the version that arrived last before it."""
    t = distinct_deliveries(trades)
    v = _versions(customer_versions)
    out = asof_lookup(t, v, "customer_id", ["seq"], ["version_time", "customer_info", "version_seq"], "seq")
    return _flatten(out)


def customer_version_history(customer_versions: DataFrame) -> DataFrame:
    """Validity intervals [valid_from, valid_to) of customer versions, per customer.

    Among versions with equal time the highest ``seq`` is kept; ``valid_to`` is the
    next kept version's time (a reverse running ``last``), null for the newest.
    """
    kept = latest_per_key(distinct_deliveries(customer_versions), ["customer_id", "event_time"], [F.col("seq")])
    nxt = running(
        kept, ["customer_id"], ["event_time"], range_block(kept, "event_time", source=customer_versions),
        [Running("valid_to", "last", F.col("event_time"), inclusive=False)], reverse=True,
    )
    return nxt.select(
        "customer_id", F.col("event_time").alias("valid_from"), "valid_to", "customer_info", "seq"
    )


def trade_corrections(trades: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Trades that were handled with another customer record than the one valid at their time, to be booked again.

    The used version is the last to arrive before the trade, the valid one the newest at its event
    time, even if it arrived later. Texts are compared exactly, and two nulls are equal.
    """
    used = latest_value_join(trades, customer_versions).select(
        "seq", "event_time", "customer_id", "trade_info", F.col("version_seq").alias("used_seq"), F.col("customer_info").alias("used_info")
    )
    valid = event_time_join(trades, customer_versions).select("seq", F.col("version_seq").alias("valid_seq"), F.col("customer_info").alias("valid_info"))
    one_missing = F.col("used_seq").isNull() != F.col("valid_seq").isNull()
    return used.join(valid, "seq").where(one_missing | ~F.col("used_info").eqNullSafe(F.col("valid_info")))


def run_trade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return trade_corrections(read_table(spark, folder, "trades"), read_table(spark, folder, "customer_versions"))


def run_event_time_join(spark: SparkSession, folder: str) -> DataFrame:
    return event_time_join(read_table(spark, folder, "trades"), read_table(spark, folder, "customer_versions"))


def run_latest_value_join(spark: SparkSession, folder: str) -> DataFrame:
    return latest_value_join(read_table(spark, folder, "trades"), read_table(spark, folder, "customer_versions"))


def run_customer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return stored("customer_version_history", versions=customer_version_history(read_table(spark, folder, "customer_versions")))


# --- reference SQL (DuckDB) stating each job's result, used by the tests -------------------

_KEPT_VERSIONS = """(SELECT * FROM (SELECT DISTINCT * FROM customer_versions)
  QUALIFY row_number() OVER (PARTITION BY customer_id, event_time ORDER BY seq DESC) = 1)"""

EVENT_TIME_JOIN_SQL = f"""
SELECT t.seq, t.event_time, t.customer_id, t.trade_info, v.event_time AS version_time, v.customer_info,
       v.seq AS version_seq
FROM (SELECT DISTINCT * FROM trades) t ASOF LEFT JOIN {_KEPT_VERSIONS} v
  ON t.customer_id = v.customer_id AND t.event_time >= v.event_time
"""

LATEST_VALUE_JOIN_SQL = """
SELECT t.seq, t.event_time, t.customer_id, t.trade_info, v.event_time AS version_time, v.customer_info,
       v.seq AS version_seq
FROM (SELECT DISTINCT * FROM trades) t ASOF LEFT JOIN (SELECT DISTINCT * FROM customer_versions) v
  ON t.customer_id = v.customer_id AND t.seq > v.seq
"""

TRADE_CORRECTIONS_SQL = f"""
SELECT u.seq, u.event_time, u.customer_id, u.trade_info, u.version_seq AS used_seq, u.customer_info AS used_info,
       v.version_seq AS valid_seq, v.customer_info AS valid_info
FROM ({LATEST_VALUE_JOIN_SQL}) u JOIN ({EVENT_TIME_JOIN_SQL}) v USING (seq)
WHERE (u.version_seq IS NULL) <> (v.version_seq IS NULL) OR u.customer_info IS DISTINCT FROM v.customer_info
"""

CUSTOMER_VERSION_HISTORY_SQL = f"""
SELECT customer_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS valid_to, customer_info, seq
FROM {_KEPT_VERSIONS}
"""
