"""Card-transaction alerts: a small amount directly followed by a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.basics import distinct_deliveries
from eventide.operators.scan import Running, range_block, running
from eventide.sources.results import stored
from eventide.sources.tables import read_table

SMALL_AMOUNT = 1.00
LARGE_AMOUNT = 500.00
WITHIN_SECONDS = 60


def with_previous(txns: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Adds ``prev``: the account's transaction directly before, by event time then ``seq``."""
    return running(
        txns, ["account_id"], ["event_time", "seq"], range_block(txns, "event_time", source=source),
        [Running("prev", "last", F.struct("amount", "event_time", "seq"), inclusive=False)],
    )


def alert_condition(small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT, within: int = WITHIN_SECONDS):
    gap_ok = F.unix_micros("event_time") < F.unix_micros("prev.event_time") + F.lit(within * 1_000_000)
    return (F.col("amount") > large) & (F.col("prev.amount") < small) & gap_ok


def fraud_alerts(txns: DataFrame, small: float = SMALL_AMOUNT, large: float = LARGE_AMOUNT, within: int = WITHIN_SECONDS) -> DataFrame:
    """Alerts for amounts above ``large`` directly after one below ``small`` within ``within`` seconds."""
    dist = distinct_deliveries(txns).select("seq", "account_id", "event_time", "amount")
    marked = with_previous(dist, source=txns)
    return marked.filter(alert_condition(small, large, within)).select(
        "seq", "account_id", "event_time", "amount", F.col("prev.seq").alias("small_seq")
    )


def run_fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return stored("fraud_alerts", alerts=fraud_alerts(read_table(spark, folder, "account_txns")))


# --- reference SQL (DuckDB) stating the job's result, used by the tests -------------------

FRAUD_ALERTS_SQL = """
SELECT seq, account_id, event_time, amount, p_seq AS small_seq FROM (
  SELECT *, lag(amount) OVER w AS p_amount, lag(event_time) OVER w AS p_time, lag(seq) OVER w AS p_seq
  FROM (SELECT DISTINCT * FROM account_txns)
  WINDOW w AS (PARTITION BY account_id ORDER BY event_time, seq))
WHERE amount > 500.0 AND p_amount < 1.0 AND event_time < p_time + INTERVAL 60 SECOND
"""
