"""Small shared operators: delivery deduplication, arrival watermarks, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, range_block, running


FIXED_WIDTH = ("boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp", "timestamp_ntz")


def distinct_deliveries(df: DataFrame, *columns: str, seq: str = "seq") -> DataFrame:
    """One copy of every delivery: rows sharing ``seq`` are exact repeats of one delivery.

    Rows of fixed-width columns are deduplicated on ``seq`` alone: a hash
    aggregate that shuffles by ``seq`` and lets the optimizer prune unused
    columns. Rows carrying strings would make that aggregate sort-based, so,
    since repeats are identical, they use ``distinct`` over the row (a hash
    aggregate with map-side combining). ``columns`` narrows the row first.
    """
    if columns:
        df = df.select(*dict.fromkeys([seq, *columns]))
    if all(t in FIXED_WIDTH or t.startswith("decimal") for _, t in df.dtypes):
        return df.dropDuplicates([seq])
    return df.distinct()


def distinct_deliveries_by(df: DataFrame, key: str, *columns: str, seq: str = "seq") -> DataFrame:
    """Like :func:`distinct_deliveries`, partitioned by ``key`` for a join or window on it.

    Repeats share every column, ``key`` included, so deduplicating after a hash
    partitioning on ``key`` is exact; a later join, aggregate or window on
    ``key`` then reuses that partitioning instead of shuffling again.
    """
    if columns:
        df = df.select(*dict.fromkeys([seq, key, *columns]))
    return df.repartition(key).distinct()


def arrival_watermark(
    df: DataFrame,
    time_col: Column | str,
    delay_seconds: float,
    name: str = "watermark",
    seq: str = "seq",
    keys: list[str] | None = None,
    carry_micros: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Adds the event-time watermark in force when each row arrived.

    The watermark before a row is the largest event time among rows of lower
    ``seq`` (of the same ``keys``, if given) minus the allowed disorder; it is null
    for the first row. ``carry_micros`` is the largest event time of rows that
    arrived before ``df`` (earlier micro-batches of a stream); ``source`` is passed
    to :func:`range_block` for the ``seq`` bounds. Computed as a
    two-level prefix maximum, so no task holds more than one block of arrivals.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    delay = int(round(delay_seconds * 1_000_000))
    out = running(
        df,
        keys or [],
        [seq],
        range_block(df, seq, source=source),
        [Running("_prev_max_time", "max", F.unix_micros(t), inclusive=False)],
    )
    prev = F.col("_prev_max_time")
    if carry_micros is not None:
        prev = F.greatest(prev, F.lit(int(carry_micros)))
    return out.withColumn(name, F.timestamp_micros(prev - F.lit(delay))).drop("_prev_max_time")


def latest_per_key(df: DataFrame, keys: list[str], priority: list[Column]) -> DataFrame:
    """The single row per key that is largest in ``priority`` order.

    Uses ``max_by`` over a struct of the row, which aggregates partially on the
    map side, so a hot key costs one small partial row per task, not a shuffle of
    all its rows into one task.
    """
    cols = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*priority)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
