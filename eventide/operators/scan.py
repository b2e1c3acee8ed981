"""Skew-safe running aggregates: two-level segmented prefix scans.

Many jobs need, for every row, an aggregate over the rows of its key that come
before it in some order: running counts per driver, the largest event time seen
so far (the arrival watermark), the newest customer version before a trade, the
previous transaction of an account. A plain ``Window.partitionBy(key)`` puts a
whole key into one task, and one hot key (a pool taxi, a busy account) may hold
a third of all rows; without a key the window collapses to one task.

Instead, the order is cut into contiguous *blocks*:

1. within each (key, block) a window computes the running value (parallel,
   bounded by the block size);
2. each (key, block) is reduced to one row, and a window over those small rows
   carries the aggregate of all earlier blocks of the key;
3. the carry is joined back on (key, block) and combined with the local value.

The work is spread over keys times blocks, so a hot key is split into as many
tasks as it has blocks. Only associative aggregates are offered: ``sum``,
``max``, ``min`` and ``last`` (the last non-null value in order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCKS_CONF = "eventide.scan.blocks"
BLOCK_ROWS_CONF = "eventide.scan.block_rows"
DEFAULT_BLOCK_ROWS = 1_000_000
MIN_BLOCK_ROWS = 1_000
# Shares of the rows below the values at which blocks change their width, so that thin and
# crowded stretches of the order get blocks of about equal size.
SHARES = (
    0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5,
    0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99, 0.995, 0.998, 0.999, 1.0,
)


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column, kind, value and whether the row itself counts."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def default_blocks(spark: SparkSession, rows: int) -> int:
    """Number of order blocks for ``rows`` rows.

    ``eventide.scan.blocks`` fixes it. Otherwise blocks hold at most about
    ``eventide.scan.block_rows`` rows (one million by default), so no task holds
    more than that many rows of one key however large or skewed the input; and
    there are at least as many blocks as shuffle partitions (while each keeps
    some thousand rows, up to four per partition since equal-width blocks
    can be uneven), so an order with no key still runs in parallel.
    """
    configured = spark.conf.get(BLOCKS_CONF, None)
    if configured:
        return max(1, int(configured))
    per_block = max(1, int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS))))
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    by_size = -(-int(rows) // per_block)
    by_parallelism = min(4 * parallel, -(-int(rows) // MIN_BLOCK_ROWS))
    return max(1, by_size, by_parallelism)


def _as_number(c: Column, is_time: bool) -> Column:
    return F.unix_micros(c) if is_time else c.cast("long")


def _stretches(knots: list[int], blocks: int) -> list[tuple[int, int, int, int]]:
    """Cuts the order at ``knots`` (the values at SHARES) into (start, end, block width, first block).

    Each stretch gets its share of the blocks. The outermost tails have blocks of their own
    once they hold enough rows; until then their values belong to the neighbouring block, so
    outliers cannot stretch the blocks of other rows.
    """
    tails = SHARES[1] * blocks >= 1
    cuts = range(len(SHARES)) if tails else range(1, len(SHARES) - 1)
    out, first, last = [], 0, cuts[0]
    for cut in cuts[1:]:
        share = SHARES[cut] - SHARES[last]
        if cut != cuts[-1] and (share * blocks < 1 or knots[cut] <= knots[last]):
            continue
        start, end = knots[last], knots[cut] + (cut == cuts[-1])
        parts = max(1, round(share * blocks))
        out.append((start, end, max(1, -(-(end - start) // parts)), first))
        first, last = first + parts, cut
    return out


def range_block(df: DataFrame, column: str, blocks: int | None = None, source: DataFrame | None = None) -> Column:
    """Block number of each row: ranges of a numeric or timestamp column that hold about equally many rows.

    One small aggregate reads the row count and a few quantiles of the column (the scalars
    at SHARES reach the driver); between them, blocks have equal width.
    The block expression is a non-decreasing function of the value. Pass
    ``source`` (any frame whose column covers ``df``'s values, such as the input
    before deduplication) to read the bounds without recomputing ``df``.
    """
    is_time = dict(df.dtypes)[column] in ("timestamp", "timestamp_ntz")
    value = _as_number(F.col(column), is_time)
    bounds = (source if source is not None else df).agg(
        F.percentile_approx(value, list(SHARES), 10_000).alias("q"), F.count(value).alias("rows")
    ).first()
    if bounds["q"] is None:
        return F.lit(0).cast("long")
    stretches = _stretches([int(k) for k in bounds["q"]], blocks or default_blocks(df.sparkSession, bounds["rows"]))
    clamped = F.least(F.greatest(value, F.lit(stretches[0][0])), F.lit(stretches[-1][1] - 1))
    number = [F.lit(first) + F.floor((clamped - F.lit(start)) / F.lit(width)) for start, _, width, first in stretches]
    block = number[-1]
    for (_, end, _, _), inside in zip(stretches[-2::-1], number[-2::-1]):
        block = F.when(clamped < F.lit(end), inside).otherwise(block)
    return F.when(value.isNotNull(), block).cast("long")


def _filler(type_name: str) -> Column:
    """A non-null value of the given type, standing in for null keys next to a null flag."""
    if type_name == "string":
        return F.lit("")
    if type_name == "boolean":
        return F.lit(False)
    if type_name in ("timestamp", "timestamp_ntz"):
        return F.timestamp_micros(F.lit(0)).cast(type_name)
    if type_name == "date":
        return F.date_from_unix_date(F.lit(0))
    return F.lit(0).cast(type_name)


def _local(spec: Running, window) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if spec.inclusive else -1)
    if spec.kind == "sum":
        return F.sum(spec.value).over(frame)
    if spec.kind == "max":
        return F.max(spec.value).over(frame)
    if spec.kind == "min":
        return F.min(spec.value).over(frame)
    if spec.kind == "last":
        return F.last(spec.value, ignorenulls=True).over(frame)
    raise ValueError(f"unknown running aggregate {spec.kind!r}")


def _carry(spec: Running, column: Column, window) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    if spec.kind == "sum":
        return F.sum(column).over(frame)
    if spec.kind == "max":
        return F.max(column).over(frame)
    if spec.kind == "min":
        return F.min(column).over(frame)
    return F.last(column, ignorenulls=True).over(frame)


def _combine(spec: Running, local: Column, carry: Column) -> Column:
    if spec.kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if spec.kind == "max":
        return F.greatest(local, carry)
    if spec.kind == "min":
        return F.least(local, carry)
    return F.coalesce(local, carry)


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    specs: list[Running],
    reverse: bool = False,
) -> DataFrame:
    """Adds one column per spec: the aggregate over the key's rows up to this one.

    ``order`` names the sort columns (ascending; descending when ``reverse``); it
    must be a total order within a key for deterministic results, so end it with
    a unique column such as ``seq``. ``block`` must never decrease along
    ``order`` (never increase when ``reverse``). Sums over no rows are 0;
    the other kinds are null when no row qualifies.
    """
    blk = "_scan_block"
    # Join keys are made non-nullable (a filler value plus a null flag) so the
    # optimizer infers no null filter on one side of the carry join; both sides
    # then share one plan below the window and the input is read and shuffled once.
    work = df
    flags = []
    types = dict(df.dtypes)
    for j, k in enumerate(keys):
        flag = f"_scan_null_{j}"
        work = work.withColumn(flag, F.col(k).isNull()).withColumn(k, F.coalesce(F.col(k), _filler(types[k])))
        flags.append(flag)
    work = work.withColumn(blk, F.coalesce(block, F.lit(-1).cast("long")))
    part = [*keys, *flags, blk]
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    local_w = Window.partitionBy(*part).orderBy(*sort)
    locals_ = {f"_scan_local_{i}": _local(s, local_w) for i, s in enumerate(specs)}
    inclusive = {
        f"_scan_incl_{i}": (F.col(f"_scan_local_{i}") if s.inclusive else _local(Running(s.name, s.kind, s.value), local_w))
        for i, s in enumerate(specs)
    }
    work = work.withColumns(locals_).withColumns(inclusive)

    # Totals are read off the windowed frame: the inclusive values of each block's last row.
    # That row is taken whole, or the optimizer would drop columns here that the other side
    # of the join keeps, and both sides would read and shuffle the input on their own.
    ordering = F.struct(*[F.col(c) for c in order])
    rest = [F.col(c) for c in work.columns if c not in part and c not in locals_]
    last = (F.min_by if reverse else F.max_by)(F.struct(*rest), ordering)
    totals = work.groupBy(*part).agg(last.alias("_scan_last")).select(
        *part, *[F.col(f"_scan_last._scan_incl_{i}").alias(f"_scan_total_{i}") for i in range(len(specs))]
    )
    carry_w = Window.partitionBy(*keys, *flags).orderBy(F.col(blk).desc() if reverse else F.col(blk).asc())
    carry = totals.select(
        *part,
        *[_carry(s, F.col(f"_scan_total_{i}"), carry_w).alias(f"_scan_carry_{i}") for i, s in enumerate(specs)],
    )
    # Keys are joined by plain equality so the join reuses the window's
    # partitioning on (key, block).
    joined = work.join(carry, on=part, how="left")
    out = joined.withColumns(
        {
            s.name: _combine(s, F.col(f"_scan_local_{i}"), F.col(f"_scan_carry_{i}"))
            for i, s in enumerate(specs)
        }
    )
    out = out.withColumns({k: F.when(F.col(f), F.lit(None)).otherwise(F.col(k)) for k, f in zip(keys, flags)})
    drop = [blk, *flags, *locals_, *inclusive, *[f"_scan_carry_{i}" for i in range(len(specs))]]
    return out.drop(*drop)
