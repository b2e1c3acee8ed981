"""As-of lookups: for each probe row, the newest lookup row of its key before it.

The two inputs are tagged and unioned, ordered per key, and a skew-safe running
``last`` (see :mod:`eventide.operators.scan`) carries the newest lookup row
forward. This avoids the quadratic range join an as-of condition would
otherwise plan, and it splits a hot key into blocks of the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, range_block, running


def asof_lookup(
    probes: DataFrame,
    refs: DataFrame,
    key: str,
    order: list[str],
    ref_payload: list[str],
    block_on: str,
) -> DataFrame:
    """Adds to every probe the payload of the last ref at or before it in ``order``.

    ``order`` lists columns present in both inputs; at equal order values refs
    sort before probes, so a ref with the probe's own time qualifies. Each probe
    gains a struct column ``ref`` (null when no ref precedes it).
    """
    probe_cols = probes.columns
    tag = "_asof_is_probe"
    p = probes.select(*probe_cols, F.lit(1).alias(tag), F.lit(None).cast(
        refs.select(F.struct(*ref_payload).alias("r")).schema["r"].dataType
    ).alias("_asof_payload"))
    r = refs.select(
        *[F.col(c) if c in refs.columns else F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols],
        F.lit(0).alias(tag),
        F.struct(*ref_payload).alias("_asof_payload"),
    )
    both = p.unionByName(r)
    full_order = [order[0], tag, *order[1:]]
    scanned = running(
        both, [key], full_order, range_block(both, block_on),
        [Running("ref", "last", F.col("_asof_payload"))],
    )
    return scanned.filter(F.col(tag) == 1).select(*probe_cols, "ref")
