"""Splits groups whose members are compared with each other into parts of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE = 2048


def tiled(rows: DataFrame, keys: Sequence[str], member: Column, tile: int = TILE) -> DataFrame:
    """``rows`` with groups of one left out and the columns ``low``, ``high`` and ``own`` added.

    The members of each group (``keys``) are dealt into tiles by the hash of ``member``. A
    row goes to every pair of tiles that its own tile ``own`` is part of. Comparing, within
    each (keys, low, high), rows of tile ``low`` with rows of tile ``high`` meets every pair
    of the group exactly once, in groups of about two tiles at most.
    """
    counted = rows.withColumn("members", F.count("*").over(Window.partitionBy(*keys))).where("members > 1")
    tiles = F.ceil(F.col("members") / tile).cast("int")
    dealt = counted.withColumn("own", F.pmod(F.xxhash64(member), tiles).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), tiles - 1))
    )
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "members")
