"""Keeps a table's own columns apart from those that a job works with, so that equal names don't clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWN = "_row"


def packed(table: DataFrame, **columns: Column) -> DataFrame:
    """``columns``, and all columns of ``table`` in one struct."""
    return table.select(F.struct(*(table[f"`{c}`"] for c in table.columns)).alias(OWN), *(c.alias(name) for name, c in columns.items()))


def unpacked(table: DataFrame, names: list[str], **changed: Column) -> DataFrame:
    """The columns ``names`` of the packed table; those in ``changed`` get new values, or come last if they are new."""
    own = [changed.get(n, F.col(f"{OWN}.`{n}`")).alias(n) for n in names]
    return table.select(*own, *(c.alias(n) for n, c in changed.items() if n not in names))


def content_key(table: DataFrame) -> Column:
    """A hash of all columns: rows with one key are repeats, and any of them can stand for the others."""
    columns = [table[f"`{f.name}`"].cast("string") if "map<" in f.dataType.simpleString() else table[f"`{f.name}`"] for f in table.schema]
    return F.xxhash64(*columns, *(c.isNull() for c in columns))  # a hash of values alone passes over nulls


LARGE_KEYS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Joins ``rows`` with ``groups``, which has one row for each ``key`` and the number of rows with it in ``size``.

    All rows of a key would meet in one task. No more than a thousand keys can each hold over a
    thousandth of all rows, so these groups are broadcast, and only rows of the others are shuffled.
    ``size`` is left out of the result.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_KEYS > total
    broadcast = F.broadcast(groups.where(large).drop(size))
    others = rows.join(broadcast.select(key), key, "left_anti").join(groups.where(~large).drop(size), key)
    return rows.join(broadcast, key).unionByName(others)
