"""Leaves the results of jobs as tables for others to read.

Every run writes to a new folder of its own below the shared checkpoint folder, named after the
job, and answers with what it reads back from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventide.session import scratch_path
from eventide.streaming.snapshots import SnapshotTable


def stored(job: str, **outputs: DataFrame) -> DataFrame:
    """Writes each output as a table of its own name and returns the first one."""
    first = next(iter(outputs))
    spark, root = outputs[first].sparkSession, scratch_path(outputs[first].sparkSession, job)
    for name, rows in outputs.items():
        rows.write.parquet(f"{root}/{name}")
    return spark.read.schema(outputs[first].schema).parquet(f"{root}/{first}")


def routed(job: str, rows: DataFrame, by: str = "status") -> DataFrame:
    """Writes ``rows`` in one pass to an output for each value of ``by`` (the folder ``by=value``) and returns them all."""
    spark, root = rows.sparkSession, scratch_path(rows.sparkSession, job)
    rows.write.partitionBy(by).parquet(root)
    return spark.read.schema(rows.schema).parquet(root).select(rows.columns)


def merge_batch(table: SnapshotTable, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int) -> None:
    """Merges a batch into a table that is kept by key: only rows with the batch's keys are read and written.

    A batch that is run again finds its own result and changes nothing.
    """
    known = table.before(changes.sparkSession, batch_id).join(changes.select(table.keys).distinct(), table.keys, "left_semi")
    table.write(merge(known, changes), batch_id)


def merged_table(job: str, rows: DataFrame, keys: list[str]) -> SnapshotTable:
    """A new table for :func:`merge_batch` with the columns of ``rows``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return SnapshotTable(scratch_path(rows.sparkSession, job), keys, schema)
