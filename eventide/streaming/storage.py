"""Exactly-once batch folders on any Hadoop file system.

Micro-batch outputs are written to ``<root>/batch=<id>``: first into a staging
folder, then renamed into place. A batch folder that already exists was fully
written by an earlier attempt, so a retried batch (after an executor or driver
loss) skips the write and the output never holds a batch twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Marker row closing an input: its ``seq`` is the largest BIGINT and its event
# time lies far in the future, so it advances every watermark past all real
# rows. Sinks never write it.
END_OF_STREAM_SEQ = (1 << 63) - 1


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:020d}"


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Writes ``df`` as the folder of ``batch_id`` unless it is already committed."""
    spark = df.sparkSession
    final = batch_dir(root, batch_id)
    if exists(spark, final):
        return False
    staging = f"{root}/_staging/{batch_id:020d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not commit batch folder {final}")
    return True


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batch folders below ``root`` (with a ``batch`` column); empty if none."""
    if not exists(spark, root):
        return spark.createDataFrame([], f"{schema}, batch BIGINT")
    df = spark.read.schema(f"{schema}, batch BIGINT").option("basePath", root).parquet(f"{root}/batch=*")
    return df
