"""Turns raw documents into a mixed, encoded training corpus.

Each stage takes the documents that the stage before it kept and returns them in the same
columns; the last one returns token ids. ``run`` writes every stage's result below the
shared checkpoint folder and reads it back, so a lost executor costs one stage's tasks and
no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.piece_encoding import encode_texts
from eventide.llm.quality import keep_good
from eventide.llm.secret_scan import remove_secrets
from eventide.llm.simhash import one_of_each_group
from eventide.llm.source_mixing import mixed_documents
from eventide.session import scratch_path


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from the labels table."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes credentials out of the texts; every document stays."""
    return remove_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and shortens documents until every source fills its share; a document has a row for each pass that takes from it."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return encode_texts(docs).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality_filter", quality_filter),
    ("drop_near_copies", drop_near_copies),
    ("redact_secrets", redact_secrets),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
