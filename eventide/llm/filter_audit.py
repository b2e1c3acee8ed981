"""Audits a chain of text filters: what each one removes in every order, and its fair share of the whole.

Which filters a document fails is written as a bit mask, and documents are only counted by
mask, so five filters need 32 counts for each part of the corpus. Everything else is
arithmetic on these. Seen as a game, a coalition of filters is worth the documents that at
least one of them removes. Its Hart-Mas-Colell potential follows from the potentials of the
coalitions with one filter fewer. A filter's Shapley value is the potential of all filters
minus the potential without that filter, and the steps of an order are the differences
between the coalitions it passes through.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SIGNS = r"[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

STEP_COLUMNS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which the filters reject a text: too short, repetitive, too many capitals, stray signs."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(SIGNS),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (their lang) and by the mask of filters that they fail: part, mask, n, good, toxic.

    Bit i of ``mask`` stands for the i-th filter in alphabetical order. A null text counts as
    empty, a null lang as the empty string. The last filter rejects a document whose text a
    smaller doc_id has anywhere in the table; rows that share a doc_id don't reject each other,
    and a row without doc_id is neither rejected by it nor makes it reject others. Repeated rows
    count each. A document without labels is neither good nor toxic; of several labels, any counts.

    Copies are counted before they meet, so a text that very many documents share is a few rows
    by the time it is looked at as a whole.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    mask = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    known = F.col("doc_id").isNotNull()
    judged = docs.select(
        F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("id"), known.alias("known"),
    )  # rows without doc_id get a key of their own, so that they spread over tasks
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id"), F.lit(True).alias("known")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    alike = ["digest", "part", "mask", "good", "toxic", "known"]
    rows = judged.join(marks, ["id", "known"], "left").na.fill(False, ["good", "toxic"]).groupBy("id", *alike).agg(F.count("*").alias("n"))
    texts = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    smallest = F.min(F.when(F.col("known"), F.col("first.id"))).over(Window.partitionBy("digest"))
    firsts = F.when(~F.col("known"), F.col("n")).when(F.col("first.id") == smallest, F.col("first.n")).otherwise(F.lit(0))
    texts = texts.withColumn("firsts", firsts)
    passing = F.struct("mask", F.col("firsts").alias("n"))
    repeated = F.struct((F.col("mask") + (1 << len("ABCD"))).alias("mask"), (F.col("n") - F.col("firsts")).alias("n"))
    split = texts.select("part", "good", "toxic", F.explode(F.array(passing, repeated)).alias("c")).where("c.n > 0")
    counted = [F.sum(F.when(which, F.col("c.n")).otherwise(F.lit(0))).alias(name) for name, which in (("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
    return split.groupBy("part", "c.mask").agg(*counted)


def removed_by(counts: Sequence[int]) -> list[int]:
    """For every coalition (a mask of filters) the documents that at least one of its filters rejects; ``counts`` is by mask."""
    return [sum(n for failed, n in enumerate(counts) if failed & coalition) for coalition in range(len(counts))]


def potentials(worth: Sequence[int]) -> list[int]:
    """The Hart-Mas-Colell potential of every coalition, times the number of orders, which keeps it a whole number."""
    filters = range((len(worth) - 1).bit_length())
    orders, potential = math.factorial(len(filters)), [0] * len(worth)
    for coalition in range(1, len(worth)):
        smaller = [potential[coalition ^ 1 << f] for f in filters if coalition >> f & 1]
        potential[coalition] = (orders * worth[coalition] + sum(smaller)) // len(smaller)
    return potential


def order_steps(names: str, n: Sequence[int], good: Sequence[int], toxic: Sequence[int]) -> Iterator[tuple]:
    """All steps of all orders of the filters ``names``, from the counts by mask; see :func:`audit_filters`."""
    worth, good_worth, toxic_worth = map(removed_by, (n, good, toxic))
    total, everyone, potential = sum(n), len(n) - 1, potentials(worth)
    for order in itertools.permutations(range(len(names))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            removed = worth[after] - worth[before]
            yield (
                "".join(names[i] for i in order), step, total - worth[after], removed, worth[1 << f] - removed, n[1 << f],
                good_worth[after] - good_worth[before], toxic_worth[after] - toxic_worth[before], potential[everyone] - potential[everyone ^ 1 << f],
            )
            before = after


def audit_filters(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters and step, from a table of counts by mask.

    ``kept`` documents are left after the step, ``removed`` ones go in it; ``redundant`` ones fail
    its filter but were gone already; ``unique_fails`` fail no other filter; ``good_lost`` and
    ``toxic_lost`` are those of the removed with that label. ``shapley`` is the filter's Shapley
    value times the number of orders: what it removes, summed over all of them.
    """

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"], strict=True):
                tables = [[0] * (1 << len(names)) for _ in range(3)]
                for cell in cells:
                    for table, measure in zip(tables, ("n", "good", "toxic"), strict=True):
                        table[cell["mask"]] = cell[measure]
                columns = [c.split()[0] for c in STEP_COLUMNS.split(", ")]
                yield pd.DataFrame([(part, *row) for row in order_steps(names, *tables)], columns=columns)

    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))  # one for each mask
    return cells.mapInPandas(expand, STEP_COLUMNS)


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audits the five filters over all documents, by language."""
    return audit_filters(failure_counts(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")))
