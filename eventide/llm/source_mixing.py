"""Mixes documents from several sources so that each source fills its target share of the words.

The words of a source, document after document, are packed into blocks of fixed length and
the blocks are numbered. A source gets as many slots as its target has blocks. Every slot
draws its output shard at random, so a shard's counts per source are multinomial while the
totals stay exact. A pseudorandom permutation of the source's block numbers turns slots into
blocks; slots and blocks meet in a join on source and number. A second pass over a source
uses another offset, and no block is taken more than twice.

Draws depend on a seed and on the data alone, so a rerun gives the same mix. Everything is
DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.rows import content_key, packed, unpacked
from eventide.session import checkpoint_root

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating
SHARE = 1.5  # words in the mix, relative to all words
MOST_PASSES = 2  # no source is repeated more often
BLOCK_WORDS = 128
SHARD_SLOTS = 8192  # blocks in an output shard, on average
SLICES = 1024  # parts of a source that are laid out side by side, so that a large source has no single task
SLOTS_AT_ONCE = 65536
SEED = 20240401
STEPS = (67108859, 67108837)  # primes; a step that doesn't divide the number of blocks visits every block

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """One row (source, source_size, target) per source of ``sizes`` (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. A target stops at ``most`` times the source's words; what is left over
    is shared again by weight, until no target is above. The result is the level at which
    weights are filled, each up to its limit. Windows run over one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    per_source = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    levels = per_source.withColumn("rank", F.row_number().over(by_limit)).withColumn("level", level)
    # the first source, by how soon it is full, that the level leaves room in
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("rank", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", F.col("source_size").cast("long").alias("source_size"), target.alias("target"))


def _laid_out(docs: DataFrame, share: float, weights: Sequence[float]) -> tuple[DataFrame, DataFrame]:
    """The documents with ``start``, their first word's place among the words of their source; and the targets."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), content_key(docs).alias("content"), F.col("source").cast("string").alias("source"), size.alias("size")
    )
    checkpoint_root(docs.sparkSession)
    sized = sized.checkpoint()  # whole texts are read once, and all later steps see the same rows
    sized = sized.withColumn("slice", F.pmod(F.xxhash64("doc_id", "size", F.lit(SEED)), F.lit(SLICES)).cast("int"))
    targets = source_targets(sized, weights, share)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("slice").alias("part"), "source_size", "target", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source", "slice").orderBy("doc_id", "size", "content").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("last", F.sum("size").over(within)).join(
        slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part"))
    )
    return placed.select("doc_id", "content", "source", "size", "source_size", "target", (F.col("offset") + F.col("last") - F.col("size")).alias("start")), targets


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """One row (of, number, pass, shard, place) per slot: the block it takes and where it puts it."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    wanted = F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    counted = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn("slots", F.least(wanted, F.col("blocks") * MOST_PASSES))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = counted.withColumn("shards", F.ceil(F.sum("slots").over(everything) / SHARD_SLOTS).cast("long")).where("slots > 0")
    begun = counted.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))))
    each = begun.repartition("source", "first").withColumn(
        "slot", F.explode(F.sequence("first", F.least(F.col("first") + SLOTS_AT_ONCE, F.col("slots")) - 1))
    )
    draw = F.xxhash64("source", "slot", F.lit(SEED))
    step = F.when(F.col("blocks") % STEPS[0] != 0, F.lit(STEPS[0])).otherwise(F.lit(STEPS[1])).cast("long")
    shift = F.pmod(F.xxhash64("source", "pass", F.lit(SEED)), F.col("blocks"))
    number = F.pmod((F.col("slot") % F.col("blocks")) * step + shift, F.col("blocks"))
    return each.withColumn("pass", F.floor(F.col("slot") / F.col("blocks")).cast("int")).select(
        F.col("source").alias("of"), number.alias("number"), "pass", F.pmod(draw, F.col("shards")).alias("shard"), draw.alias("place")
    )


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, share: float = SHARE, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Where the words of each document go in the mix.

    Rows: doc_id, content (the key of the whole row), source, size, source_size, target, start, and for each piece that is
    taken ``first_word`` (in the document, from 0), ``words``, ``pass`` (0 or 1), ``shard``
    and ``place`` (the order within the shard). Blocks that aren't taken, and documents without
    words, have a row with ``words`` 0 and a null shard. A null text has no words; a null source is a
    source of its own; repeated rows are mixed each.
    """
    placed, targets = _laid_out(docs, share, weights)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    nowhere = -1 - F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))  # spreads documents without words
    pieces = placed.withColumn(
        "block", F.explode(F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(nowhere)))
    )
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    # slots grow with the corpus though they are spread out from a few rows, so they must not be broadcast
    joined = pieces.join(_slots(targets, block_words).hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")), "left")
    return joined.select(
        "doc_id", "content", "source", "size", "source_size", "target", "start", (begin - F.col("start")).alias("first_word"),
        F.when(F.col("number").isNotNull(), end - begin).otherwise(0).alias("words"), "pass", "shard", "place",
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: a row per document and pass, with the words taken in that pass.

    A document taken whole keeps its text; of others the taken stretches are joined in
    order. ``n_chars`` is the new length. Documents of which nothing is taken are left out. Rows are told
    apart by their whole content and, where that is repeated, by their place in the source.
    """
    row = ["id", "content"]
    taken = (
        mix_sources(docs).where("words > 0").groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"), "content", "start", "pass")
        .agg(F.array_sort(F.collect_set(F.struct("first_word", "words"))).alias("stretches"), F.sum("words").alias("taken"), F.first("size").alias("size"))
    )
    words = F.regexp_extract_all("text", F.lit(WORD_AND_SPACE), F.lit(0))
    pick = lambda whole: F.flatten(F.transform("stretches", lambda s: F.slice(whole, s["first_word"].cast("int") + 1, s["words"].cast("int"))))
    part = F.array_join(F.element_at(F.transform(F.array(words), pick), 1), "")
    whole = packed(docs, id=F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), content=content_key(docs), text=F.col("text"))
    mixed = whole.dropDuplicates(row).join(taken, row)  # each repeat has stretches of its own
    mixed = mixed.withColumn("text", F.when(F.col("taken") >= F.col("size"), F.col("text")).otherwise(part))
    return unpacked(mixed, docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its words, its source's words and target, and the words that the mix takes, repeats counted."""
    return mix_sources(docs).groupBy("doc_id", "source", "start", "size", "source_size", "target").agg(F.sum("words").alias("taken")).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "source"
    )


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents to the weights above."""
    return mix_report(spark.read.parquet(f"{folder}/documents.parquet"))
