"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most r bits agree on two whole blocks out of r + 2, so
documents only meet where two blocks are equal. There the fingerprints are compared
bit-sliced: bit i of many fingerprints lies side by side in one row of words, a differing
bit is added to all distances at once by carry-save counters, and comparing stops as soon
as every distance of a block is beyond the radius.

Equal fingerprints are one node from the start, and a group of close fingerprints leaves
its task as a star, so neither copies nor near copies are expanded into pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.rows import content_key, packed, unpacked
from eventide.llm.tiles import tiled
from eventide.session import checkpoint_root

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
QUERIES = 256  # fingerprints compared with a tile at once
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half the shingle hashes set it.

    Words are runs without ASCII white space, with A-Z lower-cased. Fewer words than a
    shingle form one shingle; a null text and a text without words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for begin in range(0, total, HASHES_AT_ONCE):
        part = words[begin : begin + HASHES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)), strict=False) if total > 1 or len(words) == shingle_words else [part]
        hashes = np.array([digest(join(s), SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (doc_id, content, bits) for each row of ``docs``: its content key, and the fingerprint as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(bits)], names=["doc_id", "content", "bits"])

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), content_key(docs).alias("content")]
    return docs.select(columns).mapInArrow(compute, "doc_id long, content long, bits long")


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) with left[i] and right[j] at most ``max_bits`` apart, compared bit-sliced."""
    planes = np.unpackbits(right.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(np.pad(planes, ((0, 0), (0, -len(right) % 64))), axis=1, bitorder="little")
    planes = np.ascontiguousarray(planes).view("<u8")
    ones = np.uint64(2**64 - 1)
    levels = max_bits.bit_length()
    spare = 2**levels - 1 - max_bits  # counters start here, so one difference too many carries out of the top
    found_i, found_j = [], []
    for begin in range(0, len(left), QUERIES):
        rows = np.arange(begin, min(begin + QUERIES, len(left)))
        beyond = np.zeros((len(rows), planes.shape[1]), np.uint64)
        counters = [np.full_like(beyond, ones if spare >> k & 1 else 0) for k in range(levels)]
        for bit in range(64):
            carry = planes[bit] ^ np.where(left[rows] >> np.uint64(bit) & np.uint64(1), ones, np.uint64(0))[:, None]
            for k in range(levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            beyond |= carry
            if bit % 8 == 7:
                alive = (beyond != ones).any(axis=1)
                if not alive.all():
                    rows, beyond, counters = rows[alive], beyond[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
        if len(rows):
            near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")[:, : len(right)]
            i, j = np.nonzero(near)
            found_i.append(rows[i])
            found_j.append(j)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def smallest_linked(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For positions below ``size`` joined by pairs (i, j), the smallest position that each one reaches."""
    label = np.arange(size)
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        label = label[label]
        if (label == before).all():
            return label


def _agreeing_blocks(bits: Column, max_bits: int) -> Column:
    """An array with the fingerprint masked to each choice of two blocks, tagged with the choice."""
    blocks = max_bits + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << cuts[k + 1]) - 1) ^ ((1 << cuts[k]) - 1) for k in range(blocks)]
    signed = [int(np.uint64(masks[a] | masks[b]).astype(np.int64)) for a, b in itertools.combinations(range(blocks), 2)]
    return F.array(*(F.struct(F.lit(n).alias("choice"), bits.bitwiseAND(F.lit(m)).alias("value")) for n, m in enumerate(signed)))


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ``distinct`` fingerprints (bits) that join all at most ``max_bits`` apart.

    The links keep every such group connected; they don't list every pair in it.
    """

    def compare(group: pa.Table) -> pa.Table:
        bits, own = group["bits"].to_numpy(), group["own"].to_numpy()
        left = np.flatnonzero(own == group["low"][0].as_py())
        right = np.flatnonzero(own == group["high"][0].as_py())
        i, j = close_pairs(bits[left].view(np.uint64), bits[right].view(np.uint64), max_bits)
        low = smallest_linked(len(bits), left[i], right[j])
        linked = low != np.arange(len(bits))
        return pa.table({"a": bits[linked], "b": bits[low[linked]]})

    keyed = distinct.select("bits", F.explode(_agreeing_blocks(F.col("bits"), max_bits)).alias("k")).select("bits", "k.*")
    bucket = ["choice", "value"]
    return tiled(keyed, bucket, F.col("bits")).groupBy(*bucket, "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest doc_id
    that can be reached over fingerprints at most ``max_bits`` apart, itself included.
    Documents without words have fingerprint zero and link like any other. Repeated rows and
    rows that share a doc_id are grouped by their texts. A row without doc_id has no component.
    """
    checkpoint_root(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    smallest = hashed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("smallest")).checkpoint()
    groups = connected_components(close_links(smallest, max_bits)).withColumnRenamed("node", "bits")
    reached = groups.join(smallest, "bits").groupBy("component").agg(F.min("smallest").alias("reached"))
    linked = groups.join(reached, "component").select("bits", "reached")
    labelled = smallest.join(linked, "bits", "left").select("bits", F.coalesce("reached", "smallest").alias("component_id"))
    return hashed.join(labelled, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the near copies: of each group exactly one row stays, one with the smallest doc_id.

    Rows are told apart by their whole content, so rows that share a doc_id are judged each by its own
    text. Of a row that is repeated, one stays at most. Rows without doc_id come last in their group.
    """
    checkpoint_root(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")
    smallest = hashed.groupBy("bits").agg(F.min(first).alias("smallest")).checkpoint()
    groups = connected_components(close_links(smallest, max_bits)).withColumnRenamed("node", "bits")
    reached = groups.join(smallest, "bits").groupBy("component").agg(F.min("smallest").alias("reached"))
    linked = groups.join(reached, "component").select("bits", "reached")
    stays = smallest.join(linked, "bits", "left").select("bits", F.coalesce("reached", "smallest").alias("stays"))
    rows = hashed.groupBy("bits", "doc_id", "content").agg(F.count("*").alias("repeats")).join(stays, "bits")
    other = (F.col("content") != F.col("stays.content")) | ~F.col("doc_id").eqNullSafe(F.col("stays.doc_id"))
    # repeats of a row that stays go as well, and one of them comes back
    gone = rows.where(other | (F.col("repeats") > 1)).select(F.coalesce("doc_id", F.lit(0)).alias("id"), "content", (~other).alias("back")).checkpoint()
    keyed = packed(docs, id=F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), content=content_key(docs))
    single = keyed.join(gone, ["id", "content"], "left_anti")
    back = keyed.join(gone.where("back"), ["id", "content"], "left_semi").dropDuplicates(["id", "content"])
    return unpacked(single.unionByName(back), docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents by near-equal fingerprints of three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
