"""A Merkle tree over a table of documents, with a proof for every row.

A row's leaf is the SHA-256 of its columns. Every 16 leaves in a row, by source and doc_id,
are hashed into one node, these again by 16, up to one root for each source and one for the
whole table. To prove that a row belongs to the table takes its siblings on every level.

No row climbs the tree step by step. At first each node holds the segment of siblings
between it and its parent. Joining the table of nodes with itself appends to each segment
the one that begins where it ends, which doubles the distance it spans, so few rounds bring
every node to the root. The leaves of a run share all that lies above them: a run stays one
row with its leaves in an array, and only nodes above the leaves take part in the rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.scan import range_block
from eventide.session import checkpoint_root

FANOUT = 16
SIBLINGS = "array<struct<left:string,right:string>>"
TOP = "/"  # the tree over the sources' roots; a source's own tree is named "" if null, else "=" and the source
ROWS_PER_TASK = 256  # of nodes below one ancestor that meet it in the same task
MAX_COPIES = 4096  # of an ancestor, for those tasks


def sha256(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts laid end to end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(**values: Column) -> Column:
    """The digest of a row's values, each written with its length in bytes so that no two rows read alike; ``-`` is null."""
    texts = [value.cast("string") for value in values.values()]
    return sha256(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def tampered_text(doc_id: Column, text: Column) -> Column:
    """A changed text for about every fifth row (A-Z in lower case), to show that verification notices; null elsewhere."""
    chosen = F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
    return F.when(chosen, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def numbered(rows: DataFrame, order: list[str], by: str) -> DataFrame:
    """Adds ``place``, from 0 in ``order`` within the row's ``tree``, and ``width``, the number of rows there.

    Each tree is numbered in blocks of the column ``by``, so a tree with very many rows is spread over tasks.
    """
    rows = rows.withColumn("block", F.coalesce(range_block(rows, by), F.lit(-1)))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = rows.groupBy("tree", "block").agg(F.count("*").alias("n"))
    blocks = blocks.select("tree", "block", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.sum("n").over(tree).alias("width"))
    within = F.row_number().over(Window.partitionBy("tree", "block").orderBy(*order))
    return rows.withColumn("place", within).join(blocks, ["tree", "block"]).withColumn("place", F.col("place") + F.col("earlier") - 1).drop("block", "earlier")


def _runs(nodes: DataFrame, *columns: str) -> DataFrame:
    """Every 16 neighbours of a tree as one row: their ``members`` in order, and the place and width one level up."""
    return nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("run"), F.ceil(F.col("width") / FANOUT).alias("runs")).agg(
        F.sort_array(F.collect_list(F.struct("place", *columns))).alias("members")
    ).select("tree", F.col("run").alias("place"), F.col("runs").alias("width"), "members")


def _beside(digests: Column, position: Column) -> list[Column]:
    """The digests left and right of a position (from 0), each side laid end to end."""
    return [
        F.array_join(F.slice(digests, 1, position), "").alias("left"),
        F.array_join(F.slice(digests, position + 2, FANOUT), "").alias("right"),
    ]


def _climb(nodes: DataFrame, widest: int, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hashes the nodes of each tree together until one is left.

    Returns the steps from every node to its parent, the last nodes, and the level of these.
    """
    steps, tops = [], [nodes.where("width = 1")]
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        runs = _runs(nodes.where("width > 1"), "id", "level", "digest")
        parents = runs.withColumns({
            "id": F.concat_ws(":", F.lit(level), "place", "tree"), "level": F.lit(level), "digest": sha256(F.array_join("members.digest", "")),
        })
        steps.append(parents.select(F.col("id").alias("above"), "members", F.posexplode("members").alias("at", "node")).select(
            "node.id", "node.level", "above", F.struct(*_beside(F.col("members.digest"), F.col("at"))).alias("segment"), "node.digest"
        ))
        nodes = parents.drop("members")
        tops.append(nodes.where("width = 1"))
    return steps, reduce(DataFrame.unionByName, tops), level


def _paths(steps: DataFrame, root_id: str, levels: int) -> DataFrame:
    """From steps to parents to whole ways to the root, by joining the table with itself; see the module's notes.

    After the round for a distance, each node's segments span twice that many levels. So many
    nodes may look for one far ancestor that it gets copies, each for a share of them; ancestors
    that far up are few.
    """
    known, distance = steps.checkpoint(), 1
    while distance < levels:
        copies = min(MAX_COPIES, max(1, FANOUT**distance // ROWS_PER_TASK))
        upper = known.where(F.col("level") > distance).select(
            F.col("id").alias("above"), F.col("above").alias("next"), F.col("segments").alias("more"), F.col("subroot").alias("upper_subroot"),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"),
        )
        waiting = known.where(F.col("above") != root_id).withColumn("copy", F.pmod(F.xxhash64("id"), F.lit(copies)).cast("int"))
        moved = waiting.join(upper, ["above", "copy"]).select(
            "id", "level", F.col("next").alias("above"), F.concat("segments", "more").alias("segments"), F.coalesce("subroot", "upper_subroot").alias("subroot")
        )
        known, distance = known.where(F.col("above") == root_id).unionByName(moved).checkpoint(), 2 * distance
    return known


def manifest(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: its leaf, the roots above it, its proof, and a check of the proof.

    Columns: ``doc_id``; ``leaf``; ``subroot``, the root of its source; ``root``, that of the table;
    ``siblings``, the proof: for each level from the leaf up the digests to the ``left`` and to the
    ``right``; ``folded_root``, the root that follows from the siblings and the row as found, where
    about every fifth row has been tampered with.

    Within a source, rows ascend by doc_id, those without one first; rows that share a doc_id
    follow their digests, and repeated rows have leaves of their own. Sources ascend by their
    bytes, null first. Nulls count as values of their own. Other columns are left out. A table
    without rows has no manifest.
    """
    checkpoint_root(docs.sparkSession)
    columns = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = leaf_digest(**columns | {"text": tampered_text(F.col("doc_id"), F.col("text"))})
    leaves = docs.select(
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest(**columns).alias("leaf"), F.when(tampered_text(F.col("doc_id"), F.col("text")).isNotNull(), changed).alias("changed"),
    )
    placed = numbered(leaves, ["doc_id", "leaf"], "doc_id")
    # a source's only leaf is its root and has no siblings
    runs = _runs(placed.withColumn("alone", F.col("width") == 1), "doc_id", "leaf", "changed", "alone").withColumns({
        "id": F.concat_ws(":", F.lit(1), "place", "tree"), "level": F.lit(1), "alone": F.element_at("members.alone", 1),
    }).withColumn("digest", F.when(F.col("alone"), F.element_at("members.leaf", 1)).otherwise(sha256(F.array_join("members.leaf", "")))).checkpoint()
    widest, sources = runs.agg(F.max("width"), F.count_distinct("tree")).first()
    if not sources:
        return docs.sparkSession.createDataFrame([], f"doc_id long, leaf string, subroot string, root string, siblings {SIBLINGS}, folded_root string")

    inner, subroots, level = _climb(runs.select("id", "level", "tree", "place", "width", "digest"), widest, 1)
    lead = F.conv(F.rpad(F.hex(F.substring(F.col("tree").cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long")  # sources in order, as a number
    ranked = numbered(subroots.select("id", "level", F.col("tree").alias("source"), lead.alias("lead"), "digest", F.lit(TOP).alias("tree")), ["source"], "lead")
    outer, top, level = _climb(ranked.select("id", "level", "tree", "place", "width", "digest").checkpoint(), sources, level)
    root_id, root = top.select("id", "digest").first()

    def steps(parts: list[DataFrame], subroot: Column) -> list[DataFrame]:
        return [p.select("id", "level", "above", F.array("segment").alias("segments"), subroot.alias("subroot")) for p in parts]

    none = F.lit(None).cast("string")
    all_steps = steps(inner, none) + steps(outer[:1], F.col("digest")) + steps(outer[1:], none)
    if all_steps:
        runs = runs.join(_paths(reduce(DataFrame.unionByName, all_steps), root_id, level).select("id", "segments", "subroot"), "id", "left")
    else:
        runs = runs.withColumns({"segments": F.lit(None).cast(SIBLINGS), "subroot": none})

    own = F.when(F.col("alone"), F.array()).otherwise(F.array(F.struct(*_beside(F.col("members.leaf"), F.col("at"))))).cast(SIBLINGS)
    found = F.coalesce("member.changed", "member.leaf")
    folded = F.aggregate("siblings", found, lambda node, s: sha256(s["left"], node, s["right"]))
    proofs = runs.select("*", F.posexplode("members").alias("at", "member")).withColumn("siblings", F.concat(own, F.coalesce("segments", F.array().cast(SIBLINGS))))
    return proofs.select(
        "member.doc_id", "member.leaf", F.coalesce("subroot", F.lit(root)).alias("subroot"), F.lit(root).alias("root"), "siblings", folded.alias("folded_root")
    )


def manifest_digests(docs: DataFrame) -> DataFrame:
    """The manifest with a digest of each proof (its siblings from the leaf up, left to right) and whether the row found is the one listed."""
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest(docs).select(
        "doc_id", "leaf", "subroot", "root", sha256(proof).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def run_merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, each proof folded and checked."""
    return manifest_digests(spark.read.parquet(f"{folder}/documents.parquet"))
