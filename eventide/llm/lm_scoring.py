"""Scores texts with a subword language model that adds up all ways to cut them into pieces.

The pieces are those of an existing vocabulary; how likely each one is, the training texts
tell. The probability of a text is the sum over all its segmentations, found by a forward
recursion over positions in log space. Pieces never cross white space, so a text's
probability is the product over its words, and each distinct word is worked out once.

Words per document are looked up in two ways. The most frequent words, a fixed number at
most, travel to every task. All other words are joined on the cluster with the word table.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.piece_encoding import SPACE, PieceEncoder, default_model
from eventide.llm.quality import fold_of
from eventide.session import checkpoint_root

FOLDS, HELD_OUT = 7, 2
END = b""  # stands for the end of a text among the words
FREQUENT_WORDS = 300_000  # words that every task holds, at most
WORDS_AT_ONCE = 500_000  # distinct words that a task gathers before it hands them on
UNSEEN = 0.5  # added to the count of every piece


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def split_words(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A-Z lower-cased; none for a null text."""
    return (text or "").encode().lower().split()


def word_log_probability(word: str, encoder: PieceEncoder, scores: list[float]) -> float:
    """Log of the summed probability of all ways to write the word, with the space before it, in pieces.

    ``scores`` has the natural log probability of each piece. Characters that the
    vocabulary lacks are written as bytes.
    """
    text = SPACE + word
    forward = [0.0] + [-math.inf] * len(text)
    pieces = encoder.pieces
    matches = encoder.automaton.iter(text)
    match = next(matches, None)
    for end, char in enumerate(text, 1):
        total = -math.inf
        if char not in encoder.ids:
            total = forward[end - 1] + sum(scores[encoder.byte_ids[b]] for b in char.encode())
        while match is not None and match[0] < end:
            way = forward[end - len(pieces[match[1]])] + scores[match[1]]
            high, low = (way, total) if way > total else (total, way)
            total = high + math.log1p(math.exp(low - high)) if low > -math.inf else high
            match = next(matches, None)
        forward[end] = total
    return forward[-1]


def count_words(docs: DataFrame, learned: Column) -> DataFrame:
    """One row (word, count) per distinct word of all texts; only texts with ``learned`` add to the counts. Text ends count as empty words."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        others: set[bytes] = set()

        def flush() -> pa.RecordBatch:
            unseen = others - counts.keys()
            words = pa.array([*counts, *unseen], pa.binary()).cast(pa.string())
            batch = pa.record_batch([words, pa.array([*counts.values(), *[0] * len(unseen)], pa.int64())], names=["word", "count"])
            counts.clear()
            others.clear()
            return batch

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = split_words(text.as_py())
                words.append(END)
                (counts if learn else others).update(words)
                if len(counts) + len(others) > WORDS_AT_ONCE:
                    yield flush()
        yield flush()

    parts = docs.select(F.col("text").cast("string"), learned).mapInArrow(gather, "word string, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


def piece_scores(words: DataFrame, model: bytes) -> list[float]:
    """Natural log probability of each piece of the vocabulary, from how often the counted words use it.

    What the driver gathers has one number per piece. The end of a text is the
    vocabulary's end piece.
    """

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, used = _encoder(model), Counter()
        for batch in batches:
            for word, count in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for piece in encoder.encode_word(SPACE + word) if word else [encoder.end]:
                    used[piece] += count
        yield pa.record_batch([pa.array(list(used), pa.int32()), pa.array(list(used.values()), pa.int64())], names=["piece", "used"])

    rows = words.where("count > 0").select("word", "count").mapInArrow(use, "piece int, used long").groupBy("piece").agg(F.sum("used").alias("used")).collect()
    size = len(_encoder(model).pieces)
    used = {r.piece: r.used for r in rows}
    total = sum(used.values()) + UNSEEN * size
    return [math.log((used.get(i, 0) + UNSEEN) / total) for i in range(size)]


def _frequent(words: DataFrame) -> DataFrame:
    """Words counted at least so often that there are no more than FREQUENT_WORDS of them."""
    level = F.floor(F.log2("count") * 16).cast("int")
    levels = words.where("count > 0").groupBy(level.alias("level")).count().collect()  # 16 levels for each doubling
    total, least = 0, None
    for row in sorted(levels, reverse=True):
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["level"]
    return words.where(F.lit(False) if least is None else (F.col("count") > 0) & (level >= least))


def score_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the model's and a plain word model's log10 probability.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (those seen in
    training), train_tokens, base_score (add-one word frequencies), score (all
    segmentations). Documents in fold 2 of 7 are held out from training. A null text is an
    empty one; repeated rows are scored each, and train each. Without training texts every
    word is unknown.
    """
    checkpoint_root(docs.sparkSession)
    with open(model_path or default_model(), "rb") as file:
        model = file.read()
    held_out = F.coalesce(fold_of(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    counted = count_words(docs, ~held_out).checkpoint()
    scores = piece_scores(counted, model)
    train_tokens, distinct = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            found = [word_log_probability(w, encoder, scores) / math.log(10) if w else scores[encoder.end] / math.log(10) for w in batch.column(0).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.float64())], names=["word", "count", "weight"])

    words = counted.mapInArrow(weigh, "word string, count long, weight double").checkpoint()
    often = _frequent(words).toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        {w.as_py().encode(): (math.log10(n.as_py() + 1), x.as_py()) for w, n, x in zip(*often.columns, strict=True)}
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        names = ["doc_id", "text_hash", "word", "times", "texts", "tokens", "known", "base", "model"]
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                owner, word, times = [], [], []
                sums: tuple[list, ...] = ([], [], [], [])
                for i, text in enumerate(part.column(2)):
                    tokens = split_words(text.as_py())
                    tokens.append(END)
                    seen, base, score = 0, 0.0, 0.0
                    for w, n in Counter(tokens).items():
                        if hit := known.get(w):
                            seen, base, score = seen + n, base + n * hit[0], score + n * hit[1]
                        else:
                            owner.append(i)
                            word.append(w)
                            times.append(n)
                    for values, value in zip(sums, (len(tokens), seen, base, score), strict=True):
                        values.append(value)
                # a text's own row has a word with a space in it, which no text has: it joins with nothing, and spreads
                own = [f" {key} {i}".encode() for i, key in enumerate(part.column(0).to_pylist())]
                rest = pa.nulls(len(owner))
                owner = pa.array([*range(part.num_rows), *owner], pa.int32())
                fill = lambda values, kind: pa.concat_arrays([pa.array(values, kind), rest.cast(kind)])
                yield pa.record_batch(
                    [part.column(0).take(owner), part.column(1).take(owner), pa.array(own + word, pa.binary()).cast(pa.string()),
                     pa.array([0] * len(own) + times, pa.int64()), fill([1] * len(own), pa.int64()), fill(sums[0], pa.int64()),
                     fill(sums[1], pa.int64()), fill(sums[2], pa.float64()), fill(sums[3], pa.float64())],
                    names=names,
                )

    text = F.col("text").cast("string")
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text).mapInArrow(
        look_up, "doc_id long, text_hash long, word string, times long, texts long, tokens long, known long, base double, model double"
    )
    times = F.col("times")
    summed = parts.join(words, "word", "left").groupBy("doc_id", "text_hash").agg(
        F.sum("texts").alias("texts"),
        F.sum("tokens").alias("tokens"),
        F.sum(F.coalesce("known", F.when(F.col("count") > 0, times), F.lit(0))).alias("known"),
        F.sum(F.coalesce("base", times * F.log10(F.col("count") + 1), F.lit(0.0))).alias("base"),
        F.sum(F.coalesce("model", times * F.col("weight"), F.lit(0.0))).alias("model"),
    )
    each = lambda name: F.col(name) / F.col("texts")
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "texts"))).select(
        "doc_id",
        held_out.alias("held_out"),
        each("tokens").cast("long").alias("n_tokens"),
        each("known").cast("long").alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (each("base") - each("tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        each("model").alias("score"),
    )


def run_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
