"""Scores documents for quality with a kernel classifier over simple text statistics.

Random Fourier features turn the statistics into a space where a linear fit is a fit with
a Gaussian kernel. Partitions sum their parts of the normal equations, the driver solves
them with a ridge penalty, and isotonic regression on documents kept apart turns raw scores
into probabilities. Only the text is looked at.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

TRAINING_ROWS = 30_000  # labelled documents used for fitting, at most: those with the smallest hashes of their ids
FIT_PARTITIONS = 16  # each sends one sum of the normal equations to the driver
FEATURES = 384
WIDTH = 4.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3  # relative to the number of rows
KEEP_SCORE = 0.3
RANK_SHARE = 0.01  # of the raw score in the result, so that equal probabilities keep their order
SEED = 7

ODD_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?")
UPPER, DIGITS, STOPS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?"
SHORT_WORD = re.compile(rb"(?<!\S)\S{1,3}(?!\S)")


def text_statistics(text: str | None) -> list[float]:
    """What the classifier knows of a text: its length, and shares of signs, repeats and short words. Null counts as empty."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    size, count = max(1, len(raw)), max(1, len(words))
    of = lambda signs: (len(raw) - len(raw.translate(None, signs))) / size
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        np.log1p(len(raw)),
        np.log1p(len(words)),
        min(40.0, sum(map(len, words)) / count),
        *(np.sqrt(of(signs)) for signs in (ODD_SIGNS, UPPER, DIGITS, STOPS, b"|", b"!")),
        len(set(words)) / count,
        pairs / count,
        np.sqrt(repeats / count),
        len(set(lines)) / len(lines),
        len(SHORT_WORD.findall(raw)) / count,
        np.log1p(len(words) / len(lines)),
    ]


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Everything a score needs: a few hundred numbers per statistic, whatever the corpus."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray]  # raw scores and their calibrated probabilities

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.center, self.scale) @ self.weights

    def score(self, texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        raw = self.raw(np.array([text_statistics(t) for t in texts]))
        calibrated = np.interp(raw, *self.steps)
        return pd.Series(np.clip((1 - RANK_SHARE) * calibrated + RANK_SHARE * np.clip(raw, 0, 1), 0, 1))


def fourier_features(statistics: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Cosines of random projections; products of two rows approximate a Gaussian kernel. The last column is constant."""
    random = np.random.default_rng(SEED)
    directions = random.normal(0, 1 / WIDTH, (len(center), FEATURES))
    shifts = random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.sqrt(2 / FEATURES) * np.cos((statistics - center) / scale @ directions + shifts)
    return np.hstack([waves, np.ones((len(statistics), 1))])


def isotonic_steps(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising probabilities closest to the labels in order of the raw score, as points to interpolate between."""
    blocks: list[list[float]] = []  # label sum, rows, raw sum
    for i in np.argsort(raw, kind="stable"):
        blocks.append([label[i], 1, raw[i]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


def fold_of(doc_id: Column, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits on documents of ``docs`` that ``labels`` (doc_id, quality 0 or 1) marks.

    Fold 0 of 5 is never learned from; fold 4 only calibrates. At most TRAINING_ROWS
    labelled documents are used. Labels that are null, or of unknown documents, are ignored.
    Without any labelled document every score is 1: nothing speaks against a text.
    """
    checkpoint_root(docs.sparkSession)
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").where(fold_of(F.col("doc_id"), 5) != 0)
        .select("doc_id", F.col("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    statistics = F.pandas_udf(lambda texts: texts.map(text_statistics), "array<double>")
    sample = (
        docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
        .select((fold_of(F.col("doc_id"), 5) == 4).alias("apart"), "label", statistics("text").alias("x"))
        .repartition(FIT_PARTITIONS).checkpoint()
    )
    size = len(text_statistics(""))
    moments = sample.agg(*(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size))).first()
    if moments[0] is None:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), (np.zeros(1), np.ones(1)))
    center, scale = np.array(moments[:size]), np.maximum(np.array(moments[size:]), 1e-6)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = fourier_features(np.array(batch.column(1).to_pylist()), center, scale)
                total += z.T @ np.hstack([z, batch.column(0).to_numpy()[:, None]])
        yield pa.record_batch([pa.array([total.tobytes()])], names=["total"])

    parts = sample.where("not apart").select("label", "x").mapInArrow(sums, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    penalty = np.eye(FEATURES + 1) * (RIDGE * max(1.0, total[-1, -2]) / FEATURES)
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    model = QualityModel(center, scale, weights, (np.zeros(1), np.ones(1)))
    apart = sample.where("apart").select("label", "x").collect()
    if not apart:
        return dataclasses.replace(model, steps=(np.array([0.0, 1.0]), np.array([0.0, 1.0])))
    return dataclasses.replace(model, steps=isotonic_steps(model.raw(np.array([r.x for r in apart])), np.array([r.label for r in apart])))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1; a null text is scored as an empty one."""
    return docs.withColumn("quality_score", F.pandas_udf(model.score, "double")(F.col("text").cast("string")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the classifier rejects."""
    score = F.pandas_udf(fit_quality(docs, labels).score, "double")
    return docs.where(score(F.col("text").cast("string")) >= KEEP_SCORE)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its score, whether it is worth keeping, and whether it was held out from learning."""
    return score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels)).select(
        "doc_id",
        (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document, learning from the labels table."""
    return quality_report(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
