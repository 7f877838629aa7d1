"""Toxicity scores from a sparse logistic regression over hashed word features.

Features are single words, word pairs and pairs that skip one word, hashed to a fixed number
of coordinates; a text has each of its features once. The weights are learned by
FTRL-proximal descent: every coordinate has its own learning rate, and the L1 penalty leaves
only telling features with a weight, so the model that tasks receive is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlens.llm.text_arrays import (
    RunHasher,
    blank_table,
    lower_table,
    mix,
    runs,
    slices,
    text_bytes,
)

FEATURE_BITS = 20
# Punctuation around a word is not part of the feature.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass(frozen=True)
class FtrlSettings:
    """``sample_rows`` bounds the labelled texts used for fitting, so that one task can hold
    them; scoring always covers every text. Scores are stated for a corpus in which the share
    ``assumed_share`` is toxic, whatever the share among the labels."""

    sample_rows: int = 12_000
    passes: int = 5
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 12.0
    assumed_share: float = 0.25


class WordFeatures:
    """Feature coordinates of all texts of a batch slice, in one go."""

    def __init__(self) -> None:
        self._hash = RunHasher()
        self._lower = lower_table()
        self._inside = ~blank_table(SEPARATORS)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text number and coordinate of every feature occurrence."""
        data, offsets = text_bytes(texts)
        data = self._lower[data]
        starts, ends, owner = runs(self._inside[data], offsets)
        words = self._hash(data, starts, ends)
        found, owners = [words], [owner]
        for gap in (1, 2):
            if len(words) > gap:
                same = owner[:-gap] == owner[gap:]
                pairs = words[:-gap] * np.uint64(3 + 2 * gap) + words[gap:]
                found.append(mix(pairs[same]))
                owners.append(owner[:-gap][same])
        coordinates = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
        return np.concatenate(owners), coordinates.astype(np.int64)


def _distinct(owner: np.ndarray, coordinate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((owner << FEATURE_BITS) | coordinate)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = WordFeatures()
    for batch in batches:
        for part in slices(batch, "text"):
            owner, coordinate = _distinct(*features(part.column("text")))
            ends = np.cumsum(np.bincount(owner, minlength=part.num_rows))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(coordinate, pa.int32())
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("ordering"), part.column("label"), lists], ["ordering", "label", "features"]
            )


def ftrl_fit(rows: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings) -> tuple[np.ndarray, np.ndarray]:
    """Learn from feature lists; returns the coordinates with a weight and their weights.

    The last coordinate is the intercept, which carries no penalty.
    """
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    penalty = np.full(size, settings.l1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha)

    rows = [np.append(features, size - 1) for features in rows]
    for _ in range(settings.passes):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    w = weights(np.arange(size))
    if 0 < labels.mean() < 1:
        odds = settings.assumed_share / (1 - settings.assumed_share) * (1 - labels.mean()) / labels.mean()
        w[-1] += np.log(odds)
    kept = np.flatnonzero(w)
    return kept, w[kept]


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: FtrlSettings | None = None) -> np.ndarray:
    """Weights per coordinate, the intercept last, from texts by ``doc_id`` and their ``toxic`` labels.

    Null labels and texts are left out; of contradicting labels for one id, toxic holds. Without
    any labelled text all weights are zero. The sample takes the ids with the smallest hashes,
    so it does not depend on partitioning; only its bounded list of ids goes to all tasks.
    """
    settings = settings or FtrlSettings()
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    usable = docs.where("text is not null").select("doc_id").distinct().join(known, "doc_id")
    ordering = F.xxhash64("doc_id").alias("ordering")
    chosen = usable.select("doc_id", "label", ordering).orderBy("ordering", "doc_id").limit(settings.sample_rows)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "ordering", "label")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["ordering", "label"])
        at, w = ftrl_fit([np.asarray(x, np.int64) for x in group["features"]], group["label"].to_numpy(), settings)
        return pd.DataFrame({"coordinate": at, "weight": w})

    learned = (
        sample.mapInArrow(_featurise, "ordering long, label int, features array<int>")
        .groupBy()
        .applyInPandas(learn, "coordinate long, weight double")
        .toPandas()
    )
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[learned["coordinate"].to_numpy(np.int64)] = learned["weight"].to_numpy()
    return weights


class ToxicityScorer:
    """Scores texts with a model's non-zero weights."""

    def __init__(self, at: np.ndarray, values: np.ndarray, intercept: float) -> None:
        self._features = WordFeatures()
        self._table = np.zeros(1 << FEATURE_BITS)
        self._table[at] = values
        self._intercept = intercept

    def __call__(self, texts: pa.Array) -> np.ndarray:
        owner, coordinate = self._features(texts)
        telling = self._table[coordinate] != 0
        owner, coordinate = _distinct(owner[telling], coordinate[telling])
        total = self._intercept + np.bincount(owner, self._table[coordinate], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _shared_model(docs: DataFrame, weights: np.ndarray):
    at = np.flatnonzero(weights[:-1])
    return docs.sparkSession.sparkContext.broadcast((at, weights[at], float(weights[-1])))


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the base rate."""
    model = _shared_model(docs, weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(*model.value)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scorer(part.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    model = _shared_model(docs, weights)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(*model.value)
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(scorer(part.column("text")) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are never learned from: a third, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document of the folder.

    Labels are learned from two thirds of the labelled documents; ``held_out`` marks the rest.
    Null and empty texts, repeated ids and missing labels are allowed: every row is scored.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
