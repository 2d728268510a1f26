"""Text quality by a vote of the most similar labelled documents.

Labelled documents of a bounded sample become latent-semantic vectors: a truncated singular value decomposition of their
weighted subword frequencies. Every document gets its vector the same way, and its exact cosine products with all
labelled vectors, a block of documents at a time. Its nearest neighbours' labels are averaged with their similarity as
weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.llm.features import BUCKETS, KEEP_CASE, held_out, subword_frequencies, training_sample

SAMPLE = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8
THRESHOLD = 0.3


@dataclass
class QualityVoters:
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vectors_of(self, frequencies: np.ndarray) -> np.ndarray:
        found = np.sqrt(frequencies) @ self.projection
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def scores(self, frequencies: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest neighbours; the sample's share where nothing is similar."""
        if not len(self.labels):
            return np.full(len(frequencies), 0.5)
        near = self.vectors_of(frequencies) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 0) ** SHARPNESS
        total = weight.sum(axis=1)
        voted = (weight * self.labels[at]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-9, voted, self.labels.mean())


def fit(features: np.ndarray, labels: list[int], seed: int = 7) -> QualityVoters:
    """Weighs subwords by rarity and projects them on the sample's leading singular vectors."""
    if not len(labels):
        return QualityVoters(np.zeros((BUCKETS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    x = np.sqrt(features)
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    x = x * rarity
    base = np.random.default_rng(seed).normal(size=(BUCKETS, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        base = np.linalg.qr(x.T @ (x @ base))[0]
    leading = np.linalg.svd(x @ base, full_matrices=False)[2][:DIMENSIONS]
    voters = QualityVoters((rarity[:, None] * (base @ leading.T)).astype(np.float32), np.zeros(0), np.array(labels, float))
    voters.vectors = voters.vectors_of(features)
    return voters


def learn_quality(documents: DataFrame, labels: DataFrame, size: int = SAMPLE) -> QualityVoters:
    """Fits on at most `size` labelled documents (labels: doc_id, quality) that are not held out."""
    return fit(*training_sample(documents, labels.select("doc_id", F.col("quality").alias("label")), size, KEEP_CASE))


def score_quality(documents: DataFrame, voters: QualityVoters, threshold: float = THRESHOLD) -> DataFrame:
    """Scores each text of documents (doc_id, text): doc_id, held_out, score from 0 to 1, predicted 0 or 1.

    A NULL or very short text resembles nothing and gets the average label of the sample. Every row gives one row.
    """
    fitted = documents.sparkSession.sparkContext.broadcast(voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [fitted.value.scores(x) for x in subword_frequencies(batch.column(1), KEEP_CASE)]
            scores = np.clip(np.concatenate([*parts, np.zeros(0)]), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return rows.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
