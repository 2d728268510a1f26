"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed three-byte subwords. Embeddings and softmax are trained by
stochastic gradient descent on a bounded sample. A part of the sample that is kept from training sets the
temperature of the probabilities and the confidence below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.llm.features import BUCKETS, FOLD_CASE, held_out, subword_frequencies, training_sample

SAMPLE = 4000
DIMENSIONS = 16
EPOCHS = 40
BATCH = 32
REJECTED_SHARE = 0.001
UNDETERMINED = "und"


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # embeddings times softmax weights: the scores of each subword
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, frequencies: np.ndarray) -> np.ndarray:
        return _softmax(frequencies @ self.weights / self.temperature)


def train(features: np.ndarray, labels: list[str], seed: int = 7) -> LanguageModel:
    """Trains on four fifths of the rows and calibrates on the rest."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels) if labels else np.zeros(0, int)
    order = random.permutation(len(y))
    rest, kept = order[: len(order) // 5], order[len(order) // 5 :]
    scale = np.float32(np.sqrt(BUCKETS))
    x = features * scale
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.1, (DIMENSIONS, max(1, len(languages)))).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(0.5 * (1 - epoch / EPOCHS))
        for some in np.array_split(random.permutation(kept), max(1, len(kept) // BATCH)):
            if not len(some):
                continue
            mean = x[some] @ embeddings
            error = _softmax(mean @ softmax)
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            step = x[some].T @ (error @ softmax.T)
            softmax -= rate * (mean.T @ error)
            embeddings -= rate * step
    model = LanguageModel(languages, embeddings @ softmax * scale)
    if len(rest):
        scores = features[rest] @ model.weights

        def loss(t: float) -> float:
            return -np.log(_softmax(scores / t)[np.arange(len(rest)), y[rest]] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        best = model.probabilities(features[rest]).max(axis=1)
        model.least = float(np.quantile(best, REJECTED_SHARE)) / 2 + 0.5 / len(languages)
    return model


def learn_languages(documents: DataFrame, size: int = SAMPLE) -> LanguageModel:
    """Trains on at most `size` of the documents (doc_id, text, lang) that are not held out and have a language."""
    return train(*training_sample(documents, documents.select("doc_id", F.col("lang").alias("label")), size, FOLD_CASE))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicts the language of each text of documents (doc_id, text).

    Returns doc_id, held_out, lang_pred, score (the calibrated probability), and rejected, whether the score is too low to
    trust. A text that is NULL or has no letter is `und` with score 0 and rejected. Every input row gives one row.
    """
    trained = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained.value
        for batch in batches:
            parts = [model.probabilities(x) for x in subword_frequencies(batch.column(2), FOLD_CASE)] if model.languages else []
            found = np.concatenate(parts) if parts else np.ones((batch.num_rows, 1))
            names = np.array(model.languages or [UNDETERMINED], object)[found.argmax(axis=1)]
            columns = [batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(found.max(axis=1).astype(float))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "has_letter", "lang_pred", "score"])

    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), text.alias("text"))
    rows = rows.mapInArrow(run, "doc_id long, has_letter boolean, lang_pred string, score double")
    known = F.col("has_letter") & (F.col("lang_pred") != UNDETERMINED)
    return rows.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (~known | (F.col("score") < model.least)).alias("rejected"),
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Removes the documents whose language is rejected; all others keep all their columns. Rows without an id stay."""
    return documents.join(identify_languages(documents, model).where("rejected").select("doc_id").distinct(), "doc_id", "left_anti")
