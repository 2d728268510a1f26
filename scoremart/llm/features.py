"""Hashed subword frequencies of texts, bounded training samples, and the split into learned and held-out rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.text import mix, text_chunks

BUCKETS = 4096
ROWS_AT_ONCE = 256

FOLD_CASE = np.arange(256, dtype=np.uint64)
FOLD_CASE[65:91] += np.uint64(32)
KEEP_CASE = np.arange(256, dtype=np.uint64)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def subword_frequencies(column: pa.Array, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Shares of the hashed three-byte subwords of each text, as one float32 matrix for every run of rows."""
    for at in range(0, len(column), ROWS_AT_ONCE):
        for first, end, data, offsets in text_chunks(column.slice(at, ROWS_AT_ONCE)):
            n = end - first
            codes = letters[data]
            grams = mix(codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:]) % np.uint64(BUCKETS) if len(data) > 2 else np.zeros(0, np.uint64)
            row = np.repeat(np.arange(n), np.diff(offsets))[: len(grams)]
            inside = np.arange(len(grams)) + 3 <= offsets[1:][row]
            counts = np.bincount((row * BUCKETS + grams.astype(np.int64))[inside], minlength=n * BUCKETS)
            counts = counts.reshape(n, BUCKETS).astype(np.float32)
            yield counts / np.maximum(1, counts.sum(axis=1, keepdims=True))


def training_sample(documents: DataFrame, labels: DataFrame, size: int, letters: np.ndarray) -> tuple[np.ndarray, list]:
    """Subword frequencies and labels of at most `size` labelled documents, the same ones for the same ids.

    labels has doc_id and label. Only the sample's bounded feature rows reach the driver, whatever the texts' lengths.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.astype(np.float16).tobytes() for part in subword_frequencies(batch.column(1), letters) for r in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "features"])

    chosen = labels.where(F.col("label").isNotNull() & ~held_out()).orderBy(F.xxhash64("doc_id"), "label").limit(size)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    rows = texts.join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = sorted(rows.mapInArrow(run, rows.select("label").schema.add("features", "binary")).collect(), key=lambda r: (r["features"], str(r["label"])))
    features = np.frombuffer(b"".join(r["features"] for r in found), np.float16).reshape(-1, BUCKETS)
    return features.astype(np.float32), [r["label"] for r in found]
