"""Benchmark decontamination: passages of documents that repeat a benchmark item.

Texts are compared as words of letters and digits, so case and punctuation do not matter. A window of a document that
is as long as an item matches it when the weighted Jaccard similarity of their five-word shingles, weighted by their
number of occurrences, is at least 0.75.

1. A window can only match where it shares a shingle with an item. Each shared shingle places windows, aligned with
   the items that hold it.
2. Every window gets a 64-bit SimHash. Fingerprints are cut into RADIUS + 1 blocks; two that differ in at most RADIUS
   bits agree in at least one block, so the lookup by item length, block and value finds all of them. A similarity of
   0.75 changes 11 bits on average, with a deviation of 3.
3. The items found are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.llm.text import NON_WORD, SHINGLE_WORDS, shingle_hashes, span_hashes, text_chunks, word_spans

SIMILAR_PERCENT = 75
RADIUS = 24
ITEMS_AT_ONCE = 20_000
WINDOWS_AT_ONCE = 4096

_HITS = "doc_id long, item_id long, first_word int, n_words int, similarity double"
_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)


def _ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the given ranges, and the number of the range that each comes from."""
    sizes = np.maximum(ends - begins, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[row], row


def simhash(shingles: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of runs of shingles: the majority of each bit, repeated shingles counting each time."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    at, row = _ranges(begins, ends)
    first = np.cumsum(ends - begins) - (ends - begins)
    return np.packbits(np.add.reduceat(bits[at], first) > 0, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Shingles, fingerprints and block lookup of a block of benchmark items of at least five words."""

    def __init__(self, ids: list[int], texts: list[str]):
        shingles, sizes = [], []
        for _, _, data, offsets in text_chunks(pa.array(texts, pa.string())):
            starts, ends, firsts = word_spans(data, offsets, NON_WORD)
            made, begins = shingle_hashes(span_hashes(data, starts, ends), firsts)
            long = np.diff(firsts) >= SHINGLE_WORDS
            shingles.append(made[np.repeat(long, np.diff(begins))])
            sizes.append(np.where(long, np.diff(begins), 0))
        sizes = np.concatenate([*sizes, np.zeros(0, np.int64)])
        self.ids, self.sizes = np.array(ids, np.int64)[sizes > 0], sizes[sizes > 0]
        self.shingles = np.concatenate([*shingles, np.zeros(0, np.uint64)])
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        if not len(self.ids):
            return
        order = np.argsort(self.shingles, kind="stable")
        self.sorted = self.shingles[order]
        row = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.size_of, self.offset_of = self.sizes[row][order], (np.arange(len(row)) - self.begins[row])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.shingles & np.uint64(len(self.maybe) - 1)] = True
        self.prints = simhash(self.shingles, self.begins[:-1], self.begins[1:])
        keys = self.block_keys(self.prints, self.sizes).ravel()
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], order // (RADIUS + 1)

    @staticmethod
    def block_keys(prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One key for each block of each fingerprint, made of item length, block number and block value."""
        blocks = [(prints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1) for a, b in zip(_CUTS[:-1], _CUTS[1:], strict=True)]
        number = np.arange(RADIUS + 1, dtype=np.uint64)
        return (sizes.astype(np.uint64)[:, None] << np.uint64(16)) | (number << np.uint64(8)) | np.stack(blocks, axis=1)

    def windows(self, shingles: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First shingle and number of shingles of every window that an item's shingle places."""
        hits = np.flatnonzero(self.maybe[shingles & np.uint64(len(self.maybe) - 1)])
        low, high = (np.searchsorted(self.sorted, shingles[hits], side) for side in ("left", "right"))
        at, row = _ranges(low, high)
        hits = hits[row]
        doc = np.searchsorted(begins, hits, "right") - 1
        first = np.maximum(hits - self.offset_of[at], begins[doc])
        size = np.minimum(self.size_of[at], begins[doc + 1] - first)
        found = np.unique(np.stack([first, size, self.size_of[at]], axis=1), axis=0)
        return found[found[:, 1] * 100 >= SIMILAR_PERCENT * found[:, 2]].T

    def matches(self, shingles: np.ndarray, first: np.ndarray, size: np.ndarray, item_size: np.ndarray):
        """Windows and items of that length whose fingerprints lie within the radius and that are similar."""
        prints = simhash(shingles, first, first + size)
        keys = self.block_keys(prints, item_size)
        low, high = (np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right"))
        at, row = _ranges(low, high)
        pairs = np.unique(row // (RADIUS + 1) * len(self.ids) + self.items[at])
        window, item = np.divmod(pairs, len(self.ids))
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        for w, i in zip(window[near], item[near], strict=True):
            values, counts = np.unique(shingles[first[w] : first[w] + size[w]], return_counts=True)
            own, times = np.unique(self.shingles[self.begins[i] : self.begins[i + 1]], return_counts=True)
            _, x, y = np.intersect1d(values, own, assume_unique=True, return_indices=True)
            both = int(np.minimum(counts[x], times[y]).sum())
            either = int(counts.sum() + times.sum()) - both
            if 100 * both >= SIMILAR_PERCENT * either:
                yield int(w), int(i), both / either


def _search(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            ids, best = batch.column(0).to_pylist(), {}
            for row, _, data, offsets in text_chunks(batch.column(1)):
                starts, ends, firsts = word_spans(data, offsets, NON_WORD)
                shingles, begins = shingle_hashes(span_hashes(data, starts, ends), firsts)
                first, size, item_size = items.windows(shingles, begins)
                for part in range(0, len(first), WINDOWS_AT_ONCE):
                    some = slice(part, part + WINDOWS_AT_ONCE)
                    for w, i, similarity in items.matches(shingles, first[some], size[some], item_size[some]):
                        at = int(first[part + w])
                        doc = int(np.searchsorted(begins, at, "right")) - 1
                        hit = (similarity, -(at - int(begins[doc])), int(size[part + w]))
                        key = (ids[row + doc], int(items.ids[i]))
                        best[key] = max(best.get(key, hit), hit)
            rows = [(d, i, -at, n + SHINGLE_WORDS - 1, s) for (d, i), (s, at, n) in best.items()]
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "first_word", "n_words", "similarity"), r, strict=True)) for r in rows], _SCHEMA)

    return run


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("similarity", pa.float64())])


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Finds benchmark items (item_id, text) inside documents (doc_id, text).

    Returns one row for each document and item found in it: doc_id, item_id, first_word and n_words of the most similar
    window, counted in words, and its similarity. Items of fewer than five words, and rows without an id or text, match
    nothing. Repeated document rows give repeated results. The benchmark is searched in blocks of ITEMS_AT_ONCE
    items, each broadcast to one scan of the documents.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    found, block = spark.createDataFrame([], _HITS), []

    def search(found: DataFrame, block: list) -> DataFrame:
        index = ItemIndex([r[0] for r in block], [r[1] for r in block])
        return found.union(documents.mapInArrow(_search(spark.sparkContext.broadcast(index)), _HITS)) if len(index.ids) else found

    for item in items.orderBy("item_id", "text").toLocalIterator():
        block.append(item)
        if len(block) == ITEMS_AT_ONCE:
            found, block = search(found, block), []
    return search(found, block)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Removes the documents that hold a benchmark item; all others keep all their columns."""
    return documents.join(benchmark_passages(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
