"""N-gram Jaccard join: documents linked by the similarity of their word-shingle sets.

Two documents link when their sets of distinct five-word shingles have a Jaccard similarity of at
least 0.75. Documents with equal sets form one class, and only a class's smallest id is compared.

1. Candidate cells. Each set gets MIN_HASHES independent minimum hashes. Two sets with similarity s
   share none of them with probability (1 - s) ** MIN_HASHES, at most 6e-8 for a linked pair. Sets with
   an equal minimum hash share a cell; cells with the same members are kept once.
2. Signature trees. Each cell builds a tree whose nodes hold the OR of their sets' token bitmaps and
   their range of sizes. A traversal of node pairs drops those whose largest possible overlap is too
   small, or whose sets are linked already. The pairs that remain are compared exactly.
3. Large cells are cut into blocks. Every block first meets the cell's first block. After that only
   documents outside the cell's largest component still have to meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoremart.llm.groups import connected_components, rows_that_may_match, sorted_groups
from scoremart.llm.text import mix, row_sums, shingle_sets

MIN_HASHES = 12
SIMILAR_PERCENT = 75
BLOCK_DOCUMENTS = 2000
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 16

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
_SEEDS = mix(np.arange(1, 257, dtype=np.uint64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, values, begins in shingle_sets(batch.column(1)):
            sizes = np.diff(begins)
            filled = np.flatnonzero(sizes)
            keys = np.zeros((len(sizes), MIN_HASHES), np.uint64)
            for i in range(MIN_HASHES if len(filled) else 0):
                keys[filled, i] = np.minimum.reduceat(mix(values ^ _SEEDS[i]), begins[:-1][filled])
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, MIN_HASHES, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, end - first),
                    pa.array(sizes),
                    pa.array(row_sums(values, begins).view(np.int64)),
                    pa.array(row_sums(mix(values), begins).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys"],
            )


class SignatureTree:
    """Token bitmaps and sizes of sorted sets, combined upwards by OR and range."""

    def __init__(self, values: np.ndarray, begins: np.ndarray):
        sizes = np.diff(begins)
        words = 1 << int(np.clip(np.ceil(np.log2(max(1.0, np.median(sizes)) / 32)), 2, 7))
        bits = np.zeros((len(sizes), words * 64), bool)
        bits[np.repeat(np.arange(len(sizes)), sizes), values % np.uint64(words * 64)] = True
        bits = np.packbits(bits, axis=1).view(np.uint64)
        filled = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, sizes - filled)]
        while len(self.levels[-1][0]) > FAN_OUT:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), FAN_OUT)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at))
            )

    def may_link(self, level: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether some set below x and some set below y could be similar enough.

        Two sets share at most as many tokens as they have common bits, plus the tokens that the
        smaller surplus of tokens over bits may hide behind one bit.
        """
        bits, low, high, spare = self.levels[level]
        most = np.bitwise_count(bits[x] & bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(spare[x], spare[y])
        most = np.minimum(most, np.minimum(high[x], high[y]))
        return (100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (low[x] + low[y])

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of leaves that survive at every level, in portions of bounded size."""
        top = len(self.levels) - 1
        x, y = np.triu_indices(len(self.levels[top][0]))
        stack = [(top, x, y)]
        while stack:
            level, x, y = stack.pop()
            if len(x) > PAIRS_AT_ONCE:
                stack += [(level, x[PAIRS_AT_ONCE:], y[PAIRS_AT_ONCE:])]
                x, y = x[:PAIRS_AT_ONCE], y[:PAIRS_AT_ONCE]
            if level == 0:
                x, y = x[x < y], y[x < y]
            keep = self.may_link(level, x, y)
            x, y = x[keep], y[keep]
            if not len(x):
                continue
            if level == 0:
                yield x, y
                continue
            below = len(self.levels[level - 1][0])
            step = np.arange(FAN_OUT)
            for part in range(0, len(x), PAIRS_AT_ONCE // FAN_OUT**2):
                some = slice(part, part + PAIRS_AT_ONCE // FAN_OUT**2)
                a = np.repeat((x[some, None] * FAN_OUT + step), FAN_OUT, axis=1).ravel()
                b = np.tile(y[some, None] * FAN_OUT + step, (1, FAN_OUT)).ravel()
                fits = (a < below) & (b < below) & (a <= b)
                stack.append((level - 1, a[fits], b[fits]))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Exact test of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < SIMILAR_PERCENT * len(b):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = int(np.count_nonzero(b[at] == a))
    return 100 * both >= SIMILAR_PERCENT * (len(a) + len(b) - both)


def link_sets(values: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Component of each set within one cell, starting from the components known before."""
    sets = [values[begins[i] : begins[i + 1]] for i in range(len(begins) - 1)]
    if len(sets) == 2:
        return np.array([labels[0]] * 2) if labels[0] == labels[1] or similar(*sets) else labels
    order = np.lexsort(([s[0] if len(s) else 0 for s in sets], np.diff(begins)))
    sizes = np.diff(begins)[order]
    tree = SignatureTree(np.concatenate([sets[i] for i in order]), np.concatenate([[0], np.cumsum(sizes)]))
    sets, known = [sets[i] for i in order], labels[order]
    for x, y in tree.pairs():
        while len(x):
            apart = known[x] != known[y]
            x, y = x[apart], y[apart]
            tried = np.unique(y, return_index=True)[1]
            for i in tried:
                a, b = known[x[i]], known[y[i]]
                if a != b and similar(sets[x[i]], sets[y[i]]):
                    known[known == max(a, b)] = min(a, b)
            x, y = np.delete(x, tried), np.delete(y, tried)
    out = np.empty_like(labels)
    out[order] = known
    return out


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each cell's members; returns (a, b) for each member that ends under another label."""
    for cell in sorted_groups(batches, "cell"):
        labels = cell["label"].to_numpy()
        parts, sizes = [], []
        for _, _, values, begins in shingle_sets(cell["text"].combine_chunks()):
            parts.append(values)
            sizes.append(np.diff(begins))
        begins = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        found = link_sets(np.concatenate(parts), begins, labels.copy())
        moved = found != labels
        yield pa.RecordBatch.from_arrays([pa.array(found[moved]), pa.array(labels[moved])], ["a", "b"])


def _links(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Compares the members (cell, doc_id, label) of each cell by their texts."""
    documents = rows_that_may_match(documents, "doc_id", members.select("doc_id").distinct())
    rows = members.join(documents, "doc_id").select("cell", "doc_id", "label", "text")
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(_link_cells, "a long, b long")


def _block(column: str, blocks: str):
    return F.expr(f"pmod(xxhash64({column}, 7), {blocks})")


def ngram_components(documents: DataFrame) -> DataFrame:
    """Groups documents (doc_id, text) by shingle similarity.

    Returns (doc_id, n_shingles, component_id), one row per input row with a doc_id; component_id is the
    smallest doc_id reachable by links. Words are runs of characters other than white space, with A-Z
    in lower case. A text of fewer than five words has its whole sequence as one shingle; a NULL or blank
    text has none and links with nothing. A repeated doc_id gives repeated rows. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    sketch = documents.mapInArrow(_sketch, _SKETCH).checkpoint()
    classes = (
        sketch.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"))
    )
    posted = classes.select("rep", F.posexplode("keys").alias("i", "key"))
    # Two independent sums tell whether cells have the same members; one alone may agree by chance in a large corpus.
    sums = [F.sum(F.xxhash64("rep", F.lit(seed)) % (1 << 40)).alias(f"who{seed}") for seed in (1, 2)]
    cells = posted.groupBy("i", "key").agg(F.count("*").alias("n"), *sums).where("n > 1")
    cells = cells.groupBy("n", "who1", "who2").agg(F.min(F.struct("i", "key")).alias("at")).select("at.*", "n")
    members = (
        posted.join(cells, ["i", "key"])
        .select(F.xxhash64("i", "key").alias("home"), F.col("rep").alias("doc_id"), F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))
        .checkpoint()
    )
    own = members.withColumn("block", _block("doc_id", "blocks"))
    own = own.withColumn("block", F.when(F.col("block") > 0, F.array("block")).otherwise(F.expr("sequence(least(1, blocks - 1), blocks - 1)")))
    own = own.withColumn("block", F.explode("block"))
    first = own.select(F.xxhash64("home", "block").alias("cell"), "doc_id", F.col("doc_id").alias("label"))
    links = _links(first, documents).checkpoint()
    groups = connected_components(links).checkpoint()

    large = members.where("blocks > 1").join(groups, F.col("doc_id") == F.col("node"), "left")
    large = large.select("home", "blocks", "doc_id", F.coalesce("component", "doc_id").alias("label")).checkpoint()
    if not large.isEmpty():
        main = large.groupBy("home", "label").count().groupBy("home").agg(F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("all"))
        large = large.join(main, "home").withColumn("rest", F.ceil((F.col("all") - F.col("main.count")) / BLOCK_DOCUMENTS)).where("rest > 0")
        outside = F.col("label") != F.col("main.label")
        rows = large.where(outside).select("*", _block("doc_id", "rest").alias("s"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
        rows = rows.unionByName(
            large.select("*", F.explode(F.expr("sequence(0, rest - 1)")).alias("s"), _block("doc_id", "blocks").alias("block"))
        )
        rows = rows.select(F.xxhash64("home", "s", "block").alias("cell"), "doc_id", "label").distinct()
        groups = connected_components(links.union(_links(rows, documents)))

    reps = classes.select("set_a", "set_b", "n_shingles", "rep").join(groups, F.col("rep") == F.col("node"), "left")
    reps = reps.select("set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    found = sketch.join(reps, ["set_a", "set_b", "n_shingles"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(documents: DataFrame) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Documents without words, or without an id, all stay. All columns are returned unchanged.
    """
    others = ngram_components(documents).where("component_id <> doc_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti")
