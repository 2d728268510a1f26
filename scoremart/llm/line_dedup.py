"""Near-duplicate line removal by an exact set-similarity join.

A line's tokens are its distinct five-word shingles; a shorter line has its whole sequence of words as its only token. A line goes when an earlier line of the corpus, in
order of doc_id and line number, has a Jaccard similarity of at least 0.75 to it.

1. Tokens are counted in a table of hashed counters of fixed size, and each line's tokens are put in order of
   rarity. Similar lines must share one of the rarest quarter of their tokens (prefix filter).
2. Only tokens that several lines post are kept, and of equal lines only the first. Their lines meet under length, positional and parity
   filters: first each line with the earliest holder of the token, then the lines still standing with all others. Without the parity filter
   most pairs would be chance meetings of lines that share one token, whose number grows with the square of the corpus.
3. The pairs left over are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremart.llm.groups import bit_table, may_hold, split_by_match, written
from scoremart.llm.text import distinct_sets, mix, row_sums, shingle_hashes, span_hashes, text_chunks, word_spans

SIMILAR_PERCENT = 75
# Sets of fewer tokens are similar to equal sets only.
LEAST_COMPARED = 3
COUNTERS = 1 << 18
COUNTER_SLICES = 64
POSTINGS_AT_ONCE = 1 << 17
BYTES_AT_ONCE = 1 << 18

_POSTING = np.dtype([("key", "<u8"), ("doc_id", "<i8"), ("line", "<i4"), ("n", "<i4"), ("pos", "<i4"), ("odd0", "<u8"), ("odd1", "<u8")])
_REPEAT, _REPEATED_LINE = -1, -2


def _line_shingles(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles of each line that has words: values, line begins, line numbers, document ids."""
    ids = batch.column(0).to_numpy()
    for first, end, data, offsets in text_chunks(batch.column(1), BYTES_AT_ONCE):
        breaks = np.flatnonzero(data == 0x0A) + 1
        edges = np.sort(np.concatenate([offsets, breaks]), kind="stable")
        starts, ends, firsts = word_spans(data, edges)
        hashes = span_hashes(data, starts, ends)
        owner = np.searchsorted(offsets, edges[:-1], "right") - 1
        owner[edges[:-1] == len(data)] = end - first - 1
        number = np.searchsorted(breaks, edges[:-1], "right") - np.searchsorted(breaks, offsets[:-1], "right")[owner]
        keep = np.diff(firsts) > 0
        values, begins = shingle_hashes(hashes, firsts)
        sizes = np.diff(begins)
        values = values[np.repeat(keep, sizes)]
        yield values, np.concatenate([[0], np.cumsum(sizes[keep])]), number[keep], ids[first:end][owner[keep]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for values, *_ in _line_shingles(batch):
            counts += np.bincount(values & np.uint64(COUNTERS - 1), minlength=COUNTERS)
    slices = np.split(counts, COUNTER_SLICES)
    yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_SLICES), pa.int32()), pa.array([s.tobytes() for s in slices])], ["slice", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[at] = total.get(at, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slice", "counts"])


def token_rarity(documents: DataFrame) -> np.ndarray:
    """Rank of each hashed counter, 0 for tokens no commoner than the average counter, then by doublings.

    The table has COUNTERS entries whatever the corpus; counts cover all lines.
    """
    rows = documents.mapInArrow(_count, "slice int, counts binary").repartition("slice").mapInArrow(_add_up, "slice int, counts binary").collect()
    if not rows:
        return np.zeros(COUNTERS, np.uint8)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)])
    return np.log2(np.maximum(1, counts / max(1.0, counts.mean()))).astype(np.uint8)


def _by_rarity(values: np.ndarray, begins: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Puts each line's tokens in order of rarity, ties by their hash; values must be sorted by hash."""
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    return values[np.argsort(row * 64 + rarity[values & np.uint64(COUNTERS - 1)], kind="stable")]


def parities(values: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Twice 64 bits for each set, none of them empty: whether the number of its tokens that fall on the bit is odd.

    Two sets differ in at least as many tokens as their parities do in bits.
    """
    bits, half = np.uint64(1) << (values >> np.uint64(58)), values >> np.uint64(57) & np.uint64(1)
    return [np.bitwise_xor.reduceat(bits * (half == i), begins[:-1]) for i in (0, 1)]


def _post(rarity, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Posts each distinct line under its rarest tokens, if it can match others than its equals, and each line under its whole set."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        whole = np.flatnonzero(rows["pos"] == _REPEAT)
        seen = rows["key"][whole]
        order = np.lexsort((rows["line"][whole], rows["doc_id"][whole], seen))
        again = whole[order[1:][seen[order[1:]] == seen[order[:-1]]]]
        rows["pos"][again] = _REPEATED_LINE
        part = (rows["key"] >> np.uint64(20)) % np.uint64(parts)
        part[again] = np.arange(len(again)) % parts
        rows, part = rows[order := np.argsort(part, kind="stable")], part[order]
        at = np.searchsorted(part, np.arange(parts + 1))
        full = np.flatnonzero(np.diff(at))
        blobs = [b"".join(rows[name][at[p] : at[p + 1]].tobytes() for name in _POSTING.names) for p in full]
        return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(blobs, pa.binary())], ["part", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            for values, begins, lines, ids in _line_shingles(batch):
                if not len(lines):
                    continue
                values, begins = distinct_sets(values, begins)
                sizes = np.diff(begins)
                whole = np.zeros(len(sizes), _POSTING)
                whole["key"] = mix(row_sums(values, begins) + sizes.astype(np.uint64))
                whole["doc_id"], whole["line"], whole["n"], whole["pos"] = ids, lines, sizes, _REPEAT
                order = np.lexsort((lines, ids, whole["key"]))
                once = np.ones(len(sizes), bool)
                once[order[1:]] = whole["key"][order[1:]] != whole["key"][order[:-1]]
                odd = parities(values, begins)
                values = _by_rarity(values, begins, rarity.value)
                row = np.repeat(np.arange(len(sizes)), sizes)
                pos = np.arange(len(values)) - begins[:-1][row]
                prefix = sizes - (SIMILAR_PERCENT * sizes + 99) // 100 + 1
                chosen = (pos < prefix[row]) & (once & (sizes >= LEAST_COMPARED))[row]
                posted = np.zeros(int(chosen.sum()), _POSTING)
                posted["key"], posted["pos"] = values[chosen], pos[chosen]
                posted["odd0"], posted["odd1"] = (bits[row[chosen]] for bits in odd)
                for name in ("doc_id", "line", "n"):
                    posted[name] = whole[name][row[chosen]]
                held += [whole, posted]
                n_held += len(whole) + len(posted)
                if n_held >= POSTINGS_AT_ONCE:
                    yield packed(held)
                    held, n_held = [], 0
        if held:
            yield packed(held)

    return run


def _rows(blob: pa.BinaryScalar) -> np.ndarray:
    """The postings of one portion, whose columns lie one after the other."""
    data = np.frombuffer(blob.as_buffer(), np.uint8)
    rows, at = np.empty(len(data) // _POSTING.itemsize, _POSTING), 0
    for name in _POSTING.names:
        end = at + len(rows) * _POSTING[name].itemsize
        rows[name], at = data[at:end].view(_POSTING[name]), end
    return rows


def _held_by_several(keys: np.ndarray) -> np.ndarray:
    """Where the keys lie that occur more than once, in the order of the keys."""
    order = np.argsort(keys)
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]], [True]])
    return order[~(new[1:] & new[:-1])]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the postings of tokens that several lines post, and the lines whose whole set came before.

    A worker keeps the memory that it once needed through all later stages, so no more copies of a part are made than needed.
    """
    parts: dict[int, list[np.ndarray]] = {}
    batch = None
    for batch in batches:
        for part, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            parts.setdefault(part, []).append(_rows(blob))
    del batch
    for part in list(parts):
        rows = np.concatenate(parts.pop(part))
        done = rows[rows["pos"] == _REPEATED_LINE]
        whole = rows[rows["pos"] == _REPEAT]
        whole = whole[np.lexsort((whole["line"], whole["doc_id"], whole["key"]))]
        whole = whole[1:][whole["key"][1:] == whole["key"][:-1]]
        posted = np.flatnonzero(rows["pos"] >= 0)
        rows = rows[posted[_held_by_several(rows["key"][posted])]] if len(posted) else rows[:0]
        kept = (some[at : at + POSTINGS_AT_ONCE] for some in (done, whole, rows) for at in range(0, len(some), POSTINGS_AT_ONCE))
        for some in kept:
            yield pa.RecordBatch.from_arrays([pa.array(some[n].view("<i8") if _POSTING[n] == "<u8" else some[n]) for n in _POSTING.names], list(_POSTING.names))


def _line_id(name: str):
    return F.struct(F.col(f"{name}.doc_id"), F.col(f"{name}.line"))


def _candidates(pairs: DataFrame) -> DataFrame:
    """Length, positional and parity filters over pairs of postings u (earlier) and v of one token."""
    rest = "1 + least(u.n - u.pos, v.n - v.pos) - 1"
    pairs = pairs.where(f"100 * least(u.n, v.n) >= {SIMILAR_PERCENT} * greatest(u.n, v.n)")
    pairs = pairs.where(f"{100 + SIMILAR_PERCENT} * ({rest}) >= {SIMILAR_PERCENT} * (u.n + v.n)")
    pairs = pairs.where(f"{100 - SIMILAR_PERCENT} * (u.n + v.n) >= {100 + SIMILAR_PERCENT} * (bit_count(u.odd0 ^ v.odd0) + bit_count(u.odd1 ^ v.odd1))")
    return pairs.select(_line_id("u").alias("u"), _line_id("v").alias("v")).distinct()


def _sets_of(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, ~batch.column(0).to_numpy())))
            for values, begins, lines, ids in _line_shingles(batch):
                keep = may_hold(wanted.value, ids ^ (lines.astype(np.int64) << 40))
                values, begins = distinct_sets(values[np.repeat(keep, np.diff(begins))], np.concatenate([[0], np.cumsum(np.diff(begins)[keep])]))
                sets = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(lines[keep].astype(np.int32)), sets], ["doc_id", "line", "tokens"])

    return run


def _verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Lines v of the candidate pairs (u, v) that are similar enough to their u, compared exactly.

    A bit table of fixed size tells the scan which documents and lines may be wanted, so that only their texts are
    hashed and only their tokens move.
    """
    lines = pairs.select(F.explode(F.array("u", "v")).alias("id")).select("id.*")
    keys = F.array(F.col("doc_id").bitwiseXOR(F.shiftleft(F.col("line").cast("long"), 40)), F.bitwise_not("doc_id"))
    table = bit_table(lines.select(F.explode(keys)))
    wanted = documents.sparkSession.sparkContext.broadcast(table)
    sets = documents.mapInArrow(_sets_of(wanted), "doc_id long, line int, tokens array<long>")
    sets = sets.select(F.struct("doc_id", "line").alias("id"), "tokens")
    both = pairs.join(sets.toDF("u", "a"), "u").join(sets.toDF("v", "b"), "v")
    common = F.size(F.array_intersect("a", "b"))
    return both.where(100 * common >= SIMILAR_PERCENT * (F.size("a") + F.size("b") - common)).select("v").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines (doc_id, line) that an earlier line of the corpus matches; lines count from 0."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    rarity = spark.sparkContext.broadcast(token_rarity(documents))
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    posted = documents.mapInArrow(_post(rarity, parts), "part int, rows binary").repartition("part")
    posted = written(posted.mapInArrow(_shared, "key long, doc_id long, line int, n int, pos int, odd0 long, odd1 long"))

    # The first of several equal lines posts the same tokens, so its copies need no comparison.
    copies = posted.where("pos < 0").select("doc_id", "line").distinct()
    posts = written(posted.where("pos >= 0").join(copies, ["doc_id", "line"], "left_anti"))
    earliest = posts.groupBy("key").agg(F.min(F.struct("doc_id", "line", "n", "pos", "odd0", "odd1")).alias("u"))
    rows = posts.select("key", F.struct("doc_id", "line", "n", "pos", "odd0", "odd1").alias("v"))
    later = (F.col("u.doc_id") < F.col("v.doc_id")) | ((F.col("u.doc_id") == F.col("v.doc_id")) & (F.col("u.line") < F.col("v.line")))
    pairs = _candidates(rows.join(earliest, "key").where(later))
    pairs = written(pairs)
    gone = written(copies.union(_verified(pairs, documents).select("v.*")).distinct())

    standing = rows.join(gone.select(F.struct("doc_id", "line").alias("gone")), F.col("gone") == F.struct("v.doc_id", "v.line"), "left_anti")
    others = written(_candidates(standing.join(rows.withColumnRenamed("v", "u"), "key").where(later)).join(pairs, ["u", "v"], "left_anti"))
    return gone.union(_verified(others, documents).select("v.*")).distinct()


def _without(text: str, gone: str) -> Column:
    """The text column without the lines whose numbers the array column gone holds."""
    parts = F.split(text, "\n", -1)
    numbers = F.sequence(F.lit(0), F.size(parts) - 1)
    # An array of one struct, so that the text is split once and not for each line.
    once = F.array(F.struct(parts.alias("parts"), F.array_except(numbers, gone).alias("kept")))
    left = F.transform(once, lambda x: F.array_join(F.transform(x["kept"], lambda i: F.get(x["parts"], i)), "\n"))
    return F.when(F.col(gone).isNull(), F.col(text)).otherwise(left[0])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Removes every line that an earlier line matches from the texts of documents (doc_id, text).

    Returns all rows and columns with the text that is left, and n_removed, the number of lines removed. Lines are
    separated by newline characters. A line of fewer than five words goes if an earlier line has the same words. Lines without
    words stay. NULL texts stay NULL. A document all of whose lines went has an empty text. If an id repeats, its
    rows are taken as one document and lose the same line numbers. Rows without an id stay as they are.
    """
    gone = repeated_lines(documents).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    gone = written(gone)
    columns = [c for c in documents.columns if c not in ("text", "n_removed")]
    moved, whole = split_by_match(documents, F.col("doc_id").cast("long"), gone.select("_doc"))
    joined = moved.join(gone, F.col("doc_id") == F.col("_doc"), "left")
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long")
    cut = joined.select(*columns, _without("text", "_gone").alias("text"), removed.alias("n_removed"))
    return cut.union(whole.select(*columns, F.col("text").cast("string"), F.lit(0).cast("long").alias("n_removed")))
