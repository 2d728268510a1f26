"""Alignment of two tokenizers' tokens over the bytes they cover, and how often their ids meet in the corpus.

The tokens of both tokenizers are intervals of bytes. Sorted by start, with the running maximum of their ends, they fall into
groups: a group ends where the next start reaches that maximum, so both tokenizers have a token end there. Every token of
one side is linked with every token of the other side in its group.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoremart.llm.token_counts import PRE_TOKEN
from scoremart.llm.token_counts import _byte_letters as byte_letters
from scoremart.session import scratch_path

TEXT_AT_ONCE = 1 << 19
# The faster encoder keeps a stack as deep as a run of white space, so longer texts go through the other one.
LONG_TEXT = 1 << 16
LINKS_AT_ONCE = 1 << 21
# Pair counts that one broadcast holds, 17 bytes each.
PAIRS_AT_ONCE = 1 << 22
# Groups with more links than this are linked by their distinct ids.
LARGE_GROUP = 64

_LINKS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
_FACTS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, row long, n_best long, count_sum long"


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        with open(byte_level, encoding="utf-8") as file:
            read = json.load(file)
        vocabulary, added = read["model"]["vocab"], read["added_tokens"]
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[letter] for letter in token) if letters.keys() >= set(token) else token.encode()
        special = {token["id"] for token in added}
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in special}
        self.fast_a = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        n = self.b.get_piece_size()
        self.b_bytes = [self.b.id_to_piece(i).replace("▁", " ").encode() if not self.b.is_byte(i) else bytes([int(self.b.id_to_piece(i)[3:5], 16)]) for i in range(n)]
        self.sizes = [np.array([len(t) for t in table], np.int64) for table in (self.a_bytes, self.b_bytes)]
        self.shown = [str(i) + end for end in ",|;" for i in range(max(len(self.a_bytes), n))]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides. A text whose tokens do not give a space and the text again has none."""
        a = [self.fast_a.encode_ordinary(" " + t) if len(t) < LONG_TEXT else self.a.encode(" " + t, add_special_tokens=False).ids for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.a_bytes.__getitem__, a[i])) != whole or b"".join(map(self.b_bytes.__getitem__, b[i])) != whole:
                a[i], b[i] = [], []
        return a, b


@cache
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The two tokenizers, read once in each Python process."""
    return TokenizerPair(byte_level, pieces)


def token_groups(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coalesces the intervals: their order by group, side and start, and the group of each in that order."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order][1:] >= reach[:-1]
    group = np.cumsum(new) - 1
    within = np.argsort(group * 2 + side[order], kind="stable")
    return order[within], group[within]


def _totals(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of times of each."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[new], np.add.reduceat(times, new) if len(new) else times


def linked_ids(group: np.ndarray, side: np.ndarray, ids: np.ndarray, document: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked id pairs of each document, as (document * A ids + A id) * width + B id, and how many links each has.

    document holds the document number of each token times the number of A ids. Tokens come sorted by group and side.
    """
    n = int(group[-1]) + 1 if len(group) else 0
    times = np.ones(len(ids), np.int64)
    large = (np.bincount(group[side == 0], minlength=n) * np.bincount(group[side == 1], minlength=n) > LARGE_GROUP)[group]
    if large.any():
        order = np.lexsort((ids[large], side[large], group[large]))
        at = np.flatnonzero(large)[order]
        new = np.ones(len(at), bool)
        new[1:] = (ids[at][1:] != ids[at][:-1]) | (side[at][1:] != side[at][:-1]) | (group[at][1:] != group[at][:-1])
        times[at[new]] = np.diff(np.append(np.flatnonzero(new), len(at)))
        keep = ~large
        keep[at[new]] = True
        group, side, ids, document, times = (x[keep] for x in (group, side, ids, document, times))
    a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    partners = np.bincount(group[b], minlength=n)
    first = (np.cumsum(partners) - partners)[group[a]]
    partners = partners[group[a]]
    made = np.cumsum(partners)
    found, begin = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while begin < len(a):
        end = max(begin + 1, int(np.searchsorted(made, (made[begin - 1] if begin else 0) + LINKS_AT_ONCE, "right")))
        some = np.repeat(np.arange(begin, end), partners[begin:end])
        other = b[first[some] + np.arange(len(some)) - (made - partners)[some] + (made[begin - 1] if begin else 0)]
        mine = a[some]
        found.append(_totals((document[mine] + ids[mine]) * width + ids[other], times[mine] * times[other]))
        begin = end
    return found[1] if len(found) == 2 else _totals(*(np.concatenate(x) for x in zip(*found, strict=True)))


def align_texts(texts: list[str], pair: TokenizerPair) -> Iterator[tuple[int, int, int, int, str, bytes, bytes]]:
    """The groups and links of each text: token numbers, group and link numbers, digest of the groups, id pairs and their links."""
    a, b = pair.encode(texts)
    counts = np.array([[len(x) for x in a], [len(x) for x in b]]).reshape(2, -1)
    ids = np.concatenate([np.fromiter(chain.from_iterable(side), np.int64, int(n)) for side, n in zip((a, b), counts.sum(axis=1), strict=True)])
    side = np.repeat([0, 1], counts.sum(axis=1))
    size = np.where(side == 0, pair.sizes[0][np.where(side == 0, ids, 0)], pair.sizes[1][np.where(side == 1, ids, 0)])
    # Both sides cover the same bytes, so their running totals are places in the joined texts.
    ends = np.concatenate([np.cumsum(size[side == 0]), np.cumsum(size[side == 1])])
    order, group = token_groups(ends - size, ends, side)
    side, ids, row = side[order], ids[order], np.repeat(np.tile(np.arange(len(texts)), 2), counts.ravel())[order]
    last = np.ones(len(ids), bool)
    last[:-1] = (group[1:] != group[:-1]) | (side[1:] != side[:-1])
    shown = (ids + np.where(last, side + 1, 0) * (len(pair.shown) // 3)).tolist()

    edges = np.concatenate([[0], np.cumsum(counts.sum(axis=0))])
    groups = np.bincount(row[last & (side == 1)], minlength=len(texts))
    width, span = len(pair.b_bytes), len(pair.a_bytes) * len(pair.b_bytes)
    keys, times = linked_ids(group, side, ids, row * len(pair.a_bytes), width)
    parts = np.searchsorted(keys, np.arange(len(texts) + 1) * span)
    keys = (keys % span).astype("<u4" if span < 1 << 32 else "<u8")
    packed = times.astype("<u4")
    for i in range(len(texts)):
        text = "".join(map(pair.shown.__getitem__, shown[edges[i] : edges[i + 1]]))[:-1]
        some = slice(parts[i], parts[i + 1])
        digest = sha256(text.encode()).hexdigest() if text else ""
        yield int(counts[0, i]), int(counts[1, i]), int(groups[i]), int(times[some].sum()), digest, keys[some].tobytes(), packed[some].tobytes()


def _portions(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of bounded length, with the position of the first."""
    held, first, length = [], 0, 0
    for i, text in enumerate(column):
        held.append(text.as_py() or "")
        length += len(held[-1])
        if length >= TEXT_AT_ONCE:
            yield first, held
            held, first, length = [], i + 1, 0
    if held:
        yield first, held


@dataclass
class PairCounts:
    """How many documents hold each linked id pair, for a part of all pairs, and whether no pair of the same A id has more."""

    pairs: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    def sums(self, pairs: np.ndarray, times: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of pairs: links of best pairs, and the sum of the counts over all links."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
        hit = self.pairs[at] == pairs if len(self.pairs) else np.zeros(len(pairs), bool)
        times = np.where(hit, times, 0)
        found = (times * self.best[at], times * self.documents[at]) if len(self.pairs) else (times, times)
        totals = [np.concatenate([[0], np.cumsum(x)]) for x in found]
        return tuple(t[begins[1:]] - t[begins[:-1]] for t in totals)


def pair_counts(links: DataFrame, kind: str, width: int) -> DataFrame:
    """Number of documents (n) that hold each id pair, and whether it is its A id's highest (best)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            return _totals(*(np.concatenate(x) for x in zip(*held, strict=True)))

        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind).astype(np.int64)
            held.append(_totals(pairs, np.ones(len(pairs), np.int64)))
            size += len(held[-1][0])
            if size >= LINKS_AT_ONCE:
                held = [added()]
                size = len(held[0][0])
                if size >= LINKS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["pair", "n"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in added()], ["pair", "n"])

    counts = links.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    highest = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("n").alias("highest"))
    return counts.join(highest, F.expr(f"pair div {width}") == F.col("a")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _scored(links: DataFrame, counts: DataFrame, kind: str) -> DataFrame:
    """The rows of links with the sums over those of their links whose pairs are among counts."""
    found = counts.toArrow()
    order = np.argsort(found["pair"].to_numpy())
    part = PairCounts(*(found[c].to_numpy()[order] for c in ("pair", "n", "best")))
    table = links.sparkSession.sparkContext.broadcast(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(7).to_pylist()
            begins = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64) // np.dtype(kind).itemsize
            pairs = np.frombuffer(b"".join(rows), kind).astype(np.int64)
            times = np.frombuffer(b"".join(batch.column(8).to_pylist()), "<u4").astype(np.int64)
            sums = table.value.sums(pairs, times, begins)
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], *map(pa.array, sums)], [*_FACTS, "row", "n_best", "count_sum"])

    return links.select(*_FACTS, "row", "pairs", "times").mapInArrow(run, _SCORED)


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer file (A) and a piece model file (B) over documents (doc_id, text).

    A reads a space and the text; B reads the text and adds the space itself. Strings of special tokens are plain text.
    Returns for each row doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose id pair is held by as many
    documents as any pair of its A id), count_sum (over all links, the number of documents that hold the link's id
    pair) and groups_sha256, the digest of all groups in order, as in `a1,a2|b1;a3|b2,b3`.

    A text that is NULL or empty, or that either tokenizer does not give back byte for byte, has zeros and an empty
    digest. Rows with the same id count as several documents. Both files must be readable under their paths on every executor.

    Texts are encoded once; their links are written below the session's checkpoint folder. Pair counts reach the executors in
    parts of at most about pairs_at_once, and each part reads the links again, so that none outgrows memory.
    """
    spark = documents.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        for batch in batches:
            for first, texts in _portions(batch.column(1)):
                columns = list(zip(*align_texts(texts, pair), strict=True))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *map(pa.array, columns, kinds)], [*_FACTS, "pairs", "times"])

    pair = tokenizer_pair(byte_level, pieces)
    width = len(pair.b_bytes)
    kind = "<u4" if len(pair.a_bytes) * width < 1 << 32 else "<u8"
    path = scratch_path(spark, "token-links")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _LINKS)
    rows.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    links = spark.read.parquet(path)

    counts = pair_counts(links, kind, width).checkpoint()
    parts = max(1, math.ceil(counts.count() / pairs_at_once))
    scored = [_scored(links, counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == i), kind) for i in range(parts)]
    if parts > 1:
        sums = (F.sum(c).alias(c) for c in ("n_best", "count_sum"))
        scored = [reduce(DataFrame.union, scored).groupBy(*_FACTS, "row").agg(*sums)]
    return scored[0].select(*_FACTS[:5], "n_best", "count_sum", "groups_sha256")
