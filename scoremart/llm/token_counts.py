"""Token counts of a byte-level BPE vocabulary, by merging all pre-tokens of a batch in step.

The distinct pre-tokens of a batch lie in one ragged array of symbols. Each round looks up the rank of every adjacent
pair, finds each pre-token's lowest, and merges all its occurrences at once, until no pair has a rank. The symbols that
survive are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_LIMIT = 1024
REMEMBERED = 400_000
PRE_TOKENS_AT_ONCE = 200_000

# The split pattern of byte-level BPE tokenizers of this family.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = np.int64(1 << 40)
_SLOTS = 1 << 19


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeTable:
    """Merge ranks of a tokenizer file, and the token counts of the pre-tokens met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.tables, left, turn = [], np.arange(len(pairs)), 0x2545F4914F6CDD1D
        while len(left):  # each table holds the pairs that do not collide in it
            slots, ranks = np.full(_SLOTS, -1), np.zeros(_SLOTS, np.int64)
            slot = (pairs[left] * turn) >> 44 & _SLOTS - 1
            slots[slot], ranks[slot] = pairs[left], left
            self.tables.append((slots, ranks, turn))
            left, turn = left[slots[slot] != pairs[left]], turn - 2 * len(left)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.symbols = np.array([vocabulary[letter] for letter in _byte_letters()], np.int64)
        special = [re.escape(t["content"]) for t in tokenizer["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.counts: dict[str, int] = {}

    def look_up(self, symbols: np.ndarray, row: np.ndarray, rank: np.ndarray, at: np.ndarray) -> None:
        """Sets the rank of the pairs that begin at the given symbols."""
        rank[at] = _NONE
        at = at[at < len(row) - 1]
        at = at[row[at] == row[at + 1]]
        wanted = symbols[at] * self.size + symbols[at + 1]
        for slots, ranks, turn in self.tables:
            slot = (wanted * turn) >> 44 & _SLOTS - 1
            hit = slots[slot] == wanted
            rank[at[hit]] = ranks[slot[hit]]

    def merge(self, pre_tokens: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        encoded = [t.encode() for t in pre_tokens]
        sizes = np.array([len(t) for t in encoded])
        out = sizes.copy()
        symbols = self.symbols[np.frombuffer(b"".join(encoded), np.uint8)]
        row = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), _NONE)
        self.look_up(symbols, row, rank, np.arange(len(symbols) - 1))
        while len(symbols):
            begins = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            lowest = np.minimum.reduceat(rank, begins)
            sizes = np.diff(np.append(begins, len(row)))
            live = np.repeat(lowest < _NONE, sizes)
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & live)
            # In a run of overlapping occurrences, as in "aaa", every second one merges.
            if (close := np.diff(at) == 1).any():
                number = np.arange(len(at))
                since = number - np.maximum.accumulate(np.where(np.concatenate([[True], ~close]), number, 0))
                at = at[since % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            out -= np.bincount(row[at], minlength=len(out))
            live[at + 1] = False
            symbols, row, rank = symbols[live], row[live], rank[live]
            at = (np.cumsum(live) - 1)[at]
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[at[at > 0] - 1] = True
            self.look_up(symbols, row, rank, np.flatnonzero(changed))
        return out

    def split(self, text: str) -> Iterator[list[str]]:
        """Pre-tokens of a text in portions of bounded size; special tokens are left out."""
        for part in self.special.split(text) if self.special and self.special.search(text) else [text]:
            found = (m[0] for m in PRE_TOKEN.finditer(part)) if len(part) > PRE_TOKENS_AT_ONCE else iter(PRE_TOKEN.findall(part))
            while some := list(islice(found, PRE_TOKENS_AT_ONCE)):
                yield some

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, each special token in it counting as one. New pre-tokens merge together."""
        totals = [sum(1 for _ in self.special.finditer(t)) if self.special else 0 for t in texts]
        held: list[tuple[int, list[str]]] = []
        waiting = 0

        def settle() -> None:
            self.learn(set().union(*(some for _, some in held)))
            for i, some in held:
                totals[i] += sum(map(self.counts.__getitem__, some))
            held.clear()

        for i, text in enumerate(texts):
            for some in self.split(text):
                held.append((i, some))
                waiting += len(some)
                if waiting >= PRE_TOKENS_AT_ONCE:
                    settle()
                    waiting = 0
        settle()
        return totals

    def learn(self, pre_tokens: set[str]) -> None:
        new = list(pre_tokens - self.counts.keys())
        if len(self.counts) + len(new) > REMEMBERED and new:
            self.counts.clear()
            new = list(pre_tokens)
        if new:
            self.counts.update(zip(new, self.merge(new).tolist(), strict=True))


@cache
def merge_table(path: str) -> MergeTable:
    """The table of a file, read once in each Python process."""
    return MergeTable(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Counts the tokens of each text of documents (doc_id, text) with the vocabulary file `tokenizer`.

    Returns doc_id, n_bytes of UTF-8, n_tokens, and over_limit, whether there are more than `limit` tokens. A NULL text
    counts as empty. Every input row gives one row. The file must be readable under that path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(tokenizer)
        for batch in batches:
            counts = table.count(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
