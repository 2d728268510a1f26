"""SentencePiece encoding and decoding by matching the vocabulary against a suffix array.

Texts fall into units, spaces with the characters after them, that no piece of the vocabulary crosses. The distinct
new units of a batch are joined to one text, whose positions are sorted by the characters that follow. A binary search
finds the range of positions at which each piece occurs. These occurrences are edges between character boundaries.
Sorted by position, they are then relaxed: in each round every unit takes its best edge that spans exactly two current
symbols, and the boundary between them goes, until no edge is left. This gives the pieces that the BPE model
of the library gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
REMEMBERED = 500_000
CHARS_AT_ONCE = 400_000
_UNIT = re.compile(f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n")


class PieceTable:
    """Pieces of a BPE model file in search order, and the encodings of the units met so far."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = [model.id_to_piece(i) for i in ids]
        if any(re.search(f"[^{SPACE}]{SPACE}|\\n", p) for p in pieces):
            raise ValueError("pieces that cross a space or newline are not supported")
        self.byte_ids = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if model.is_byte(i)}
        self.byte_ids = [self.byte_ids[f"<0x{b:02X}>"] for b in range(256)]
        self.letters = {c: n for n, c in enumerate(sorted({c for p in pieces for c in p}), 1)}
        self.single = {p: i for p, i in zip(pieces, ids, strict=True) if len(p) == 1}
        self.code = np.zeros(0x110000, np.uint16)
        self.code[[ord(c) for c in self.letters]] = list(self.letters.values())
        self.single_id = np.full(0x110000, -1, np.int32)
        self.single_id[[ord(c) for c in self.single]] = list(self.single.values())
        multi = [(p, i) for p, i in zip(pieces, ids, strict=True) if len(p) > 1]
        self.width = max(len(p) for p, _ in multi)
        self.ids = np.array([i for _, i in multi], np.int32)
        self.lengths = np.array([len(p) for p, _ in multi])
        self.order = np.unique([-model.get_score(int(i)) for i in self.ids], return_inverse=True)[1]
        keys = [self._bytes(np.array([ord(c) for c in p])).tobytes() for p, _ in multi]
        self.low = np.array(keys, f"S{2 * self.width}")
        self.high = np.array([k.ljust(2 * self.width, b"\xff") for k in keys], f"S{2 * self.width}")
        self.text = [b"" for _ in range(model.get_piece_size())]
        for p, i in zip(pieces, ids, strict=True):
            self.text[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.text[i] = bytes([b])
        self.units: dict[str, bytes] = {}

    def _bytes(self, points: np.ndarray) -> np.ndarray:
        """Two bytes a character, neither of them 0, in the order of the vocabulary's letters."""
        code = self.code[points]
        return np.stack([code // 254 + 1, code % 254 + 1], axis=1).astype(np.uint8)

    def edges(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of each occurrence of a piece of several characters, by position."""
        data = np.concatenate([self._bytes(points).ravel(), np.ones(2 * self.width, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(data, 2 * self.width)[: 2 * len(points) : 2]
        suffixes = np.ascontiguousarray(suffixes)
        # Sorted by four characters, then by pairs of ranks over eight, sixteen and so on.
        key, known = suffixes[:, :8].copy().view(">u8").ravel().astype(np.uint64), 4
        order = np.argsort(key)
        while known < self.width:
            rank = np.empty(len(key), np.uint64)
            rank[order] = np.cumsum(np.concatenate([[1], key[order[1:]] != key[order[:-1]]]))
            key = rank << np.uint64(32)
            key[:-known] |= rank[known:]
            order, known = np.argsort(key), 2 * known
        suffixes = suffixes.view(f"S{2 * self.width}").ravel()
        suffixes = suffixes[order]
        first = np.searchsorted(suffixes, self.low, "left")
        sizes = np.searchsorted(suffixes, self.high, "right") - first
        piece = np.repeat(np.arange(len(sizes)), sizes)
        at = order[np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[piece]]
        by_position = np.argsort(at, kind="stable")
        return at[by_position], piece[by_position]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Piece ids of each unit, as the bytes of 32-bit integers."""
        points = np.frombuffer("\n".join([*units, ""]).encode("utf-32-le"), np.uint32)
        token = self.single_id[points].copy()
        begin, piece = self.edges(points)
        end = begin + self.lengths[piece]
        unit = np.cumsum(points == 0x0A)[begin]
        boundary = np.ones(len(points) + 1, bool)
        while len(begin):
            before = np.cumsum(boundary)
            inner = before[end - 1] - before[begin]
            live = boundary[begin] & boundary[end] & (inner > 0)
            begin, end, piece, unit, inner = (x[live] for x in (begin, end, piece, unit, inner))
            ready = np.flatnonzero(inner == 1)
            if not len(ready):
                break
            groups = np.flatnonzero(np.concatenate([[True], np.diff(unit[ready]) > 0]))
            rank = self.order[piece[ready]] * np.int64(len(points)) + begin[ready]
            best = np.minimum.reduceat(rank, groups)
            chosen = ready[rank == np.repeat(best, np.diff(np.append(groups, len(ready))))]
            token[begin[chosen]] = self.ids[piece[chosen]]
            boundary[np.flatnonzero(boundary)[before[begin[chosen]]]] = False
        starts = np.flatnonzero(boundary[:-1])
        token, point = token[starts], points[starts]
        unknown = np.flatnonzero((token < 0) & (point != 0x0A))
        if len(unknown):
            spelled = [self.spell(p) for p in point[unknown]]
            sizes = np.ones(len(token), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            token, point = np.repeat(token, sizes), np.repeat(point, sizes)
            token[(token < 0) & (point != 0x0A)] = list(chain.from_iterable(spelled))
        limits = np.flatnonzero(point == 0x0A) * 4
        data = token.tobytes()
        return [data[a:b] for a, b in zip([0, *(limits[:-1] + 4)], limits, strict=True)]

    def spell(self, point: int) -> list[int]:
        return [self.byte_ids[b] for b in chr(point).encode()]

    def learn(self, units: set[str]) -> None:
        new = units - self.units.keys()
        if new and len(self.units) + len(new) > REMEMBERED:
            self.units.clear()
            new = set(units)
        if "\n" in new:
            self.units["\n"] = np.int32(self.spell(0x0A)).tobytes()
            new.discard("\n")
        held, size = [], 0
        for u in [*new, None]:
            if held and (u is None or size > CHARS_AT_ONCE):
                self.units.update(zip(held, self.encode_units(held), strict=True))
                held, size = [], 0
            if u is not None:
                held.append(u)
                size += len(u)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Piece ids of each text, in order."""
        held, size = [], 0
        for i, text in enumerate(texts):
            held.append(_UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            size += len(text or "")
            if size > 4 * CHARS_AT_ONCE or i == len(texts) - 1:
                self.learn(set().union(*held))
                for units in held:
                    yield np.frombuffer(b"".join(map(self.units.__getitem__, units)), np.int32)
                held, size = [], 0

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of pieces, without the space put before the first."""
        text = b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@cache
def piece_table(path: str) -> PieceTable:
    """The table of a file, read once in each Python process."""
    return PieceTable(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """Adds piece_ids, the ids of each text's pieces, to documents (text), with the model file `model`.

    No begin, end or unknown ids are added; characters outside the vocabulary become byte pieces. NULL and empty texts
    have no pieces. All rows and other columns stay. The file must be readable under that path on every executor.
    """
    columns = [c for c in documents.columns if c != "piece_ids"]
    text = columns.index("text")
    schema = T.StructType([*(documents.schema[c] for c in columns), T.StructField("piece_ids", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = list(table.encode(part.column(text).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, pieces], [*columns, "piece_ids"])

    return documents.select(*columns).mapInArrow(run, schema)


def decode_pieces(pieces: DataFrame, model: str) -> DataFrame:
    """Adds decoded, the text of piece_ids; NULL where they are NULL. Byte pieces that form no UTF-8 become U+FFFD."""

    @F.pandas_udf(T.StringType())
    def decode(ids):
        table = piece_table(model)
        return ids.map(lambda x: None if x is None else table.decode(x))

    return pieces.withColumn("decoded", decode("piece_ids"))
