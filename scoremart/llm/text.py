"""Vectorised word and shingle hashing over the byte buffers of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Hashing takes up to a hundred times the memory of the text at hand.
CHUNK_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# White space and every other ASCII character that is neither a letter nor a digit.
NON_WORD = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEPS = np.array([pow(0xD6E8FEB86659FD93, j + 1, 1 << 64) for j in range(64)], np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers one to one, so that equal values stay equal and others look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(_FOLDED + np.uint64(1))


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base, kept for the next call."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown)
    return _powers[base][:n]


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Splits a text column into runs of whole rows: first row, end row, bytes, row offsets.

    NULL counts as empty text. A single row longer than chunk_bytes forms its own run.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Start and end byte of each word, and the index of each row's first word (one more at the end)."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside & edge[:-1], inside & edge[1:]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span with A-Z folded to lower case."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    sums = (total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(sums + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words in each row, and each row's first index into them.

    A row with fewer words, but at least one, has its whole sequence as one shingle.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(counts)), made)
    at = np.arange(begins[-1]) - begins[:-1][row] + firsts[:-1][row]
    length = np.minimum(counts, size)[row]
    out = length.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    whole = bool((length == size).all())
    for j in range(size):
        term = padded[at + j] * _STEPS[j]
        out += term if whole else np.where(j < length, term, np.uint64(0))
    return mix(out), begins


def distinct_sets(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and each row's first index into them."""
    row = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.argsort(values)
    order = order[np.argsort(row[order], kind="stable")]
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(begins)))


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS, separators: np.ndarray = WHITE_SPACE):
    """Runs of rows with their distinct word shingles: first row, end row, values, row begins."""
    for first, end, data, offsets in text_chunks(column):
        starts, ends, firsts = word_spans(data, offsets, separators)
        yield first, end, *distinct_sets(*shingle_hashes(span_hashes(data, starts, ends), firsts, size))


def row_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of each row's values, 0 for an empty row."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[begins[1:]] - total[begins[:-1]]
