"""Words and shingles of whole Arrow text columns as NumPy arrays of 64-bit hashes.

A word's hash is a polynomial over its bytes, taken from running sums, so that a
batch of texts costs a few passes over its bytes and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of several texts: `rows[i]:rows[i + 1]` are those of text i; starts and ends in bytes."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _separators(between: str) -> np.ndarray:
    """Bytes that part pieces: ASCII white space, every ASCII byte but letters and digits, or line feeds."""
    table = np.zeros(256, bool)
    table[{"space": [9, 10, 11, 12, 13, 32], "punctuation": [i for i in range(128) if not chr(i).isalnum()], "line": [10]}[between]] = True
    return table


@cache
def _byte_values(fold: bool) -> np.ndarray:
    """A random value for each byte; with `fold`, A-Z have those of a-z."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold:
        values[65:91] = values[97:123]
    return values


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for base in (BASE, inverse):
        x = np.full(1 << bits, base, np.uint64)
        x[0] = 1
        out.append(np.multiply.accumulate(x))
    return out[0], out[1]


def byte_parts(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive texts; a part holds at least one text, else about `part_bytes`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + part_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        part = offsets[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hashes of the bytes from starts to ends."""
    power, inverse = _powers(max(20, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(False)[data] * power[: len(data)], out=total[1:])
    return lambda starts, ends: mixed((total[ends] - total[starts]) * inverse[starts])


def words_of(data: np.ndarray, offsets: np.ndarray, between: str = "space") -> Words:
    """The words of texts, A-Z taken as a-z. What parts them is white space, "punctuation" too, or only a "line" feed.

    Lines keep their case.
    """
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(np.zeros(len(offsets), np.int64), none, none, np.empty(0, np.uint64))
    inside = ~_separators(between)[data]
    first, last = inside.copy(), inside.copy()
    edges = offsets[(offsets > 0) & (offsets < n)]
    apart = ~inside
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0] = after[-1] = True
    before[1:], after[:-1] = apart[:-1], apart[1:]
    before[edges] = True
    after[edges - 1] = True
    first &= before
    last &= after
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(max(20, int(n).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_values(between != "line")[data] * power[:n], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * inverse[starts])
    return Words(np.searchsorted(starts, offsets), starts, ends, hashes)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes) of the runs of `size` words of each text, in order; a shorter text is one run."""
    rows, n = words.rows, len(words.hashes)
    lengths = np.diff(rows)
    ends = np.repeat(rows[1:], lengths)
    at = np.arange(n)
    total, factor = np.zeros(n, np.uint64), 1
    for k in range(size):
        total[: n - k] += np.where(at[: n - k] + k < ends[: n - k], words.hashes[k:], np.uint64(0)) * np.uint64(factor)
        factor = factor * (BASE + 2) % (1 << 64)
    keep = (at + size <= ends) | (at == np.repeat(rows[:-1], lengths))
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    return np.concatenate([[0], np.cumsum(counts)]), mixed(total[keep])
