"""Vectorised hashing of words, shingles and byte windows.

Tasks get text as Arrow columns.  The functions here read the column's UTF-8
buffer through numpy, so no Python code runs for single characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Odd base of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: One random value for each byte; all workers draw the same ones.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=U64)
#: Bytes hashed at a time; bounds the working memory.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> U64(33))
    x = x * U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        known = np.full(size, base, dtype=U64)
        known[0] = 1
        known = np.cumprod(known, dtype=U64)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; see ``window_hash``."""
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def window_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from start to end, equal wherever those bytes are."""
    return mix((sums[end] - sums[start]) * powers(BASE_INVERSE, len(sums))[start])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows; NULL is an empty row."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, row after row, and the offsets of the rows in them.

    Words are runs of anything but ASCII white space; A-Z count as a-z.
    """
    data, offsets = utf8(column)
    n = len(data)
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    hashes, starts = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
    at = 0
    while at < n:
        end = at + SLICE_BYTES
        while end < n:  # never cut a word
            stops = np.flatnonzero(SPACE[data[end : end + 4096]] | first[end : end + 4096][: n - end])
            if len(stops):
                end += int(stops[0])
                break
            end += 4096
        end = min(end, n)
        part = data[at:end]
        inner = ~SPACE[part]
        edge = np.flatnonzero(inner & np.concatenate(([True], ~inner[:-1] | first[at + 1 : end])))
        over = np.flatnonzero(inner & np.concatenate((~inner[1:] | first[at + 1 : end], [True]))) + 1
        hashes.append(window_hash(prefix_hash(LOWER[part]), edge, over))
        starts.append(edge + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its runs of so many words.

    A row with fewer words has its whole sequence as one run; a row without
    words has none.
    """
    hashes, offsets = word_hashes(column)
    weights = powers(BASE, words + 1)[1:]
    joined = np.zeros(max(0, len(hashes) - words + 1), dtype=U64)
    for k in range(words):
        joined += hashes[k : k + len(joined)] * weights[k]
    joined = mix(joined)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        if end - start >= words:
            yield np.unique(joined[start : end - words + 1])
        elif end > start:
            yield mix(np.sum(hashes[start:end] * weights[: end - start], keepdims=True, dtype=U64) + U64(end - start))
        else:
            yield np.zeros(0, dtype=U64)
