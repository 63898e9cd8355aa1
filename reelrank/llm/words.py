"""Words of many texts at once: boundaries and 64-bit hashes with NumPy, straight from Arrow buffers.

A word is a maximal run of bytes outside a separator set; A-Z count as a-z. Work goes through the
buffer in blocks, so memory stays a small multiple of the batch whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelrank.session import ship_with_tasks

ship_with_tasks(__name__)

#: Bytes that part words when every visible character belongs to a word: blank and \t \n \v \f \r.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that part words when only digits, letters and non-ASCII characters belong to a word.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_KEPT: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse modulo 2**64, kept for the next block."""
    if n not in _KEPT:
        _KEPT[n] = tuple(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]).cumprod(dtype=np.uint64)
                         for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _KEPT[n]


def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it parts words; its value in hashes, equal for both cases of a letter."""
    parts = np.zeros(256, bool)
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    parts[list(separators)] = True
    return parts[lower.astype(int)], mix(lower + np.uint64(0x632BE59BD9B4E019))


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; a null row is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes, so that work on them fits in a worker."""
    for batch in batches:
        _, offsets = text_buffers(batch[column])
        at = 0
        while at < len(batch):
            end = max(int(np.searchsorted(offsets, offsets[at] + size)), at + 1)
            yield batch.slice(at, end - at)
            at = end


def hashed_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> tuple[np.ndarray, ...]:
    """Hash, first byte and end byte of every word, and each row's first word number (rows + 1 values)."""
    parts, value = _tables(separators)
    lo, stop, out = int(offsets[0]), int(offsets[-1]), []
    while lo < stop:
        hi = lo + BLOCK
        while hi < stop:  # a block ends at a separator or between two texts
            cut = np.flatnonzero(parts[data[hi:hi + BLOCK]])
            border = offsets[np.searchsorted(offsets, hi)]
            hi = int(min(border, hi + cut[0] if cut.size else hi + BLOCK))
            if cut.size or hi == border:
                break
        hi = min(hi, stop)
        out.append(_block(data[lo:hi], offsets[slice(*np.searchsorted(offsets, [lo, hi]))] - lo, parts, value, lo))
        lo = hi
    hashes, starts, ends = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, t) for t in "Qqq")
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def _block(data: np.ndarray, borders: np.ndarray, parts: np.ndarray, value: np.ndarray, at: int):
    inside = ~parts[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = borders[borders > 0]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _powers(1 << (max(len(data), BLOCK) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts + at, ends + at


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Each row's sorted distinct hashes of ``size`` consecutive words.

    A row with fewer words has one hash of its whole sequence; without words it has none.
    """
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(size):
        total += hashes[k:len(hashes) - size + 1 + k] * weights[k] if len(total) else np.uint64(0)
    total = mix(total)
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= size:
            s = np.sort(total[a:b - size + 1])
            out.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            out.append(mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
