"""Words of Arrow text columns as 64-bit hashes, computed with numpy over raw UTF-8 bytes.

A word is a maximal run of bytes other than space and tab to carriage return; A-Z count as
a-z. Whole texts are read, in blocks of about a megabyte, so memory follows the longest
word and not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE = 5
_M64 = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: All ASCII bytes but letters and digits, for words without their punctuation.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can be used alone."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)


_VALUES = _byte_values()
_SALTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions up to n."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(size, base & _M64, dtype=np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers[:] = tables
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each row begins (and the last ends).
    NULL counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def _block_end(data: np.ndarray, rows: np.ndarray, at: int, gaps: np.ndarray) -> int:
    """End of a block of about BLOCK bytes from ``at`` that cuts no word."""
    end = at + BLOCK
    if end >= len(data):
        return len(data)
    row = int(rows[np.searchsorted(rows, end, "right") - 1])
    spaces = np.flatnonzero(gaps[data[max(row, at):end]])
    last = max(row, at) + int(spaces[-1]) + 1 if len(spaces) else row
    if last > at:
        return last
    stop = int(rows[np.searchsorted(rows, end, "left")])
    while end < stop:
        spaces = np.flatnonzero(gaps[data[end:min(stop, end + BLOCK)]])
        if len(spaces):
            return end + int(spaces[0])
        end = min(stop, end + BLOCK)
    return stop


def word_spans(column: pa.Array, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, for each row the number of words before it (one more entry
    than rows), and where in the column's bytes each word begins and ends. ``gaps`` tells which
    bytes lie between words."""
    data, rows = utf8(column)
    hashes, at = [np.zeros(0, np.uint64)], 0
    begins, stops = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while at < len(data):
        end = _block_end(data, rows, at, gaps)
        block = data[at:end]
        solid = ~gaps[block]
        cut = np.ones(len(block) + 1, bool)
        cut[1:-1] = ~solid[:-1] | ~solid[1:]
        low, high = np.searchsorted(rows, (at, end))
        cut[rows[low:high] - at] = True
        starts = np.flatnonzero(solid & cut[:-1])
        ends = np.flatnonzero(solid & cut[1:]) + 1
        power, inverse = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_VALUES[block] * power[:len(block)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
        begins.append(starts + at)
        stops.append(ends + at)
        at = end
    begin = np.concatenate(begins)
    return np.concatenate(hashes), np.searchsorted(begin, rows), begin, np.concatenate(stops)


def word_hashes(column: pa.Array, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The first two of ``word_spans``."""
    return word_spans(column, gaps)[:2]


def shingle_hashes(words: np.ndarray, first: np.ndarray,
                   size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and for each row the number before
    it. A row with fewer words has its whole sequence as one; a row without words has none."""
    counts = np.diff(first)
    long_rows = counts >= size
    total = max(0, len(words) - size + 1)
    runs = np.zeros(len(words), np.uint64)
    for j in range(size):
        runs[:total] += words[j:j + total] * _SALTS[j]
    short = np.flatnonzero(~long_rows & (counts > 0))
    if len(short):
        whole = counts[short].astype(np.uint64) * _SALTS[size]
        for j in range(size - 1):
            has = counts[short] > j
            whole[has] += words[first[short[has]] + j] * _SALTS[j]
        runs[first[short]] = whole
    each = np.where(long_rows, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(each)])
    take = np.arange(out[-1]) + np.repeat(first[:-1] - out[:-1], each)
    return mix(runs[take]), out


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        _, rows = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(rows, rows[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
