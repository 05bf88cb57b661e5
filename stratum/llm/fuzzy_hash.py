"""Fingerprints that stay alike when a text is edited in places.

A hash rolling over the last seven bytes decides where a text is cut, so an edit moves only
the cuts around it. Each chunk gives one letter. The block size, a power of two, is the
smallest that leaves at most 64 letters; a second signature at twice that size makes texts
comparable whose block sizes are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import BLOCK, mix, slices, utf8

WINDOW = 7
LETTERS = 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def _rolling(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last WINDOW bytes at each position, within its row."""
    values = _BYTES[data]
    out, factor = values.copy(), np.uint32(1)
    inner = rows[1:-1]
    for back in range(1, WINDOW):
        factor = np.uint32((int(factor) * 0x01000193) & 0xFFFFFFFF)
        part = values[:-back] * factor
        other = (inner[:, None] - 1 - np.arange(back)).ravel()
        part[other[(other >= 0) & (other < len(part))]] = 0
        out[back:] += part
    out ^= out >> np.uint32(16)
    out *= np.uint32(0x85EBCA6B)
    out ^= out >> np.uint32(13)
    out *= np.uint32(0xC2B2AE35)
    out ^= out >> np.uint32(16)
    return out


def fingerprints(column: pa.Array) -> list[str]:
    """``block:signature:signature`` for each text. Equal texts have equal fingerprints."""
    data, rows = utf8(column)
    n = len(rows) - 1
    if not len(data):
        return ["0::"] * n
    hashes = _rolling(data, rows)
    level = np.bitwise_count((hashes & (~hashes + np.uint32(1))) - np.uint32(1)).astype(np.int64)
    owner = np.repeat(np.arange(n), np.diff(rows))
    cuts = np.bincount(owner * 34 + level, minlength=n * 34).reshape(n, 34)[:, ::-1].cumsum(1)[:, ::-1]
    block = (cuts >= LETTERS).sum(1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes, dtype=np.uint64)]
    signatures = []
    for more in (0, 1):
        cut = level >= (block + more)[owner]
        cut[rows[1:][np.diff(rows) > 0] - 1] = True
        ends = np.flatnonzero(cut) + 1
        letters = _ALPHABET[(mix(np.diff(sums[np.r_[0, ends]])) % np.uint64(LETTERS)).astype(np.int64)].tobytes().decode()
        at = np.searchsorted(ends, rows, "right")
        signatures.append([letters[a:b] for a, b in zip(at[:-1], at[1:])])
    return [f"{b}:{x}:{y}" for b, x, y in zip(block.tolist(), *signatures)]


def _add(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, columns[0], BLOCK):
            names = [c for c in batch.schema.names if c not in columns]
            yield pa.record_batch([*(batch.column(c) for c in names), *(pa.array(fingerprints(batch.column(c)), pa.string()) for c in columns)],
                                  [*names, *columns])
    return run


def fingerprint_texts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the text in each of ``columns`` replaced by its fingerprint; these come
    last. NULL counts as an empty text, whose fingerprint has no letters."""
    rest = [f for f in docs.schema.fields if f.name not in columns]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [f"`{c}` string" for c in columns]
    return docs.mapInArrow(_add(columns), ", ".join(types))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of letters that needn't change to turn
    one signature into the other, at a block size that both have. Others are unlike (0); two
    empty texts are alike (1)."""
    x, y = F.split(a, ":"), F.split(b, ":")
    step = y[0].cast("int") - x[0].cast("int")
    alike = lambda s, t: 1 - F.levenshtein(s, t) / F.greatest(F.length(s), F.length(t), F.lit(1))
    return (F.when(a == b, 1.0)
            .when(step == 0, F.greatest(alike(x[1], y[1]), alike(x[2], y[2])))
            .when(step == 1, alike(x[2], y[1])).when(step == -1, alike(x[1], y[2])).otherwise(0.0))
