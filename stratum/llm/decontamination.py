"""Benchmark passages inside documents, found by SimHash windows of one shingle.

A passage as similar to an item as asked shares most of the item's 5-word shingles with it,
wherever words were changed, added or left out. So of any few of an item's shingles, more than
such a passage can lack, at least one is in the passage unchanged. The rarest of each item are
fingerprinted and looked for at every word of the documents. A fingerprint is compared when one
of its blocks of bits is equal, which holds for all within the radius. Around a match, the run
of words most similar to the item is then searched by its counted shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.labelled import keep_rows, texts_only
from stratum.llm.words import BLOCK, MARKS, SHINGLE, shingle_hashes, slices, word_hashes

SIMILARITY = 0.75
RADIUS = 3            # differing bits of 64; one block of bits more than that
ITEMS = 20_000        # benchmark items searched in one pass over the documents

_LANES = np.array([sum(((b >> i) & 1) << (8 * i) for i in range(8)) for b in range(256)], np.uint64)
_ONES = np.uint64(0x0101010101010101)


def bit_sums(words: np.ndarray) -> list[np.ndarray]:
    """Running counts of each bit over word hashes, eight one-byte counts to a number. They
    wrap, but the difference over a window of up to 255 words is right."""
    return [np.r_[np.zeros(1, np.uint64), np.cumsum(_LANES[words.view(np.uint8)[i::8]], dtype=np.uint64)]
            for i in range(8)]


def fingerprints(sums: list[np.ndarray], starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` words from each start: the bits that most words have."""
    out = np.zeros(len(starts), np.uint64)
    most = np.uint64(127 - length // 2) * _ONES
    for i, s in enumerate(sums):
        top = ((s[starts + length] - s[starts] + most) >> np.uint64(7)) & _ONES
        out |= ((top * np.uint64(0x0102040810204080)) >> np.uint64(56)) << np.uint64(8 * i)
    return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    return shingle_hashes(words, np.array([0, len(words)]), size)[0]


def shared_at_least(count: int, similarity: float) -> int:
    """How many of an item's ``count`` shingles any passage so similar to it holds."""
    return max(1, ceil(similarity * count - 1e-9))


class Items:
    """Shingles of benchmark items, and by their size the fingerprints to look for, with the
    order and bounds of each value of each block of bits. Items of fewer than 5 words are one
    shingle."""

    def __init__(self, ids: list[int], texts: list[str], similarity: float = SIMILARITY):
        self.ids, self.similarity = ids, similarity
        words, first = word_hashes(pa.array(texts, pa.large_string()), MARKS)
        self.words = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        self.shingles = [shingles(w, min(SHINGLE, len(w))) if len(w) else w for w in self.words]
        sizes: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i, w in enumerate(self.words):
            if len(w):
                size = min(SHINGLE, len(w))
                sizes.setdefault(size, []).append((i, fingerprints(bit_sums(w), np.arange(len(w) - size + 1), size)))
        self.groups = {}
        width = 64 // (RADIUS + 1)
        for size, rows in sizes.items():
            kinds, often = np.unique(np.concatenate([f for _, f in rows]), return_counts=True)
            marks, owners = [], []
            for i, f in rows:
                rare = np.argsort(often[np.searchsorted(kinds, f)], kind="stable")
                rare = rare[:len(f) - shared_at_least(len(f), similarity) + 1]
                marks.append(f[rare])
                owners.append(np.c_[np.full(len(rare), i), rare])
            marks, tables = np.concatenate(marks), []
            for b in range(RADIUS + 1):
                block = (marks >> np.uint64(b * width)) & np.uint64((1 << width) - 1)
                order = np.argsort(block, kind="stable")
                tables.append((order, np.searchsorted(block[order], np.arange((1 << width) + 1, dtype=np.uint64))))
            self.groups[size] = marks, np.concatenate(owners), tables

    def near(self, size: int, found: np.ndarray) -> np.ndarray:
        """Rows of window, item and offset, for all fingerprints within the radius."""
        marks, owners, tables = self.groups[size]
        width, pairs = 64 // (RADIUS + 1), []
        for b, (order, bounds) in enumerate(tables):
            block = ((found >> np.uint64(b * width)) & np.uint64((1 << width) - 1)).astype(np.int64)
            some = np.flatnonzero(bounds[block + 1] > bounds[block])
            low = bounds[block[some]]
            each = bounds[block[some] + 1] - low
            window = np.repeat(some, each)
            mark = order[np.arange(len(window)) + np.repeat(low - np.cumsum(each) + each, each)]
            close = np.bitwise_count(found[window] ^ marks[mark]) <= RADIUS
            pairs.append(window[close] * len(marks) + mark[close])
        window, mark = np.divmod(np.unique(np.concatenate(pairs)), len(marks))
        return np.c_[window, owners[mark]]


def best_passage(own: np.ndarray, text: np.ndarray, similarity: float) -> tuple[float, int]:
    """Similarity and first shingle of the run of ``text`` that is most like ``own``, or (0, 0)
    if none is similar enough. Similarity is the shared weight of the shingles, each weighing
    its count."""
    kinds, counts = np.unique(own, return_counts=True)
    kind = np.minimum(np.searchsorted(kinds, text), len(kinds) - 1)
    at = np.flatnonzero(kinds[kind] == text)       # the best run begins and ends with a shared one
    kind = kind[at]
    # A shingle that the run already holds as often as the item is not shared: ``spent`` is the
    # last start for which that is so.
    order = np.argsort(kind, kind="stable")
    back = np.arange(len(at)) - counts[kind[order]]
    full = (back >= 0) & (kind[order[np.maximum(back, 0)]] == kind[order])
    spent = np.full(len(at), -1)
    spent[order[full]] = order[back[full]]
    reach = int(len(own) / similarity + 1e-9)      # a longer run has too much besides
    end = np.searchsorted(at, at + reach)
    starts = np.flatnonzero(end - np.arange(len(at)) >= shared_at_least(len(own), similarity))
    best, wide = (0.0, 0), int((end - np.arange(len(at))).max(initial=1))
    rows = max(1, BLOCK // wide)
    for some in (starts[i:i + rows, None] for i in range(0, len(starts), rows)):
        last = some + np.arange(wide)
        inside = last < end[some]
        last = np.minimum(last, len(at) - 1)
        shared = np.cumsum(inside & (spent[last] < some), axis=1)
        alike = np.where(inside, shared / (len(own) + at[last] - at[some] + 1 - shared), 0)
        top = int(alike.argmax())
        if alike.flat[top] >= similarity and alike.flat[top] > best[0]:
            best = float(alike.flat[top]), int(at[some[top // wide, 0]])
    return best


def matches(items: Items, column: pa.Array) -> list[tuple[int, int, int, float]]:
    """(row, item, first word, similarity) of the best match of each item in each text."""
    words, first = word_hashes(column, MARKS)
    sums, out = bit_sums(words), []
    for size in items.groups:
        each = np.maximum(np.diff(first) - size + 1, 0)
        total = np.r_[0, np.cumsum(each)]
        starts = np.arange(total[-1]) + np.repeat(first[:-1] - total[:-1], each)
        window, item, _ = items.near(size, fingerprints(sums, starts, size)).T
        hits = np.unique(np.c_[np.searchsorted(total, window, "right") - 1, item, starts[window]], axis=0).tolist()
        for (row, item), group in groupby(hits, lambda hit: hit[:2]):
            own, areas = items.shingles[item], []
            reach = int(len(own) / items.similarity + 1e-9)
            for _, _, at in group:
                low, high = max(at - reach + 1, int(first[row])), min(at + reach + size - 1, int(first[row + 1]))
                if areas and low <= areas[-1][1]:
                    areas[-1][1] = high
                else:
                    areas.append([low, high])
            found = [(alike, -low - at) for low, high in areas
                     for alike, at in [best_passage(own, shingles(words[low:high], size), items.similarity)] if alike]
            if found:
                alike, at = max(found)
                out.append((row, item, -at - int(first[row]), alike))
    return sorted(out)


def _search(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BLOCK):
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[row], items.ids[item], at, len(items.words[item]), alike)
                    for row, item, at, alike in matches(items, batch.column("text"))]
            kinds = [pa.int64()] * 4 + [pa.float64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                  ["doc_id", "item_id", "first_word", "n_words", "similarity"])
    return run


def _passes(benchmark: DataFrame, similarity: float) -> Iterator[Items]:
    """The items in groups of about ITEMS at most, each small enough to send to all tasks."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    passes = max(1, -(-items.count() // ITEMS))
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        yield Items([r["item_id"] for r in rows], [r["text"] for r in rows], similarity)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) inside ``docs`` (doc_id, text).

    One row per document and item: doc_id, item_id, first_word (where the passage begins),
    n_words (of the item) and similarity. All passages of at least ``similarity``, which is above
    0, are found; the most similar counts. Words are lower-cased and taken without ASCII punctuation. NULL,
    empty and blank texts match nothing; other columns are ignored; repeated rows are searched
    each. A large benchmark is searched in several passes over the documents.
    """
    return reduce(DataFrame.unionByName, (
        texts_only(docs).mapInArrow(_search(items), "doc_id long, item_id long, first_word long, n_words long, similarity double")
        for items in _passes(benchmark, similarity)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``benchmark``, unchanged."""
    def clean(items: Items):
        def keep(text: pa.Array) -> np.ndarray:
            out = np.ones(len(text), bool)
            out[[row for row, *_ in matches(items, text)]] = False
            return out
        return keep
    return reduce(lambda rows, items: keep_rows(rows, clean(items), BLOCK), _passes(benchmark, similarity), docs)
