"""Documents linked by SimHash fingerprints that differ in few bits, found with BK-trees.

A tree hangs each fingerprint below a parent under the number of bits in which they differ. By
the triangle inequality a search then needs only the children whose number is within the radius
of the searched one's own distance to the parent.

One tree over all fingerprints would fit no machine, so they are cut into buckets with a tree
each. Of RADIUS + 1 blocks of bits, two fingerprints within the radius have one in common at
least; a bucket holds the fingerprints that agree in one block. A crowded bucket is cut again by
blocks of the bits still free, until the free bits alone bound the size of its tree. Spark brings
a bucket's tree and the fingerprints that search it to the same task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import components
from stratum.llm.storage import stored
from stratum.llm.words import BLOCK, slices

RADIUS = 2
SHINGLE = 3
SEED = 42
CROWDED = 1 << 12      # fingerprints in a bucket that is cut again
FREE = 14              # bits that may stay free: a bucket then has at most 2**14 fingerprints
SHARD = 1 << 18        # entries that one group of buckets holds on average
_SPACE = re.compile(rb"[\x20\t-\r]")
_ALL = (1 << 64) - 1


def shingles(data: bytes, size: int = SHINGLE) -> Iterator[list[bytes]]:
    """All runs of ``size`` lower-cased words in blocks, or all words as one run if there are
    fewer."""
    before, at, few = [], 0, True
    while at < len(data):
        space = _SPACE.search(data, at + BLOCK)
        end = space.start() if space else len(data)
        words = before + data[at:end].lower().split()
        if len(words) >= size:
            few = False
            yield [b" ".join(run) for run in zip(*(words[i:] for i in range(size)))]
        before, at = words[-(size - 1):], end
    if few and before:
        yield [b" ".join(before)]


def fingerprint(text: str | None) -> int:
    """The bits that are set in over half the hashes of a text's shingles."""
    from xxhash import xxh64_intdigest
    ones, n = np.zeros(64, np.int64), 0
    for block in shingles((text or "").encode()):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in block], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


class Tree:
    """A BK-tree of 64-bit numbers."""

    def __init__(self):
        self.root: tuple[int, dict] | None = None

    def near(self, value: int, radius: int) -> list[int]:
        """All numbers in the tree that differ from ``value`` in at most ``radius`` bits."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            node, children = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])
        return found

    def add(self, value: int) -> None:
        """Hang up ``value``, which must not be in the tree yet."""
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while (distance := (node ^ value).bit_count()) in children:
            node, children = children[distance]
        children[distance] = (value, {})


def spanning_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links between distinct numbers within ``radius``, without those whose ends are already
    connected by others."""
    tree, parent = Tree(), {}
    for value in values:
        parent[value] = value
        for other in tree.near(value, radius):
            while parent[other] != other:
                parent[other] = parent[parent[other]]
                other = parent[other]
            if other != value:
                parent[other] = value
                yield other, value
        tree.add(value)


def _search(radius: int):
    def run(table: pa.Table) -> pa.Table:
        mask, bits = (table.column(c).to_numpy() for c in ("mask", "bits"))
        order = np.lexsort((bits, bits & mask, mask))
        mask, bits = mask[order], bits[order]
        key = bits & mask
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
        ends = np.r_[starts[1:], len(bits)]
        links = [link for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1])
                 for link in spanning_links(bits.view(np.uint64)[a:b].tolist(), radius)]
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(mask: int, radius: int) -> list[int]:
    """``mask`` with one more block of its free bits each."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [mask | sum(free[i * len(free) // (radius + 1):(i + 1) * len(free) // (radius + 1)])
            for i in range(radius + 1)]


def buckets(prints: DataFrame, radius: int = RADIUS, crowded: int = CROWDED) -> DataFrame:
    """(mask, bits) of each distinct fingerprint in ``prints`` (bits) for each bucket it is in: a
    bucket holds the fingerprints with the same bits under the same mask. Two fingerprints
    within ``radius`` share a bucket."""
    done, rest, masks = None, prints.select(F.lit(0).cast("long").alias("mask"), "bits"), [0]
    while masks:
        cut = {m: _blocks(m, radius) for m in masks}
        masks = [m for m in sorted({m for found in cut.values() for m in found}) if 64 - m.bit_count() > FREE]
        more = F.coalesce(*(F.when(F.col("mask") == _signed(m), F.array(*(F.lit(_signed(x)).cast("long") for x in found)))
                            for m, found in cut.items()))
        entries = rest.select(F.explode(more).alias("mask"), "bits").withColumn("key", F.col("mask").bitwiseAND(F.col("bits")))
        full = (entries.where(F.col("mask").isin([_signed(m) for m in masks])).groupBy("mask", "key").count()
                .where(F.col("count") > crowded).select("mask", "key"))
        full = stored(full, "crowded-buckets")
        if full.isEmpty():
            masks, kept = [], entries
        else:
            kept = entries.join(full, ["mask", "key"], "left_anti")
            rest = stored(entries.join(full, ["mask", "key"], "left_semi").select("mask", "bits"), "cut-again")
        kept = kept.select("mask", "bits")
        done = kept if done is None else done.unionByName(kept)
    return done


def close_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``radius`` bits, directly or through
    others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, fingerprint (16 hexadecimal digits) and component_id (smallest doc_id
    reachable, itself included). Equal texts have equal fingerprints. Empty, blank and NULL
    texts have the fingerprint zero, which links like any other. A row whose doc_id is NULL can
    join a group but never names it; its component is NULL if nothing else is in it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(texts.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    prints = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    shards = max(1, prints.count() * (radius + 1) // SHARD)
    links = (buckets(prints, radius)
             .groupBy(F.pmod(F.xxhash64("mask", F.col("mask").bitwiseAND(F.col("bits"))), F.lit(shards)).alias("shard"))
             .applyInArrow(_search(radius), "a long, b long"))
    met = components(stored(links, "links"))
    named = (prints.join(met, F.col("bits") == F.col("node"), "left")
             .select("bits", "low", F.coalesce("component", "bits").alias("component")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("bits", "component_id")
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
