"""Documents linked by the Jaccard similarity of their word shingles, by vertical partitioning.

All distinct shingles, in one global order, are cut into fragments by hash range. Each
fragment is handled by itself: it finds which shingles occur in several sets, and later
counts the part of a pair's overlap that lies in it; the parts are summed per pair. Shingles
of a single set can't add to any overlap, which leaves the few sets made up mostly of shared
ones. Rarest-first prefixes of those give the candidate pairs.

No group is expanded into all its pairs. Equal sets are one set from the start. In each
bucket of candidates every set is first compared with one hub only, the set with the largest
shared portion; sets that have met are one component then, and only pairs of different
components whose size, shared portion and parity bitmaps leave a link possible are compared.
All filters are exact bounds, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.components import components
from stratum.llm.storage import stored
from stratum.llm.words import mix, shingle_hashes, slices, word_hashes

THRESHOLD = 75           # per cent of the union
FRAGMENT_ITEMS = 1 << 21  # shingles a fragment holds on average
PARTS = 16               # fragments in which a pair's overlap is counted
BITS = 1024              # of the parity bitmap
FREQUENT = 1000          # a shingle in over one of this many documents is frequent
SLOTS = 32               # tasks over which the sets of one group are spread
_EVER = np.uint32(0xFFFFFFFF)

_PACKED = "key int, sets binary, sizes binary, counts binary, items binary, found binary"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, row starts, and an id for each row's set."""
    items, first = shingle_hashes(*word_hashes(column))
    for a, b in zip(first[:-1], first[1:]):
        items[a:b].sort()
    new = np.ones(len(items), bool)
    new[1:] = items[1:] != items[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    first = np.concatenate([[0], np.cumsum(new)])[first]
    items = items[new]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items), dtype=np.uint64)])
    return items, first, mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one for each shingle frequent within a slice of them."""
    for batch in slices(batches):
        items, first, sets = shingle_sets(batch.column("text"))
        found, counts = np.unique(items, return_counts=True)
        often = counts >= max(8, batch.num_rows / (FREQUENT / 4))
        n, m = batch.num_rows, int(often.sum())
        yield pa.record_batch([
            pa.concat_arrays([batch.column("doc_id").cast(pa.int64()), pa.nulls(m, pa.int64())]),
            pa.concat_arrays([pa.array(sets), pa.array(found[often].view(np.int64))]),
            pa.concat_arrays([pa.array(np.diff(first)), pa.nulls(m, pa.int64())]),
            pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(counts[often].astype(np.int64))]),
        ], ["doc_id", "set_id", "n_shingles", "copies"])


def _pack(key: np.ndarray, sets: np.ndarray, sizes: np.ndarray, items: np.ndarray,
          found: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Entries (one per set and item) as one row for each key, with a set's entries together."""
    order = np.lexsort((sets, key))
    key, sets, sizes, items = key[order], sets[order], sizes[order], items[order]
    found = None if found is None else found[order]
    ends = np.flatnonzero(np.r_[key[1:] != key[:-1], True]) + 1 if len(key) else []
    rows, at = [], 0
    for end in ends:
        s = sets[at:end]
        new = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
        rows.append((int(key[at]), s[new].tobytes(), sizes[at:end][new].astype(np.int32).tobytes(),
                     np.diff(np.r_[new, end - at]).astype(np.int32).tobytes(),
                     items[at:end].tobytes(), b"" if found is None else found[at:end].tobytes()))
        at = end
    kinds = [pa.int32()] + [pa.binary()] * 5
    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                          ["key", "sets", "sizes", "counts", "items", "found"])


def _unpack(table: pa.Table, item: type) -> tuple[np.ndarray, ...]:
    """What _pack took, of all rows of a table."""
    whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    counts = whole("counts", np.int32)
    return (np.repeat(whole("sets", np.int64), counts), np.repeat(whole("sizes", np.int32), counts),
            whole("items", item), whole("found", np.uint32))


def _deal(fragments: int, frequent: np.ndarray):
    """Deal the shingles of all documents to fragments; the frequent ones, known to be shared,
    go by set, so that none of them fills a fragment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            items, first, ids = shingle_sets(batch.column("text"))
            keep = np.zeros(len(ids), bool)
            for i, s in enumerate(ids.tolist()):
                if s not in seen:
                    seen.add(s)
                    keep[i] = True
            n = np.diff(first)
            items, ids, sizes = items[np.repeat(keep, n)], np.repeat(ids[keep], n[keep]), np.repeat(n[keep], n[keep])
            at = np.searchsorted(frequent, items)
            often = np.zeros(len(items), bool)
            if len(frequent):
                often = frequent[np.minimum(at, len(frequent) - 1)] == items
            rare = ~often
            high = items >> np.uint64(32)
            key = ((high * np.uint64(fragments)) >> np.uint64(32)).astype(np.int32)
            yield from _pack(key[rare], ids[rare], sizes[rare], items[rare].astype(np.uint32))
            key = fragments + (ids.view(np.uint64) % np.uint64(fragments)).astype(np.int32)
            yield from _pack(key[often], ids[often], sizes[often], items[often])
    return run


def _shared(fragments: int):
    """Of one fragment, the entries whose shingle lies in several sets, dealt by set."""
    def run(table: pa.Table) -> pa.Table:
        key = table.column("key")[0].as_py()
        sets, sizes, items, _ = _unpack(table, np.uint64 if key >= fragments else np.uint32)
        order = np.lexsort((sets, items))
        sets, sizes, items = sets[order], sizes[order], items[order]
        new = np.r_[True, (items[1:] != items[:-1]) | (sets[1:] != sets[:-1])]
        sets, sizes, items = sets[new], sizes[new], items[new]
        if key >= fragments:
            found = np.full(len(items), _EVER)
        else:
            starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
            n = np.diff(np.r_[starts, len(items)])
            found = np.repeat(n, n).astype(np.uint32)
            more = found > 1
            sets, sizes, found = sets[more], sizes[more], found[more]
            items = mix(items[more].astype(np.uint64) + (np.uint64(key) << np.uint64(32)))
        to = (mix(sets.view(np.uint64)) % np.uint64(fragments)).astype(np.int32)
        return pa.Table.from_batches(list(_pack(to, sets, sizes, items, found)))
    return run


def _outline(threshold: int):
    """Rows for the sets that can link at all: prefix of shared shingles, rarest first, parity
    bitmap, and the shared shingles by part."""
    def run(table: pa.Table) -> pa.Table:
        sets, sizes, items, found = _unpack(table, np.uint64)
        order = np.lexsort((items, found, sets))
        sets, sizes, items = sets[order], sizes[order].astype(np.int64), items[order]
        starts = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1]]) if len(sets) else []
        out = []
        for a, b in zip(starts, np.r_[starts[1:], len(sets)].astype(int) if len(sets) else []):
            size, shared = int(sizes[a]), int(b - a)
            if 100 * shared < threshold * size:
                continue
            own = items[a:b]
            reach = size - (threshold * size + 99) // 100 + 1 - (size - shared)
            parity = np.bincount((own % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
            part = (own >> np.uint64(60)).astype(int)
            out.append((int(sets[a]), size, shared, own[:reach].view(np.int64),
                        np.packbits(parity.astype(np.uint8)).view(np.int64),
                        [own[part == p].view(np.int64) for p in range(PARTS)]))
        columns = list(zip(*out)) if out else [[]] * 6
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.list_(pa.int64()))]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        ["set_id", "size", "shared", "prefix", "parity", "parts"])
    return run


def _possible(threshold: int):
    """Whether sizes and shared portions of two sets, prefixed x_ and y_, allow a link."""
    most = F.least("x_shared", "y_shared")
    return (100 + threshold) * most >= threshold * (F.col("x_size") + F.col("y_size"))


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that link. Each part counts its own overlap."""
    parts = sets.select("set_id", "size", F.posexplode("parts").alias("part", "items"))
    side = lambda end, name: parts.select(F.col("set_id").alias(end), F.col("size").alias(f"{name}_size"),
                                          "part", F.col("items").alias(name))
    return (pairs.join(side("a", "x"), "a").join(side("b", "y"), ["b", "part"])
            .groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("x", "y"))).alias("common"),
                                   F.first(F.col("x_size") + F.col("y_size")).alias("both"))
            .where((100 + threshold) * F.col("common") >= threshold * F.col("both"))
            .select("a", "b"))


def similar_groups(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Group documents whose sets of distinct 5-word shingles overlap in ``threshold`` per cent
    of their union or more, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, n_shingles (size of its set), component_id (smallest doc_id reachable, itself
    included). A text of fewer than five words has its whole sequence as one shingle. Empty,
    blank and NULL texts have none and stay alone. A row whose doc_id is NULL can join a group
    but never names it; its component is NULL if nothing else is in it. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    seen = stored(texts.mapInArrow(_describe, "doc_id long, set_id long, n_shingles long, copies long"), "sets")
    rows = seen.where("copies IS NULL").select("doc_id", "set_id", "n_shingles")
    n, total = rows.agg(F.count("*"), F.sum("n_shingles")).first()
    # Each document has its own size in shingles, so at most FREQUENT times their mean size are as frequent.
    frequent = (seen.where("copies IS NOT NULL").groupBy("set_id").agg(F.sum("copies").alias("copies"))
                .where(F.col("copies") >= max(8, n / FREQUENT)).select("set_id").collect())
    frequent = np.sort(np.array([r["set_id"] for r in frequent], np.int64).view(np.uint64))
    fragments = max(1, -(-(total or 0) // FRAGMENT_ITEMS))

    sets = stored(
        texts.mapInArrow(_deal(fragments, frequent), _PACKED)
        .groupBy("key").applyInArrow(_shared(fragments), _PACKED)
        .groupBy("key").applyInArrow(_outline(threshold), "set_id long, size long, shared long, "
                                     "prefix array<long>, parity array<long>, parts array<array<long>>"),
        "shared-shingles")

    entries = sets.select("set_id", "size", "shared", F.explode("prefix").alias("item"))
    hubs = (entries.groupBy("item")
            .agg(F.max(F.struct(F.col("shared") / F.col("size"), "set_id", "size", "shared")).alias("hub"),
                 F.count("*").alias("n"))
            .where("n > 1")
            .select("item", F.col("hub.set_id").alias("b"), F.col("hub.size").alias("y_size"),
                    F.col("hub.shared").alias("y_shared")))
    near = (entries.select("item", F.col("set_id").alias("a"), F.col("size").alias("x_size"),
                           F.col("shared").alias("x_shared"))
            .join(hubs, "item").where(F.col("a") != F.col("b")).where(_possible(threshold))
            .select("a", "b").distinct())
    links = stored(_linked(near, sets, threshold), "links")
    met = components(links)

    label = (sets.join(met, sets["set_id"] == met["node"], "left")
             .select("set_id", "size", "shared", "prefix", "parity",
                     F.coalesce("component", "set_id").alias("component")))
    entries = label.withColumn("item", F.explode("prefix")).drop("prefix")
    # Of two sets in different components one at least lies outside the largest component that
    # holds their shingle, so a common passage isn't compared with itself.
    largest = (entries.groupBy("item", "component").count()
               .groupBy("item").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n"))
               .where("n > 1").select("item", F.col("top.component").alias("largest")))
    entries = entries.join(largest, "item")
    side = lambda end, name: entries.select(
        "item", F.col("set_id").alias(end), (F.col("component") == F.col("largest")).alias(f"{name}_largest"),
        *(F.col(c).alias(f"{name}_{c}") for c in ("size", "shared", "parity", "component")))
    apart = sum((F.bit_count(F.col("x_parity")[i].bitwiseXOR(F.col("y_parity")[i])) for i in range(BITS // 64)), F.lit(0))
    # Shingles outside the shared ones lie in one of the two sets only.
    apart = apart + F.col("x_size") - F.col("x_shared") + F.col("y_size") - F.col("y_shared")
    rest = (side("a", "x").where("NOT x_largest").join(side("b", "y"), "item")
            .where((F.col("y_largest") | (F.col("a") < F.col("b"))) & (F.col("x_component") != F.col("y_component")) & _possible(threshold)
                   & ((100 + threshold) * apart <= (100 - threshold) * (F.col("x_size") + F.col("y_size"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    more = stored(_linked(rest, sets, threshold), "more-links")
    if not more.isEmpty():
        met = components(met.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    lows = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    found = lows.join(met, F.col("set_id") == F.col("node"), "left").select("set_id", "low", "component")
    # Sets of a very large group take their name from one of several copies of it.
    slot = F.pmod("set_id", F.lit(SLOTS))
    lowest = (found.where("component IS NOT NULL").groupBy("component").agg(F.min("low").alias("component_id"))
              .withColumn("slot", F.explode(F.expr(f"sequence(0L, {SLOTS - 1}L)"))))
    named = (found.withColumn("slot", slot).join(lowest, ["component", "slot"], "left")
             .select("set_id", F.when(F.col("component").isNull(), F.col("low")).otherwise(F.col("component_id")).alias("component_id")))
    return (rows.where("n_shingles > 0").join(named, "set_id").select("doc_id", "n_shingles", "component_id")
            .unionByName(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def keep_one_of_each(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest
    doc_id. Rows that repeat a doc_id count as one document. Rows without one all stay."""
    groups = similar_groups(docs, threshold)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL"))
