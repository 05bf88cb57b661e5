"""A manifest of a data set: one digest for all rows, and for each row the proof that it is in.

Rows are the leaves of hash trees, one for each value of a column, whose roots are the leaves of
one last tree. Nodes are labelled so that children come before their parent. Time-forward
processing takes them in that order from a priority queue: each node finds the digests its
children sent, and sends its own on to its parent. In the reversed sweep each node gets the rest
of its proof from its parent and passes it on to its children, longer by one step.

A task sweeps blocks of 2**HEIGHT leaves. What a block sends on is a row of a table, which Spark
sorts to the block of its receiver, so neither queue nor tree needs to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored

HEIGHT = 12
_STEPS = "array<struct<before string, after string>>"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each after its length in bytes, so that no two different rows
    read the same. NULL differs from an empty value."""
    value = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(value, columns)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def sweep_up(leaves: list[str], height: int) -> list[list[str]]:
    """The digests of all nodes of a block, level by level. Two consecutive nodes have one parent;
    a last one may have its parent alone."""
    queue, levels = [], [[] for _ in range(height + 1)]
    for place, digest in enumerate(leaves):
        heappush(queue, (0, place, digest))
    while queue:
        level, place, digest = heappop(queue)
        if level and place % 2 == 0 and queue and queue[0][:2] == (level, place + 1):
            digest += heappop(queue)[2]
        if level:
            place, digest = place // 2, sha256(digest.encode()).hexdigest()
        levels[level].append(digest)
        if level < height:
            heappush(queue, (level + 1, place, digest))
    return levels


def sweep_down(levels: list[list[str]]) -> list[tuple[tuple[str, str], ...]]:
    """For each leaf the steps of its proof within the block: the siblings before and after."""
    proofs: list[tuple[tuple[str, str], ...]] = [()]
    for nodes in reversed(levels[:-1]):
        proofs = [((nodes[i - 1], "") if i % 2 else ("", nodes[i + 1]) if i + 1 < len(nodes) else ("", ""),
                   *proofs[i // 2]) for i in range(len(nodes))]
    return proofs


def _pack(step: int):
    """One block as one row, with the digest it sends on."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place").combine_chunks()
        block, height = (table.column(c)[0].as_py() for c in ("block", "height"))
        whole = lambda name: pa.ListArray.from_arrays(pa.array([0, table.num_rows], pa.int32()), _flat(table.column(name)))
        top = sweep_up(table.column("digest").to_pylist(), min(height, step))[-1][0]
        return pa.table([table.column("tree")[:1], pa.array([block], pa.int64()), pa.array([height], pa.int32()),
                         pa.array([top]), whole("digest"), whole("row")],
                        ["tree", "place", "height", "top", "digests", "rows"])
    return run


def _flat(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks)


def _unpack(step: int):
    """The leaves of each block with their proofs up to the root of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _leaves(batch.slice(i, 1), step)
    return run


def _leaves(block: pa.RecordBatch, step: int) -> pa.RecordBatch:
    digests, height, above = (block.column(c)[0].as_py() for c in ("digests", "height", "above"))
    above = tuple((s["before"], s["after"]) for s in above)
    proofs = [own + above for own in sweep_down(sweep_up(digests, min(height, step)))]
    steps = [s for proof in proofs for s in proof]
    steps = pa.StructArray.from_arrays([pa.array([s[k] for s in steps], pa.string()) for k in (0, 1)], ["before", "after"])
    n, first = len(digests), block.column("place")[0].as_py() << step
    at = [i * len(proofs[0]) for i in range(n + 1)]
    same = lambda name: pa.concat_arrays([block.column(name)] * n)
    return pa.record_batch(
        [same("tree"), pa.array(range(first, first + n), pa.int64()), pa.array(digests), same("root"),
         pa.ListArray.from_arrays(pa.array(at, pa.int32()), steps), block.column("rows").flatten()],
        ["tree", "place", "digest", "root", "proof", "row"])


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place in their tree and the tree's height."""
    keys = ["tree", *order, "digest"]
    rows = stored(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("at", 33)
    before = Window.partitionBy("tree").orderBy("part")
    # One row for each tree and each partition it reaches into.
    parts = (rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", "first", (F.sum("n").over(before) - F.col("n")).alias("ahead"),
                     F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    rows, parts = rows.withColumn("part", part).alias("r"), parts.alias("p")
    return (rows.join(parts, F.col("r.tree").eqNullSafe(F.col("p.tree")) & (F.col("r.part") == F.col("p.part")))
            .select("r.tree", (F.col("ahead") + F.col("at") - F.col("first")).alias("place"),
                    F.length(F.bin(F.col("size") - 1)).cast("int").alias("height"), "size", "digest", "row")
            .withColumn("height", F.when(F.col("size") > 1, F.col("height")).otherwise(0)).drop("size"))


def _grow(leaves: DataFrame, order: list[str], step: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, from the leaves up, and each tree's root: (tree, digest)."""
    nodes, rounds = _placed(leaves, order), []
    kind = leaves.schema
    packed = (f"tree {kind['tree'].dataType.simpleString()}, place long, height int, top string, "
              "digests array<string>, rows array<%s>")
    while True:
        row = nodes.schema["row"].dataType.simpleString()
        blocks = stored(nodes.withColumn("block", F.shiftright("place", step)).groupBy("tree", "block")
                        .applyInArrow(_pack(step), packed % row), "blocks")
        rounds.append(blocks)
        sent = blocks.select("tree", "place", (F.col("height") - step).alias("height"), F.col("top").alias("digest"),
                             F.lit(True).alias("row"))
        sent = sent.withColumn("height", F.greatest("height", F.lit(0)))
        if sent.where("height > 0").isEmpty():
            return rounds, sent.select("tree", "digest")
        nodes = sent


def _prove(rounds: list[DataFrame], above: DataFrame, step: int) -> DataFrame:
    """All leaves with their proofs: those of their tree's root (tree, root, proof) and the steps
    below it."""
    held = above.select("tree", F.lit(0).cast("long").alias("place"), "root", F.col("proof").alias("above"))
    for blocks in reversed(rounds):
        b, h = blocks.alias("b"), held.alias("h")
        row, tree, root = (t.dataType for t in (blocks.schema["rows"], blocks.schema["tree"], held.schema["root"]))
        leaves = (b.join(h, F.col("b.tree").eqNullSafe(F.col("h.tree")) & (F.col("b.place") == F.col("h.place")))
                  .select("b.tree", "b.place", "height", "digests", "rows", "root", "above")
                  .mapInArrow(_unpack(step), f"tree {tree.simpleString()}, place long, digest string, root {root.simpleString()}, "
                                       f"proof {_STEPS}, row {row.elementType.simpleString()}"))
        held = leaves.select("tree", "place", "root", F.col("proof").alias("above"))
    return leaves


def manifest(rows: DataFrame, tree: str, order: list[str], digest: Column, keep: list[str],
             step: int = HEIGHT) -> DataFrame:
    """The columns ``keep`` of all ``rows`` with leaf, subroot, root and proof (the siblings before
    and after, from the leaf up to the root), which may not be among ``keep``.

    Each value of the column ``tree`` has a tree, NULL included, of its rows by ``order``; rows
    that tie follow by digest. The roots of these trees, in order of the value, are the leaves of
    the last tree. ``digest`` gives a row's leaf. A single row is its own subroot. An empty table
    gives an empty result. One task sweeps ``step`` levels of up to 2**step leaves at a time.
    """
    sort = [F.col(c).alias(f"_{i}") for i, c in enumerate(order)]
    leaves = rows.select(F.col(tree).alias("tree"), *sort, digest.alias("digest"), F.struct(*keep).alias("row"))
    trees, subroots = _grow(leaves, [f"_{i}" for i in range(len(order))], step)
    last = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("value"), "digest",
                           F.struct(F.col("tree").alias("value"), F.col("digest").alias("subroot")).alias("row"))
    top, root = _grow(last, ["value"], step)
    known = _prove(top, root.select("tree", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("proof")), step)
    above = known.select(F.col("row.value").alias("tree"), F.struct("row.subroot", "root").alias("root"), "proof")
    return _prove(trees, above, step).select("row.*", F.col("digest").alias("leaf"), "root.subroot", "root.root", "proof")
