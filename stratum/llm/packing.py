"""Packing token sequences of documents into rows of a fixed length.

Only the histogram of piece lengths is packed, longest first, each piece into the sequence
that is shortest so far. Sequences filled alike are one entry with a count, so the work
depends on the number of lengths and not of documents. An entry says which ranks among the
pieces of one length go where; pieces find their place by their rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.storage import stored
from stratum.llm.tokenizer import encoder, read_tokenizer
from stratum.llm.words import slices

CAPACITY = 2048
END_ID = 1


def pack_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Placement of all pieces counted in ``histogram`` (length: count).

    Entries are (length, first rank, sequences, copies, first sequence, offset): pieces of that
    length with the next sequences * copies ranks go to that many sequences in turn, the first
    round at the offset and each further round behind the one before.
    """
    places, open_, used = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_ and -open_[0][0] >= length:
                space, first, n = heapq.heappop(open_)
                space = -space
                if left < n:
                    heapq.heappush(open_, (-space, first + left, n - left))
                    n = left
                after = -open_[0][0] if open_ else 0
                copies = max(1, min(space // length, left // n, -(-(space - after) // length)))
            else:
                copies = min(capacity // length, left)
                n, first, space = left // copies, used, capacity
                used += n
            places.append((length, rank, n, copies, first, capacity - space))
            rank, left = rank + n * copies, left - n * copies
            if space > copies * length:
                heapq.heappush(open_, (copies * length - space, first, n))
    return places


def _pieces(definition: str, capacity: int, end_id: int):
    """Cut each document's ids into pieces; number the pieces of each length within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = encoder(definition).encode, TaskContext.get().partitionId()
        ranks = [0] * (capacity + 1)
        for batch in slices(batches):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(texts)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), capacity):
                    piece = ids[at:at + capacity]
                    n = len(piece)
                    rows.append((doc, at, n, zlib.crc32(piece), len(ids), block, ranks[n]))
                    ranks[n] += 1
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "block", "rank"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize every text, add ``end_id``, and place all ids in sequences of ``capacity``.

    ``docs`` has doc_id and text; other columns are ignored. Returns one row per piece: doc_id,
    start (ids of its document before it), length, ids_crc32 (of its ids as little-endian
    32-bit numbers), doc_tokens, sequence_id, offset (place in the sequence, without gaps from
    0). Only documents longer than a sequence are cut. A NULL or empty text is the end id
    alone; repeated rows are packed each; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(
        _pieces(read_tokenizer(tokenizer), capacity, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, block long, rank long"), "pieces")
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    # At most one row per possible length.
    histogram = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        pack_lengths(histogram, capacity),
        "length long, first_rank long, sequences long, copies long, first_sequence long, at long")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    nth = F.col("before") + F.col("rank") - F.col("first_rank")
    # The placement depends on the lengths alone, so its size has a bound and it can be sent to all tasks.
    return (pieces.join(blocks, ["length", "block"]).join(F.broadcast(places), "length")
            .where((nth >= 0) & (nth < F.col("sequences") * F.col("copies")))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + nth % F.col("sequences")).alias("sequence_id"),
                    (F.col("at") + F.floor(nth / F.col("sequences")) * F.col("length")).alias("offset")))
