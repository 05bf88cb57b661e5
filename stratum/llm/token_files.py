"""Token ids of a corpus as Parquet files that can be read in part.

One row per document in ascending doc_id order: its ids as a list column and its place in the
corpus as plain columns. Row groups and pages are small enough for a reader to take a few
documents, or the counts alone, without the rest; ids are dictionary or delta encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.tokenizer import encoder, read_tokenizer
from stratum.llm.words import slices

END_ID = 2
ROW_GROUP = 32 << 20
PAGE = 256 << 10


def _encode(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block, before = encoder(definition).encode, TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            end = np.array([end_id], np.uint32)
            parts = [p for ids in encode([t or "" for t in batch.column("text").to_pylist()]) for p in (ids, end)]
            n = np.array([len(p) for p in parts]).reshape(-1, 2).sum(1)
            at = np.concatenate([[0], np.cumsum(n)])
            ids = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(parts).view(np.int32)))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.full(len(n), block, np.int64)), pa.array(before + at[:-1]),
                 pa.array(n), ids], ["doc_id", "block", "block_start", "n_tokens", "ids"])
            before += int(at[-1])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      encoding: str = "dictionary", row_group: int = ROW_GROUP, page: int = PAGE) -> None:
    """Encode every text of ``docs`` (doc_id, text), append ``end_id`` and write ``folder``.

    Files in name order hold ascending doc_ids, NULL first; rows that share one follow by text.
    A NULL or empty text is the end id alone. ``encoding`` is "dictionary" or "delta".
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(_encode(read_tokenizer(tokenizer), end_id),
                 "doc_id long, block long, block_start long, n_tokens long, ids array<int>")
     .write.option("parquet.block.size", row_group).option("parquet.page.size", page)
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "PARQUET_1_0" if encoding == "dictionary" else "PARQUET_2_0")
     .option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ids of each document. What a
    query doesn't select isn't read."""
    rows = spark.read.parquet(folder)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task.
    blocks = (rows.groupBy("block").agg(F.sum("n_tokens").alias("n"))
              .select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(blocks), "block")
            .select("doc_id", (F.col("before") + F.col("block_start")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        at, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                               pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, and ids_crc32 of the ids as little-endian 32-bit numbers."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
