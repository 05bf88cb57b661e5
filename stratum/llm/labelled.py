"""Documents as the models take them: texts, bounded labelled samples, and rows to keep."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.words import BLOCK, slices


def texts_only(docs: DataFrame) -> DataFrame:
    """doc_id and text of ``docs``, in the types the models take."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """doc_id, text and label of at most ``most`` labelled documents, picked by a hash of the
    id. The sample of labels is small, so the join sends it to the documents."""
    some = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("label"))
            .where("doc_id IS NOT NULL AND label IS NOT NULL")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return texts_only(docs).join(F.broadcast(some), "doc_id")


def keep_rows(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray], limit: int = 4 * BLOCK) -> DataFrame:
    """The rows of ``docs`` for whose texts ``keep`` says True, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=limit):
            yield batch.filter(pa.array(keep(batch.column("text")), pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
