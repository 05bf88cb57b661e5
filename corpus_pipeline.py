"""Raw documents to packed training sequences, in stages that each take what the one before kept.

Each stage is a function of (spark, docs, folder): the documents so far and the folder that
holds the labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm.decontamination import drop_leaks
from stratum.llm.ngram_join import keep_one_of_each
from stratum.llm.packing import pack_documents
from stratum.llm.quality import fit_quality, keep_good
from stratum.llm.queries import WORD_TOKENIZER, table
from stratum.llm.storage import stored
from stratum.llm.tokenizer import tokenizer_file
from stratum.llm.toxicity import drop_toxic, learn_toxicity


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, fit_quality(docs, table(spark, folder, "labels")))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, learn_toxicity(docs, table(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("decontamination", no_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each stage's result stored before the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
