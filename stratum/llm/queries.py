"""The text operators over the tables of one folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.alignment import align_tokens
from stratum.llm.bk_tree import close_fingerprints
from stratum.llm.decontamination import find_leaks
from stratum.llm.language_model import score_texts
from stratum.llm.ngram_join import similar_groups
from stratum.llm.packing import pack_documents
from stratum.llm.quality import fit_quality, grade_documents
from stratum.llm.storage import fresh_folder
from stratum.llm.token_counts import count_tokens
from stratum.llm.token_files import read_token_files, token_checksums, write_token_files
from stratum.llm.tokenizer import tokenizer_file
from stratum.llm.toxicity import learn_toxicity, score_toxicity

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id. Fold 2 is held out."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(fold(4) != 2))
    return score_toxicity(docs, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in training sequences of 2048."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    return grade_documents(docs, fit_quality(docs, table(spark, folder, "labels")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    learn = "pmod(crc32(cast(cast(doc_id AS string) AS binary)), 7) != 2"
    return (score_texts(table(spark, folder, "documents"), learn)
            .select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document is in."""
    return similar_groups(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and check what the files hold."""
    files = fresh_folder(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files, tokenizer_file(WORD_TOKENIZER))
    return token_checksums(read_token_files(spark, files))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return align_tokens(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))


def close_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of close ones."""
    return close_fingerprints(table(spark, folder, "documents"))
