"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratum.session import shared_dir


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``; what is written there goes when the
    session's JVM ends."""
    folder = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither compute it again nor depend on
    executors that may be lost."""
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
