"""Reading the raw warehouse inputs and the layer tables.

Raw inputs are Parquet files named after their table in one folder. Reads are lazy, so
Catalyst prunes each scan to the columns and row groups a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("order_versions", "click_events", "customer_versions", "product_snapshots",
              "order_landing_lines", "ingestion_watermarks", "reader_access")


def raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input table from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


class RawInputs:
    """The raw tables in one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return raw_table(self.spark, self.folder, name)
        raise AttributeError(name)
