"""Product catalogue extracts to the type 2 product dimension, and catalogue audits.

Extracts are complete catalogues, taken quarterly. The dimension tracks
``category`` and ``product_name``; its effective dates are extract dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.operators.history import (apply_snapshot, history_from_snapshots,
                                       unambiguous_listings)

PRODUCT_KEY = ["product_id"]
ATTRIBUTES = ["product_name", "category"]
TRACKED = ["category", "product_name"]
DIM_COLUMNS = ["product_id", "product_name", "category", "effective_start_date",
               "effective_end_date", "is_current"]


def accepted_listings(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per extract date, one listing per product; conflicting listings rejected."""
    return unambiguous_listings(snapshots, PRODUCT_KEY, ATTRIBUTES, by=["snapshot_date"])


def product_dimension(snapshots: DataFrame) -> DataFrame:
    """The dimension after applying every extract oldest first, in one pass per product."""
    accepted, _ = accepted_listings(snapshots)
    dim = history_from_snapshots(accepted, PRODUCT_KEY, TRACKED, ATTRIBUTES, "snapshot_date")
    return dim.select(*DIM_COLUMNS)


def apply_extract(dim: DataFrame, extract: DataFrame, extract_date) -> tuple[DataFrame, DataFrame]:
    """One incremental step: the dimension after one extract, and the rejected products."""
    accepted, rejected = unambiguous_listings(extract, PRODUCT_KEY, ATTRIBUTES)
    new_dim = apply_snapshot(dim, accepted.select(*PRODUCT_KEY, *ATTRIBUTES), PRODUCT_KEY,
                             TRACKED, F.lit(extract_date).cast("date"))
    return new_dim.select(*DIM_COLUMNS), rejected


def catalog_changes(snapshots: DataFrame) -> DataFrame:
    """Products whose category or name changed between consecutive extract dates.

    Only products listed unambiguously in both extracts of a pair are compared; a product
    missing from the earlier extract is not compared with older ones.
    """
    # One date per extract: a handful of scalars, paired on the driver.
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    spark = snapshots.sparkSession
    pairs = spark.createDataFrame(list(zip(dates[1:], dates[:-1])),
                                  "snapshot_date date, previous_date date")
    accepted, _ = accepted_listings(snapshots)
    new = accepted.join(F.broadcast(pairs), "snapshot_date")
    old = accepted.select(F.col("snapshot_date").alias("previous_date"), "product_id",
                          F.col("product_name").alias("old_name"),
                          F.col("category").alias("old_category"))
    both = new.join(old, ["previous_date", "product_id"])
    cat_changed = ~F.col("old_category").eqNullSafe(F.col("category"))
    name_changed = ~F.col("old_name").eqNullSafe(F.col("product_name"))
    return (both.where(cat_changed | name_changed)
            .select("product_id", "previous_date", "snapshot_date", "old_category",
                    F.col("category").alias("new_category"), "old_name",
                    F.col("product_name").alias("new_name"),
                    cat_changed.alias("category_changed"), name_changed.alias("name_changed")))


def snapshot_duplicates(snapshots: DataFrame) -> DataFrame:
    """Products listed more than once in one extract, and whether the listings conflict."""
    return (snapshots.groupBy("snapshot_date", "product_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct(F.struct(*ATTRIBUTES)).alias("distinct_listings"))
            .where(F.col("listings") > 1)
            .withColumn("conflicting", F.col("distinct_listings") > 1))
