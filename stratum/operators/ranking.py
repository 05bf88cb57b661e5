"""Global ranks without funnelling rows into one task.

A window with no partition moves every row to a single task. ``rank_by`` instead
counts rows per distinct value (partial aggregation, so a value shared by a third of
the rows is one row after the map side), range-partitions the distinct values, takes
a running count inside each range partition, and adds the counts of the ranges before
it. Only one number per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, value: str, order: Column, rank_col: str = "rank",
            partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows strictly before this row's value in ``order``.

    ``order`` is a sort expression on ``value`` (e.g. ``F.col(v).desc_nulls_last()``);
    rows with equal values share a rank, as SQL ``RANK()``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n, order).withColumn("_pid", F.spark_partition_id())
    local = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # Range bounds come from a sample, so the partition ids are fixed once by writing
    # the (distinct-value) table to the reliable checkpoint folder.
    within = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0))).checkpoint()
    totals = sorted((r["_pid"], r["_t"]) for r in
                    within.groupBy("_pid").agg(F.sum("_n").alias("_t")).collect())
    offsets, running = [], 0
    for pid, total in totals:
        offsets.append((pid, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    ranks = (within.join(F.broadcast(offset_df), "_pid")
             .select(F.col(value).alias("_v"),
                     (F.col("_off") + F.col("_before") + 1).cast("int").alias(rank_col)))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left").drop("_v"))
