"""Product recommendations learned from who bought what.

A product scores by how many buyers it has, raised by how many of those who bought one of the
buyer's own latest products bought it too. Work stays linear in the number of purchases: each
buyer pairs only their latest ``ANCHORS`` products with the others, and looks only as far down
the list of bestsellers as they can have bought from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.operators.ranking import rank_by

# How many of a buyer's latest products are paired with others.
ANCHORS = 3
# A pair counts for little until about this many buyers have had the first product.
CAUTION = 200


def recommend(fact: DataFrame, cutoff: dt.date, k: int = 10) -> DataFrame:
    """The ``k`` best products for each buyer of the facts before ``cutoff`` that they haven't
    bought by then, or all such products if those are fewer; rank 1 is the best."""
    past = fact.where(F.col("product_id").isNotNull() & (F.col("order_date") < F.lit(cutoff)))
    bought = (past.groupBy("customer_id", "product_id").agg(F.max("order_date").alias("last"))
              .checkpoint())
    popular = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    # Equal counts get places of their own through the product id.
    popular = popular.withColumn("_place", F.struct((-F.col("buyers")).alias("n"), "product_id")).checkpoint()
    places = rank_by(popular, "_place", F.col("_place").asc(), "place").drop("_place").checkpoint()

    # The first k + b bestsellers hold at least k that a buyer of b products hasn't bought.
    depth = bought.groupBy("customer_id").agg((F.count(F.lit(1)) + k).cast("int").alias("depth"))
    listed = (depth.select("customer_id", F.explode(F.sequence(F.lit(1), "depth")).alias("place"))
              .join(places, "place").select("customer_id", "product_id"))

    # Spark keeps the first few rows of each buyer before it shuffles them for these ranks.
    latest_first = Window.partitionBy("customer_id").orderBy(F.col("last").desc(), "product_id")
    anchors = (bought.withColumn("_n", F.row_number().over(latest_first)).where(F.col("_n") <= ANCHORS)
               .select("customer_id", F.col("product_id").alias("anchor")))
    pairs = (bought.join(anchors, "customer_id").where(F.col("anchor") != F.col("product_id"))
             .groupBy("anchor", "product_id").agg(F.count(F.lit(1)).alias("both")).checkpoint())
    closest = Window.partitionBy("anchor").orderBy(F.col("both").desc(), "product_id")
    related = (pairs.withColumn("_n", F.row_number().over(closest)).where(F.col("_n") <= 2 * k)
               .join(anchors, "anchor").select("customer_id", "product_id"))

    offered = listed.union(related).distinct().join(bought, ["customer_id", "product_id"], "left_anti")
    share = places.select("product_id", (F.col("buyers") / F.lit(max(depth.count(), 1))).alias("share"))
    weight = places.select(F.col("product_id").alias("anchor"), (F.col("buyers") + CAUTION).alias("of"))
    likely = (F.coalesce("both", F.lit(0)) + CAUTION * F.col("share")) / F.col("of")
    scored = (offered.join(share, "product_id").join(anchors.join(weight, "anchor"), "customer_id")
              .join(pairs, ["anchor", "product_id"], "left")
              .groupBy("customer_id", "product_id").agg(F.sum(F.round(likely, 12)).alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.round("score", 9).desc(), "product_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id"))
