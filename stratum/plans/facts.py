"""Silver to gold: the order fact.

The fact is silver orders plus the buyer's region from silver customers, matched on
``customer_id`` by exact text; unknown buyers get a NULL region. It is stored
partitioned by month of ``order_date``.

The join is left outer on ``customer_id``. Silver customers hold one row per customer,
so Spark broadcasts them when its size estimate is under the broadcast threshold and
otherwise uses a sort-merge join; adaptive execution splits the partitions of the few
buyer accounts that carry a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import month_start
from stratum.operators.history import join_as_of

FACT_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "amount",
                "order_status", "region"]
REQUIRED = ["order_id", "customer_id", "order_date"]
PARTITION = "order_month"


def order_fact(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """One row per silver order with its buyer's region."""
    regions = silver_customers.select("customer_id", "region")
    return (silver_orders.select(*[c for c in FACT_COLUMNS if c != "region"])
            .join(regions, "customer_id", "left")
            .select(*FACT_COLUMNS))


def with_partition(fact: DataFrame) -> DataFrame:
    """Fact rows with their storage partition, the first day of the order month."""
    return fact.withColumn(PARTITION, month_start(F.col("order_date")))


MART_COLUMNS = [*FACT_COLUMNS, "product_name", "category", "customer_segment", "region_at_order"]


def order_mart(fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Every order with its product's and buyer's attributes as they stood on the order date,
    NULL where no version was valid. ``region`` stays the buyer's present one."""
    validity = ["effective_start_date", "effective_end_date"]
    listed = join_as_of(fact, product_dim.select("product_id", "product_name", "category", *validity),
                        ["product_id"], "order_date", how="left").drop(*validity)
    buyers = customer_dim.select("customer_id", "customer_segment", F.col("region").alias("region_at_order"), *validity)
    return join_as_of(listed, buyers, ["customer_id"], "order_date", how="left").select(*MART_COLUMNS)


def prior_visits(fact: DataFrame, clicks: DataFrame, days: int = 7) -> DataFrame:
    """Each order with its buyer's clicks of the ``days`` days that end on the order date:
    their number, those on the ordered product, and the first and last of them.

    Each day on which a buyer ordered is copied to the days whose clicks count for it, and only
    clicks of these days are counted, by day ordered on. Orders then look their figures up by
    equal keys, so a buyer with very many orders and clicks never has one paired with the other.
    """
    buyer = ["customer_id", "order_date"]
    counted = (fact.select(*buyer).distinct()
               .withColumn("event_date", F.explode(F.sequence(F.date_sub("order_date", days - 1), "order_date"))))
    by_product = (clicks.where(F.col("event_timestamp").isNotNull())
                  .select("customer_id", "product_id", "event_date", "event_timestamp")
                  .join(counted, ["customer_id", "event_date"]).groupBy(*buyer, "product_id")
                  .agg(F.count(F.lit(1)).alias("product_clicks"), F.min("event_timestamp").alias("first"),
                       F.max("event_timestamp").alias("last")))
    by_buyer = by_product.groupBy(*buyer).agg(F.sum("product_clicks").alias("clicks"), F.min("first").alias("first_click"),
                                              F.max("last").alias("last_click"))
    return (fact.select("order_id", "customer_id", "product_id", "order_date")
            .join(by_buyer, buyer, "left").join(by_product.drop("first", "last"), [*buyer, "product_id"], "left")
            .select("order_id", "customer_id", "product_id", "order_date",
                    F.coalesce("clicks", F.lit(0)).alias("clicks"), F.coalesce("product_clicks", F.lit(0)).alias("product_clicks"),
                    "first_click", "last_click"))
