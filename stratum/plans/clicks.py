"""Bronze clicks to the click fact, and click analytics.

The click fact holds one row per ``event_id``. Where copies of an event differ, the copy
loaded first wins (earliest ``ingestion_timestamp``, then the smaller file path), so the
fact does not depend on how deliveries were batched. Text is kept as delivered.

The analytics read the fact. Event types are compared trimmed and lower-cased, and
anonymous rows (no ``customer_id``) and rows without type or time are ignored where a
visitor is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from stratum.functions.text import folded
from stratum.operators.dedup import drop_null_keys, earliest

EVENT_COLUMNS = ["event_id", "customer_id", "event_type", "product_id", "event_timestamp"]
FACT_COLUMNS = [*EVENT_COLUMNS, "event_date"]
FIRST_DELIVERY = ["ingestion_timestamp", "source_file_path"]

PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"


def first_deliveries(bronze: DataFrame) -> DataFrame:
    """One bronze row per ``event_id``: the copy loaded first."""
    rows = drop_null_keys(bronze.select(*EVENT_COLUMNS, *FIRST_DELIVERY), ["event_id"])
    return earliest(rows, ["event_id"], FIRST_DELIVERY)


def click_fact(bronze: DataFrame) -> DataFrame:
    """The click fact: one row per event with its UTC ``event_date``."""
    return (first_deliveries(bronze).select(*EVENT_COLUMNS)
            .withColumn("event_date", utc_date(F.col("event_timestamp"))))


def visitor_events(fact: DataFrame) -> DataFrame:
    """Identified, typed, timed events with the type folded to lower case."""
    return (fact.where(F.col("customer_id").isNotNull() & F.col("event_type").isNotNull()
                       & F.col("event_timestamp").isNotNull())
            .withColumn("kind", folded(F.col("event_type"))))


def daily_funnel(fact: DataFrame) -> DataFrame:
    """Distinct visitors and events per day and event type (each type on its own)."""
    return (fact.groupBy("event_date", "event_type")
            .agg(F.count_distinct("customer_id").alias("unique_users"),
                 F.count(F.lit(1)).alias("event_count")))


def product_conversion(fact: DataFrame) -> DataFrame:
    """Per product, distinct viewers, carters and buyers and the step conversion rates."""
    ev = visitor_events(fact).where(F.col("product_id").isNotNull())
    per = (ev.groupBy("product_id")
           .agg(F.count_distinct(F.when(F.col("kind") == PAGE_VIEW, F.col("customer_id"))).alias("viewers"),
                F.count_distinct(F.when(F.col("kind") == ADD_TO_CART, F.col("customer_id"))).alias("carters"),
                F.count_distinct(F.when(F.col("kind") == PURCHASE, F.col("customer_id"))).alias("buyers")))
    return per.select("*",
                      F.when(F.col("viewers") > 0, F.col("carters") / F.col("viewers")).alias("view_to_cart"),
                      F.when(F.col("carters") > 0, F.col("buyers") / F.col("carters")).alias("cart_to_purchase"))


def ordered_funnel(fact: DataFrame) -> DataFrame:
    """Per day, visitors who viewed, then carted, then checked out, in that order.

    Per (visitor, day): viewed if any page view; carted if an add-to-cart comes strictly
    after the first page view; checked out if a checkout comes strictly after the first
    such add-to-cart. Two aggregations and one join on (visitor, day), so no visitor's
    events are ever gathered into one group or one task.
    """
    ev = visitor_events(fact).select("customer_id", "event_date", "kind", "event_timestamp")
    keys = ["customer_id", "event_date"]
    firsts = (ev.groupBy(*keys)
              .agg(F.min(F.when(F.col("kind") == PAGE_VIEW, F.col("event_timestamp"))).alias("first_view")))
    steps = ev.where(F.col("kind").isin(ADD_TO_CART, CHECKOUT)).join(
        firsts.where(F.col("first_view").isNotNull()), keys)
    first_cart = (steps.where((F.col("kind") == ADD_TO_CART) & (F.col("event_timestamp") > F.col("first_view")))
                  .groupBy(*keys).agg(F.min("event_timestamp").alias("first_cart")))
    last_checkout = (steps.where(F.col("kind") == CHECKOUT)
                     .groupBy(*keys).agg(F.max("event_timestamp").alias("last_checkout")))
    per = (firsts.join(first_cart, keys, "left").join(last_checkout, keys, "left"))
    return (per.groupBy("event_date")
            .agg(F.count_if(F.col("first_view").isNotNull()).alias("viewers"),
                 F.count_if(F.col("first_cart").isNotNull()).alias("carters"),
                 F.count_if(F.col("last_checkout") > F.col("first_cart")).alias("checkouts")))


def abandoned_carts(fact: DataFrame, within_hours: int = 24) -> DataFrame:
    """Add-to-cart events with no purchase of the same product by the same visitor within
    ``within_hours`` (both ends inclusive).

    Events are bucketed by UTC day of the cart, and each purchase is also copied into the
    previous day's bucket, so every purchase that can answer a cart shares its bucket. A
    window over (visitor, product, bucket) finds the first purchase at or after each
    cart: the work per task is one visitor-product-day, never a visitor's whole history.
    """
    if within_hours > 24:
        raise ValueError("purchases are looked up at most one day ahead")
    ev = visitor_events(fact).where(F.col("product_id").isNotNull())
    day = F.floor(F.unix_micros("event_timestamp") / F.lit(MICROS_PER_DAY))
    carts = (ev.where(F.col("kind") == ADD_TO_CART)
             .select("event_id", "customer_id", "product_id", "event_timestamp",
                     day.alias("bucket"), F.lit(1).alias("is_cart")))
    buys = ev.where(F.col("kind") == PURCHASE).select(
        F.lit(None).cast("string").alias("event_id"), "customer_id", "product_id", "event_timestamp",
        F.explode(F.array(day, day - 1)).alias("bucket"), F.lit(0).alias("is_cart"))
    both = carts.unionByName(buys)
    # At equal times carts sort first, so a purchase at the cart's instant counts as after it.
    w = (Window.partitionBy("customer_id", "product_id", "bucket")
         .orderBy(F.col("event_timestamp"), F.col("is_cart").desc())
         .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    next_buy = F.min(F.when(F.col("is_cart") == 0, F.col("event_timestamp"))).over(w)
    marked = both.withColumn("next_buy", next_buy).where(F.col("is_cart") == 1)
    limit = F.timestamp_micros(F.unix_micros("event_timestamp") + F.lit(within_hours * MICROS_PER_HOUR))
    return (marked.where(F.col("next_buy").isNull() | (F.col("next_buy") > limit))
            .select("event_id", "customer_id", "product_id",
                    F.col("event_timestamp").alias("cart_time")))


def sessions(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visitor sessions: a new one starts where the gap to the previous click exceeds
    ``gap_minutes`` (a gap of exactly that length stays in the session).

    Clicks are bucketed by visitor and UTC hour and sorted once within each bucket, which
    gives every click's in-bucket predecessor and the running count of session starts
    after the bucket's first click. Whether a bucket's first click starts a session, and
    how many sessions began in the visitor's earlier buckets, come from one row per bucket.
    A visitor with a large share of all clicks is thus spread over many tasks, and the
    final per-session aggregation combines map-side.
    """
    gap = gap_minutes * 60 * 1_000_000
    ev = visitor_events(fact).select("customer_id", "kind", "event_timestamp",
                                     F.unix_micros("event_timestamp").alias("t"))
    ev = ev.withColumn("bucket", F.floor(F.col("t") / F.lit(MICROS_PER_HOUR)))
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("t")
    prev_t = F.lag("t").over(in_bucket)
    ev = ev.withColumn("inner_start", (prev_t.isNotNull() & ((F.col("t") - prev_t) > F.lit(gap))).cast("int"))
    ev = ev.withColumn("inner_n", F.sum("inner_start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    buckets = ev.groupBy("customer_id", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.sum("inner_start").alias("inner"))
    over_buckets = Window.partitionBy("customer_id").orderBy("bucket")
    before_t = F.lag("last_t").over(over_buckets)
    buckets = buckets.withColumn(
        "first_start", (before_t.isNull() | ((F.col("first_t") - before_t) > F.lit(gap))).cast("int"))
    buckets = buckets.withColumn("earlier", F.coalesce(F.sum(F.col("first_start") + F.col("inner")).over(
        over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ev = ev.join(buckets.select("customer_id", "bucket", "first_start", "earlier"),
                 ["customer_id", "bucket"])
    ev = ev.withColumn("session", F.col("earlier") + F.col("first_start") + F.col("inner_n"))
    return (ev.groupBy("customer_id", "session")
            .agg(F.min("event_timestamp").alias("session_start"),
                 F.max("event_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("kind") == PAGE_VIEW).alias("page_views"),
                 F.max(F.col("kind") == PURCHASE).alias("has_purchase"))
            .drop("session"))


def approx_daily_visitors(fact_or_bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct identified visitors per UTC day."""
    ev = fact_or_bronze.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return (ev.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_visitors")))


def top_viewed_products(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products. Counts are exact: one partial aggregation per
    product, then a distributed top-k (each partition keeps its best ``k``)."""
    views = fact.where((folded(F.col("event_type")) == PAGE_VIEW) & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_views"))
    return counts.orderBy(F.col("approx_views").desc(), F.col("product_id")).limit(k)


def hourly_counts(fact: DataFrame) -> DataFrame:
    """Events (the fact has one row for each) and distinct visitors per UTC hour and event type."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("event_timestamp") / F.lit(MICROS_PER_HOUR))
                              * F.lit(MICROS_PER_HOUR))
    return (fact.where(F.col("event_timestamp").isNotNull())
            .groupBy(hour.alias("window_start"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("customer_id").alias("visitors")))
