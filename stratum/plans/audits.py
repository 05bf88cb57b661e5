"""Load audits over bronze: freshness, per-file metrics, rerun duplicates, late and stale
arrivals, orphan references and order lifecycle statistics.

All are aggregations that combine map-side. Where a row must be compared with other
rows of its key (copies of an event, versions of an order), copies are collapsed into
counts first, so a per-key window runs over distinct loads rather than over every copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, month_start, strict_iso_date, utc_date
from stratum.functions.money import exact_sum
from stratum.functions.text import folded
from stratum.operators.dedup import drop_null_keys, latest, latest_at
from stratum.plans import orders

LATE_AFTER_MICROS = MICROS_PER_DAY

# Arrival-delay buckets of click events: label and lower bound in hours, in order.
DELAY_BUCKETS = [("under_2h", 0), ("2h_to_1d", 2), ("1d_to_7d", 24), ("over_7d", 168)]


def source_freshness(orders: DataFrame, customers: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per source: rows, newest source and load times, late and untimed rows."""
    def one(name: str, df: DataFrame, source_time: str) -> DataFrame:
        return df.select(F.lit(name).alias("source_name"),
                         F.col(source_time).alias("source_time"), "ingestion_timestamp")
    rows = (one("orders", orders, "updated_at")
            .unionByName(one("customers", customers, "updated_at"))
            .unionByName(one("clickstream", clicks, "event_timestamp")))
    lag = F.unix_micros("ingestion_timestamp") - F.unix_micros("source_time")
    return (rows.groupBy("source_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.max("source_time").alias("max_source_time"),
                 F.max("ingestion_timestamp").alias("max_ingested"),
                 F.count_if(lag > F.lit(LATE_AFTER_MICROS)).alias("late_rows"),
                 F.count_if(F.col("source_time").isNull()).alias("null_source_time")))


def load_metrics_by_file(bronze_orders: DataFrame) -> DataFrame:
    """Per landed file: rows loaded, newest source time, first and last load, load days."""
    return (bronze_orders.groupBy("source_file_path")
            .agg(F.count(F.lit(1)).alias("rows_loaded"),
                 F.max("updated_at").alias("max_updated_at"),
                 F.min("ingestion_timestamp").alias("first_loaded"),
                 F.max("ingestion_timestamp").alias("last_loaded"),
                 F.count_distinct(utc_date(F.col("ingestion_timestamp"))).alias("loads")))


def run_date_of(path: str = "source_file_path") -> Column:
    """The run date named by the folder after the orders landing prefix."""
    folder = F.regexp_extract(F.col(path), r"landing/erp/orders/([^/]+)/", 1)
    return F.try_to_date(F.nullif(folder, F.lit("")), "yyyy-MM-dd")


def rerun_duplicates(bronze_orders: DataFrame) -> DataFrame:
    """Per run-date folder: rows, distinct rows ignoring load time, and repeats."""
    others = [c for c in bronze_orders.columns if c != "ingestion_timestamp"]
    per_row = (bronze_orders.select(run_date_of().alias("run_date"), *others)
               .groupBy("run_date", *others).agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy("run_date")
            .agg(F.sum("_n").alias("rows_loaded"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows_loaded") - F.col("distinct_rows")))


def click_redelivery(bronze_clicks: DataFrame) -> DataFrame:
    """Per load day: rows, distinct events, rows repeating an earlier delivery, exact copies.

    Copies are collapsed first: rows are counted per (event, load time), so the window
    that finds each event's first load runs over its distinct load times only, however
    many copies one event has.
    """
    load_date = utc_date(F.col("ingestion_timestamp"))
    loads = (bronze_clicks.groupBy("event_id", "ingestion_timestamp")
             .agg(F.count(F.lit(1)).alias("_n")))
    first = F.min("ingestion_timestamp").over(Window.partitionBy("event_id"))
    seen = (loads.withColumn("_first", first)
            .groupBy(load_date.alias("load_date"))
            .agg(F.sum(F.when(F.col("ingestion_timestamp") > F.col("_first"), F.col("_n"))
                       .otherwise(F.lit(0))).alias("seen_before")))
    cols = bronze_clicks.columns
    per_day = (bronze_clicks.groupBy(load_date.alias("load_date"), *cols).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("load_date")
               .agg(F.sum("_n").alias("rows_loaded"),
                    F.count_distinct("event_id").alias("distinct_events"),
                    (F.sum("_n") - F.count(F.lit(1))).alias("exact_copies")))
    return per_day.join(seen, "load_date").select(
        "load_date", "rows_loaded", "distinct_events", F.col("seen_before").cast("long"),
        "exact_copies")


def late_arrivals(first_deliveries: DataFrame) -> DataFrame:
    """Per event day and delay bucket, events counted at their first delivery."""
    ev = first_deliveries.where(F.col("event_timestamp").isNotNull())
    delay = F.unix_micros("ingestion_timestamp") - F.unix_micros("event_timestamp")
    bucket = F.lit(DELAY_BUCKETS[0][0])
    for label, hours in DELAY_BUCKETS[1:]:
        bucket = F.when(delay >= F.lit(hours * MICROS_PER_HOUR), F.lit(label)).otherwise(bucket)
    return (ev.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events")))


def stale_versions(bronze_orders: DataFrame) -> DataFrame:
    """Order versions loaded after a newer version of the same order was already loaded.

    Repeated rows are counted first and expanded again at the end, so the window (a
    running maximum of ``updated_at`` over the order's loads strictly earlier, as a range
    frame on load time) runs over distinct (version, load time) pairs of one order.
    """
    rows = (bronze_orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
            .groupBy("order_id", "updated_at", "ingestion_timestamp").agg(F.count(F.lit(1)).alias("_n")))
    earlier = (Window.partitionBy("order_id").orderBy(F.unix_micros("ingestion_timestamp"))
               .rangeBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("newest_loaded_updated_at", F.max("updated_at").over(earlier))
    return (marked.where(F.col("newest_loaded_updated_at") > F.col("updated_at"))
            .select("order_id", "updated_at", "ingestion_timestamp", "newest_loaded_updated_at",
                    F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_copy"))
            .drop("_copy"))


def orphan_references(silver_orders: DataFrame, silver_customers: DataFrame,
                      snapshots: DataFrame) -> DataFrame:
    """Silver orders whose buyer is unknown or whose product is in no catalogue extract."""
    known_c = silver_customers.select("customer_id").distinct().withColumn("_kc", F.lit(True))
    known_p = snapshots.select("product_id").distinct().withColumn("_kp", F.lit(True))
    tagged = (silver_orders.select("order_id", "customer_id", "product_id")
              .join(known_c, "customer_id", "left").join(known_p, "product_id", "left"))
    missing_c = F.col("_kc").isNull()
    missing_p = F.col("product_id").isNotNull() & F.col("_kp").isNull()
    return (tagged.where(missing_c | missing_p)
            .select("order_id", "customer_id", "product_id",
                    missing_c.alias("missing_customer"), missing_p.alias("missing_product")))


def status_transitions(bronze_orders: DataFrame) -> DataFrame:
    """Counts of status changes between an order's successive versions.

    Dropping a version whose status repeats the previous one and pairing what remains
    gives exactly the positions where the status changes, so one ``lag`` suffices.
    """
    # Identical rows can never form a transition, so copies are dropped before the window.
    rows = (bronze_orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull()
                                & F.col("order_status").isNotNull())
            .select("order_id", "updated_at", "ingestion_timestamp",
                    folded(F.col("order_status")).alias("status")).distinct())
    w = Window.partitionBy("order_id").orderBy("updated_at", "ingestion_timestamp", "status")
    moves = (rows.withColumn("from_status", F.lag("status").over(w))
             .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))))
    return (moves.groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("order_id").alias("orders")))


def fulfilment_times(bronze_orders: DataFrame) -> DataFrame:
    """Per creation month: orders shipped and median and 90th percentile hours to ship."""
    rows = bronze_orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
    shipped = folded(F.col("order_status")) == "shipped"
    per_order = (rows.groupBy("order_id")
                 .agg(F.min("updated_at").alias("created_at"),
                      F.min(F.when(shipped, F.col("updated_at"))).alias("shipped_at"))
                 .where(F.col("shipped_at").isNotNull()))
    hours = ((F.unix_micros("shipped_at") - F.unix_micros("created_at")) / F.lit(float(MICROS_PER_HOUR)))
    durations = per_order.select(month_start(utc_date(F.col("created_at"))).alias("month"), hours.alias("hours"))
    return exact_percentiles(durations, "month", "hours", {"median_hours": 0.5, "p90_hours": 0.9},
                             "shipped_orders")


def exact_percentiles(df: DataFrame, group: str, value: str, fractions: dict[str, float],
                      count_name: str) -> DataFrame:
    """Per group, the count and exact percentiles with linear interpolation between the
    closest ranks (position p * (n - 1) of the sorted values, 0-based).

    Equal values are one row with a count. These rows are spread over the tasks by ranges of
    (group, value), so that no task holds a whole group; a value's position is the number of
    rows before it within its range, plus those of the group's earlier ranges.
    """
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("_range", group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # The ranges come from a sample, so they are fixed by storing the rows before they are used twice.
    within = (counts.repartitionByRange(spread, group, value).withColumn("_range", F.spark_partition_id())
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).checkpoint())
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Groups lie next to each other in the ranges: there are at most as many rows as ranges and groups.
    ranges = (within.groupBy(group, "_range").agg(F.sum("_n").alias("_rows"))
              .select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_ahead"),
                      F.sum("_rows").over(Window.partitionBy(group)).alias("_total")))
    first = F.col("_ahead") + F.col("_before")

    def at(position: Column) -> Column:
        return F.max(F.when((first <= position) & (position < first + F.col("_n")), F.col(value)))
    aggs = [F.max("_total").alias(count_name)]
    for name, p in fractions.items():
        exact = (F.col("_total") - 1).cast("double") * p
        low, high = at(F.floor(exact)), at(F.ceil(exact))
        aggs.append((low + (high - low) * F.max(exact - F.floor(exact))).alias(name))
    return within.join(ranges, [group, "_range"]).groupBy(group).agg(*aggs).select(group, count_name, *fractions)


def amount_changes(bronze_orders: DataFrame) -> DataFrame:
    """Order versions whose amount differs from that of the version before, with both amounts.

    Versions follow each other by ``updated_at``, however late they arrived; ties go by
    status, then amount, NULL first. A repeated delivery changes nothing.
    """
    rows = (bronze_orders.where(F.col("order_id").isNotNull() & F.col("updated_at").isNotNull())
            .select("order_id", "updated_at", "order_status", "amount").distinct())
    w = Window.partitionBy("order_id").orderBy("updated_at", "order_status", "amount")
    before = rows.select("order_id", F.col("updated_at").alias("changed_at"),
                         F.lag("amount").over(w).alias("old_amount"), F.col("amount").alias("new_amount"),
                         F.lag(F.lit(True)).over(w).alias("_has_prev"))
    return before.where(F.col("_has_prev") & ~F.col("old_amount").eqNullSafe(F.col("new_amount"))).drop("_has_prev")


OUTCOMES = ["loaded", "quarantined", "missing_date", "missing_key", "superseded", "repeated"]


def load_reconciliation(bronze_orders: DataFrame) -> DataFrame:
    """What became of every bronze order row, counted per load day.

    A row without ``order_id`` is missing_key; one that differs from its order's kept version
    is superseded. Of the rows equal to it, the first loaded takes the order's outcome (loaded,
    quarantined or missing_date) and the others are repeated, so the six add up to all rows.
    """
    rows = (orders.standardize_buyer_column(bronze_orders)
            .select(*orders.SOURCE_COLUMNS, utc_date(F.col("ingestion_timestamp")).alias("load_date"),
                    (-F.unix_micros("ingestion_timestamp")).alias("_earliest")))
    keyed = rows.where(F.col("order_id").isNotNull())
    kept = orders.classify(latest(keyed, orders.ORDER_KEY, [*orders.RECENCY, "_earliest"]))
    # Copies of a version are counted first, so an order delivered very often is a few rows.
    copies = keyed.groupBy(*orders.SOURCE_COLUMNS, "load_date").agg(F.count(F.lit(1)).alias("_copies"))
    k = kept.select(*[F.col(c).alias(f"_k_{c}") for c in orders.SOURCE_COLUMNS])
    equal = copies.join(k, [F.col("order_id") == F.col("_k_order_id"),
                            *[F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in orders.RECENCY]], "left_semi")

    def taken(status: str) -> Column:
        return F.count_if(F.col("status") == status)
    parts = (rows.groupBy("load_date").agg(F.count(F.lit(1)).alias("bronze_rows"),
                                           F.count_if(F.col("order_id").isNull()).alias("missing_key")),
             kept.groupBy("load_date").agg(taken(orders.LOADED).alias("loaded"), taken(orders.QUARANTINED).alias("quarantined"),
                                           taken(orders.DROPPED).alias("missing_date")),
             equal.groupBy("load_date").agg(F.sum("_copies").alias("_equal")))
    together = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    counts = ["bronze_rows", "loaded", "quarantined", "missing_date", "missing_key", "_equal"]
    days = together.groupBy("load_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    repeated = F.col("_equal") - F.col("loaded") - F.col("quarantined") - F.col("missing_date")
    return (days.withColumn("repeated", repeated)
            .withColumn("superseded", F.col("bronze_rows") - F.col("missing_key") - F.col("_equal"))
            .select("load_date", "bronze_rows", *OUTCOMES))


def month_revisions(bronze_orders: DataFrame) -> DataFrame:
    """Each month's revenue when its books closed and now, with the orders added, removed and
    changed since.

    A month closes as its last day's load has run: at 00:00 UTC on the second day of the next
    month. An order is looked at only for months that one of its versions names.
    """
    rows = drop_null_keys(bronze_orders.select(*orders.SOURCE_COLUMNS, "ingestion_timestamp"), orders.ORDER_KEY)
    months = (rows.select("order_id", month_start(strict_iso_date(F.col("order_date"))).alias("month"))
              .where("month IS NOT NULL").distinct())
    closing_day = F.date_add(F.add_months("month", 1), 1)
    closes = F.timestamp_micros(F.unix_date(closing_day).cast("long") * F.lit(MICROS_PER_DAY))
    states = latest_at(rows.join(months, "order_id"), ["order_id", "month"], orders.RECENCY,
                       [F.col("ingestion_timestamp") < closes, F.lit(True)])
    inside = orders.classify(states).where(
        (F.col("status") == orders.LOADED) & (month_start(strict_iso_date(F.col("order_date"))) == F.col("month")))
    at = lambda state: F.max(F.when(F.col("state") == state, F.struct("amount")))
    both = inside.groupBy("order_id", "month").agg(at(0).alias("closed"), at(1).alias("now"))
    revenue = lambda state: F.coalesce(exact_sum(F.col(f"{state}.amount")), F.lit(0.0))
    changed = ~F.col("closed.amount").eqNullSafe(F.col("now.amount"))
    return both.groupBy("month").agg(
        revenue("closed").alias("closed_revenue"), revenue("now").alias("current_revenue"),
        F.count_if(F.col("closed").isNull()).alias("orders_added"),
        F.count_if(F.col("now").isNull()).alias("orders_removed"),
        F.count_if(F.col("closed").isNotNull() & F.col("now").isNotNull() & changed).alias("orders_changed"))
