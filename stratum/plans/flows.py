"""Incremental warehouse jobs over stored layer tables.

Each step reads what it needs from a ``Warehouse``, computes the change as DataFrames
and writes it with an append, an overwrite or a partition-level upsert. Every step can
be re-run with the same input without changing the result: merges keep the newest
version per key, appends of a stream go through a checkpointed exactly-once sink, and
partition rewrites recompute whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType

from stratum.functions.dates import month_start, utc_date
from stratum.operators.dedup import drop_null_keys, earliest, latest
from stratum.operators.quality import violations
from stratum.plans import clicks, customers, facts, orders, products, reports
from stratum.sources.landing import folder_has_files
from stratum.sources.layers import LAYER_TABLES, Warehouse, conform

ORDER_BUCKETS = 16
CUSTOMER_BUCKETS = 16

QUARANTINE = "silver_orders_quarantine"
QUARANTINE_SCHEMA = StructType([
    *[LAYER_TABLES["bronze_orders"][0][c] for c in orders.SOURCE_COLUMNS],
    StructField("status", StringType()), StructField("broken_rules", ArrayType(StringType())),
    StructField("processed_timestamp", LAYER_TABLES["silver_orders"][0]["processed_timestamp"].dataType),
    StructField("order_bucket", LongType()),
])
QUALITY_LOG = "silver_orders_quality"


def _bucket(col: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))


# --- silver orders -----------------------------------------------------------------

def _order_state(wh: Warehouse) -> DataFrame:
    """Every order's stored newest version, loaded or not, in source columns, with the month
    under which silver holds it or its bucket of the quarantine."""
    silver = wh.read("silver_orders").select(
        "order_id", "customer_id", "product_id",
        F.date_format("order_date", "yyyy-MM-dd").alias("order_date"),
        "amount", "order_status", "updated_at", "order_month")
    rejected = wh.read(QUARANTINE, QUARANTINE_SCHEMA).select(*orders.SOURCE_COLUMNS, "order_bucket")
    return silver.unionByName(rejected, allowMissingColumns=True)


def merge_order_batch(wh: Warehouse, batch: DataFrame, run_time: Column,
                      batch_id: int | None = None) -> dict[str, int]:
    """Merge one batch of bronze order rows into silver; returns this batch's rule counts.

    The batch's newest version per order is merged with the stored newest version of the
    same orders (loaded or rejected), so an older version arriving later never wins and a
    redelivered batch changes nothing. The winners are checked in one pass; loaded orders
    go to silver (partitioned by order month), the rest to the quarantine table with the
    rules they break.
    """
    newest = _without_deleted(wh, orders.newest_versions(batch)).persist()
    stored = _order_state(wh).join(newest.select("order_id"), "order_id", "left_semi")
    # The one search of silver: it gives the stored versions and the partitions that hold them.
    merged = latest(stored.unionByName(newest, allowMissingColumns=True), orders.ORDER_KEY, orders.RECENCY,
                    old_months=F.collect_set("order_month"), old_bucket=F.max("order_bucket")
                    ).drop("order_month", "order_bucket")
    # A checkpoint, because Spark drops cached rows once a table that they come from is written.
    classified = orders.classify(merged).checkpoint()
    report = {r["rule"]: r["violations"] for r in violations(
        orders.standardize_buyer_column(batch), [orders.row_rule()]).union(
        violations(classified, orders.gated_rules())).collect()}
    silver_rows = orders.to_silver(classified, run_time).withColumn(
        "order_month", month_start(F.col("order_date")))
    rejects = (classified.where(F.col("status") != orders.LOADED)
               .select(*orders.SOURCE_COLUMNS, "status", "broken_rules",
                       run_time.alias("processed_timestamp"),
                       _bucket("order_id", ORDER_BUCKETS).alias("order_bucket")))
    # Each order lives in exactly one of the two tables: its key is cleared from both
    # and its row written to the one it now belongs in.
    wh.upsert_partitions("silver_orders", conform(silver_rows, "silver_orders"), ["order_id"], "order_month",
                         old_partitions=classified.select("order_id", F.explode("old_months").alias("order_month")))
    wh.upsert_partitions(QUARANTINE, rejects, ["order_id"], "order_bucket", QUARANTINE_SCHEMA,
                         old_partitions=classified.where("old_bucket IS NOT NULL").select(
                             "order_id", F.col("old_bucket").alias("order_bucket")))
    if batch_id is not None:
        log = wh.spark.createDataFrame([(batch_id, k, int(v)) for k, v in report.items()],
                                       "batch_id long, rule string, violations long")
        wh.replace_partitions(QUALITY_LOG, log, "batch_id", [batch_id], log.schema)
    newest.unpersist()
    return report


def silver_orders_table(wh: Warehouse) -> DataFrame:
    """Silver orders as stored, without the storage partition column."""
    return wh.read("silver_orders").drop("order_month")


def quarantine_table(wh: Warehouse) -> DataFrame:
    return wh.read(QUARANTINE, QUARANTINE_SCHEMA).drop("order_bucket")


def replay_silver_orders(wh: Warehouse, bronze: DataFrame, run_time: Column) -> DataFrame:
    """Rebuild silver orders and the quarantine from a complete bronze history, replacing
    whatever they held; returns silver read back."""
    classified = orders.classify(_without_deleted(wh, orders.newest_versions(bronze)))
    silver_rows = orders.to_silver(classified, run_time).withColumn(
        "order_month", month_start(F.col("order_date")))
    rejects = (classified.where(F.col("status") != orders.LOADED)
               .select(*orders.SOURCE_COLUMNS, "status", "broken_rules",
                       run_time.alias("processed_timestamp"),
                       _bucket("order_id", ORDER_BUCKETS).alias("order_bucket")))
    wh.overwrite("silver_orders", conform(silver_rows, "silver_orders"), ["order_month"])
    wh.overwrite(QUARANTINE, rejects, ["order_bucket"])
    return silver_orders_table(wh)


# Orders deleted at the source: bronze keeps their history, silver never takes them up again.
DELETED = "control_deleted_orders"
DELETED_SCHEMA = StructType([StructField("order_id", StringType())])


def _without_deleted(wh: Warehouse, versions: DataFrame) -> DataFrame:
    if not wh.has_data(DELETED):
        return versions
    return versions.join(wh.read(DELETED, DELETED_SCHEMA), "order_id", "left_anti")


def remove_deleted_orders(wh: Warehouse, present: DataFrame) -> None:
    """Remove the orders that ``present``, the complete list of order ids in the source, lacks
    from silver, the quarantine, the order fact and the reports.

    Take the list after the last extract, or orders placed since would count as deleted. The
    ids are recorded first and everything else follows from the record, so a stopped run is
    made good by the next one.
    """
    held = _order_state(wh).select("order_id").distinct()
    missing = held.join(present.select("order_id"), "order_id", "left_anti")
    wh.append(DELETED, _without_deleted(wh, missing).checkpoint())
    deleted = wh.read(DELETED, DELETED_SCHEMA)
    silver, rejected = wh.read("silver_orders"), wh.read(QUARANTINE, QUARANTINE_SCHEMA)
    for table, rows, partition in (("silver_orders", silver, "order_month"), (QUARANTINE, rejected, "order_bucket")):
        gone = rows.join(deleted, "order_id", "left_semi").select("order_id", partition).checkpoint()
        if not gone.isEmpty():
            wh.upsert_partitions(table, wh.spark.createDataFrame([], rows.schema), ["order_id"], partition, rows.schema,
                                 old_partitions=gone)
    refresh_order_fact(wh, deleted)
    bring_reports_up_to_date(wh)


# --- silver customers --------------------------------------------------------------

def merge_customer_batch(wh: Warehouse, batch: DataFrame, run_time: Column) -> None:
    """Upsert a batch of customer versions into silver customers with recency."""
    newest = customers.newest_customers(batch)
    stored = (wh.read("silver_customers").join(newest.select("customer_id"), "customer_id", "left_semi")
              .select("customer_id", *customers.ATTRIBUTES, "updated_at",
                      F.lit(None).cast("timestamp").alias("ingestion_timestamp"),
                      F.lit(0).alias("_stored")))
    incoming = newest.withColumn("_stored", F.lit(1))
    # A stored row carries no load time: on equal updated_at the incoming (later) load wins.
    merged = latest(stored.unionByName(incoming), customers.CUSTOMER_KEY,
                    ["updated_at", "_stored", "ingestion_timestamp", *customers.ATTRIBUTES])
    rows = customers.to_silver(merged.drop("_stored"), run_time).withColumn(
        "customer_bucket", _bucket("customer_id", CUSTOMER_BUCKETS))
    wh.upsert_partitions("silver_customers", conform(rows, "silver_customers"), ["customer_id"],
                         "customer_bucket")


def silver_customers_table(wh: Warehouse) -> DataFrame:
    return wh.read("silver_customers").drop("customer_bucket")


# --- gold order fact ---------------------------------------------------------------

def refresh_order_fact(wh: Warehouse, order_ids: DataFrame | None = None) -> list[object]:
    """Make the order fact follow silver, for all orders or just ``order_ids``, with the
    buyer's region: an order that left silver leaves the fact. Returns the months rewritten
    (before and after the change)."""
    silver, fact = silver_orders_table(wh), wh.read("gold_fact_orders").select("order_id")
    if order_ids is not None:
        order_ids = order_ids.select("order_id").distinct()
        silver, fact = (t.join(order_ids, "order_id", "left_semi") for t in (silver, fact))
    rows = conform(facts.with_partition(facts.order_fact(silver, silver_customers_table(wh))), "gold_fact_orders")
    gone = fact.join(silver.select("order_id"), "order_id", "left_anti").checkpoint()
    note = lambda months: note_periods(wh, MONTH, months)
    touched = wh.upsert_partitions("gold_fact_orders", rows, ["order_id"], "order_month", before_write=note)
    if not gone.isEmpty():
        none = wh.spark.createDataFrame([], rows.schema)
        touched += wh.upsert_partitions("gold_fact_orders", none, ["order_id"], "order_month", delete_keys=gone, before_write=note)
    return list(dict.fromkeys(touched))


def orders_merged_since(wh: Warehouse, since: Column) -> DataFrame:
    """Ids of the orders whose row in the fact can have changed through merges that ran at
    ``since`` or later: orders loaded or set aside, and all orders of customers loaded."""
    recent = F.col("processed_timestamp") >= since
    silver = wh.read("silver_orders")
    buyers = wh.read("silver_customers").where(recent).select("customer_id")
    return (silver.where(recent).select("order_id")
            .union(wh.read(QUARANTINE, QUARANTINE_SCHEMA).where(recent).select("order_id"))
            .union(silver.join(buyers, "customer_id", "left_semi").select("order_id")).distinct())


def order_fact_table(wh: Warehouse) -> DataFrame:
    return wh.read("gold_fact_orders").drop("order_month")


# --- product dimension -------------------------------------------------------------

PRODUCT_REJECTS = "gold_dim_product_rejects"


def apply_product_extract(wh: Warehouse, extract: DataFrame, extract_date: dt.date) -> None:
    """Apply one complete catalogue extract to the stored product dimension.

    The new dimension is a version of its own that replaces the table in one step, so no
    product is ever without a current version. Products rejected for conflicting listings are
    recorded with the extract date first.
    """
    dim = wh.read("gold_dim_product")
    new_dim, rejected = products.apply_extract(dim, extract, extract_date)
    wh.replace_partitions(PRODUCT_REJECTS, rejected.withColumn("snapshot_date", F.lit(extract_date)),
                          "snapshot_date", [extract_date],
                          StructType([StructField("product_id", StringType()),
                                      StructField("distinct_listings", LongType()),
                                      StructField("snapshot_date", LAYER_TABLES["gold_dim_product"][0]
                                                  ["effective_start_date"].dataType)]))
    wh.switch("gold_dim_product", conform(new_dim, "gold_dim_product"))


def fold_product_extracts(wh: Warehouse, snapshots: DataFrame, stepwise: bool = False) -> DataFrame:
    """Apply every extract in ``snapshots`` oldest first; returns the stored dimension.

    Extracts newer than the stored dimension are applied one at a time. Starting from an
    empty dimension, all but the newest extract are folded in one windowed pass, which
    gives the same versions as applying them one by one (``stepwise=True`` does that).
    """
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    dim = wh.read("gold_dim_product")
    known = dim.agg(F.max("effective_start_date")).first()[0]
    pending = [d for d in dates if known is None or d > known]
    if pending and known is not None:
        note_periods(wh, CATALOGUE, [known])
    if not stepwise and known is None and len(pending) > 1:
        history = snapshots.where(F.col("snapshot_date") < F.lit(pending[-1]))
        accepted, rejected = products.accepted_listings(history)
        wh.overwrite(PRODUCT_REJECTS, rejected.select("product_id", "distinct_listings", "snapshot_date"),
                     ["snapshot_date"])
        wh.switch("gold_dim_product", conform(products.product_dimension(history), "gold_dim_product"))
        pending = pending[-1:]
    for day in pending:
        extract = snapshots.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        apply_product_extract(wh, extract, day)
    return wh.read("gold_dim_product")


def months_of_changed_products(wh: Warehouse, since: dt.date | None) -> list[object]:
    """Months of the order fact that hold orders, placed after ``since``, of products whose
    version opened or closed after it: their category may differ from what reports hold."""
    if since is None:
        return []
    changed = wh.read("gold_dim_product").where(
        (F.col("effective_start_date") > F.lit(since)) | (F.col("effective_end_date") > F.lit(since)))
    fact = wh.read("gold_fact_orders").where(F.col("order_date") >= F.lit(since))
    found = fact.join(changed.select("product_id"), "product_id", "left_semi").select("order_month").distinct()
    return [r[0] for r in found.collect()]


def replace_catalog(wh: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Load each complete extract in date order, each replacing silver products."""
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())
    for day in dates:
        extract = snapshots.where(F.col("snapshot_date") == F.lit(day)).select(
            "product_id", "product_name", "category")
        wh.overwrite("silver_products", extract)
    return wh.read("silver_products")


# --- click fact --------------------------------------------------------------------

def merge_click_batch(wh: Warehouse, batch: DataFrame,
                      before_write: Callable[[list[object]], None] | None = None) -> list[object]:
    """Merge a batch of bronze clicks into the click fact; returns the event days changed, which
    ``before_write`` is given before the fact is written.

    The stored fact keeps each event's load time and file, so the first delivery wins
    across batches exactly as within one. Hashes of the event ids tell which events are there
    more than once; only copies of these are compared, and the others are added as they are.
    """
    columns = [*clicks.EVENT_COLUMNS, *clicks.FIRST_DELIVERY]
    arriving = drop_null_keys(batch.select(*columns), ["event_id"]).withColumn("key", F.xxhash64("event_id"))
    stored = wh.read("gold_fact_clickstream").withColumn("key", F.xxhash64("event_id"))
    # Held and delivered again, delivered repeatedly, or held repeatedly, which a stopped merge leaves behind.
    repeated = (stored.select("key", F.lit(1).alias("held")).union(arriving.select("key", F.lit(0)))
                .groupBy("key").agg(F.sum("held").alias("held"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").select("key", (F.col("held") > 0).alias("known")).persist())
    known = repeated.where("known").select("key").persist()
    # Counted, so that Spark knows their sizes and broadcasts them while they are small.
    repeated.count()
    again = known.count() > 0
    incoming = arriving.join(repeated, "key", "left").persist()
    held = (stored.join(known, "key", "left_semi") if again else stored.where(F.lit(False))).select(
        *columns, F.lit(False).alias("arrived"), F.struct("event_date").alias("held"))
    # Of equal copies the stored one wins. A day may be NULL, but not the struct around it.
    copies = incoming.where("known IS NOT NULL").select(*columns, F.lit(True).alias("arrived"))
    replaced = (earliest(held.unionByName(copies, allowMissingColumns=True), ["event_id"], clicks.FIRST_DELIVERY,
                         days=F.collect_set("held"))
                .where(F.col("arrived") | (F.size("days") > 1)).persist())
    new = incoming.where("known IS NULL").select(*columns)
    changed = new.unionByName(replaced.select(*columns)).withColumn("event_date", utc_date(F.col("event_timestamp")))

    def note(days: list[object]) -> None:
        note_periods(wh, DAY, days)
        if before_write is not None:
            before_write(days)
    touched = wh.change_partitions("gold_fact_clickstream", conform(changed, "gold_fact_clickstream"),
                                   replaced.select("event_id", F.inline("days")), ["event_id"], "event_date",
                                   before_write=note)
    for rows in (replaced, incoming, known, repeated):
        rows.unpersist()
    return touched


def click_fact_table(wh: Warehouse) -> DataFrame:
    return wh.read("gold_fact_clickstream").select(*clicks.FACT_COLUMNS)


# --- stored reports ----------------------------------------------------------------

FUNNEL = "report_cart_funnel_daily"
CATEGORY = "report_revenue_by_category_month"
REGION = "report_revenue_by_region_month"
HOURLY = "report_click_hourly_counts"


def _report_builders(wh: Warehouse) -> dict[str, tuple[str, object]]:
    return {
        CATEGORY: ("month", lambda f: reports.revenue_by_category(f, wh.read("gold_dim_product"))),
        REGION: ("month", reports.revenue_by_region),
    }


def materialize_reports(wh: Warehouse) -> list[str]:
    """Store the category, region and funnel reports, each partitioned by its period,
    creating only those that are missing; returns the names created."""
    created = []
    fact = order_fact_table(wh)
    for table, (period, build) in _report_builders(wh).items():
        if not wh.is_complete(table):
            wh.overwrite(table, build(fact), [period])
            created.append(table)
    if not wh.is_complete(FUNNEL) and wh.has_data("gold_fact_clickstream"):
        wh.overwrite(FUNNEL, clicks.daily_funnel(click_fact_table(wh)), ["event_date"])
        created.append(FUNNEL)
    return created


def refresh_reports(wh: Warehouse, touched_months: Sequence[object],
                    touched_days: Sequence[object] = (), current: Sequence[str] = ()) -> None:
    """Recompute only the touched periods of the stored reports, except those in ``current``,
    and replace them; a period left without facts disappears. Equal to a full recompute."""
    months = [m for m in touched_months if m is not None]
    if months:
        fact = wh.read("gold_fact_orders").where(F.col("order_month").isin(months)).drop("order_month")
        for table, (period, build) in _report_builders(wh).items():
            if table in current:
                continue
            rows = build(fact)
            wh.replace_partitions(table, rows, period, months, _stored_schema(wh, table, rows))
    days = [d for d in touched_days if d is not None]
    if FUNNEL not in current and (days or None in touched_days):
        cond = F.col("event_date").isin(days) if days else F.lit(False)
        if None in touched_days:
            cond = cond | F.col("event_date").isNull()
        rows = clicks.daily_funnel(click_fact_table(wh).where(cond))
        wh.replace_partitions(FUNNEL, rows, "event_date", list(touched_days),
                              _stored_schema(wh, FUNNEL, rows))


# What the reports have yet to take up: months and days of rewritten facts, and the newest
# product version before a catalogue change.
PENDING = "control_periods_to_refresh"
PENDING_SCHEMA = StructType([StructField("kind", StringType()), StructField("period", DateType())])
MONTH, DAY, CATALOGUE = "order month", "click day", "catalogue since"


def note_periods(wh: Warehouse, kind: str, periods: Sequence[object]) -> None:
    """Record periods before their facts change: a run that stops before the reports are
    refreshed leaves them to the next one, which finds no change in the facts any more."""
    wh.append(PENDING, wh.spark.createDataFrame([(kind, p) for p in periods], PENDING_SCHEMA).coalesce(1))


def bring_reports_up_to_date(wh: Warehouse) -> list[object]:
    """Store the reports that are missing and refresh all recorded periods of the others;
    returns the months refreshed. The record is cleared last."""
    created = materialize_reports(wh)
    noted: dict[str, set] = {MONTH: set(), DAY: set(), CATALOGUE: set()}
    for r in wh.read(PENDING, PENDING_SCHEMA).distinct().collect():
        noted[r["kind"]].add(r["period"])
    months = noted[MONTH].union(months_of_changed_products(wh, min(noted[CATALOGUE], default=None)))
    refresh_reports(wh, sorted(m for m in months if m is not None), list(noted[DAY]), created)
    wh.overwrite(PENDING, wh.spark.createDataFrame([], PENDING_SCHEMA))
    return sorted(m for m in months if m is not None)


def _stored_schema(wh: Warehouse, table: str, rows: DataFrame) -> StructType:
    """The stored table's schema, or that of the new rows while it holds no data file
    (an empty partitioned write leaves none)."""
    if folder_has_files(wh.spark, wh.path(table)):
        return wh.read(table).schema
    return rows.schema


# Column types of the stored reports, for reading one back while it holds no data file.
REPORT_SCHEMAS = {
    CATEGORY: "category string, month date, total_revenue double, order_count bigint",
    REGION: "region string, month date, total_revenue double, order_count bigint, unique_customers bigint",
    FUNNEL: "event_date date, event_type string, unique_users bigint, event_count bigint",
    HOURLY: "window_start timestamp, event_type string, events bigint, visitors bigint",
}


def stored_report(wh: Warehouse, table: str, columns: Sequence[str]) -> DataFrame:
    """A stored report read back; an empty report (no data file written) reads as empty."""
    if not folder_has_files(wh.spark, wh.path(table)) and table in REPORT_SCHEMAS:
        return wh.spark.createDataFrame([], REPORT_SCHEMAS[table]).select(*columns)
    return wh.read(table).select(*columns)


# --- layout ------------------------------------------------------------------------

ROWS_PER_FILE = 1_000_000


def compact(wh: Warehouse, table: str, partition_col: str, key: str,
            rows_per_file: int = ROWS_PER_FILE) -> list[object]:
    """Rewrite the partitions of a table that lie in more files than one for each started
    ``rows_per_file`` rows, without changing their rows; returns these partitions. The others
    stay as they are, so a second run writes nothing.

    Each partition's rows are spread over ceil(rows / rows_per_file) hash slots of its
    key, and the rewrite shuffles on (partition, slot), so a very large partition is
    written by several tasks while a small one becomes a single file.
    """
    # Counts rows by partition and file: no other column is read.
    sizes = (wh.spark.read.schema(LAYER_TABLES[table][0]).parquet(wh.path(table))
             .groupBy(partition_col).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("_files"),
                                         F.count_distinct("_metadata.file_path").alias("_found"))
             .where("_found > _files").drop("_found").checkpoint())
    crowded = [r[0] for r in sizes.select(partition_col).collect()]

    def layout(current: DataFrame) -> DataFrame:
        # One row for each partition.
        slotted = (current.join(F.broadcast(sizes),
                                current[partition_col].eqNullSafe(sizes[partition_col]))
                   .drop(sizes[partition_col])
                   .withColumn("_slot", F.pmod(F.xxhash64(F.col(key)), F.col("_files"))))
        return slotted.repartition(partition_col, "_slot").drop("_files", "_slot")
    if crowded:
        wh.rewrite(table, layout, partition_col, crowded)
    return crowded


def _files_of_partitions(wh: Warehouse, table: str, partition_col: str) -> DataFrame:
    """For each partition of a table, a mark that changes with the set of its files."""
    files = (wh.spark.read.schema(LAYER_TABLES[table][0]).parquet(wh.path(table))
             .select(partition_col, "_metadata.file_path").distinct())
    return files.groupBy(partition_col).agg(F.count(F.lit(1)).alias("files"),
                                            F.bit_xor(F.xxhash64("file_path")).alias("mark"))


def cluster(wh: Warehouse, table: str, partition_col: str, by: str, tie: str,
            rows_per_file: int = ROWS_PER_FILE) -> list[object]:
    """Rewrite a table's partitions with their files in ascending ``by`` order (NULL first)
    and non-overlapping ``by`` ranges, so scans for some values skip files; returns these
    partitions. Those that still lie in the files of an earlier run stay as they are: every
    merge writes new files, so only what was merged since is put in order again.

    Range partitioning on (partition, by, tie) gives every task a contiguous slice; the
    tie column lets one very frequent value span several files, which then share only
    that end value.
    """
    order = [F.col(partition_col).asc_nulls_first(), F.col(by).asc_nulls_first(),
             F.col(tie).asc_nulls_first()]

    def layout(current: DataFrame) -> DataFrame:
        n = max(1, -(-current.count() // rows_per_file),
                int(wh.spark.conf.get("spark.sql.shuffle.partitions")))
        return current.repartitionByRange(n, *order).sortWithinPartitions(*order)
    record = f"control_clustered_{table}"
    found = _files_of_partitions(wh, table, partition_col).withColumn("clustered_by", F.lit(by))
    stale = found
    if wh.is_complete(record):
        same = [found[c].eqNullSafe(F.col(f"known.{c}")) for c in found.columns]
        stale = found.join(wh.read(record, found.schema).alias("known"), same, "left_anti")
    moved = [r[0] for r in stale.select(partition_col).collect()]
    if moved:
        wh.rewrite(table, layout, partition_col, moved)
        wh.overwrite(record, _files_of_partitions(wh, table, partition_col).withColumn("clustered_by", F.lit(by)))
    return moved
