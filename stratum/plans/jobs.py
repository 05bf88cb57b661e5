"""Stored warehouse jobs over a folder of raw inputs.

Each function runs a job end to end against a fresh warehouse folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and returns the table it
maintains, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import utc_instant
from stratum.plans import clicks, customers, erasure, facts, flows, orders, reports
from stratum.plans.shop import RUN_DATE, RUN_TIME, _inputs, customer_mart, order_mart, run_time
from stratum.session import new_run_dir
from stratum.sources import extract, landing
from stratum.sources.layers import LAYER_TABLES, Warehouse, conform
from stratum.streaming import batches, files

WATERMARKS = "control_ingestion_watermarks"
# Landed extracts that have reached bronze, one row for each run that landed any.
LOADS = "control_landing_loads"
EXTRACTS = "landing/erp/orders/*/*"
REFRESH_DATES = (dt.date(2026, 10, 1), dt.date(2026, 12, 1), dt.date(2027, 3, 1))
# Load time splitting the order history into an initial load and a later increment.
ORDER_INCREMENT_FROM = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)


def warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label))


# --- extraction --------------------------------------------------------------------

def extract_orders(wh: Warehouse, source: DataFrame, watermarks: DataFrame,
                   run_date: dt.date, run_time_: dt.datetime) -> DataFrame | None:
    """Land source orders changed since the stored 'orders' watermark as JSON under the
    run date and store the advanced watermark table; returns the landed folder's rows
    (None when nothing was new, in which case nothing is landed).

    A run that stopped after landing may not have stored its watermark, so extracts that are
    still to be loaded count as well: their orders are not landed twice."""
    mark = extract.mark_of(watermarks, "orders")
    waiting = folders_to_load(wh)
    found = extract.landed_max(read_landed_orders(wh.spark, waiting)) if waiting else None
    ahead = found is not None and wh.spark.range(1).select(found > mark).first()[0]
    if ahead:
        mark = found
        watermarks = extract.advance(watermarks, "orders", mark, utc_instant(run_time_))
    rows = extract.changed_since(source.select(*orders.SOURCE_COLUMNS), mark)
    if rows.isEmpty():
        if ahead or not wh.has_data(WATERMARKS):
            wh.switch(WATERMARKS, watermarks.select(*extract.WATERMARK_COLUMNS))
        return None
    folder = landed_folder(wh, run_date, run_time_)
    # The new watermark is observed on the rows as they are written (one source read).
    metrics = landing.land_json(rows, folder, change_column="updated_at")
    mark = F.timestamp_micros(F.lit(metrics["max_change"]))
    wh.switch(WATERMARKS, extract.advance(watermarks, "orders", mark, utc_instant(run_time_)))
    return read_landed_orders(wh.spark, folder)


def landed_folder(wh: Warehouse, run_date: dt.date, run_time_: dt.datetime) -> str:
    """Where one extract lands: a new folder under the run date."""
    return (f"{wh.root}/landing/erp/orders/{run_date.isoformat()}/"
            f"extract-{run_time_.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")


def folders_to_load(wh: Warehouse) -> list[str]:
    """Extracts that landed completely and have no load record, oldest first."""
    loaded = {r["folder"] for r in wh.read(LOADS).collect()} if wh.has_data(LOADS) else set()
    return [f for f in wh.finished(EXTRACTS) if f not in loaded]


def load_landed_extracts(wh: Warehouse, run_time_: dt.datetime) -> int:
    """Load every landed extract that has no load record yet, whichever run landed it, and
    record it; returns the rows loaded."""
    rows = 0
    for folder in folders_to_load(wh):
        rows += load_landing_to_bronze(wh, folder, run_time_)
        wh.append(LOADS, wh.spark.createDataFrame([(folder, run_time_)], "folder string, loaded_at timestamp"))
    return rows


def read_landed_orders(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Landed order JSON read back with the source schema (microseconds kept)."""
    schema = LAYER_TABLES["bronze_orders"][0]
    source_schema = type(schema)([schema[c] for c in orders.SOURCE_COLUMNS])
    return (spark.read.schema(source_schema).option("timestampFormat", landing.LANDING_TIMESTAMP_FORMAT)
            .json(folder))


def orders_incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract orders changed since the stored watermark, land them, advance the mark."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "orders-extract")
    landed = extract_orders(wh, raw.order_versions, raw.ingestion_watermarks, RUN_DATE, RUN_TIME)
    if landed is None:
        return spark.createDataFrame([], read_landed_orders(spark, wh.root).schema)
    return landed


# --- bronze loads ------------------------------------------------------------------

def load_landing_to_bronze(wh: Warehouse, landing_dir: str, run_time_: dt.datetime) -> int:
    """Append one landed folder's parsed lines to bronze orders and its bad lines to the
    landing quarantine; an empty or missing folder is a no-op. Returns the rows loaded,
    counted while writing."""
    if not landing.folder_has_files(wh.spark, landing_dir):
        return 0
    lines = landing.numbered_lines(wh.spark, landing_dir)
    # A file is loaded once, also when its folder is offered again. Its bad lines are set aside
    # first: a file in bronze is done, and after a stop in between only its rows are missing.
    if landing.folder_has_files(wh.spark, wh.path("bronze_orders")):
        known = wh.read("bronze_orders").select(F.col("source_file_path").alias("file_path")).distinct()
        lines = lines.join(known, "file_path", "left_anti")
    # Both writes below read these lines, which are parsed once; the second one changes what
    # counts as known.
    parsed = landing.parsed_order_lines(lines).checkpoint()
    good, bad = landing.split_order_lines(parsed, utc_instant(run_time_))
    if landing.folder_has_files(wh.spark, wh.path("bronze_orders_quarantine")):
        bad = bad.join(wh.read("bronze_orders_quarantine").select("file_path").distinct().checkpoint(), "file_path", "left_anti")
    loaded = Observation()
    wh.append("bronze_orders_quarantine", bad)
    wh.append("bronze_orders", good.observe(loaded, F.count(F.lit(1)).alias("rows")))
    return int(loaded.get["rows"])


# --- silver ------------------------------------------------------------------------

def silver_orders_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver orders (and its quarantine) from all of bronze in one batch."""
    wh = warehouse(spark, "silver-replay")
    return flows.replay_silver_orders(wh, _inputs(spark, folder).order_versions, run_time())


def load_customers(wh: Warehouse, versions: DataFrame, watermarks: DataFrame,
                   run_time_: dt.datetime) -> DataFrame:
    """Bring silver customers up to date: rows past the stored 'customers' watermark are the
    increment, and an empty warehouse gets the rows up to it as well; they are upserted with
    recency, appended to bronze, and the watermark advances to the greatest loaded
    ``updated_at``.

    A stopped run can be repeated: the upsert then changes nothing, and rows that it had
    appended past the watermark are not appended again."""
    erasure.finish_stopped_erasure(wh)
    versions = erasure.without_erased_values(wh, versions)
    mark = extract.mark_of(watermarks, "customers")
    cols = ["customer_id", *customers.ATTRIBUTES, "updated_at", "ingestion_timestamp"]
    increment = extract.changed_since(versions, mark).select(*cols)
    stamp = utc_instant(run_time_)
    loaded = wh.is_complete("bronze_customers")
    part = increment if loaded else versions.select(*cols)
    flows.merge_customer_batch(wh, part, stamp)
    if loaded:
        appended = extract.changed_since(wh.read("bronze_customers"), mark)
        part = part if appended.isEmpty() else part.exceptAll(appended.select(*cols).checkpoint())
    wh.append("bronze_customers", part)
    newest = extract.landed_max(increment)
    wh.switch(WATERMARKS, extract.advance(watermarks, "customers", newest, stamp))
    return flows.silver_customers_table(wh)


def customers_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers after the initial load and the increment past the watermark."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "customers-silver")
    return load_customers(wh, raw.customer_versions, raw.ingestion_watermarks, RUN_TIME)


# --- gold --------------------------------------------------------------------------

def follow_silver(wh: Warehouse, run_time_: dt.datetime) -> None:
    """Bring the order fact up to date with what was merged into silver since the last run that
    got this far, by the watermark 'order_fact'. Run times must not go back."""
    marks, stamp = wh.read(WATERMARKS), utc_instant(run_time_)
    known = not marks.where(F.col("source_name") == "order_fact").isEmpty()
    merged = flows.orders_merged_since(wh, extract.mark_of(marks, "order_fact")).checkpoint() if known else None
    flows.refresh_order_fact(wh, merged)
    wh.switch(WATERMARKS, extract.advance(marks, "order_fact", stamp, stamp))


def build_order_fact(wh: Warehouse, versions: DataFrame, customer_versions: DataFrame) -> None:
    """Silver customers and orders loaded, then the order fact upserted from silver."""
    stamp = run_time()
    flows.merge_customer_batch(wh, customer_versions, stamp)
    flows.merge_order_batch(wh, versions, stamp)
    flows.refresh_order_fact(wh)


def orders_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored order fact after upserting silver orders, partitioned by order month."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "orders-fact")
    build_order_fact(wh, raw.order_versions, raw.customer_versions)
    return flows.order_fact_table(wh)


def product_dimension_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The stored product dimension after applying every extract, oldest first."""
    wh = warehouse(spark, "product-dim")
    return flows.fold_product_extracts(wh, _inputs(spark, folder).product_snapshots)


def product_catalog_full_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Silver products after each extract replaced the table in turn."""
    wh = warehouse(spark, "catalog")
    return flows.replace_catalog(wh, _inputs(spark, folder).product_snapshots)


def layer_tables_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed layer tables and load the bronze inputs into them; returns, per
    table, its columns, required columns, partitioning and stored rows."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "layers")
    wh.create_layers()
    wh.append("bronze_orders", conform(raw.order_versions, "bronze_orders"))
    wh.append("bronze_clickstream_events", conform(raw.click_events, "bronze_clickstream_events"))
    wh.append("bronze_customers", conform(raw.customer_versions, "bronze_customers"))
    rows = []
    for table, (schema, parts) in LAYER_TABLES.items():
        stored = spark.table(wh.name(table))
        rows.append((table, ", ".join(schema.fieldNames()),
                     ", ".join(f.name for f in schema.fields if not f.nullable),
                     ", ".join(parts), stored))
    counted = None
    for table, cols, required, parts, stored in rows:
        one = stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(table).alias("table_name"), F.lit(cols).alias("columns"),
            F.lit(required).alias("required_columns"), F.lit(parts).alias("partitioned_by"),
            "stored_rows")
        counted = one if counted is None else counted.unionByName(one)
    return counted


def stored_facts(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A warehouse holding the order fact, product dimension and click fact."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, label)
    build_order_fact(wh, raw.order_versions, raw.customer_versions)
    flows.fold_product_extracts(wh, raw.product_snapshots)
    clicks_in = raw.click_events
    cut = utc_instant(ORDER_INCREMENT_FROM)
    for part in (clicks_in.where(F.col("ingestion_timestamp") <= cut),
                 clicks_in.where(F.col("ingestion_timestamp") > cut)):
        flows.merge_click_batch(wh, part)
    return wh


def report_tables_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three reports partitioned by period (only those missing); returns the
    stored region report."""
    wh = stored_facts(spark, folder, "reports")
    flows.materialize_reports(wh)
    flows.materialize_reports(wh)
    return flows.stored_report(wh, flows.REGION, reports.REGION_COLUMNS)


def order_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide order table for dashboards, partitioned by order month; returns it read back."""
    wh = warehouse(spark, "order-mart")
    rows = facts.with_partition(order_mart(spark, folder))
    wh.overwrite("gold_order_mart", rows, [facts.PARTITION])
    return wh.read("gold_order_mart", rows.schema).drop(facts.PARTITION)


def customer_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store the wide customer table for analysts; returns it read back."""
    wh = warehouse(spark, "customer-mart")
    rows = customer_mart(spark, folder)
    wh.overwrite("gold_customer_mart", rows)
    return wh.read("gold_customer_mart", rows.schema)


ERASE_BEFORE = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def inactive_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers after name, e-mail and phone of those without contact since the cut-off
    were erased from all layers."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "erasure")
    for table, rows in (("bronze_orders", raw.order_versions), ("bronze_customers", raw.customer_versions),
                        ("bronze_clickstream_events", raw.click_events)):
        wh.append(table, conform(rows, table))
    flows.merge_customer_batch(wh, wh.read("bronze_customers"), run_time())
    erasure.erase_inactive(wh, utc_instant(ERASE_BEFORE))
    return erasure.with_erasure(wh, flows.silver_customers_table(wh)).select(
        "customer_id", "name", "email", "phone", "region", "customer_segment", "erased")


def fact_tables_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact both facts; returns the order fact read back."""
    wh = stored_facts(spark, folder, "compact")
    flows.compact(wh, "gold_fact_orders", "order_month", "order_id")
    flows.compact(wh, "gold_fact_clickstream", "event_date", "event_id")
    return flows.order_fact_table(wh)


def fact_tables_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster both facts by customer; returns the order fact read back."""
    wh = stored_facts(spark, folder, "cluster")
    flows.cluster(wh, "gold_fact_orders", "order_month", "customer_id", "order_id")
    flows.cluster(wh, "gold_fact_clickstream", "event_date", "customer_id", "event_id")
    return flows.order_fact_table(wh)


# --- the whole order flow ----------------------------------------------------------

def run_order_flow(wh: Warehouse, source_orders: DataFrame, snapshots: DataFrame,
                   customer_versions: DataFrame, watermarks: DataFrame,
                   run_date: dt.date, run_time_: dt.datetime) -> None:
    """Extract, land, load bronze, stream silver, fold products, load customers, refresh
    the fact and store both revenue reports (refreshing the months that changed).

    A run that stops anywhere is made good by the next one: what landed, what the stream has
    yet to merge and which periods the reports have yet to take up is all recorded."""
    stamp = utc_instant(run_time_)
    stored_marks = wh.read(WATERMARKS) if wh.has_data(WATERMARKS) else watermarks
    extract_orders(wh, source_orders, stored_marks, run_date, run_time_)
    load_landed_extracts(wh, run_time_)
    batches.silver_orders_stream(wh, wh.path("bronze_orders"), f"{wh.root}/_checkpoints/silver_orders",
                                 stamp, max_files_per_batch=None)
    flows.fold_product_extracts(wh, snapshots)
    load_customers(wh, customer_versions, wh.read(WATERMARKS), run_time_)
    follow_silver(wh, run_time_)
    flows.bring_reports_up_to_date(wh)


def orders_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The whole order flow from an empty warehouse, run twice (the second run finds
    nothing new); returns the stored category report."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "orders-flow")
    no_marks = raw.ingestion_watermarks.where(F.lit(False))
    for _ in range(2):
        run_order_flow(wh, raw.order_versions, raw.product_snapshots, raw.customer_versions,
                       no_marks, RUN_DATE, RUN_TIME)
    return flows.stored_report(wh, flows.CATEGORY, reports.CATEGORY_COLUMNS)


def funnel_report(wh: Warehouse) -> DataFrame:
    return flows.stored_report(wh, flows.FUNNEL, ["event_date", "event_type", "unique_users", "event_count"])


def click_fact_report(wh: Warehouse) -> DataFrame:
    return flows.click_fact_table(wh).select(*clicks.FACT_COLUMNS)


# --- incremental report refresh and the nightly run -------------------------------

def _loaded_at(wh: Warehouse, run_time_: dt.datetime) -> DataFrame:
    """Bronze order rows appended by the load that ran at ``run_time_``."""
    return wh.read("bronze_orders").where(F.col("ingestion_timestamp") == utc_instant(run_time_))


def refresh_after_landing(wh: Warehouse, versions: DataFrame, customer_versions: DataFrame,
                          snapshots: DataFrame, landing_root: str, run_time_: dt.datetime,
                          clicks_before: DataFrame, clicks_since: DataFrame) -> list:
    """Store the reports from the existing orders and clicks, then load newly landed order
    files through bronze, silver and the fact, and later clicks into theirs, and refresh only
    the report months and days they touched (before and after each change). Returns the
    refreshed months."""
    stamp = run_time()
    flows.merge_customer_batch(wh, customer_versions, stamp)
    flows.merge_order_batch(wh, versions, stamp)
    flows.refresh_order_fact(wh)
    flows.fold_product_extracts(wh, snapshots)
    flows.merge_click_batch(wh, clicks_before)
    flows.bring_reports_up_to_date(wh)
    load_landing_to_bronze(wh, landing_root, run_time_)
    new_rows = _loaded_at(wh, run_time_)
    flows.merge_order_batch(wh, new_rows, stamp)
    flows.refresh_order_fact(wh, new_rows)
    flows.merge_click_batch(wh, clicks_since)
    return flows.bring_reports_up_to_date(wh)


def nightly_run(wh: Warehouse, bronze_history: DataFrame, source_orders: DataFrame, watermarks: DataFrame,
                customer_versions: DataFrame, snapshots: DataFrame, landing_root: str,
                click_root: str, run_date: dt.date, run_time_: dt.datetime) -> DataFrame:
    """The daily run: order extract and click ingest, bronze load of every landed order
    folder, silver by stream, product dimension, customers and the customer dimension,
    order and click facts and the three stored reports. Returns the stored row count of
    every table it maintains."""
    stamp = utc_instant(run_time_)
    if not wh.has_data("bronze_orders"):
        # A new warehouse starts from the bronze history delivered so far.
        wh.append("bronze_orders", conform(bronze_history, "bronze_orders"))
    marks = wh.read(WATERMARKS) if wh.has_data(WATERMARKS) else watermarks
    extract_orders(wh, source_orders.select(*orders.SOURCE_COLUMNS), marks, run_date, run_time_)
    files.ingest_files(wh.spark, click_root, wh.path("bronze_clickstream_events"),
                       f"{wh.root}/_checkpoints/click_ingest", landing.schema_path(wh.root, "clickstream"),
                       clicks.EVENT_COLUMNS, run_time=run_time_, timestamp_columns=("event_timestamp",))
    load_landing_to_bronze(wh, landing_root, run_time_)
    load_landed_extracts(wh, run_time_)
    batches.silver_orders_stream(wh, wh.path("bronze_orders"), f"{wh.root}/_checkpoints/silver_orders",
                                 stamp, max_files_per_batch=None)
    flows.fold_product_extracts(wh, snapshots)
    load_customers(wh, customer_versions, wh.read(WATERMARKS), run_time_)
    # The customer dimension is rebuilt from the whole bronze customer history: one
    # windowed pass per customer over its versions.
    wh.overwrite("gold_dim_customer",
                 conform(customers.customer_dimension(wh.read("bronze_customers")), "gold_dim_customer"))
    follow_silver(wh, run_time_)
    batches.click_fact_stream(wh, wh.path("bronze_clickstream_events"), f"{wh.root}/_checkpoints/click_fact",
                              max_files_per_batch=None)
    flows.bring_reports_up_to_date(wh)
    tables = ["bronze_orders", "bronze_clickstream_events", "bronze_customers", "silver_orders",
              flows.QUARANTINE, "silver_customers", "gold_dim_product", "gold_dim_customer", "gold_fact_orders",
              "gold_fact_clickstream", flows.CATEGORY, flows.REGION, flows.FUNNEL]
    counts = None
    for t in tables:
        schema = LAYER_TABLES[t][0] if t in LAYER_TABLES else (
            flows.QUARANTINE_SCHEMA if t == flows.QUARANTINE else None)
        if schema is None and not landing.folder_has_files(wh.spark, wh.path(t)):
            continue
        one = wh.read(t, schema).agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(t).alias("table_name"), "stored_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# --- reports after every delivery --------------------------------------------------

SNAPSHOTS = "report_snapshots"
SNAPSHOT_COLUMNS = ("run_date date, report string, period date, label string, total_revenue double, "
                    "order_count bigint, unique_customers bigint, event_count bigint")


def take_deliveries(wh: Warehouse, raw, run_date: dt.date, until: dt.date | None) -> None:
    """Bring the whole warehouse and its three reports up to date with what arrived since the
    last run and before ``until`` (all that remains if None), and keep the reports as they then
    stand under ``run_date``.

    The watermark 'deliveries' is stored last. A run that stopped is repeated from the same
    rows: merges change nothing twice, and bronze is only given rows it doesn't hold yet."""
    stamp = utc_instant(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc))
    marks = wh.read(WATERMARKS) if wh.has_data(WATERMARKS) else wh.spark.createDataFrame(
        [], "source_name string, last_watermark string, updated_at timestamp")
    since = extract.mark_of(marks, "deliveries")
    arrived = F.col("ingestion_timestamp")
    new = (arrived >= since) & (arrived < utc_instant(dt.datetime.combine(until, dt.time(), dt.timezone.utc))) if until else (
        arrived.isNull() | (arrived >= since))
    erasure.finish_stopped_erasure(wh)
    taken = {"bronze_orders": raw.order_versions.where(new), "bronze_clickstream_events": raw.click_events.where(new),
             "bronze_customers": erasure.without_erased_values(wh, raw.customer_versions.where(new))}
    snapshots = raw.product_snapshots if until is None else raw.product_snapshots.where(F.col("snapshot_date") < F.lit(until))
    for table, rows in taken.items():
        if wh.read(table).where(new).isEmpty():
            wh.append(table, conform(rows, table))
    flows.merge_customer_batch(wh, taken["bronze_customers"], stamp)
    flows.merge_order_batch(wh, taken["bronze_orders"], stamp)
    flows.fold_product_extracts(wh, snapshots)
    # A repeated run merges its rows again under its own time, so these are all that can differ.
    merged = flows.orders_merged_since(wh, stamp).checkpoint() if wh.has_data("gold_fact_orders") else None
    flows.refresh_order_fact(wh, merged)
    flows.merge_click_batch(wh, taken["bronze_clickstream_events"])
    flows.bring_reports_up_to_date(wh)
    stand = reports_as_they_stand(wh).withColumn("run_date", F.lit(run_date))
    wh.replace_partitions(SNAPSHOTS, stand, "run_date", [run_date], stand.schema)
    if until is not None:
        end = utc_instant(dt.datetime.combine(until, dt.time(), dt.timezone.utc))
        wh.switch(WATERMARKS, extract.advance(marks, "deliveries", end, stamp))


def reports_as_they_stand(wh: Warehouse) -> DataFrame:
    """The three stored reports in one table: report, period, label and their measures."""
    none = F.lit(None).cast("long")
    category = flows.stored_report(wh, flows.CATEGORY, reports.CATEGORY_COLUMNS).select(
        F.lit("category").alias("report"), F.col("month").alias("period"), F.col("category").alias("label"),
        "total_revenue", "order_count", none.alias("unique_customers"), none.alias("event_count"))
    region = flows.stored_report(wh, flows.REGION, reports.REGION_COLUMNS).select(
        F.lit("region"), "month", "region", "total_revenue", "order_count", "unique_customers", none)
    funnel = funnel_report(wh).select(
        F.lit("funnel"), "event_date", "event_type", F.lit(None).cast("double"), none, "unique_users", "event_count")
    return category.union(region).union(funnel)


def nightly_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reports after each of three runs, which take what had arrived by October,
    by December and in all."""
    raw = _inputs(spark, folder)
    wh = warehouse(spark, "report-refresh")
    for run_date in REFRESH_DATES:
        take_deliveries(wh, raw, run_date, None if run_date == REFRESH_DATES[-1] else run_date)
    return wh.read(SNAPSHOTS).select(*(c.split()[0] for c in SNAPSHOT_COLUMNS.split(", ")))
