"""The shop warehouse's batch jobs over a folder of raw inputs.

Each function takes a session and the folder holding the raw tables and returns the
job's result as a DataFrame. Silver and gold tables are derived from bronze with the
same rules the incremental jobs apply, so these are also the batch replays those jobs
must agree with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.dates import utc_instant
from stratum.functions.money import exact_sum
from stratum.operators import merge, policy
from stratum.operators.history import INCLUSIVE, versions_as_of
from stratum.plans import (audits, clicks, customers, facts, insights, models, orders, products,
                           recommendations, reports)
from stratum.session import use_utc
from stratum.sources import extract
from stratum.sources.tables import RawInputs

# The nightly run these jobs stand for: its start time and calendar date (UTC).
RUN_TIME = dt.datetime(2027, 1, 10, 3, 0, 0, tzinfo=dt.timezone.utc)
RUN_DATE = dt.date(2027, 1, 10)


def _inputs(spark: SparkSession, folder: str) -> RawInputs:
    use_utc(spark)
    return RawInputs(spark, folder)


def run_time() -> F.Column:
    return utc_instant(RUN_TIME)


def silver_orders_of(raw: RawInputs) -> DataFrame:
    return orders.silver_orders(raw.order_versions, run_time())


def silver_customers_of(raw: RawInputs) -> DataFrame:
    return customers.silver_customers(raw.customer_versions, run_time())


def fact_of(raw: RawInputs) -> DataFrame:
    return facts.order_fact(silver_orders_of(raw), silver_customers_of(raw))


def product_dim_of(raw: RawInputs) -> DataFrame:
    return products.product_dimension(raw.product_snapshots)


def click_fact_of(raw: RawInputs) -> DataFrame:
    return clicks.click_fact(raw.click_events)


# --- silver and gold -------------------------------------------------------------

def silver_orders_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders rebuilt from the whole bronze history in one batch."""
    return silver_orders_of(_inputs(spark, folder))


def customers_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers: the newest version of every customer."""
    return silver_customers_of(_inputs(spark, folder))


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The gold order fact: silver orders with the buyer's region."""
    return fact_of(_inputs(spark, folder))


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The type 2 product dimension after every catalogue extract."""
    return product_dim_of(_inputs(spark, folder))


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The type 2 customer dimension tracking segment and region."""
    return customers.customer_dimension(_inputs(spark, folder).customer_versions)


def click_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The click fact: one row per event, first delivery wins."""
    return click_fact_of(_inputs(spark, folder))


# --- reports ---------------------------------------------------------------------

def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category as of each order's date (half-open validity)."""
    raw = _inputs(spark, folder)
    return reports.revenue_by_category(fact_of(raw), product_dim_of(raw))


def revenue_by_category_month_inclusive(spark: SparkSession, folder: str) -> DataFrame:
    """The category report with both validity ends inclusive and open ends at the run date."""
    raw = _inputs(spark, folder)
    return reports.revenue_by_category(fact_of(raw), product_dim_of(raw), bounds=INCLUSIVE,
                                       run_date=F.lit(RUN_DATE))


def revenue_by_category_month_all_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The category report keeping unmatched orders under a NULL category."""
    raw = _inputs(spark, folder)
    return reports.revenue_by_category(fact_of(raw), product_dim_of(raw), how="left")


def revenue_by_current_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue restated under each product's current category."""
    raw = _inputs(spark, folder)
    return reports.revenue_by_current_category(fact_of(raw), product_dim_of(raw))


def revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, orders and buyers per region."""
    return reports.revenue_by_region(fact_of(_inputs(spark, folder)))


def revenue_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per buyer segment as of each order's date."""
    raw = _inputs(spark, folder)
    return reports.revenue_by_segment(fact_of(raw),
                                      customers.customer_dimension(raw.customer_versions))


def cart_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct visitors and events per event type from the click fact."""
    return clicks.daily_funnel(click_fact_of(_inputs(spark, folder)))


# --- quality and catalogue -------------------------------------------------------

def orders_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every order rule, counted in one pass each over rows and orders."""
    return orders.quality_report(_inputs(spark, folder).order_versions)


def catalog_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Category and name changes between consecutive catalogue extracts."""
    return products.catalog_changes(_inputs(spark, folder).product_snapshots)


def product_snapshot_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Products listed more than once in one extract."""
    return products.snapshot_duplicates(_inputs(spark, folder).product_snapshots)


# --- audits ----------------------------------------------------------------------

def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: rows, newest source and load times, late and untimed rows."""
    raw = _inputs(spark, folder)
    return audits.source_freshness(raw.order_versions, raw.customer_versions, raw.click_events)


def load_metrics_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed order file: rows loaded, newest source time, first and last load."""
    return audits.load_metrics_by_file(_inputs(spark, folder).order_versions)


def bronze_rerun_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per run-date folder: bronze order rows appended more than once by reruns."""
    return audits.rerun_duplicates(_inputs(spark, folder).order_versions)


def click_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: click rows, distinct events, redeliveries and exact copies."""
    return audits.click_redelivery(_inputs(spark, folder).click_events)


def late_click_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: events by arrival-delay bucket at their first delivery."""
    return audits.late_arrivals(clicks.first_deliveries(_inputs(spark, folder).click_events))


def stale_version_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Order versions loaded after a newer version of the same order."""
    return audits.stale_versions(_inputs(spark, folder).order_versions)


def orders_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders naming an unknown buyer or a product in no catalogue extract."""
    raw = _inputs(spark, folder)
    return audits.orphan_references(silver_orders_of(raw), silver_customers_of(raw),
                                    raw.product_snapshots)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How orders move between statuses across successive versions."""
    return audits.status_transitions(_inputs(spark, folder).order_versions)


def order_fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation month: shipped orders and median and 90th percentile hours to ship."""
    return audits.fulfilment_times(_inputs(spark, folder).order_versions)


# --- customer and revenue analytics ---------------------------------------------

RFM_REFERENCE_DATE = dt.date(2027, 1, 1)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: orders, total spend, first and last order dates."""
    return insights.customer_summary(fact_of(_inputs(spark, folder)))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: active, first-time and returning buyers."""
    return insights.monthly_active(fact_of(_inputs(spark, folder)))


def cohort_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of buyers by first order month."""
    return insights.cohort_retention(fact_of(_inputs(spark, folder)))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores of every buyer."""
    return insights.rfm(fact_of(_inputs(spark, folder)), RFM_REFERENCE_DATE)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred buyers with the highest total spend, ties included."""
    return insights.top_customers(fact_of(_inputs(spark, folder)), 100)


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products by revenue in each month, ties included."""
    return insights.top_products_by_month(fact_of(_inputs(spark, folder)), 10)


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose revenue departs by more than three sd from the preceding four weeks."""
    return insights.daily_revenue_anomalies(fact_of(_inputs(spark, folder)))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per month."""
    return insights.amount_quantiles(fact_of(_inputs(spark, folder)))


# --- click analytics -------------------------------------------------------------

def product_view_to_purchase_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: identified viewers, carters and buyers and conversion rates."""
    return clicks.product_conversion(click_fact_of(_inputs(spark, folder)))


def ordered_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: visitors who viewed, then carted, then checked out, in that order."""
    return clicks.ordered_funnel(click_fact_of(_inputs(spark, folder)))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Add-to-cart events not followed by a purchase of the product within 24 hours."""
    return clicks.abandoned_carts(click_fact_of(_inputs(spark, folder)))


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor sessions split at more than 30 minutes of inactivity."""
    return clicks.sessions(click_fact_of(_inputs(spark, folder)))


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct identified visitors per day."""
    return clicks.approx_daily_visitors(_inputs(spark, folder).click_events)


def approx_top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most viewed products."""
    return clicks.top_viewed_products(click_fact_of(_inputs(spark, folder)), 20)


# --- read policies ---------------------------------------------------------------

def customers_masked_view(spark: SparkSession, folder: str) -> DataFrame:
    """Silver customers as each reader sees them, personal data masked where required."""
    raw = _inputs(spark, folder)
    silver = silver_customers_of(raw).drop("updated_at", "processed_timestamp")
    return policy.mask_customers_for_readers(silver, raw.reader_access)


def orders_region_filtered_view(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact as each reader may see it: own region, or all for global readers."""
    raw = _inputs(spark, folder)
    return policy.filter_regions_for_readers(fact_of(raw), raw.reader_access)


def reader_revenue_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each reader's region report, computed from the facts that reader may see."""
    raw = _inputs(spark, folder)
    visible = policy.filter_regions_for_readers(fact_of(raw), raw.reader_access)
    return (visible.groupBy("reader", "region",
                            F.trunc("order_date", "month").alias("month"))
            .agg(exact_sum(F.col("amount")).alias("total_revenue"),
                 F.count_distinct("order_id").alias("order_count"),
                 F.count_distinct("customer_id").alias("unique_customers")))


# --- history views ---------------------------------------------------------------

AS_OF_DAY = dt.date(2025, 6, 15)
AS_OF_INSTANT = dt.datetime(2025, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
ORDER_FEED_FROM = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)
ORDER_FEED_TO = dt.datetime(2027, 1, 9, tzinfo=dt.timezone.utc)
CUSTOMER_FEED_FROM = dt.datetime(2026, 6, 30, tzinfo=dt.timezone.utc)
CUSTOMER_FEED_TO = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)


def product_dimension_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The product version valid for each product on a given day."""
    dim = product_dim_of(_inputs(spark, folder))
    return versions_as_of(dim, F.lit(AS_OF_DAY)).select(
        "product_id", "product_name", "category", "effective_start_date")


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders as the source system stood at a past instant."""
    raw = _inputs(spark, folder)
    known = raw.order_versions.where(F.col("updated_at") <= utc_instant(AS_OF_INSTANT))
    return orders.silver_orders(known, run_time())


def _loaded_by(*moments: dt.datetime) -> list[F.Column]:
    return [F.col("ingestion_timestamp") <= utc_instant(at) for at in moments]


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Row changes of silver orders between two load times."""
    states = orders.silver_orders_at(_inputs(spark, folder).order_versions,
                                     _loaded_by(ORDER_FEED_FROM, ORDER_FEED_TO))
    return merge.changes_between_states(states, ["order_id"], orders.SOURCE_COLUMNS[1:])


def customer_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Row changes of silver customers between two load times."""
    states = customers.silver_customers_at(_inputs(spark, folder).customer_versions,
                                           _loaded_by(CUSTOMER_FEED_FROM, CUSTOMER_FEED_TO))
    return merge.changes_between_states(states, ["customer_id"], [*customers.ATTRIBUTES, "updated_at"]).select(
        "change_type", "customer_id", "name", "email", "phone", "region", "customer_segment",
        "updated_at")


def order_amount_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose amount changed between versions: old and new amount and when."""
    return audits.amount_changes(_inputs(spark, folder).order_versions)


def silver_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day, what became of every bronze order row."""
    return audits.load_reconciliation(_inputs(spark, folder).order_versions)


def orders_with_prior_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with its buyer's clicks in the week up to the order date."""
    raw = _inputs(spark, folder)
    return facts.prior_visits(fact_of(raw), click_fact_of(raw))


def order_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its product's and buyer's attributes as of the order date."""
    raw = _inputs(spark, folder)
    return facts.order_mart(fact_of(raw), product_dim_of(raw), customers.customer_dimension(raw.customer_versions))


# --- watermarks ------------------------------------------------------------------

LOOKUP_SOURCES = ["orders", "customers", "payments", "clickstream"]


def watermark_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's last extraction watermark, the epoch when none is stored."""
    return extract.lookup(_inputs(spark, folder).ingestion_watermarks, LOOKUP_SOURCES)


def watermark_advance(spark: SparkSession, folder: str) -> DataFrame:
    """The watermark table after an orders extract."""
    raw = _inputs(spark, folder)
    marks = raw.ingestion_watermarks
    landed = extract.changed_since(raw.order_versions, extract.mark_of(marks, "orders"))
    return extract.advance(marks, "orders", extract.landed_max(landed), run_time())


# --- predictions -----------------------------------------------------------------

PROPENSITY_CUTOFF = dt.date(2026, 7, 1)
PROPENSITY_HORIZON_END = dt.date(2026, 12, 31)


def repeat_purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Each past buyer's score for ordering again in the half year after the cut-off."""
    raw = _inputs(spark, folder)
    return models.repeat_purchase_scores(fact_of(raw), silver_customers_of(raw),
                                         PROPENSITY_CUTOFF, PROPENSITY_HORIZON_END)


def daily_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue forecast for the four weeks after the last order date."""
    return models.revenue_forecast(fact_of(_inputs(spark, folder)))


RECOMMEND_FROM = dt.date(2026, 10, 1)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten products for each buyer that they hadn't bought by the cut-off."""
    return recommendations.recommend(fact_of(_inputs(spark, folder)), RECOMMEND_FROM)


# --- data stewardship ------------------------------------------------------------

def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders held out of silver: their newest version and the rules it breaks."""
    held = orders.quarantined_orders(_inputs(spark, folder).order_versions)
    return held.select(*orders.SOURCE_COLUMNS, "broken_rules")


def product_listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Products rejected from an extract for conflicting listings within it."""
    _, rejected = products.accepted_listings(_inputs(spark, folder).product_snapshots)
    return rejected.select("snapshot_date", "product_id", "distinct_listings")


def customer_dimension_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer version valid for each customer on a given day (zero-length versions
    are valid on no day)."""
    dim = customers.customer_dimension(_inputs(spark, folder).customer_versions)
    return versions_as_of(dim, F.lit(AS_OF_DAY)).select(
        "customer_id", "name", "region", "customer_segment", "effective_start_date")


def revenue_restatement_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and month, revenue as of each order's date against revenue under the
    products' current categories, and the difference a restated report would show."""
    raw = _inputs(spark, folder)
    fact, dim = fact_of(raw), product_dim_of(raw)
    as_of = reports.revenue_by_category(fact, dim, how="left").select(
        "category", "month", F.col("total_revenue").alias("point_in_time_revenue")).alias("a")
    current = reports.revenue_by_current_category(fact, dim).select(
        "category", "month", F.col("total_revenue").alias("current_category_revenue")).alias("c")
    both = as_of.join(current, [F.col("a.category").eqNullSafe(F.col("c.category")),
                                F.col("a.month") == F.col("c.month")], "full_outer")
    return both.select(F.coalesce(F.col("a.category"), F.col("c.category")).alias("category"),
                       F.coalesce(F.col("a.month"), F.col("c.month")).alias("month"),
                       "point_in_time_revenue", "current_category_revenue",
                       (F.coalesce("current_category_revenue", F.lit(0.0)).cast("decimal(18,2)")
                        - F.coalesce("point_in_time_revenue", F.lit(0.0)).cast("decimal(18,2)"))
                       .cast("double").alias("restatement"))


def duplicate_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer accounts that share an e-mail address or phone number, directly or through
    other accounts, for merging them."""
    return customers.duplicate_accounts(silver_customers_of(_inputs(spark, folder)))


def closed_month_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's revenue has changed since its books were closed."""
    return audits.month_revisions(_inputs(spark, folder).order_versions)


def customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per customer: attributes, purchases and site visits, no personal data."""
    raw = _inputs(spark, folder)
    visits = click_fact_of(raw)
    return customers.customer_mart(silver_customers_of(raw), order_mart(spark, folder), clicks.sessions(visits),
                                   clicks.abandoned_carts(visits))
