"""Customer versions to silver customers and the type 2 customer dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import utc_date
from stratum.functions.money import exact_sum
from stratum.operators.dedup import drop_null_keys, latest, latest_at
from stratum.operators.groups import connected
from stratum.operators.history import history_from_changes

CUSTOMER_KEY = ["customer_id"]
ATTRIBUTES = ["name", "email", "phone", "region", "customer_segment"]
SILVER_COLUMNS = ["customer_id", *ATTRIBUTES, "updated_at", "processed_timestamp"]
# Newest version first; a later load wins a tie, then the greater attribute values.
RECENCY = ["updated_at", "ingestion_timestamp", *ATTRIBUTES]
TRACKED = ["customer_segment", "region"]


def newest_customers(versions: DataFrame) -> DataFrame:
    """One row per customer: its newest version (bronze columns)."""
    rows = drop_null_keys(versions.select("customer_id", *ATTRIBUTES, "updated_at",
                                          "ingestion_timestamp"), CUSTOMER_KEY)
    return latest(rows, CUSTOMER_KEY, RECENCY)


def silver_customers_at(versions: DataFrame, loaded: list[Column]) -> DataFrame:
    """Silver customers at several moments in one pass (see ``latest_at``), without a run time."""
    rows = drop_null_keys(versions.select("customer_id", *ATTRIBUTES, "updated_at", "ingestion_timestamp"), CUSTOMER_KEY)
    return latest_at(rows, CUSTOMER_KEY, RECENCY, loaded).drop("ingestion_timestamp")


def to_silver(newest: DataFrame, run_time: Column) -> DataFrame:
    """Silver form: values exactly as stored, stamped with the run time."""
    return newest.select("customer_id", *ATTRIBUTES, "updated_at",
                         run_time.alias("processed_timestamp"))


def silver_customers(versions: DataFrame, run_time: Column) -> DataFrame:
    """Silver customers from a complete set of customer versions, in one batch."""
    return to_silver(newest_customers(versions), run_time)


def customer_dimension(versions: DataFrame) -> DataFrame:
    """Type 2 dimension tracking segment and region.

    Rows without key or ``updated_at`` are ignored and exact duplicates count once. Rows
    apply in ``updated_at`` order, earlier loads first on ties; a row's effective date is
    the UTC date of its ``updated_at``.
    """
    rows = (versions.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
            .select("customer_id", *ATTRIBUTES, "updated_at", "ingestion_timestamp").distinct())
    order = ["updated_at", "ingestion_timestamp", *[F.col(c).asc_nulls_first() for c in ATTRIBUTES]]
    return history_from_changes(rows, CUSTOMER_KEY, TRACKED,
                                ["name", "region", "customer_segment"], order,
                                utc_date(F.col("updated_at")))


def duplicate_accounts(silver: DataFrame) -> DataFrame:
    """Accounts connected by equal e-mail addresses or phone numbers, with their group's
    smallest id and size.

    E-mails are compared trimmed and in lower case, if they hold an '@'; phone numbers by
    their last ten digits, if they have as many.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(F.col("email").contains("@"), F.concat(F.lit("mail "), F.lower(F.trim("email")))),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))))
    groups = connected(silver.select("customer_id", F.explode(contacts).alias("contact")), "customer_id", "contact")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "accounts")


def customer_mart(silver: DataFrame, order_mart: DataFrame, sessions: DataFrame, open_carts: DataFrame) -> DataFrame:
    """One row per silver customer with their purchases and site visits, without name or contact
    data. Customers without any have counts of 0 and NULL elsewhere.

    Everything is combined per customer before it is joined, so a buyer or visitor with a large
    share of all rows stays one row in the joins."""
    bought = order_mart.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("amount")).alias("total_amount"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    # Most orders first, then the smaller name.
    top = (order_mart.where(F.col("category").isNotNull()).groupBy("customer_id", "category")
           .agg((-F.count(F.lit(1))).alias("n")).groupBy("customer_id")
           .agg(F.min(F.struct("n", "category"))["category"].alias("top_category")))
    visited = sessions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("visits"),
                                                  F.max("session_end").alias("last_visit"))
    carts = open_carts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_carts"))
    joined = silver.select("customer_id", "region", "customer_segment")
    for part in (bought, top, visited, carts):
        joined = joined.join(part, "customer_id", "left")
    none = F.lit(0).cast("long")
    return joined.select(
        "customer_id", "region", "customer_segment", F.coalesce("orders", none).alias("orders"), "total_amount",
        "first_order_date", "last_order_date", "top_category", F.coalesce("visits", none).alias("visits"),
        "last_visit", F.coalesce("open_carts", none).alias("open_carts"))
