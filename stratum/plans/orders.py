"""Bronze orders to silver orders.

Bronze keeps every delivered order version, duplicates and bad rows included. Silver
holds one row per order: its newest version, cleaned and checked. The rules, in the
order they apply:

1. rows without ``order_id`` are dropped;
2. per order the newest version is kept: latest ``updated_at`` (NULL last), ties to the
   greater ``(order_status, amount, customer_id, product_id, order_date)``, NULL lowest;
3. an order whose kept version has no ``order_date`` is dropped;
4. an order whose kept version has no ``customer_id``, a negative ``amount`` (zero and
   NULL pass) or an ``order_date`` that is not a real ``yyyy-MM-dd`` date is quarantined
   with the names of the rules it breaks, not loaded.

Because step 2 is a max over a total order, loading versions in any batches gives the
same silver table as one batch holding them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.dates import strict_iso_date
from stratum.operators.dedup import drop_null_keys, latest, latest_at
from stratum.operators.quality import DROP, FAIL, Rule, broken_rules, violations

ORDER_KEY = ["order_id"]
# Source columns of an order version, as the orders database and bronze hold them.
SOURCE_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "amount",
                  "order_status", "updated_at"]
SILVER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "amount",
                  "order_status", "updated_at", "processed_timestamp"]
# Newest version first; the remaining values make the choice deterministic.
RECENCY = ["updated_at", "order_status", "amount", "customer_id", "product_id", "order_date"]

LOADED = "loaded"
DROPPED = "dropped"
QUARANTINED = "quarantined"


def row_rule() -> Rule:
    return Rule("order_id_not_null", DROP, F.col("order_id").isNull())


def order_rules() -> list[Rule]:
    """Rules checked on each order's kept version, in reporting order."""
    return [
        Rule("order_date_not_null", DROP, F.col("order_date").isNull()),
        Rule("customer_id_not_null", FAIL, F.col("customer_id").isNull()),
        Rule("amount_not_negative", FAIL, F.col("amount") < 0),
        Rule("order_date_valid", FAIL, strict_iso_date(F.col("order_date")).isNull()),
    ]


def standardize_buyer_column(df: DataFrame) -> DataFrame:
    """Accept the legacy ``cust_id`` name for ``customer_id``; both at once is an error."""
    if "cust_id" in df.columns:
        if "customer_id" in df.columns:
            raise ValueError("rows carry both cust_id and customer_id")
        df = df.withColumnRenamed("cust_id", "customer_id")
    return df


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per ``order_id``: its newest version, source columns only."""
    rows = drop_null_keys(standardize_buyer_column(versions).select(*SOURCE_COLUMNS), ORDER_KEY)
    return latest(rows, ORDER_KEY, RECENCY)


def silver_orders_at(versions: DataFrame, loaded: list[Column]) -> DataFrame:
    """Silver orders at several moments in one pass (see ``latest_at``), without a run time."""
    rows = drop_null_keys(standardize_buyer_column(versions).select(*SOURCE_COLUMNS, "ingestion_timestamp"), ORDER_KEY)
    newest = classify(latest_at(rows, ORDER_KEY, RECENCY, loaded)).where(F.col("status") == LOADED)
    return newest.withColumn("order_date", strict_iso_date(F.col("order_date"))).select(*SOURCE_COLUMNS, "state")


def classify(newest: DataFrame) -> DataFrame:
    """Tag kept versions with ``status`` (loaded / dropped / quarantined) and ``broken_rules``."""
    drop_rule, *fail_rules = order_rules()
    broken = broken_rules(fail_rules)
    status = (F.when(drop_rule.broken, F.lit(DROPPED))
              .when(F.size(broken) > 0, F.lit(QUARANTINED))
              .otherwise(F.lit(LOADED)))
    rules = F.when(drop_rule.broken, F.array(F.lit(drop_rule.name))).otherwise(broken)
    return newest.select("*", status.alias("status"), rules.alias("broken_rules"))


def to_silver(classified: DataFrame, run_time: Column) -> DataFrame:
    """Loaded orders in silver form: values unchanged, ``order_date`` as a date."""
    return (classified.where(F.col("status") == LOADED)
            .select("order_id", "customer_id", "product_id",
                    strict_iso_date(F.col("order_date")).alias("order_date"),
                    "amount", "order_status", "updated_at",
                    run_time.alias("processed_timestamp")))


def silver_orders(versions: DataFrame, run_time: Column) -> DataFrame:
    """Silver orders from a complete set of order versions, in one batch."""
    return to_silver(classify(newest_versions(versions)), run_time)


def quarantined_orders(versions: DataFrame) -> DataFrame:
    """Kept versions that break a rule, with the rule names."""
    return classify(newest_versions(versions)).where(F.col("status") == QUARANTINED)


def gated_rules() -> list[Rule]:
    """The order rules for counting: the fail rules leave out orders that are dropped anyway."""
    drop_rule, *fail_rules = order_rules()
    return [drop_rule, *(Rule(r.name, r.action, ~drop_rule.broken & r.broken) for r in fail_rules)]


def quality_report(versions: DataFrame) -> DataFrame:
    """``(rule, action, violations)`` for all five order rules.

    The row rule counts bronze rows without ``order_id``; the others count orders, checked
    on each order's kept version; the fail rules only count orders that were not dropped.
    """
    # Rows without a key are one more group here, counted in the same aggregation.
    rows = standardize_buyer_column(versions).select(*SOURCE_COLUMNS)
    newest = latest(rows, ORDER_KEY, RECENCY, _rows=F.count(F.lit(1)))
    missing = row_rule()
    return violations(newest, [Rule(missing.name, missing.action, missing.broken, F.col("_rows")),
                               *(Rule(r.name, r.action, ~missing.broken & r.broken) for r in gated_rules())])
