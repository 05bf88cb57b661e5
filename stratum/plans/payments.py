"""Payments: loaded past their own watermark and compared with what the orders cost.

A payment has an id, the order it pays, the instant it was made and an amount. Bronze keeps every
delivered row, silver one row for each payment, partitioned by the month it was made in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from stratum.functions.dates import month_start, utc_date, utc_instant
from stratum.functions.money import CENTS, exact_sum
from stratum.operators.dedup import latest
from stratum.plans.jobs import WATERMARKS
from stratum.sources import extract
from stratum.sources.layers import Warehouse

BRONZE, SILVER = "bronze_payments", "silver_payments"
SOURCE_SCHEMA = StructType([StructField("payment_id", StringType()), StructField("order_id", StringType()),
                            StructField("paid_at", TimestampType()), StructField("amount", DoubleType())])
BRONZE_SCHEMA = StructType([*SOURCE_SCHEMA, StructField("ingestion_timestamp", TimestampType())])
SILVER_SCHEMA = StructType([*SOURCE_SCHEMA, StructField("payment_month", DateType())])


def load_payments(wh: Warehouse, source: DataFrame, run_time: dt.datetime) -> None:
    """Bring bronze and silver payments up to date with the source and advance their watermark.

    Payments made after the 'payments' watermark are the increment; an empty warehouse takes the
    earlier ones as well. What a stopped run had appended to bronze is not appended again, and
    silver is merged from bronze, so the next run makes it good."""
    marks, stamp = wh.read(WATERMARKS), utc_instant(run_time)
    mark = extract.mark_of(marks, "payments")
    source = source.select(*SOURCE_SCHEMA.fieldNames()).where(F.col("payment_id").isNotNull())
    increment = extract.changed_since(source, mark, "paid_at")
    stored = wh.read(BRONZE, BRONZE_SCHEMA)
    first = not wh.is_complete(SILVER)
    part = source if first else increment
    known = stored if first else extract.changed_since(stored, mark, "paid_at")
    fresh = part.join(known.select("payment_id"), "payment_id", "left_anti")
    wh.append(BRONZE, fresh.withColumn("ingestion_timestamp", stamp).select(*BRONZE_SCHEMA.fieldNames()).checkpoint())

    landed = wh.read(BRONZE, BRONZE_SCHEMA)
    landed = landed if first else extract.changed_since(landed, mark, "paid_at")
    rows = (latest(landed, ["payment_id"], ["ingestion_timestamp", "paid_at", "order_id", "amount"])
            .withColumn("payment_month", month_start(utc_date(F.col("paid_at")))))
    wh.upsert_partitions(SILVER, rows, ["payment_id"], "payment_month", SILVER_SCHEMA)
    newest = extract.landed_max(increment, "paid_at")
    if newest is not None:
        wh.switch(WATERMARKS, extract.advance(marks, "payments", newest, stamp))


def payments_table(wh: Warehouse) -> DataFrame:
    return wh.read(SILVER, SILVER_SCHEMA).drop("payment_month")


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order or paid order id with what the order costs, what was paid and the outcome.

    Payments are summed for each order before the join, so an order with very many of them is
    combined map-side."""
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"),
                                            exact_sum(F.col("amount")).alias("paid_amount"))
    both = orders.select("order_id", F.col("amount").alias("order_amount"), F.lit(True).alias("_known")).join(
        paid, "order_id", "full_outer")
    due, got = F.col("order_amount").cast(CENTS), F.col("paid_amount").cast(CENTS)
    outcome = (F.when(F.col("_known").isNull(), "unknown_order").when(F.col("payments").isNull(), "unpaid")
               .when(due.isNull() | got.isNull(), "unclear").when(due == got, "settled")
               .when(got < due, "underpaid").otherwise("overpaid"))
    return both.select("order_id", "order_amount", F.coalesce("payments", F.lit(0)).alias("payments"),
                       "paid_amount", outcome.alias("outcome"))
