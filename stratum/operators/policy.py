"""Read policies: column masks and row filters applied to every read of a table.

These are transformations, not access control: anyone who can read the underlying
files bypasses them. Serve readers through the views built here.

Per-reader views take the reader's groups and region as arguments. The multi-reader
forms take an entitlement table (one row per reader) of any size and join it on what a
reader may see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions.masks import (EMAIL_MASK_SUFFIX, GLOBAL_GROUP, PHONE_MASK, PII_GROUP,
                                    mask_email, mask_phone)


def mask_customers(customers: DataFrame, reader_groups: Sequence[str] | None) -> DataFrame:
    """Customers as one reader sees them: e-mail and phone masked unless in the PII group."""
    allowed = F.lit(PII_GROUP in (reader_groups or []))
    return customers.withColumns({"email": mask_email(F.col("email"), allowed),
                                  "phone": mask_phone(F.col("phone"), allowed)})


def filter_regions(facts: DataFrame, reader_region: str | None,
                   reader_groups: Sequence[str] | None, column: str = "region") -> DataFrame:
    """Facts one reader may see: all for the global group, else their own region exactly."""
    if GLOBAL_GROUP in (reader_groups or []):
        return facts
    if reader_region is None:
        return facts.where(F.lit(False))
    return facts.where(F.col(column) == F.lit(reader_region))


# A masked or filtered table meets its readers on very few values. Each row takes one of these
# slots and each reader all of them, so the join spreads over as many tasks.
SLOTS = 64


def _in_slot(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_slot", F.pmod(F.xxhash64(*rows.columns), F.lit(SLOTS)))


def _in_all_slots(readers: DataFrame) -> DataFrame:
    return readers.withColumn("_slot", F.explode(F.expr(f"sequence(0L, {SLOTS - 1}L)")))


def mask_customers_for_readers(customers: DataFrame, readers: DataFrame) -> DataFrame:
    """One row per (reader, customer) with each reader's masks applied."""
    may = readers.select("reader", F.coalesce(F.array_contains("groups", PII_GROUP), F.lit(False)).alias("_plain"))
    seen = _in_slot(customers).join(_in_all_slots(may), "_slot")
    return seen.withColumns({"email": mask_email(F.col("email"), F.col("_plain")),
                             "phone": mask_phone(F.col("phone"), F.col("_plain"))}).select("reader", *customers.columns)


def filter_regions_for_readers(facts: DataFrame, readers: DataFrame, column: str = "region") -> DataFrame:
    """One row per (reader, fact the reader may see).

    A fact is offered under its region and to the readers of all regions; each reader takes one.
    The facts are thus computed once.
    """
    everything = F.coalesce(F.array_contains("groups", GLOBAL_GROUP), F.lit(False))
    scope = lambda all_, region: F.struct(all_.alias("all"), region.alias("region"))
    sees = readers.select("reader", F.when(everything, scope(F.lit(True), F.lit("")))
                          .when(F.col("region").isNotNull(), scope(F.lit(False), F.col("region"))).alias("_scope"))
    offers = F.explode(F.array(scope(F.lit(True), F.lit("")), scope(F.lit(False), F.col(column))))
    return (_in_slot(facts).withColumn("_scope", offers).join(_in_all_slots(sees), ["_scope", "_slot"])
            .select("reader", *facts.columns))


def register_sql_policies(spark, reader_region: str | None, reader_groups: Sequence[str] | None) -> None:
    """Offer the masks and the row filter as SQL functions bound to one reader, so SQL
    views can apply them: ``mask_email(email)``, ``mask_phone(phone)``,
    ``region_filter(region)``."""
    groups = list(reader_groups or [])
    pii = "true" if PII_GROUP in groups else "false"
    everything = "true" if GLOBAL_GROUP in groups else "false"
    region = "NULL" if reader_region is None else "'" + reader_region.replace("'", "''") + "'"
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION mask_email(email STRING) RETURNS STRING "
              f"RETURN CASE WHEN {pii} THEN email ELSE concat(left(email, 2), '{EMAIL_MASK_SUFFIX}') END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION mask_phone(phone STRING) RETURNS STRING "
              f"RETURN CASE WHEN {pii} THEN phone ELSE '{PHONE_MASK}' END")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION region_filter(region STRING) RETURNS BOOLEAN "
              f"RETURN coalesce({everything} OR region = {region}, false)")
