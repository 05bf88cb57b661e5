"""The warehouse's layer tables on Parquet: typed definitions, appends and partition rewrites.

A ``Warehouse`` is a folder with one sub-folder per table, registered as external
Parquet tables in a database named after the folder. Writes are what a Spark user
writes:

* appends for bronze (``mode("append")``);
* full replacement for snapshot tables (``mode("overwrite")``);
* merged tables: a partition that loses or changes rows is rewritten with dynamic
  partition overwrite, which puts the new files in place once all are written, so the rows
  may come from the table itself; one left with no rows is cleared with a static
  ``INSERT OVERWRITE … PARTITION`` from an empty relation. A partition that only gains
  rows gets further files. What a stopped merge left out is added when it is repeated.

There is no transaction log: a single writer per table is assumed, and a reader during
a rewrite may see some partitions old and some new. Tables that must never be seen half
written (``VERSIONED``) are replaced whole, in one step.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, D, TS, DB, B, L = StringType(), DateType(), TimestampType(), DoubleType(), BooleanType(), LongType()

# The typed layer tables: (schema, partition columns). ``False`` marks a required column.
LAYER_TABLES: dict[str, tuple[StructType, list[str]]] = {
    "bronze_orders": (_schema(("order_id", S, True), ("customer_id", S, True), ("product_id", S, True),
                              ("order_date", S, True), ("amount", DB, True), ("order_status", S, True),
                              ("updated_at", TS, True), ("source_file_path", S, True),
                              ("ingestion_timestamp", TS, True)), []),
    "bronze_clickstream_events": (_schema(("event_id", S, True), ("customer_id", S, True),
                                          ("event_type", S, True), ("product_id", S, True),
                                          ("event_timestamp", TS, True), ("source_file_path", S, True),
                                          ("ingestion_timestamp", TS, True)), []),
    "bronze_customers": (_schema(("customer_id", S, True), ("name", S, True), ("email", S, True),
                                 ("phone", S, True), ("region", S, True), ("customer_segment", S, True),
                                 ("updated_at", TS, True), ("ingestion_timestamp", TS, True)), []),
    "silver_orders": (_schema(("order_id", S, False), ("customer_id", S, False), ("product_id", S, True),
                              ("order_date", D, False), ("amount", DB, True), ("order_status", S, True),
                              ("updated_at", TS, True), ("processed_timestamp", TS, True),
                              ("order_month", D, True)), ["order_month"]),
    "silver_customers": (_schema(("customer_id", S, False), ("name", S, True), ("email", S, True),
                                 ("phone", S, True), ("region", S, True), ("customer_segment", S, True),
                                 ("updated_at", TS, True), ("processed_timestamp", TS, True),
                                 ("customer_bucket", L, True)), ["customer_bucket"]),
    "gold_dim_product": (_schema(("product_id", S, False), ("product_name", S, True), ("category", S, True),
                                 ("effective_start_date", D, False), ("effective_end_date", D, True),
                                 ("is_current", B, False)), []),
    "gold_dim_customer": (_schema(("customer_id", S, False), ("name", S, True), ("region", S, True),
                                  ("customer_segment", S, True), ("effective_start_date", D, False),
                                  ("effective_end_date", D, True), ("is_current", B, False)), []),
    "gold_fact_orders": (_schema(("order_id", S, False), ("customer_id", S, False), ("product_id", S, True),
                                 ("order_date", D, False), ("amount", DB, True), ("order_status", S, True),
                                 ("region", S, True), ("order_month", D, True)), ["order_month"]),
    "gold_fact_clickstream": (_schema(("event_id", S, False), ("customer_id", S, True), ("event_type", S, True),
                                      ("product_id", S, True), ("event_timestamp", TS, True),
                                      ("event_date", D, True), ("source_file_path", S, True),
                                      ("ingestion_timestamp", TS, True)), ["event_date"]),
}


def required_columns(table: str) -> list[str]:
    schema, _ = LAYER_TABLES[table]
    return [f.name for f in schema.fields if not f.nullable]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Fit rows to a layer table: its columns, in order, cast to its types; a NULL in a
    required column fails the job with the column name (Parquet stores NULLs anyway)."""
    schema, _ = LAYER_TABLES[table]
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {table}.{f.name}"))
                       ).otherwise(c).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def ddl(schema: StructType) -> str:
    parts = []
    for f in schema.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL"))
    return ", ".join(parts)


#: Tables replaced as a whole, in one step: each write is a version folder of its own.
VERSIONED = ("gold_dim_product", "control_ingestion_watermarks")


class Warehouse:
    """Layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "wh_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'")

    def path(self, table: str) -> str:
        """The table's folder; of a versioned table the newest version whose write finished."""
        versions = self.finished(f"_versions/{table}/*") if table in VERSIONED else []
        return versions[-1] if versions else f"{self.root}/{table}"

    def finished(self, pattern: str) -> list[str]:
        """Folders under the root that match ``pattern`` and were written to the end, by name."""
        found = self._file_system().globStatus(self._path(f"{self.root}/{pattern}/_SUCCESS"))
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self):
        return self._path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def create(self, table: str, schema: StructType | None = None,
               partition_by: Sequence[str] | None = None) -> str:
        """``CREATE TABLE IF NOT EXISTS`` over the table's folder; returns its name."""
        if schema is None:
            schema, parts = LAYER_TABLES[table]
            partition_by = parts if partition_by is None else partition_by
        parts_sql = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(schema)}) USING parquet"
                       f"{parts_sql} LOCATION '{self.path(table)}'")
        return self.name(table)

    def create_layers(self) -> list[str]:
        """Create every typed layer table that is missing."""
        return [self.create(t) for t in LAYER_TABLES]

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def has_data(self, table: str) -> bool:
        """True once the table's folder exists."""
        return bool(self._file_system().exists(self._path(self.path(table))))

    def is_complete(self, table: str) -> bool:
        """True once a write of the table has finished."""
        return bool(self._file_system().exists(self._path(f"{self.path(table)}/_SUCCESS")))

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Current contents, with partitions discovered from the folder; empty if never written."""
        if schema is None and table in LAYER_TABLES:
            schema = LAYER_TABLES[table][0]
        if not self.has_data(table):
            if schema is None:
                raise ValueError(f"table {table} has never been written")
            # The filter tells the optimizer that there are no rows, which spares joins with them.
            return self.spark.createDataFrame([], schema).where(F.lit(False))
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        # Partition columns come back last from a folder read; keep the table's order.
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def upsert_partitions(self, table: str, rows: DataFrame, keys: Sequence[str],
                          partition_col: str, schema: StructType | None = None,
                          delete_keys: DataFrame | None = None,
                          old_partitions: DataFrame | None = None,
                          before_write: Callable[[list[object]], None] | None = None) -> list[object]:
        """Replace the stored rows of the given keys with ``rows``; returns the partitions that
        held changed rows before or hold them now.

        Rows already stored exactly as they are change nothing, so a rerun with unchanged input
        writes nothing. ``delete_keys`` (a superset of the keys of ``rows``) removes keys that
        get no new row. A caller that has read the stored rows of the keys already passes the
        keys with their partitions as ``old_partitions``; all of them are then replaced.
        ``before_write`` is passed on to ``change_partitions``.
        """
        if schema is None:
            schema = LAYER_TABLES[table][0]
        names = schema.fieldNames()
        rows = rows.select(*names)
        if old_partitions is not None:
            return self.change_partitions(table, rows, old_partitions, keys, partition_col, schema, before_write)
        rows = rows.persist()
        searched = (rows if delete_keys is None else delete_keys).select(*keys)
        held = self.read(table, schema).join(searched, list(keys), "left_semi")
        # Each distinct row once, with where it is found: stored, in the new rows or both.
        both = (rows.withColumn("_new", F.lit(True)).union(held.withColumn("_new", F.lit(False)))
                .groupBy(*names).agg(F.min("_new").alias("_only_new"), F.max("_new").alias("_new")))
        changed = both.where("_only_new = _new").drop("_only_new").persist()
        touched = self.change_partitions(table, changed.where("_new"), changed.where("NOT _new"), keys,
                                         partition_col, schema, before_write)
        changed.unpersist()
        rows.unpersist()
        return touched

    def change_partitions(self, table: str, rows: DataFrame, leaving: DataFrame, keys: Sequence[str],
                          partition_col: str, schema: StructType | None = None,
                          before_write: Callable[[list[object]], None] | None = None) -> list[object]:
        """Remove the stored rows that ``leaving`` names by key and partition and add ``rows``;
        returns the partitions touched. Those that lose no row are not read: they gain files.

        Both inputs are read several times. ``before_write`` is called with the touched partitions
        before any is written, so that what depends on them can be recorded and survives a stop
        in between.
        """
        if schema is None:
            schema = LAYER_TABLES[table][0]
        rows = rows.select(*schema.fieldNames())
        found = (rows.select(partition_col, F.lit(False).alias("loses"))
                 .union(leaving.select(partition_col, F.lit(True)))
                 .groupBy(partition_col).agg(F.max("loses").alias("loses")).collect())
        touched = sorted((r[0] for r in found), key=lambda v: (v is None, v))
        losing = [r[0] for r in found if r["loses"]]
        if touched and before_write is not None:
            before_write(touched)
        added = rows
        if losing:
            rewritten = F.coalesce(_is_in(partition_col, losing), F.lit(False))
            added = rows.where(~rewritten)
            if len(losing) < len(touched):
                # Spark computes cached rows anew once a table that they come from is written.
                added = added.checkpoint()
            kept = self.read(table, schema).where(rewritten).join(leaving.select(*keys), list(keys), "left_anti")
            self.replace_partitions(table, kept.unionByName(rows.where(rewritten)), partition_col, losing, schema)
        if len(losing) < len(touched):
            _grouped(added, [partition_col]).write.mode("append").partitionBy(partition_col).parquet(self.path(table))
        return touched

    def append(self, table: str, df: DataFrame) -> None:
        _, parts = LAYER_TABLES.get(table, (None, []))
        writer = df.write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = (_grouped(df, partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def switch(self, table: str, df: DataFrame) -> None:
        """Replace all rows of a versioned table in one step.

        The rows go to a new folder. Readers take it up once it is complete, so a failed write
        leaves the table as it was, and ``df`` may read the table. Earlier versions stay on
        storage until a retention job removes them.
        """
        number = len(self.finished(f"_versions/{table}/*")) + 1
        df.write.parquet(f"{self.root}/_versions/{table}/{number:09d}-{uuid.uuid4().hex[:8]}")
        if self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{self.path(table)}'")

    def replace_partitions(self, table: str, rows: DataFrame, partition_col: str,
                           touched: Sequence[object], schema: StructType | None = None) -> None:
        """Make the touched partitions hold exactly ``rows``, which must lie in them and may be
        computed from the table itself."""
        if schema is None:
            schema = LAYER_TABLES[table][0]
        staged = _grouped(rows.select(*schema.fieldNames()), [partition_col])
        # The partitions actually written are observed during the write itself.
        seen = Observation()
        (staged.observe(seen, F.collect_set(partition_col).alias("parts"),
                        F.max(F.col(partition_col).isNull()).alias("has_null"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.path(table)))
        present = set(seen.get["parts"] or []) | ({None} if seen.get["has_null"] else set())
        emptied = [v for v in touched if v not in present]
        if emptied:
            name = self.create(table, schema, [partition_col])
            cols = [f for f in schema.fieldNames() if f != partition_col]
            empty_view = f"_empty_{uuid.uuid4().hex[:8]}"
            self.spark.createDataFrame([], StructType([schema[c] for c in cols])
                                       ).createOrReplaceTempView(empty_view)
            for value in emptied:
                literal = _sql_literal(value)
                self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = {literal}) "
                               f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {empty_view}")
            self.spark.catalog.dropTempView(empty_view)

    def rewrite(self, table: str, layout, partition_col: str, only: Sequence[object]) -> None:
        """Rewrite the partitions ``only`` of a table through ``layout`` (a function of the rows),
        e.g. to change the file layout."""
        current = self.read(table).where(_is_in(partition_col, only))
        (layout(current).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.path(table)))


def _is_in(column: str, values: Sequence[object]) -> Column:
    """Whether a column has one of ``values``, which may include None."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _grouped(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partition brought together, so that a write leaves few files in each; adaptive
    execution splits a very large partition over several tasks."""
    return rows.hint("rebalance", *[F.col(c) for c in partition_by])


def _sql_literal(value: object) -> str:
    import datetime as dt
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"
