"""Partition rewrites, layout jobs, landing files and streams, on small made-up rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stratum.functions.dates import utc_instant
from stratum.plans import flows, orders
from stratum.sources.layers import Warehouse

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)
BRONZE = ("order_id string, customer_id string, product_id string, order_date string, amount double, "
          "order_status string, updated_at timestamp, source_file_path string, ingestion_timestamp timestamp")


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_moved_row_leaves_its_old_partition(spark):
    wh = warehouse(spark)
    schema = "k string, v int, p date"
    first = spark.createDataFrame([("A", 1, dt.date(2024, 1, 1)), ("B", 1, dt.date(2024, 2, 1))], schema)
    wh.upsert_partitions("t", first, ["k"], "p", first.schema)
    moved = spark.createDataFrame([("A", 2, dt.date(2024, 3, 1))], schema)
    touched = wh.upsert_partitions("t", moved, ["k"], "p", first.schema)
    assert touched == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    rows = sorted(tuple(r) for r in wh.read("t", first.schema).collect())
    assert rows == [("A", 2, dt.date(2024, 3, 1)), ("B", 1, dt.date(2024, 2, 1))]


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_compact_and_cluster_keep_rows_and_layout(spark):
    wh = warehouse(spark)
    rows = [(f"O{i}", f"C{i % 7}", "P", dt.date(2024, 1 + i % 2, 1), float(i), "paid", "NA", dt.date(2024, 1 + i % 2, 1))
            for i in range(60)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_date date, "
                                     "amount double, order_status string, region string, order_month date")
    df.repartition(6).write.partitionBy("order_month").parquet(wh.path("gold_fact_orders"))
    before = sorted(tuple(r) for r in flows.order_fact_table(wh).collect())
    assert len(flows.compact(wh, "gold_fact_orders", "order_month", "order_id", rows_per_file=20)) == 2
    assert flows.compact(wh, "gold_fact_orders", "order_month", "order_id", rows_per_file=20) == []
    assert sorted(tuple(r) for r in flows.order_fact_table(wh).collect()) == before
    for part in os.listdir(wh.path("gold_fact_orders")):
        if part.startswith("order_month="):
            files = [f for f in os.listdir(os.path.join(wh.path("gold_fact_orders"), part)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2
    flows.cluster(wh, "gold_fact_orders", "order_month", "customer_id", "order_id", rows_per_file=10)
    assert sorted(tuple(r) for r in flows.order_fact_table(wh).collect()) == before
    per_file = (spark.read.parquet(wh.path("gold_fact_orders"))
                .groupBy("order_month", F.input_file_name().alias("f"))
                .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).collect())
    by_month = {}
    for r in per_file:
        by_month.setdefault(r["order_month"], []).append((r["lo"], r["hi"]))
    for ranges in by_month.values():
        ranges.sort()
        assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    again = lambda by="customer_id": flows.cluster(wh, "gold_fact_orders", "order_month", by, "order_id", rows_per_file=10)
    assert again() == []
    changed = wh.read("gold_fact_orders").where("order_id = 'O1'").withColumn("amount", F.lit(99.0))
    wh.upsert_partitions("gold_fact_orders", changed, ["order_id"], "order_month")
    assert again() == [dt.date(2024, 2, 1)]
    assert again() == [] and len(again("product_id")) == 2


def test_a_merge_searches_silver_once_and_clears_every_month_that_held_the_order(spark, monkeypatch):
    wh = warehouse(spark)
    run = utc_instant(T0)
    row = lambda date, hour: ("O1", "C1", "P1", date, 1.0, "paid", T0 + dt.timedelta(hours=hour), "f", T0)
    flows.merge_order_batch(wh, _bronze(spark, [row("2025-01-01", 0)]), run)
    # Made-up leftover of a write that stopped between two months.
    (wh.read("silver_orders").withColumn("order_month", F.lit(dt.date(2025, 2, 1)))
     .write.mode("append").partitionBy("order_month").parquet(wh.path("silver_orders")))
    reads, read = [], Warehouse.read
    monkeypatch.setattr(Warehouse, "read", lambda self, table, *a: reads.append(table) or read(self, table, *a))
    flows.merge_order_batch(wh, _bronze(spark, [row("2025-03-01", 1)]), run)
    # Once to find the order, once for the other rows of the months to rewrite.
    assert reads.count("silver_orders") == 2
    assert [r["order_month"] for r in read(wh, "silver_orders").collect()] == [dt.date(2025, 3, 1)]


def test_order_flow_rerun_changes_no_table(spark, data_root):
    from stratum.plans import jobs
    from stratum.plans.shop import RUN_DATE, RUN_TIME
    from stratum.sources.tables import RawInputs
    raw = RawInputs(spark, os.path.join(data_root, "sf0.001"))
    wh = warehouse(spark)
    no_marks = raw.ingestion_watermarks.where(F.lit(False))
    tables = ["bronze_orders", "silver_orders", "gold_fact_orders", "gold_dim_product", flows.CATEGORY, flows.REGION]

    def snapshot():
        return {t: sorted(map(repr, wh.read(t).collect())) for t in tables}
    jobs.run_order_flow(wh, raw.order_versions, raw.product_snapshots, raw.customer_versions,
                        no_marks, RUN_DATE, RUN_TIME)
    first = snapshot()
    jobs.run_order_flow(wh, raw.order_versions, raw.product_snapshots, raw.customer_versions,
                        no_marks, RUN_DATE, RUN_TIME)
    assert snapshot() == first


def test_extract_lands_once_and_advances_the_mark(spark, data_root):
    from stratum.plans import jobs
    from stratum.plans.shop import RUN_DATE, RUN_TIME
    from stratum.sources.tables import RawInputs
    raw = RawInputs(spark, os.path.join(data_root, "sf0.001"))
    wh = warehouse(spark)
    landed = jobs.extract_orders(wh, raw.order_versions, raw.ingestion_watermarks, RUN_DATE, RUN_TIME)
    newest = landed.agg(F.max("updated_at")).first()[0]
    marks = {r["source_name"]: r for r in wh.read(jobs.WATERMARKS).collect()}
    assert marks["orders"]["last_watermark"] == newest.strftime("%Y-%m-%d %H:%M:%S.%f")
    assert marks["customers"]["last_watermark"] == "2026-11-30 12:00:00.250000"
    later = RUN_TIME + dt.timedelta(hours=1)
    assert jobs.extract_orders(wh, raw.order_versions, wh.read(jobs.WATERMARKS), RUN_DATE, later) is None
    assert {r["source_name"]: tuple(r) for r in wh.read(jobs.WATERMARKS).collect()} == {
        k: tuple(v) for k, v in marks.items()}


def test_conform_rejects_null_in_required_columns(spark):
    import pytest
    from stratum.sources.layers import conform
    good = spark.createDataFrame([("O1", "C1", None, dt.date(2025, 1, 1), None, None, None, dt.date(2025, 1, 1))],
                                 "order_id string, customer_id string, product_id string, order_date date, "
                                 "amount double, order_status string, region string, order_month date")
    assert conform(good, "gold_fact_orders").count() == 1
    bad = good.withColumn("customer_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="gold_fact_orders.customer_id"):
        conform(bad, "gold_fact_orders").collect()
