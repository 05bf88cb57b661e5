"""Stored jobs on their second run, after a stop, and when orders or values move."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratum.functions.dates import utc_date, utc_instant
from stratum.plans import flows, jobs
from stratum.sources.layers import LAYER_TABLES

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
CLICK = "event_id string, customer_id string, event_type string, product_id string, event_timestamp timestamp, source_file_path string, ingestion_timestamp timestamp"
ORDER = "order_id string, customer_id string, product_id string, order_date string, amount double, order_status string, updated_at timestamp"
CUSTOMER = "customer_id string, name string, email string, phone string, region string, customer_segment string, updated_at timestamp, ingestion_timestamp timestamp"


def order(order_id, date, hour=0, customer="c1", product="p1"):
    return (order_id, customer, product, date, 10.0, "paid", NOON + dt.timedelta(hours=hour))


def test_an_event_that_gets_a_time_leaves_the_null_partition(spark):
    wh = jobs.warehouse(spark, "null-partition")
    later, earlier = NOON, NOON - dt.timedelta(hours=1)
    flows.merge_click_batch(wh, spark.createDataFrame([("e1", "c", "page_view", "p", None, "f", later)], CLICK))
    flows.merge_click_batch(wh, spark.createDataFrame([("e1", "c", "page_view", "p", NOON, "f", earlier)], CLICK))
    assert [r["event_timestamp"] is None for r in flows.click_fact_table(wh).collect()] == [False]


def test_an_order_that_leaves_silver_leaves_the_fact(spark):
    wh = jobs.warehouse(spark, "left-silver")
    rows = lambda *r: spark.createDataFrame(list(r), ORDER)
    flows.merge_order_batch(wh, rows(order("a", "2026-01-05"), order("b", "2026-02-05")), utc_instant(NOON))
    flows.refresh_order_fact(wh)
    counts = flows.merge_order_batch(wh, rows(order("b", "2026-02-31", 1), order("n", None, 1)), utc_instant(NOON))
    touched = flows.refresh_order_fact(wh)
    assert [r["order_id"] for r in flows.order_fact_table(wh).collect()] == ["a"]
    assert touched == [dt.date(2026, 2, 1)]
    assert sorted(counts.values()) == [0, 0, 0, 1, 1]  # the dropped order counts under one rule only


def test_customers_are_delivered_to_bronze_once(spark):
    wh = jobs.warehouse(spark, "customers-twice")
    rows = spark.createDataFrame([("c1", "n", None, None, "NA", "vip", NOON, NOON),
                                  ("c2", "m", None, None, "NA", "vip", NOON + dt.timedelta(hours=1), NOON)], CUSTOMER)
    marks = spark.createDataFrame([("customers", "2026-05-04 12:00:00", NOON)],
                                  "source_name string, last_watermark string, updated_at timestamp")
    jobs.load_customers(wh, rows, marks, NOON)
    jobs.load_customers(wh, rows, wh.read(jobs.WATERMARKS), NOON)
    assert wh.read("bronze_customers").count() == 2


def test_landed_lines_are_parsed_once_for_both_tables(spark, tmp_path, monkeypatch):
    (tmp_path / "x.json").write_text('{"order_id": "a"}\n[1]\n')
    wh, plans = jobs.warehouse(spark, "parsed-once"), []
    append = wh.append

    def noted(table, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString().lower())
        append(table, rows)
    monkeypatch.setattr(wh, "append", noted)
    assert jobs.load_landing_to_bronze(wh, str(tmp_path), NOON) == 1
    assert wh.read("bronze_orders_quarantine").count() == 1
    assert ["variant" in plan for plan in plans] == [False, False]


def test_last_microsecond_of_a_day_is_in_it(spark):
    last = spark.range(1).select(utc_date(F.timestamp_micros(F.lit(253402300799999999))).cast("string")).first()[0]
    assert last == "9999-12-31"


def test_missing_layer_tables_are_created_with_their_types(spark):
    wh = jobs.warehouse(spark, "layers")
    wh.create_layers()
    wh.create_layers()
    for table, (schema, _) in LAYER_TABLES.items():
        assert {f.name: f.dataType for f in spark.table(wh.name(table)).schema} == {f.name: f.dataType for f in schema}


def test_each_catalogue_extract_replaces_the_one_before(spark):
    wh = jobs.warehouse(spark, "catalogue")
    shots = spark.createDataFrame([(dt.date(2026, 4, 1), "p2", "bed", "Home"), (dt.date(2026, 1, 1), "p1", "lamp", "Light")],
                                  "snapshot_date date, product_id string, product_name string, category string")
    assert [r["product_id"] for r in flows.replace_catalog(wh, shots).collect()] == ["p2"]
