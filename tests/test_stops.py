"""Stored jobs that stop midway: the next run makes good what the stopped one left."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratum.functions.dates import utc_instant
from stratum.plans import flows, jobs, shop
from stratum.sources.layers import Warehouse
from stratum.sources.tables import RawInputs

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
ORDER = "order_id string, customer_id string, product_id string, order_date string, amount double, order_status string, updated_at timestamp"
CUSTOMER = "customer_id string, name string, email string, phone string, region string, customer_segment string, updated_at timestamp, ingestion_timestamp timestamp"
LISTING = "snapshot_date date, product_id string, product_name string, category string"
MARK = "source_name string, last_watermark string, updated_at timestamp"


class Stop(Exception):
    """A stop made up by a test."""


def stop(*_, **__):
    raise Stop


def order(order_id, date, hour=0):
    return (order_id, "c1", "p1", date, 10.0, "paid", NOON + dt.timedelta(hours=hour))


@pytest.fixture
def flow(spark):
    """Runs the order flow over the given orders, one day later each time."""
    wh = jobs.warehouse(spark, "stops")
    buyers = spark.createDataFrame([("c1", "n", None, None, "NA", "vip", NOON, NOON)], CUSTOMER)
    shots = spark.createDataFrame([(dt.date(2026, 1, 1), "p1", "lamp", "Light")], LISTING)
    days = iter(range(30))

    def run(*rows):
        at = NOON + dt.timedelta(days=next(days))
        jobs.run_order_flow(wh, spark.createDataFrame(list(rows), ORDER), shots, buyers,
                            spark.createDataFrame([], MARK), at.date(), at)
    return wh, run


def test_the_fact_follows_only_what_was_merged_since(flow, spark, monkeypatch):
    wh, run = flow
    first = order("a", "2026-01-05")
    run(first)
    compared, refresh = [], flows.refresh_order_fact
    monkeypatch.setattr(flows, "refresh_order_fact", lambda wh, ids=None: compared.append(
        sorted(r["order_id"] for r in ids.collect())) or refresh(wh, ids))
    # The order of the last run is compared once more, as that run may share this one's time.
    run(first, order("b", "2026-02-05", 1))
    run(first, order("b", "2026-02-05", 1), order("c", "2026-02-06", 2))
    assert compared == [["a", "b"], ["b", "c"]]
    # A buyer who moves takes all orders along; an order set aside leaves the fact.
    moved = spark.createDataFrame([("c1", "n", None, None, "EMEA", "vip", NOON + dt.timedelta(hours=1), NOON)], CUSTOMER)
    jobs.load_customers(wh, moved, wh.read(jobs.WATERMARKS), NOON + dt.timedelta(days=9))
    flows.merge_order_batch(wh, spark.createDataFrame([("a", None, *order("a", "2026-01-05", 3)[2:])], ORDER),
                            utc_instant(NOON + dt.timedelta(days=9)))
    jobs.follow_silver(wh, NOON + dt.timedelta(days=9))
    assert compared[-1] == ["a", "b", "c"]
    assert {(r["order_id"], r["region"]) for r in flows.order_fact_table(wh).collect()} == {("b", "EMEA"), ("c", "EMEA")}


def test_a_watermark_lost_after_landing_lands_nothing_twice(flow, monkeypatch):
    wh, run = flow
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "switch", stop)
        with pytest.raises(Stop):
            run(order("a", "2026-01-05"))
    run(order("a", "2026-01-05"))
    assert [r["order_id"] for r in wh.read("bronze_orders").collect()] == ["a"]


def test_bad_lines_are_set_aside_once_when_a_load_stops(spark, tmp_path, monkeypatch):
    wh = jobs.warehouse(spark, "bad-lines")
    (tmp_path / "x.json").write_text('{"order_id": "a"}\nnot an object\n')
    append = Warehouse.append
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append", lambda self, table, df: stop() if table == "bronze_orders" else append(self, table, df))
        with pytest.raises(Stop):
            jobs.load_landing_to_bronze(wh, str(tmp_path), NOON)
    for _ in range(2):
        jobs.load_landing_to_bronze(wh, str(tmp_path), NOON)
    assert (wh.read("bronze_orders").count(), wh.read("bronze_orders_quarantine").count()) == (1, 1)


@pytest.mark.parametrize("where, name", [(Warehouse, "append"), (Warehouse, "switch")])
def test_a_stopped_customer_load_is_repeated_once(spark, monkeypatch, where, name):
    wh = jobs.warehouse(spark, "customers-stop")
    rows = spark.createDataFrame([("c1", "n", None, None, "NA", "vip", NOON, NOON),
                                  ("c2", "m", None, None, "NA", "vip", NOON + dt.timedelta(hours=1), NOON)], CUSTOMER)
    marks = spark.createDataFrame([("customers", "2026-05-04 12:00:00", NOON)], MARK)
    with monkeypatch.context() as m:
        m.setattr(where, name, stop)
        with pytest.raises(Stop):
            jobs.load_customers(wh, rows, marks, NOON)
    jobs.load_customers(wh, rows, marks, NOON)
    assert wh.read("bronze_customers").count() == flows.silver_customers_table(wh).count() == 2


def test_a_failed_write_leaves_the_old_dimension(spark):
    wh = jobs.warehouse(spark, "failed-write")
    day = dt.date(2026, 1, 1)
    old = spark.createDataFrame([(day, "p1", "lamp", "Light")], LISTING)
    flows.fold_product_extracts(wh, old)
    before = wh.read("gold_dim_product")
    fails = before.withColumn("category", F.when(F.rand() < 2, F.raise_error(F.lit("made-up failure"))).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        wh.switch("gold_dim_product", fails)
    assert [r["category"] for r in wh.read("gold_dim_product").collect()] == ["Light"]
    flows.fold_product_extracts(wh, old.union(spark.createDataFrame([(dt.date(2026, 4, 1), "p1", "lamp", "Home")], LISTING)))
    assert {(r["category"], r["is_current"]) for r in wh.read("gold_dim_product").collect()} == {("Light", False), ("Home", True)}
    # Who had opened the table before still reads the version of then.
    assert [r["category"] for r in before.collect()] == ["Light"]


def test_reports_after_each_delivery_equal_a_recompute(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    found = {}
    for r in jobs.nightly_report_refresh(spark, folder).collect():
        found.setdefault((r["run_date"], r["report"]), set()).add(tuple(r)[2:])
    raw = RawInputs(spark, folder)
    for run_date in jobs.REFRESH_DATES:
        arrived = F.lit(True) if run_date == jobs.REFRESH_DATES[-1] else (
            F.col("ingestion_timestamp") < utc_instant(dt.datetime.combine(run_date, dt.time(), dt.timezone.utc)))
        part = str(tmp_path / run_date.isoformat())
        for name in ("order_versions", "click_events", "customer_versions"):
            getattr(raw, name).where(arrived).write.parquet(f"{part}/{name}.parquet")
        raw.product_snapshots.where(F.col("snapshot_date") < F.lit(run_date)).write.parquet(f"{part}/product_snapshots.parquet")
        category = {(r["month"], r["category"], r["total_revenue"], r["order_count"], None, None)
                    for r in shop.revenue_by_category_month(spark, part).collect()}
        region = {(r["month"], r["region"], r["total_revenue"], r["order_count"], r["unique_customers"], None)
                  for r in shop.revenue_by_region_month(spark, part).collect()}
        funnel = {(r["event_date"], r["event_type"], None, None, r["unique_users"], r["event_count"])
                  for r in shop.cart_funnel_daily(spark, part).collect()}
        for name, want in (("category", category), ("region", region), ("funnel", funnel)):
            assert found.get((run_date, name), set()) == want, (run_date, name)
