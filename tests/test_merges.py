"""What a merge of clicks writes again, on small made-up rows."""

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from stratum.plans import clicks, flows, jobs
from stratum.sources.layers import LAYER_TABLES

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
CLICK = ("event_id string, customer_id string, event_type string, product_id string, event_timestamp timestamp, "
         "source_file_path string, ingestion_timestamp timestamp")


def click(event_id, day=0, loaded=0):
    at = NOON + dt.timedelta(days=day)
    return (event_id, "c", "page_view", "p", at, "f", NOON + dt.timedelta(hours=loaded))


def stored_files(wh, table):
    return {r[0] for r in wh.read(table).select(F.input_file_name()).distinct().collect()}


def test_new_events_leave_the_stored_files_of_their_day_alone(spark):
    wh = jobs.warehouse(spark, "gain")
    merge = lambda *rows: flows.merge_click_batch(wh, spark.createDataFrame(list(rows), CLICK))
    merge(click("a", loaded=1), click("b", day=1, loaded=1))
    before = stored_files(wh, "gold_fact_clickstream")
    # One event is new, another was delivered before.
    assert merge(click("c", loaded=2), click("a", loaded=2)) == [NOON.date()]
    assert before < stored_files(wh, "gold_fact_clickstream")
    # An earlier delivery moves an event to another day, while a third day gains one.
    assert merge(click("b", loaded=0), click("d", day=2)) == [NOON.date() + dt.timedelta(days=d) for d in range(3)]
    found = {(r["event_id"], r["event_date"].day) for r in flows.click_fact_table(wh).collect()}
    assert found == {("a", 4), ("c", 4), ("b", 4), ("d", 6)}


def test_only_events_delivered_again_are_looked_up_in_the_fact(spark, monkeypatch):
    wh = jobs.warehouse(spark, "again")
    merge = lambda *rows: flows.merge_click_batch(wh, spark.createDataFrame(list(rows), CLICK))
    merge(*[click(f"old-{i}", loaded=1) for i in range(50)])
    compared, earliest = [], flows.earliest
    monkeypatch.setattr(flows, "earliest", lambda rows, *a, **k: compared.append(rows.count()) or earliest(rows, *a, **k))
    merge(click("old-7", day=1), click("new", loaded=2))
    assert compared == [2]
    found = {r["event_id"]: r["event_date"].day for r in flows.click_fact_table(wh).collect()}
    assert len(found) == 51 and found["old-7"] == 5 and found["old-8"] == 4


def test_only_copies_within_a_delivery_are_compared(spark, monkeypatch):
    wh = jobs.warehouse(spark, "copies")
    compared, earliest = [], flows.earliest
    for module in (flows, clicks):
        monkeypatch.setattr(module, "earliest", lambda rows, *a, **k: compared.append(rows.count()) or earliest(rows, *a, **k))
    batch = [click("twice", day=1, loaded=2), click("twice", loaded=1), click(None), *[click(f"once-{i}") for i in range(20)]]
    assert flows.merge_click_batch(wh, spark.createDataFrame(batch, CLICK)) == [NOON.date()]
    assert compared == [2]
    found = [r["event_id"] for r in flows.click_fact_table(wh).collect()]
    assert sorted(found) == sorted(["twice", *[f"once-{i}" for i in range(20)]])


def test_a_delivery_compares_only_its_own_orders_with_the_fact(spark, monkeypatch):
    wh = jobs.warehouse(spark, "deliveries")
    bronze = {t: LAYER_TABLES[t][0] for t in ("bronze_orders", "bronze_clickstream_events", "bronze_customers")}
    order = lambda i, day: (i, "c", "p", "2026-05-04", 5.0, "paid", day, "f", day)
    first, second = NOON, NOON + dt.timedelta(days=5)
    raw = SimpleNamespace(
        order_versions=spark.createDataFrame([order("a", first), order("b", first), order("c", second)], bronze["bronze_orders"]),
        click_events=spark.createDataFrame([], bronze["bronze_clickstream_events"]),
        customer_versions=spark.createDataFrame([], bronze["bronze_customers"]),
        product_snapshots=spark.createDataFrame([], "snapshot_date date, product_id string, product_name string, category string"))
    compared, refresh = [], flows.refresh_order_fact
    monkeypatch.setattr(flows, "refresh_order_fact", lambda wh, ids=None: compared.append(
        ids and {r["order_id"] for r in ids.collect()}) or refresh(wh, ids))
    for until in (dt.date(2026, 5, 6), dt.date(2026, 5, 20)):
        jobs.take_deliveries(wh, raw, until, until)
    assert compared == [None, {"c"}]
    assert {r["order_id"] for r in flows.order_fact_table(wh).collect()} == {"a", "b", "c"}
