"""Type 2 dimensions and point-in-time joins."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators.history import INCLUSIVE, join_as_of
from stratum.plans import customers, products

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)
SNAP = "snapshot_date date, product_id string, product_name string, category string"


def dim_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stepwise(spark, snaps):
    dim = spark.createDataFrame([], "product_id string, product_name string, category string, "
                                    "effective_start_date date, effective_end_date date, is_current boolean")
    for day in sorted({r[0] for r in snaps}):
        extract = spark.createDataFrame([r[1:] for r in snaps if r[0] == day],
                                        "product_id string, product_name string, category string")
        dim, _ = products.apply_extract(dim, extract, day)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


def test_category_change_closes_and_opens(spark):
    snaps = [(D1, "P1", "n", "A"), (D2, "P1", "n", "B")]
    rows = dim_rows(products.product_dimension(spark.createDataFrame(snaps, SNAP)))
    assert rows == [("P1", "n", "A", D1, D2, False), ("P1", "n", "B", D2, None, True)]


def test_null_category_changes_are_versions(spark):
    snaps = [(D1, "P1", "n", "A"), (D2, "P1", "n", None), (D3, "P1", "n", "A")]
    rows = sorted(products.product_dimension(spark.createDataFrame(snaps, SNAP)).collect(),
                  key=lambda r: r["effective_start_date"])
    assert [r["category"] for r in rows] == ["A", None, "A"] and [r["is_current"] for r in rows] == [False, False, True]


def test_missing_key_stays_current_and_conflicts_are_rejected(spark):
    snaps = [(D1, "P1", "n", "A"), (D1, "P2", "m", "X"), (D2, "P2", "m", "Y"), (D2, "P2", "m", "Z")]
    accepted, rejected = products.accepted_listings(spark.createDataFrame(snaps, SNAP))
    assert [tuple(r)[:2] for r in rejected.collect()] == [(D2, "P2")]
    rows = dim_rows(products.product_dimension(spark.createDataFrame(snaps, SNAP)))
    assert rows == [("P1", "n", "A", D1, None, True), ("P2", "m", "X", D1, None, True)]


def test_reapplying_an_extract_changes_nothing(spark):
    snaps = [(D1, "P1", "n", "A"), (D2, "P1", "n", "B")]
    once = stepwise(spark, snaps)
    extract = spark.createDataFrame([("P1", "n", "B")], "product_id string, product_name string, category string")
    again, _ = products.apply_extract(once, extract, D2)
    assert dim_rows(again) == dim_rows(once)


listing = st.tuples(st.sampled_from([D1, D2, D3]), st.sampled_from(["P1", "P2", "P3"]),
                    st.sampled_from(["n", "n v2"]), st.sampled_from(["A", "B", None]))


@settings(max_examples=10, deadline=None)
@given(st.lists(listing, min_size=1, max_size=10))
def test_one_pass_fold_equals_stepwise(spark, snaps):
    one_pass = dim_rows(products.product_dimension(spark.createDataFrame(snaps, SNAP)))
    assert one_pass == dim_rows(stepwise(spark, snaps))
    current = {}
    for r in one_pass:
        current[r[0]] = current.get(r[0], 0) + int(r[5])
    assert all(v == 1 for v in current.values())


def test_as_of_join_bounds(spark):
    dim = products.product_dimension(spark.createDataFrame(
        [(D1, "P1", "n", "A"), (D2, "P1", "n", "B")], SNAP))
    facts = spark.createDataFrame([("O1", "P1", D2), ("O2", "P1", dt.date(2023, 12, 31))],
                                  "order_id string, product_id string, order_date date")
    half = join_as_of(facts, dim, ["product_id"], "order_date").collect()
    assert [(r["order_id"], r["category"]) for r in half] == [("O1", "B")]
    both = join_as_of(facts, dim, ["product_id"], "order_date", bounds=INCLUSIVE,
                      open_end=F.lit(dt.date(2027, 1, 10))).collect()
    assert sorted(r["category"] for r in both) == ["A", "B"]
    kept = join_as_of(facts, dim, ["product_id"], "order_date", how="left").collect()
    assert sorted((r["order_id"], r["category"]) for r in kept) == [("O1", "B"), ("O2", None)]


def test_as_of_join_plans_no_nested_loop(spark):
    dim = products.product_dimension(spark.createDataFrame([(D1, "P1", "n", "A")], SNAP))
    facts = spark.createDataFrame([("O1", "P1", D2)], "order_id string, product_id string, order_date date")
    plan = join_as_of(facts, dim, ["product_id"], "order_date")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_customer_versions_open_on_segment_or_region_change(spark):
    t = dt.datetime(2025, 1, 1, 10)
    rows = [("C1", "n", "e", "p", "EMEA", "consumer", t, t),
            ("C1", "n", "e2", "p", "EMEA", "consumer", t + dt.timedelta(days=1), t),
            ("C1", "n", "e2", "p", "EMEA", "vip", t + dt.timedelta(days=2), t),
            ("C1", "n", "e2", "p", "APAC", "vip", t + dt.timedelta(days=2, hours=1), t)]
    df = spark.createDataFrame(rows, "customer_id string, name string, email string, phone string, "
                                     "region string, customer_segment string, updated_at timestamp, "
                                     "ingestion_timestamp timestamp")
    out = sorted(customers.customer_dimension(df).collect(), key=lambda r: (r["effective_start_date"], r["region"] == "APAC"))
    assert [(r["region"], r["customer_segment"]) for r in out] == [("EMEA", "consumer"), ("EMEA", "vip"), ("APAC", "vip")]
    assert out[1]["effective_start_date"] == out[1]["effective_end_date"]
    assert [r["is_current"] for r in out] == [False, False, True]
