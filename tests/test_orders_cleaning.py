"""Latest-wins cleaning of order versions and the order quality rules."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.functions.dates import utc_instant
from stratum.operators.dedup import earliest, latest
from stratum.operators.quality import QualityGateError, Rule, require
from stratum.plans import orders

NOW = dt.datetime(2026, 8, 1, 12, 0, 0)
SCHEMA = ("order_id string, cust_id string, product_id string, order_date string, amount double, "
          "order_status string, updated_at timestamp")


def silver(spark, rows, schema=SCHEMA):
    df = spark.createDataFrame(rows, schema)
    return orders.silver_orders(df, utc_instant(NOW))


def made_up_versions(order, *states):
    """Versions of one order an hour apart, oldest first, from (status, amount) pairs."""
    return [(order, "buyer-7", "lamp", "2026-02-28", amount, status, NOW + dt.timedelta(hours=i))
            for i, (status, amount) in enumerate(states)]


def test_each_order_keeps_its_newest_state_whatever_the_row_order(spark):
    rows = (made_up_versions("A", ("pending", 20.0), ("paid", 25.0), ("cancelled", 0.5))
            + made_up_versions("B", ("returned", 3.0)) + made_up_versions(None, ("paid", 9.0)))
    found = {r["order_id"]: (r["order_status"], r["amount"], r["order_date"]) for r in silver(spark, rows[::-1]).collect()}
    day = dt.date(2026, 2, 28)
    assert found == {"A": ("cancelled", 0.5, day), "B": ("returned", 3.0, day)}


def test_newest_version_with_null_date_drops_the_order(spark):
    rows = [("ORD1", "C", "P", "2026-08-01", 1.0, "pending", NOW - dt.timedelta(hours=1)),
            ("ORD1", "C", "P", None, 1.0, "paid", NOW)]
    assert silver(spark, rows).count() == 0


def test_null_timestamp_loses_and_ties_break_on_values(spark):
    rows = [("ORD1", "C", "P", "2026-08-01", 1.0, "zzz", None),
            ("ORD1", "C", "P", "2026-08-01", 1.0, "paid", NOW),
            ("ORD1", "C", "P", "2026-08-01", 1.0, "shipped", NOW)]
    assert silver(spark, rows).collect()[0]["order_status"] == "shipped"


def test_both_buyer_columns_is_an_error(spark):
    df = spark.createDataFrame([("O", "C", "C")], "order_id string, cust_id string, customer_id string")
    with pytest.raises(ValueError):
        orders.standardize_buyer_column(df)


@pytest.mark.parametrize("text,valid", [("2026-02-28", True), ("2026-02-30", False),
                                        ("12/31/2025", False), ("", False), ("n/a", False),
                                        ("2024-02-29", True), ("2026-2-03", False)])
def test_order_date_validity(spark, text, valid):
    rows = [("ORD1", "C", "P", text, 1.0, "paid", NOW)]
    assert (silver(spark, rows).count() == 1) is valid


def test_amount_rule_flags_only_negative(spark):
    df = spark.createDataFrame([(0.0,), (None,), (-0.01,)], "amount double")
    from pyspark.sql import functions as F
    with pytest.raises(QualityGateError) as err:
        require(df, [Rule("amount_not_negative", "fail", F.col("amount") < 0)])
    assert err.value.counts == {"amount_not_negative": 1}


def test_quality_report_lists_every_rule(spark):
    rows = [(None, "C", "P", "2026-08-01", 1.0, "paid", NOW),
            ("ORD1", None, "P", "2026-08-40", -1.0, "paid", NOW),
            ("ORD2", "C", "P", None, 1.0, "paid", NOW)]
    report = {r["rule"]: r["violations"]
              for r in orders.quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert report == {"order_id_not_null": 1, "order_date_not_null": 1, "customer_id_not_null": 1,
                      "amount_not_negative": 1, "order_date_valid": 1}


versions = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 3),
                              st.sampled_from(["paid", "shipped", None])), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(versions, st.integers(1, 4))
def test_latest_is_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, s string")
    one = sorted(latest(df.coalesce(1), ["k"], ["t", "s"]).collect())
    many = sorted(latest(df.repartition(parts), ["k"], ["t", "s"]).collect())
    assert one == many
    # Brute force: the max of (t, s) per key with NULL lowest.
    expect = {}
    for k, t, s in rows:
        key = (t, s is not None, s or "")
        if k not in expect or key > expect[k][0]:
            expect[k] = (key, (k, t, s))
    assert one == sorted(v[1] for v in expect.values())


def test_earliest_puts_nulls_last(spark):
    df = spark.createDataFrame([("e", None, "a"), ("e", 5, "b"), ("e", 3, "c")], "k string, t int, v string")
    assert earliest(df, ["k"], ["t"]).collect()[0]["v"] == "c"
