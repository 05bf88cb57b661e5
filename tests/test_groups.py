"""Accounts grouped through shared contacts, and months revised after their close, on made-up rows."""

import datetime as dt

from stratum.operators.groups import connected
from stratum.plans import audits


def test_long_chains_common_values_and_lone_members(spark):
    chain = [(f"m{i:03d}", v) for i in range(40) for v in (i, i + 1)]
    common = [(f"x{i}", -1) for i in range(30)]
    rows = chain + common + chain[:5] + [("alone", 99), ("alone", 98), ("none", None), (None, 5), (None, -1)]
    found = {r["who"]: r["group_id"] for r in connected(spark.createDataFrame(rows, "who string, what int"), "who", "what").collect()}
    assert found == {**{m: "m000" for m, _ in chain}, **{m: "x0" for m, _ in common}}
    assert connected(spark.createDataFrame([], "who string, what int"), "who", "what").count() == 0


def test_orders_that_come_change_move_and_leave_after_the_close(spark):
    utc = dt.timezone.utc
    early, late = dt.datetime(2026, 2, 1, 23, 59, tzinfo=utc), dt.datetime(2026, 2, 2, tzinfo=utc)
    v = lambda order, date, amount, loaded, customer="c": (order, customer, "p", date, amount, "paid", loaded, loaded)
    rows = [v("same", "2026-01-05", 1.0, early), v("same", "2026-01-05", 1.0, early),
            v("new", "2026-01-31", 2.0, late),
            v("changed", "2026-01-05", 4.0, early), v("changed", "2026-01-05", None, late),
            v("moved", "2026-01-05", 8.0, early), v("moved", "2026-02-05", 8.0, late),
            v("held", "2026-01-05", 16.0, early), v("held", "2026-01-05", 16.0, late, None),
            v("bad", "2026-01-32", 32.0, early), v(None, "2026-01-05", 64.0, early)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_date string, amount double, "
                                     "order_status string, updated_at timestamp, ingestion_timestamp timestamp")
    assert {tuple(r) for r in audits.month_revisions(df).collect()} == {
        (dt.date(2026, 1, 1), 29.0, 3.0, 1, 2, 1), (dt.date(2026, 2, 1), 8.0, 8.0, 0, 0, 0)}
