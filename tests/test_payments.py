"""Payments: loaded once past their watermark, also after a stop, and compared with the orders."""

import datetime as dt

import pytest

from stratum.plans import jobs, payments
from stratum.sources.layers import Warehouse

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
SOURCE = "payment_id string, order_id string, paid_at timestamp, amount double"


class Stop(Exception):
    """A stop made up by a test."""


def paid(number, order_id, amount, days=0):
    return (str(number), order_id, NOON + dt.timedelta(days=days), amount)


@pytest.fixture
def wh(spark):
    wh = jobs.warehouse(spark, "payments-test")
    wh.switch(jobs.WATERMARKS, spark.createDataFrame([("payments", "2026-05-05 12:00:00", NOON), ("orders", "2026-01-01 00:00:00", NOON)],
                                                     "source_name string, last_watermark string, updated_at timestamp"))
    return wh


def test_each_order_meets_its_payments(spark, wh):
    source = [paid(1, "part", 4.1), paid(2, "part", 4.2, 40), paid(3, "twice", 9.9), paid(4, "twice", 9.9), paid(5, "exact", 0.1),
              paid(6, "exact", 0.2, 1), paid(7, "nowhere", 1.0), paid(8, "open", None), (None, "exact", NOON, 5.0)]
    for _ in range(2):
        payments.load_payments(wh, spark.createDataFrame(source, SOURCE), NOON)
    orders = spark.createDataFrame([("part", 10.0), ("twice", 9.9), ("exact", 0.3), ("open", 1.0), ("new", 5.0), ("free", None)],
                                   "order_id string, amount double")
    found = {r["order_id"]: tuple(r)[1:] for r in payments.reconcile(orders, payments.payments_table(wh)).collect()}
    assert found == {"part": (10.0, 2, 8.3, "underpaid"), "twice": (9.9, 2, 19.8, "overpaid"), "exact": (0.3, 2, 0.3, "settled"),
                     "nowhere": (None, 1, 1.0, "unknown_order"), "open": (1.0, 1, None, "unclear"),
                     "new": (5.0, 0, None, "unpaid"), "free": (None, 0, None, "unpaid")}
    assert wh.read(payments.BRONZE).count() == 8
    assert {r[0]: r[1] for r in wh.read(jobs.WATERMARKS).collect()} == {
        "payments": "2026-06-13 12:00:00.000000", "orders": "2026-01-01 00:00:00"}


@pytest.mark.parametrize("name", ["append", "upsert_partitions", "switch"])
@pytest.mark.parametrize("loaded", [False, True])
def test_a_stopped_load_is_repeated_once(spark, wh, monkeypatch, name, loaded):
    rows = [paid(1, "a", 1.0), paid(2, "a", 2.0, 3)]
    if loaded:
        payments.load_payments(wh, spark.createDataFrame(rows, SOURCE), NOON)
        rows.append(paid(3, "b", 3.0, 5))

    def stop(*_, **__):
        raise Stop
    with monkeypatch.context() as m:
        m.setattr(Warehouse, name, stop)
        with pytest.raises(Stop):
            payments.load_payments(wh, spark.createDataFrame(rows, SOURCE), NOON)
    payments.load_payments(wh, spark.createDataFrame(rows, SOURCE), NOON)
    assert wh.read(payments.BRONZE).count() == payments.payments_table(wh).count() == len(rows)
