"""Orders with the clicks before them, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.plans import facts

NOON = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)


def test_clicks_are_not_copied_to_days_without_orders(spark):
    orders = spark.createDataFrame([("o", "c", "p", NOON.date())], "order_id string, customer_id string, product_id string, order_date date")
    seen = spark.createDataFrame([("c", "p", NOON + dt.timedelta(days=d)) for d in (0, -6, -7, 1)],
                                 "customer_id string, product_id string, event_timestamp timestamp").withColumn(
        "event_date", F.to_date("event_timestamp"))
    visits = facts.prior_visits(orders, seen)
    assert visits.first()["clicks"] == visits.first()["product_clicks"] == 2
    plan = visits._jdf.queryExecution().optimizedPlan().toString()
    assert "explode(sequence(event_date" not in plan and "explode(sequence(date_sub(order_date" in plan
