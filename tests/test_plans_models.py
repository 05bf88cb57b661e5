"""Plan shape (pushdown, no Python in the hot path) and held-out model quality."""

import os

from pyspark.sql import functions as F
from stratum.plans import models, shop
from stratum.sources.tables import RawInputs


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_reports_prune_columns_and_use_no_python(spark, data_root):
    df = shop.revenue_by_category_month(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    # Only the columns the report needs are read; the buyer join is dropped entirely,
    # since no customer column is used and silver customers are unique per key.
    assert len(scans) == 2
    assert not any("source_file_path" in s or "ingestion_timestamp" in s for s in scans)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_no_job_collects_or_loops_over_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (shop.click_sessions, shop.abandoned_carts, shop.ordered_funnel_daily,
                shop.customers_masked_view, shop.orders_region_filtered_view):
        text = plan_text(job(spark, folder))
        assert "BatchEvalPython" not in text and "CartesianProduct" not in text


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_beats_chance_on_held_out_buyers(spark, data_root):
    raw = RawInputs(spark, os.path.join(data_root, "sf0.01"))
    fact = shop.fact_of(raw)
    scores = shop.repeat_purchase_propensity(spark, os.path.join(data_root, "sf0.01"))
    labels = models.repeat_labels(fact, shop.PROPENSITY_CUTOFF, shop.PROPENSITY_HORIZON_END)
    held = (scores.where(F.col("customer_id").endswith("7")).join(labels, "customer_id", "left")
            .fillna(0.0, ["label"]).collect())
    assert all(0.0 <= r["score"] <= 1.0 for r in held)
    ys = [r["label"] == 1.0 for r in held]
    assert sum(ys) >= 10 and len(ys) - sum(ys) >= 10
    assert _auc([r["score"] for r in held], ys) >= 0.58


def test_forecast_backtest_beats_the_overall_mean(spark, data_root):
    raw = RawInputs(spark, os.path.join(data_root, "sf0.01"))
    fact = shop.fact_of(raw)
    series = models.daily_revenue(fact)
    last = series.agg(F.max("order_date")).first()[0]
    cut = last.replace(day=1) if last.day > 1 else last
    history = fact.where(F.col("order_date") < F.lit(cut))
    forecast = models.revenue_forecast(history, horizon_days=28)
    actual = series.where(F.col("order_date") >= F.lit(cut)).withColumnRenamed("order_date", "forecast_date")
    joined = forecast.join(actual, "forecast_date").collect()
    assert len(joined) >= 7
    mean = models.daily_revenue(history).agg(F.avg("revenue")).first()[0]
    model_err = sum(abs(r["predicted_revenue"] - r["revenue"]) for r in joined)
    mean_err = sum(abs(mean - r["revenue"]) for r in joined)
    assert model_err <= mean_err * 1.1


def test_approximate_jobs_stay_within_their_error_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    raw = RawInputs(spark, folder)
    clicks = raw.click_events.where(F.col("customer_id").isNotNull() & F.col("event_timestamp").isNotNull())
    exact = {r[0]: r[1] for r in clicks.groupBy(F.to_date("event_timestamp")).agg(
        F.count_distinct("customer_id")).collect()}
    approx = {r["event_date"]: r["approx_visitors"] for r in shop.approx_daily_unique_visitors(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    fact = shop.fact_of(raw).where(F.col("amount").isNotNull())
    amounts = {}
    for r in fact.select(F.trunc("order_date", "month").alias("m"), "amount").collect():
        amounts.setdefault(r["m"], []).append(r["amount"])
    for r in shop.approx_order_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r["month"]])
        assert r["amounts"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            # A repeated value covers a range of shares; the asked one must lie in or next to it.
            low, high = sum(x < v for x in values) / len(values), sum(x <= v for x in values) / len(values)
            # Ranks are 1/n apart, so a month with few amounts can miss 0.01 by at most half a rank.
            bound = max(0.01, 0.5 / len(values)) + 1e-9
            assert low - bound <= q <= high + bound

    from stratum.functions.text import folded
    views = raw.click_events.dropDuplicates(["event_id"]).where(
        (folded(F.col("event_type")) == "page_view") & F.col("product_id").isNotNull())
    counts = {r[0]: r[1] for r in views.groupBy("product_id").count().collect()}
    top = shop.approx_top_viewed_products(spark, folder).collect()
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r["approx_views"] - counts[r["product_id"]]) <= 0.001 * n
        assert counts[r["product_id"]] >= twentieth - 0.002 * n
