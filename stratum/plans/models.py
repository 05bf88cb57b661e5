"""Predictive jobs over the order fact, trained with Spark MLlib.

Both build their training rows with DataFrame aggregations (one row per buyer, or per
day) and fit MLlib models, so training and scoring run on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions.money import exact_sum

BUYER_NUMERIC = ["recency_days", "tenure_days", "orders", "spend", "avg_amount",
                 "orders_90d", "orders_180d", "spend_180d", "active_months"]
BUYER_CATEGORICAL = ["segment", "region_label"]


def buyer_features(fact: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per buyer with a fact before ``cutoff``: behaviour before the cut-off and
    the buyer's silver attributes."""
    cut = F.lit(cutoff)
    past = fact.where(F.col("order_date") < cut)
    days_before = F.datediff(cut, F.col("order_date"))
    per = (past.groupBy("customer_id")
           .agg(F.min(days_before).alias("recency_days"),
                F.max(days_before).alias("tenure_days"),
                F.count_distinct("order_id").alias("orders"),
                F.coalesce(exact_sum(F.col("amount")), F.lit(0.0)).alias("spend"),
                F.count_distinct(F.when(days_before <= 90, F.col("order_id"))).alias("orders_90d"),
                F.count_distinct(F.when(days_before <= 180, F.col("order_id"))).alias("orders_180d"),
                F.coalesce(exact_sum(F.when(days_before <= 180, F.col("amount"))), F.lit(0.0)).alias("spend_180d"),
                F.count_distinct(F.trunc("order_date", "month")).alias("active_months")))
    per = per.withColumn("avg_amount", F.col("spend") / F.greatest(F.col("orders"), F.lit(1)))
    attrs = customers.select("customer_id",
                             F.coalesce(F.lower(F.trim("customer_segment")), F.lit("unknown")).alias("segment"),
                             F.coalesce(F.upper(F.trim("region")), F.lit("unknown")).alias("region_label"))
    return per.join(attrs, "customer_id", "left").fillna("unknown", BUYER_CATEGORICAL)


def repeat_labels(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Buyers with a fact dated in [start, end]."""
    return (fact.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end)))
            .select("customer_id").distinct().withColumn("label", F.lit(1.0)))


def propensity_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in BUYER_CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in BUYER_CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in BUYER_CATEGORICAL], handleInvalid="keep")
    logs = VectorAssembler(inputCols=[f"log_{c}" for c in BUYER_NUMERIC], outputCol="numeric")
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_scaled", *[f"{c}_vec" for c in BUYER_CATEGORICAL]],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, logs, scaler, features, model])


def _with_logs(df: DataFrame) -> DataFrame:
    return df.withColumns({f"log_{c}": F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
                           for c in BUYER_NUMERIC})


def repeat_purchase_scores(fact: DataFrame, customers: DataFrame, cutoff: dt.date,
                           horizon_end: dt.date, holdout_suffix: str = "7") -> DataFrame:
    """Score every past buyer's likelihood of ordering between ``cutoff`` and
    ``horizon_end``. Features use only facts before the cut-off; the model is trained on
    buyers whose id does not end in ``holdout_suffix``, leaving those to evaluate it."""
    rows = _with_logs(buyer_features(fact, customers, cutoff))
    labelled = (rows.join(repeat_labels(fact, cutoff, horizon_end), "customer_id", "left")
                .fillna(0.0, ["label"]).checkpoint())  # read by each stage of the fit
    train = labelled.where(~F.col("customer_id").endswith(holdout_suffix))
    fitted = propensity_pipeline().fit(train)
    # Score from the fitted coefficients: the logistic of the linear predictor, written
    # with built-in array functions. The classifier object itself keeps a training summary
    # that refers to the session and is not meant to be shipped to tasks.
    classifier = fitted.stages[-1]
    weights = F.array(*[F.lit(float(w)) for w in classifier.coefficients.toArray()])
    features = PipelineModel(fitted.stages[:-1]).transform(labelled)
    linear = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
                         F.lit(float(classifier.intercept)), lambda acc, v: acc + v)
    return features.select("customer_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))).alias("score"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per day from the first to the last order date (0 on days without orders)."""
    per_day = fact.groupBy("order_date").agg(exact_sum(F.col("amount")).alias("_rev"))
    bounds = fact.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    return (calendar.join(per_day, "order_date", "left")
            .select("order_date", F.coalesce("_rev", F.lit(0.0)).alias("revenue")))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    day = F.datediff(F.col("order_date"), F.lit(origin)).cast("double")
    out = df.withColumn("t", day / F.lit(365.0))
    dow = F.dayofweek("order_date")
    out = out.withColumns({f"dow_{i}": (dow == i).cast("double") for i in range(2, 8)})
    month = F.month("order_date")
    return out.withColumns({f"m_{i}": (month == i).cast("double") for i in range(2, 13)})


FORECAST_FEATURES = ["t", *[f"dow_{i}" for i in range(2, 8)], *[f"m_{i}" for i in range(2, 13)]]


def revenue_forecast(fact: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily revenue for the ``horizon_days`` after the last order date.

    A linear model of trend, weekday and month effects fitted to all
    daily revenue; the interval is +- 1.96 residual sd.
    """
    series = daily_revenue(fact)
    start, last = series.agg(F.min("order_date"), F.max("order_date")).first()
    if last is None:
        return fact.sparkSession.createDataFrame(
            [], "forecast_date date, predicted_revenue double, lower_revenue double, upper_revenue double")
    train = _calendar_features(series, start)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.1).fit(
        assembler.transform(train))
    sd = model.summary.rootMeanSquaredError
    future = fact.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("order_date"))
    # Predict from the coefficients (the model object holds a session-bound summary).
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    prediction = F.aggregate(F.zip_with(F.array(*[F.col(c) for c in FORECAST_FEATURES]), weights,
                                        lambda x, w: x * w),
                             F.lit(float(model.intercept)), lambda acc, v: acc + v)
    scored = _calendar_features(future, start).withColumn("prediction", prediction)
    predicted = F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select(F.col("order_date").alias("forecast_date"), predicted.alias("predicted_revenue"),
                         F.greatest(F.col("prediction") - F.lit(1.96 * sd), F.lit(0.0)).alias("lower_revenue"),
                         (F.col("prediction") + F.lit(1.96 * sd)).alias("upper_revenue"))
