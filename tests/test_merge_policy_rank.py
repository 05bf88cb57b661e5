"""Upserts, change feeds, read policies and distributed ranks."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators import merge, policy
from stratum.operators.ranking import rank_by


def test_upsert_with_recency_ignores_stale_rows(spark):
    target = spark.createDataFrame([("A", 5, "new")], "k string, t int, v string")
    stale = spark.createDataFrame([("A", 3, "old"), ("B", 1, "b")], "k string, t int, v string")
    out = sorted(tuple(r) for r in merge.upsert(target, stale, ["k"], ["t"]).collect())
    assert out == [("A", 5, "new"), ("B", 1, "b")]
    without = sorted(tuple(r) for r in merge.upsert(target, stale, ["k"]).collect())
    assert without == [("A", 3, "old"), ("B", 1, "b")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("A", 1, "x")], "k string, t int, v string")
    src = spark.createDataFrame([("A", 2, "y"), ("C", 1, "z")], "k string, t int, v string")
    once = merge.upsert(target, src, ["k"], ["t"])
    twice = merge.upsert(once, src, ["k"], ["t"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_change_feed_labels(spark):
    before = spark.createDataFrame([("A", "x"), ("B", None), ("D", "d")], "k string, v string")
    after = spark.createDataFrame([("A", "y"), ("B", None), ("C", "c")], "k string, v string")
    rows = sorted((r["change_type"], r["k"], r["v"]) for r in merge.changes(before, after, ["k"], ["v"]).collect())
    assert rows == [("delete", "D", "d"), ("insert", "C", "c"),
                    ("update_postimage", "A", "y"), ("update_preimage", "A", "x")]


def customers_df(spark):
    # Made-up personal data for the test.
    return spark.createDataFrame([("C1", "ann@example.test", "+1-555-000-0001"), ("C2", None, None),
                                  ("C3", "é@x.test", "(555) 000-0003")], "customer_id string, email string, phone string")


def test_masks_and_null_rules(spark):
    masked = {r["customer_id"]: (r["email"], r["phone"])
              for r in policy.mask_customers(customers_df(spark), ["vendor-portal"]).collect()}
    assert masked == {"C1": ("an***@masked.com", "***-***-****"), "C2": (None, "***-***-****"),
                      "C3": ("é@***@masked.com", "***-***-****")}
    clear = policy.mask_customers(customers_df(spark), ["pii-authorized"]).collect()
    assert sorted((r["email"] or "") for r in clear) == ["", "ann@example.test", "é@x.test"]
    unknown = policy.mask_customers(customers_df(spark), None).collect()
    assert all(r["phone"] == "***-***-****" for r in unknown)


def test_region_filter_for_readers(spark):
    facts = spark.createDataFrame([("O1", "EMEA"), ("O2", "emea"), ("O3", None)], "order_id string, region string")
    readers = spark.createDataFrame([("global", None, ["global-access"]), ("emea", "EMEA", []),
                                     ("lower", "emea", []), ("none", None, [])],
                                    "reader string, region string, groups array<string>")
    seen = sorted(tuple(r) for r in policy.filter_regions_for_readers(facts, readers).collect())
    assert seen == [("emea", "O1", "EMEA"), ("global", "O1", "EMEA"), ("global", "O2", "emea"),
                    ("global", "O3", None), ("lower", "O2", "emea")]
    assert policy.filter_regions(facts, None, None).count() == 0
    assert policy.filter_regions(facts, "APAC", ["global-access"]).count() == 3


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=25), st.integers(1, 5))
def test_rank_by_matches_brute_force(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rank"] for r in rank_by(df, "v", F.col("v").desc_nulls_last(), partitions=parts).collect()}

    def better(a, b):
        if a is None:
            return False
        return b is None or a > b
    want = {i: 1 + sum(better(w, v) for w in values) for i, v in enumerate(values)}
    assert got == want


def test_sql_policy_functions_match_column_forms(spark):
    customers_df(spark).createOrReplaceTempView("policy_customers")
    policy.register_sql_policies(spark, "EMEA", ["vendor-portal"])
    via_sql = sorted(tuple(r) for r in spark.sql(
        "SELECT customer_id, mask_email(email), mask_phone(phone) FROM policy_customers").collect())
    via_cols = sorted(tuple(r) for r in policy.mask_customers(customers_df(spark), ["vendor-portal"]).collect())
    assert via_sql == via_cols
    assert spark.sql("SELECT region_filter('EMEA'), region_filter('emea'), region_filter(NULL)").first() == (True, False, False)


def test_few_readers_do_not_meet_all_rows_in_one_task(spark):
    facts = spark.range(20_000).select(F.col("id").cast("string").alias("order_id"), F.lit("EMEA").alias("region"))
    readers = spark.createDataFrame([("r", "EMEA", []), ("g", None, ["global-access"])], "reader string, region string, groups array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        seen = policy.filter_regions_for_readers(facts, readers)
        tasks = [r["count"] for r in seen.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert sum(tasks) == 40_000 and len(tasks) == 4 and max(tasks) < 16_000
