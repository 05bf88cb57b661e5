"""Product recommendations: complete lists of products not yet bought, at least about as good as bestsellers."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from stratum.plans import recommendations, shop

FACT = "order_id string, customer_id string, product_id string, order_date date"
CUTOFF = dt.date(2026, 1, 1)


def lists(rows):
    found = defaultdict(dict)
    for r in rows:
        found[r["customer_id"]][r["rank"]] = r["product_id"]
    return {c: [ranks[i] for i in range(1, len(ranks) + 1)] for c, ranks in found.items()}


def bestsellers(had, k):
    """Brute force: for each buyer, the products with most buyers that they haven't got."""
    order = sorted((-n, p) for p, n in Counter(p for ps in had.values() for p in ps).items())
    return {c: [p for _, p in order if p not in ps][:k] for c, ps in had.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_hits_keep_up_with_bestsellers(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    had, later = defaultdict(set), defaultdict(set)
    for r in shop.order_fact(spark, folder).where("product_id IS NOT NULL").collect():
        (had if r["order_date"] < shop.RECOMMEND_FROM else later)[r["customer_id"]].add(r["product_id"])
    found, plain = lists(shop.product_recommendations(spark, folder).collect()), bestsellers(had, 10)
    assert {c: len(ps) for c, ps in found.items()} == {c: len(ps) for c, ps in plain.items() if ps}
    assert all(len(set(ps)) == len(ps) and not had[c] & set(ps) for c, ps in found.items())
    hits, usual = (sum(len(later[c] & set(ps)) for c, ps in given.items()) for given in (found, plain))
    assert usual < 100 or hits >= 0.8 * usual


def test_products_bought_together_are_recommended(spark):
    # Made up: tea buyers take cups, coffee buyers take mugs; lamps and soap sell a little better than either.
    sold = [(f"t{i}", p) for i in range(600) for p in ("tea", "cup")] + [(f"c{i}", p) for i in range(600) for p in ("coffee", "mug")]
    sold += [(f"x{i}", p) for i in range(650) for p in ("lamp", "soap")] + [("ann", "tea"), ("bob", "coffee"), ("bob", None)]
    fact = spark.createDataFrame([(str(i), c, p, dt.date(2025, 5, 1)) for i, (c, p) in enumerate(sold)]
                                 + [("late", "eve", "tea", CUTOFF)], FACT)
    found = lists(recommendations.recommend(fact, CUTOFF, 2).collect())
    assert (found["ann"][0], found["bob"][0]) == ("cup", "mug")
    assert "eve" not in found


def test_few_or_no_products(spark):
    day = dt.date(2025, 5, 1)
    fact = spark.createDataFrame([("1", "a", "p", day), ("2", "a", "q", day), ("3", "b", "p", day), ("3", "b", "p", day)], FACT)
    assert lists(recommendations.recommend(fact, CUTOFF).collect()) == {"b": ["q"]}
    assert recommendations.recommend(fact.limit(0), CUTOFF).isEmpty()
