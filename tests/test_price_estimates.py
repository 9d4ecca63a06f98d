"""Estimated prices: what they may learn from, and how near they come on made-up catalogues."""

import random

from shelfscope.plans.price_estimates import estimate_prices, held_out_errors

PRODUCTS = "asin string, price double, brand string, categories string"
CRAWLS = "asin string, price double"


def _catalogue(seed=1, n=1500):
    """Made-up products whose prices depend on category and brand; every third was crawled."""
    draw = random.Random(seed)
    products, crawls = [], []
    for i in range(n):
        category, brand = draw.randrange(5), draw.randrange(8)
        price = round(4.0 * 2**category * 1.3**brand * draw.uniform(0.5, 2), 2)
        products.append((f"p{i}", None if i % 10 == 0 else price, f"b{brand}", f"[['c{category}']]"))
        if i % 3 == 0:
            crawls += [(f"p{i}", price * draw.uniform(0.95, 1.05)) for _ in range(3)]
    return products, crawls


def test_estimates_beat_the_mean_and_median_with_and_without_crawls(spark, scratch):
    products, crawls = _catalogue()
    for name, seen in (("with", crawls), ("without", [])):
        found = estimate_prices(spark.createDataFrame(products, PRODUCTS), spark.createDataFrame(seen, CRAWLS), f"{scratch}/{name}")
        errors = held_out_errors(found).first()
        assert errors["estimate_error"] < 0.6 * min(errors["mean_error"], errors["median_error"])
        assert abs(errors["held_out"] / 1350 - 0.25) < 4 * (0.1875 / 1350) ** 0.5


def test_held_out_prices_change_no_estimate(spark, scratch):
    products, crawls = _catalogue(n=200)
    seen = spark.createDataFrame(crawls, CRAWLS)
    one = {r["asin"]: r for r in estimate_prices(spark.createDataFrame(products, PRODUCTS), seen, f"{scratch}/one").collect()}
    changed = [(a, p and (p * 50 if one[a]["part"] == "held_out" else p), b, c) for a, p, b, c in products]
    two = {r["asin"]: r for r in estimate_prices(spark.createDataFrame(changed, PRODUCTS), seen, f"{scratch}/two").collect()}
    assert len(one) == len(two) == 200
    assert all(abs(one[a]["estimate"] - two[a]["estimate"]) < 1e-9 and one[a]["part"] == two[a]["part"] for a in one)


def test_odd_prices_and_rows(spark, scratch):
    odd = [None, float("nan"), float("inf"), -1.0, 0.0, 5.0]
    rows = [(f"q{i % 40}", odd[i % 6], None if i % 4 else "b", None if i % 5 else "[['c']]") for i in range(120)]
    rows += [(None, 3.0, "b", None), (None, None, None, "broken [")]
    crawls = spark.createDataFrame([("q1", None), ("q2", float("nan")), ("q3", 4.0), ("x", 1.0)], CRAWLS)
    found = estimate_prices(spark.createDataFrame(rows, PRODUCTS), crawls, f"{scratch}/odd").collect()
    assert len(found) == len(rows)
    assert all(0 <= r["estimate"] <= 5 for r in found)
    assert all((r["part"] == "missing") == (r["price"] is None) for r in found)
    parts = {(r["asin"], r["part"]) for r in found if r["part"] != "missing"}
    assert len(parts) == len({asin for asin, _ in parts})
    unpriced = spark.createDataFrame([("a", None, "b", None)], PRODUCTS)
    assert estimate_prices(unpriced, crawls, f"{scratch}/none").first()["estimate"] is None
    assert estimate_prices(unpriced.limit(0), crawls, f"{scratch}/empty").isEmpty()
