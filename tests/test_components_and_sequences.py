"""Components of one-hot vectors against NumPy, and category sequences against brute force."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators.onehot import one_hot_components
from shelfscope.plans.features import category_components, encoding_summary
from shelfscope.plans.sequences import category_sequences, category_visits


@pytest.mark.parametrize("sizes", [[9, 9, 9, 5, 5, 4, 1, 1, 1], [7, 7, 7, 7], [1000, 3, 2, 2, 1], [4, 3, 2, 1]])
def test_components_with_ties_equal_numpy(spark, sizes):
    rows = [(f"c{n}",) for n, size in enumerate(sizes) for _ in range(size)]
    products = spark.createDataFrame([*rows, (None,)], "category string")
    for k in range(1, len(sizes) + 1):
        found = category_components(products, k).orderBy("categoryIndex").collect()
        vectors = np.array([r["components"] for r in found])
        share = np.array([r["share"] for r in found])
        covariance = np.diag(share) - np.outer(share, share)
        largest = np.linalg.eigvalsh(covariance)[::-1][:k]
        assert np.allclose(vectors.T @ vectors, np.eye(k), atol=1e-9)
        assert np.allclose(covariance @ vectors, vectors * largest, atol=1e-9)
    with pytest.raises(ValueError):
        category_components(products, len(sizes) + 1)


def test_encoding_of_a_hundred_thousand_categories(spark):
    ids = spark.range(300_000).select(F.concat(F.lit("c"), F.least("id", F.col("id") % 100_000 + F.col("id") % 7)).alias("category"))
    summary = encoding_summary(ids).first()
    shares = summary["meanVector_categoryOneHot"]
    assert summary["count_total"] == 300_000 and len(shares) == ids.distinct().count() >= 100_000
    assert shares == sorted(shares, reverse=True) and abs(sum(shares) - 1) < 1e-9
    assert len(summary["meanVector_categoryPCA"]) == 15


def test_few_categories_are_an_error():
    with pytest.raises(ValueError):
        one_hot_components([], 1, None, None)


def test_sequences_equal_brute_force(spark, scratch):
    # Made-up histories; one reviewer has far more visits than the others.
    draw = random.Random(4)
    visits = {(f"r{n}", draw.choice("abcde"), draw.randrange(12)) for n in range(40) for _ in range(draw.randrange(1, 7))}
    visits |= {("r0", draw.choice("abcdefgh"), t) for t in range(300)}
    shown = Counter()
    for reviewer in {r for r, _, _ in visits}:
        own = [(c, t) for r, c, t in visits if r == reviewer]
        pairs = {(a, b) for (a, t), (b, u) in product(own, own) if t < u}
        if reviewer == "r0":  # all lists of three occur in so long a history
            shown.update([*pairs, *product("abcdefgh", repeat=3)])
            continue
        shown.update([*pairs, *{(a, b, c) for (a, t), (b, u), (c, v) in product(own, own, own) if t < u < v}])
    total = len({r for r, _, _ in visits})
    for percent in (1, 20):
        rows = spark.createDataFrame(sorted(visits), "reviewerID string, category string, time long")
        found = category_sequences(rows, f"{scratch}/{percent}", percent).collect()
        want = {pattern: n for pattern, n in shown.items() if n * 100 >= percent * total}
        assert {tuple(r["pattern"]): r["reviewers"] for r in found} == want and len(found) == len(want)
        assert all(r["share"] == r["reviewers"] / total for r in found)
    assert category_sequences(rows.limit(0), f"{scratch}/none").isEmpty()


def test_visits_are_first_reviews_of_products_with_a_category(spark):
    products = [("p", "[['Toys', 'x']]"), ("p", "[['Books']]"), ("q", "[['Toys']]"), ("r", "[['']]"), ("s", None)]
    reviews = [("a", "p", 5), ("a", "p", 3), ("a", "q", 3), ("a", "r", 1), ("b", "s", 1), ("b", None, 1), (None, "p", 1), ("b", "q", None)]
    found = category_visits(
        spark.createDataFrame(reviews, "reviewerID string, asin string, unixReviewTime long"),
        spark.createDataFrame(products, "asin string, categories string"),
    )
    assert sorted(map(tuple, found.collect())) == [("a", "Books", 3), ("a", "Toys", 3)]
