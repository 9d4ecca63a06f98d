"""Distributed operators checked against brute-force NumPy/Python answers on small rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.operators.history import exact_copies, latest_per_key
from shelfscope.operators.joins import hot_keys, skew_join
from shelfscope.operators.quantiles import approx_quantiles, column_quantiles, exact_quantiles
from shelfscope.operators.summaries import rating_partials, weighted_pearson
from shelfscope.operators.vectors import nearest_neighbours


def _rows(seed, n_groups=3):
    rnd = random.Random(seed)
    rows = []
    for g in range(n_groups):
        size = [1, 2, 5000][g % 3]
        for _ in range(size):
            # Heavy repeats, a long tail, and odd values.
            v = rnd.choice([0.0, 1.0, 1.0, 1.0, rnd.random() * 100, -rnd.random() * 5])
            rows.append((f"g{g}", v))
    rows += [("g0", None), ("g2", float("nan")), (None, 3.0)]
    return rows


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {
        (r["g"], r["p"]): r["quantile"]
        for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()
    }
    for g in {r[0] for r in rows if r[0] is not None}:
        vals = np.array([v for k, v in rows if k == g and v is not None and not math.isnan(v)])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_column_quantiles_match_numpy(spark, accuracy):
    # Made-up columns: many repeats, a long tail with missing values, a few values, none.
    draw = random.Random(9)
    nan = float("nan")
    rows = [
        (float(draw.choice([1, 1, 2, 7])), draw.choice([None, nan, draw.random() * 1e6, -draw.random()]), i if i < 3 else None, None)
        for i in range(6000)
    ]
    df = spark.createDataFrame(rows, "a double, b double, c int, d double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = column_quantiles(df, ["a", "b", "c", "d"], probs, accuracy)
    for k, name in enumerate("abc"):
        values = [r[k] for r in rows if r[k] is not None and not math.isnan(r[k])]
        assert got.pop(name) == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12)
    assert got == {}


def test_exact_quantiles_without_groups(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 4, 2, 3, 3]], "v double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, [], "v", [0.25, 0.5]).collect()}
    assert got == {0.25: 2.25, 0.5: 3.0}
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, [], "v", [0.5]).count() == 0


def test_approx_quantiles_rank_bound(spark):
    rnd = random.Random(7)
    vals = [rnd.randint(0, 1000) / 10 for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "price double")
    ordered = sorted(vals)
    n = len(vals)
    for r in approx_quantiles(df, "price", [0.1 * i for i in range(1, 10)], 1e-3).collect():
        p, v = r["quantile"], r["value"]
        lo = math.floor((p - 0.001) * n)
        hi = math.ceil((p + 0.001) * n)
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert any(lo <= k <= hi for k in ranks)


def test_skew_join_equals_plain_join(spark):
    # One hot key holds most rows; tiny task size forces salting.
    large = spark.createDataFrame(
        [("hot", i) for i in range(400)] + [("a", 1), ("b", 2), (None, 3)], "k string, x int"
    )
    small = spark.createDataFrame([("hot", 10), ("hot", 11), ("a", 12), (None, 13)], "k string, y int")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        got = skew_join(large, small, "k", how, rows_per_task=50)
        want = large.join(small, "k", how)
        assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == sorted(
            map(tuple, want.collect()), key=repr
        )


def test_weighted_pearson_matches_numpy(spark):
    rnd = random.Random(3)
    reviews, products = [], []
    for i in range(40):
        products.append((f"p{i}", float(rnd.randint(1, 50))))
        if i % 7 == 0:
            products.append((f"p{i}", float(rnd.randint(1, 50))))  # repeated key, other price
        for _ in range(rnd.randint(0, 6)):
            reviews.append((f"p{i}", float(rnd.randint(1, 5))))
    r = spark.createDataFrame(reviews, "asin string, overall double")
    p = spark.createDataFrame(products, "asin string, x double")
    per = rating_partials(r).where(F.col("rated") > 0).select(
        "asin",
        F.col("rated").alias("n"),
        F.col("rating_mean").alias("y_mean"),
        F.col("rating_m2").alias("y_m2"),
        F.col("rating_min").alias("y_min"),
        F.col("rating_max").alias("y_max"),
    )
    got = weighted_pearson(p.join(per, "asin"), []).first()
    xs = [x for a, x in products for b, y in reviews if a == b]
    ys = [y for a, x in products for b, y in reviews if a == b]
    assert got["n_pairs"] == len(xs)
    assert got["correlation"] == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]), abs=1e-9)


def test_weighted_pearson_constant_is_null(spark):
    pairs = spark.createDataFrame(
        [(0, 5.0, 3, 2.0, 0.0, 2.0, 2.0), (0, 6.0, 1, 2.0, 0.0, 2.0, 2.0)],
        "_all int, x double, n bigint, y_mean double, y_m2 double, y_min double, y_max double",
    )
    assert weighted_pearson(pairs, ["_all"]).first()["correlation"] is None


def test_nearest_neighbours_brute_force(spark):
    rnd = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    vecs = rnd.normal(size=(60, 4))
    vecs[3] = 0.0  # a zero vector is nobody's close neighbour but still gets neighbours
    df = spark.createDataFrame([(w, [float(x) for x in v]) for w, v in zip(words, vecs)],
                               "word string, vector array<double>")
    got = nearest_neighbours(df, df, k=5, block_rows=16).collect()
    unit = vecs / np.maximum(np.linalg.norm(vecs, axis=1, keepdims=True), 1e-300)
    unit[3] = 0.0
    sims = unit @ unit.T
    for r in got:
        i, j = words.index(r["word"]), words.index(r["neighbor"])
        assert r["similarity"] == pytest.approx(sims[i, j], abs=1e-9)
    by_word = {}
    for r in got:
        by_word.setdefault(r["word"], []).append(r)
    assert len(by_word) == 60
    for w, rs in by_word.items():
        i = words.index(w)
        others = sorted((sims[i, j] for j in range(60) if j != i), reverse=True)[:5]
        assert [x["rank"] for x in sorted(rs, key=lambda x: x["rank"])] == [1, 2, 3, 4, 5]
        assert sorted((x["similarity"] for x in rs), reverse=True) == pytest.approx(others, abs=1e-9)
        assert all(x["neighbor"] != w for x in rs)


def test_exact_copies_and_latest(spark):
    rows = [
        ("r1", "a", 1, 10, "x"), ("r1", "a", 1, 10, "x"), ("r1", "a", 2, 5, "y"),
        ("r1", "a", None, 99, "z"), ("r2", None, 1, 1, "n"), (None, "b", 1, 1, "n"),
        ("r3", "b", 1, 1, None), ("r3", "b", 1, 1, None),
    ]
    df = spark.createDataFrame(rows, "reviewerID string, asin string, t long, i long, txt string")
    copies = {tuple(r[:5]): r["copies"] for r in exact_copies(df).collect()}
    assert copies == {("r1", "a", 1, 10, "x"): 2, ("r3", "b", 1, 1, None): 2}
    latest = latest_per_key(df, ["reviewerID", "asin"], ["t", "i"]).collect()
    assert sorted(map(tuple, latest), key=repr) == [("r1", "a", 2, 5, "y"), ("r3", "b", 1, 1, None)]


def test_merge_latest_is_split_and_order_free(spark, scratch):
    from shelfscope.operators.history import merge_latest

    rows = [
        ("r1", "a", 1, 10, "x"), ("r1", "a", 2, 5, "y"), ("r1", "a", 2, 5, "y"),
        ("r2", "b", None, 1, "n"), ("r2", "b", 3, 1, "m"), ("r3", "c", 1, 1, None),
    ]
    df = spark.createDataFrame(rows, "reviewerID string, asin string, t long, i long, txt string")
    want = sorted(map(tuple, latest_per_key(df, ["reviewerID", "asin"], ["t", "i"]).collect()), key=repr)
    first, second = df.where(F.col("i") >= 5), df.where(F.col("i") < 5)
    for order, table in [((first, second), f"{scratch}/t1"), ((second, first), f"{scratch}/t2")]:
        for n, part in enumerate(order):
            got = merge_latest(spark, table, part, ["reviewerID", "asin"], ["t", "i"])
        assert sorted(map(tuple, got.collect()), key=repr) == want
    again = merge_latest(spark, f"{scratch}/t1", second, ["reviewerID", "asin"], ["t", "i"])
    assert sorted(map(tuple, again.collect()), key=repr) == want


def test_a_frequent_key_is_spread_over_tasks(spark):
    # 800,000 reviews of one product are too many whole rows for one task.
    counts = spark.createDataFrame([("hot", 800_000), ("mild", 90_000)], "asin string, rows long")
    assert [tuple(r) for r in hot_keys(counts, "asin").collect()] == [("hot", 8)]
