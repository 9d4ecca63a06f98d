"""Recommendations and text ratings: laws, held-out errors and exact search on made-up ratings."""

import random
import re

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import functions as F

from shelfscope.plans.recommend import best_products, fit_ratings, predict_ratings, product_recommendations, rating_vectors, tried_model
from shelfscope.plans.text_ratings import FEATURES, held_out_error, rate_texts, with_features
from shelfscope.sources.sinks import write_table
from shelfscope.sources.tables import PRODUCTS_SCHEMA, REVIEWS_SCHEMA


@pytest.fixture(scope="module")
def ratings(spark, tmp_path_factory):
    """Made-up ratings of two tastes: reviewers like products of their own kind."""
    draw = random.Random(1)
    rows = [(r, p, 3 + (1.5 if r % 2 == p % 2 else -1.5) + draw.gauss(0, 0.3)) for r in range(60) for p in range(40) if draw.random() < 0.5]
    frame = spark.createDataFrame(rows, "reviewer long, product long, rating double")
    return write_table(frame, str(tmp_path_factory.mktemp("ratings") / "table"))


def test_held_out_ratings_are_predicted(spark, ratings, scratch):
    tried_model(ratings, scratch)
    report = spark.read.json(f"{scratch}/report").head()
    assert report["rmse"] < 0.5 * report["rmse_of_mean"]


def test_best_products_equal_brute_force(ratings, scratch):
    own, others = rating_vectors(fit_ratings(ratings, scratch))
    found = {}
    for r in best_products(own, others, ratings, k=4, block=17).collect():
        found.setdefault(r["reviewer"], {})[r["rank"]] = (r["product"], r["prediction"])
    known = {(r["reviewer"], r["product"]) for r in ratings.collect()}
    products = {r["product"]: np.array(r["vector"], float) for r in others.collect()}
    for row in own.collect():
        i, vector = row["reviewer"], np.array(row["vector"], float)
        want = sorted(((-float(vector @ v), p) for p, v in products.items() if (i, p) not in known))[:4]
        assert [found[i][k + 1][0] for k in range(len(want))] == [p for _, p in want]
        assert [found[i][k + 1][1] for k in range(len(want))] == pytest.approx([-s for s, _ in want])


def test_products_are_copied_for_tasks_not_for_blocks(spark, scratch):
    # Made-up vectors in many blocks; equal ones are ordered by number.
    draw = np.random.default_rng(4)
    own, others = draw.normal(size=(300, 4)).round(1), draw.normal(size=(500, 4)).round(1)
    others[250:] = others[:250]
    frame = lambda key, rows: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], f"{key} long, vector array<float>")
    known = [(i, int(p)) for i in range(300) for p in draw.integers(0, 500, 20)] + [(999, 1)]
    best = best_products(frame("reviewer", own), frame("product", others), spark.createDataFrame(known, "reviewer long, product long"), 5, 10)
    found = {(r["reviewer"], r["rank"]): r["prediction"] for r in best.collect()}
    scores = own.astype(np.float32).astype(float) @ others.astype(np.float32).astype(float).T
    scores[tuple(np.array(known[:-1]).T)] = -np.inf
    want = -np.sort(-scores, axis=1)[:, :5]
    assert found == pytest.approx({(i, k + 1): want[i, k] for i in range(300) for k in range(5)})
    plan = best._jdf.queryExecution().analyzed().toString()
    copies = max(int(n) + 1 for n in re.findall(r"explode\(sequence\(0, (\d+)", plan))
    assert copies <= spark.sparkContext.defaultParallelism


def test_inner_products_are_predictions(ratings, scratch):
    model = fit_ratings(ratings, scratch)
    model.weights = (0.5, 0.25, 0.75)
    own, others = rating_vectors(model)
    vectors = {r["reviewer"]: np.array(r["vector"]) for r in own.collect()}, {r["product"]: np.array(r["vector"]) for r in others.collect()}
    for r in predict_ratings(model, ratings.limit(50)).collect():
        assert r["prediction"] == pytest.approx(float(vectors[0][r["reviewer"]] @ vectors[1][r["product"]]), abs=1e-4)


def _tables(spark, folder, reviews, products):
    """Made-up reviews (reviewerID, asin, overall) and product ids, as whole tables."""
    full = lambda values, schema: [tuple(v.get(f.name) for f in schema) for v in values]
    rows = [dict(zip(["reviewerID", "asin", "overall"], r)) for r in reviews]
    spark.createDataFrame(full(rows, REVIEWS_SCHEMA), REVIEWS_SCHEMA).write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame(full([{"asin": p} for p in products], PRODUCTS_SCHEMA), PRODUCTS_SCHEMA).write.parquet(f"{folder}/products.parquet")


def test_recommendations_leave_out_what_a_reviewer_knows(spark, scratch):
    draw = random.Random(2)
    reviews = [(f"r{draw.randrange(20)}", f"p{draw.randrange(15)}", draw.choice([1.0, 4.0, 5.0, None, float("nan")])) for _ in range(150)]
    reviews += [("r0", None, 5.0), (None, "p1", 5.0), ("unrated", "p1", None), ("r1", "elsewhere", 5.0)]
    products = [f"p{n}" for n in range(12)] * 2 + ["unknown"]
    _tables(spark, scratch, reviews, products)
    rated = [(r, p) for r, p, x in reviews if r and p and x is not None and x == x]
    found = {}
    for r in product_recommendations(spark, scratch).orderBy("reviewerID", "rank").collect():
        found.setdefault(r["reviewerID"], []).append((r["rank"], r["asin"], r["predicted_rating"]))
    for reviewer in {r for r, _ in rated}:
        candidates = ({p for _, p in rated} & set(products)) - {p for r, p, _ in reviews if r == reviewer}
        ranks, asins, guesses = zip(*found.pop(reviewer))
        assert [*ranks] == [*range(1, min(10, len(candidates)) + 1)]
        assert len({*asins}) == len(asins) and {*asins} <= candidates
        assert [*guesses] == sorted(guesses, reverse=True)
    assert not found


def test_no_ratings_give_no_recommendations(spark, scratch):
    _tables(spark, scratch, [("r", "p", None)], ["p"])
    assert product_recommendations(spark, scratch).isEmpty()


def _texts(spark):
    """Made-up reviews whose words tell the rating, with repeated texts and odd rows."""
    draw = random.Random(3)
    rows = []
    for n in range(900):
        good = draw.random() < 0.6
        words = [draw.choice(["fine", "great"] if good else ["broken", "awful"]) if draw.random() < 0.3 else draw.choice("abcdefgh") for _ in range(12)]
        rows.append((n, " ".join(words), 5.0 if good else 1.0))
    rows += [(1000 + n, rows[n][1], 3.0) for n in range(50)]
    rows += [(2000, "", 4.0), (2001, None, 4.0), (2002, "great", None), (2003, "awful", None), (2004, "odd", float("nan"))]
    return spark.createDataFrame(rows, "id int, reviewText string, overall double")


def test_text_ratings_learn_from_their_part_alone(spark):
    reviews = _texts(spark)
    scored = rate_texts(reviews).cache()
    rows = scored.collect()
    assert len(rows) == 954 and all(r["prediction"] is not None for r in rows)
    by_text = {}
    for r in rows:
        by_text.setdefault(r["reviewText"], set()).add((r["part"], r["prediction"]))
    assert all(len(x) == 1 for x in by_text.values())
    assert {r["part"] for r in rows if r["overall"] is None} == {"unrated"}
    guesses = {r["reviewText"]: r["prediction"] for r in rows}
    assert guesses["great"] > 4 > 2 > guesses["awful"]
    error = held_out_error(scored).head()
    assert error["rmse"] < 0.7 * error["rmse_of_mean"]
    held = [r["id"] for r in rows if r["part"] == "held_out"]
    changed = reviews.withColumn("overall", F.when(F.col("id").isin(held), 2.0).otherwise(F.col("overall")))
    again = {r["id"]: r["prediction"] for r in rate_texts(changed).collect()}
    assert again == pytest.approx({r["id"]: r["prediction"] for r in rows})


def test_texts_without_ratings(spark):
    reviews = _texts(spark).withColumn("overall", F.lit(None).cast("double"))
    assert {(r["part"], r["prediction"]) for r in rate_texts(reviews).collect()} == {("unrated", None)}


def test_texts_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    reviews = _texts(spark)
    scored = rate_texts(reviews.withColumn("reviewText", counted.asNondeterministic()("reviewText")))
    held_out_error(scored).collect()
    assert len(scored.collect()) == 954
    assert read.value == reviews.count()


def test_features_are_hashed_words_and_pairs(spark, scratch, monkeypatch):
    # Made-up texts: repeated words, no words, other scripts, long words, more than one batch.
    texts = ["", " ", "?!", "one", "One two, one TWO one", "it's  5\u00bd", "Cr\u00e8me na\u00efve \u4f60\u597d \U00020000x", "\u039f\u03a3 \u0130", "ab" * 99 + " abc", "a\nb\tc "]
    monkeypatch.setattr("shelfscope.plans.text_ratings.BATCH_BYTES", 50)
    reviews = spark.createDataFrame([(n, t) for n, t in enumerate(texts * 3)], "id int, reviewText string").coalesce(1)
    words = reviews.withColumn("words", F.regexp_extract_all(F.lower("reviewText"), F.lit(r"[\p{L}\p{N}']+"), F.lit(0)))
    both = NGram(inputCol="words", outputCol="pairs").transform(words).withColumn("both", F.concat("words", "pairs"))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="both", outputCol="hashed").transform(both)
    want = {r["id"]: r["features"] for r in Normalizer(inputCol="hashed", outputCol="features").transform(hashed).collect()}
    assert {r["id"]: r["features"] for r in with_features(reviews, f"{scratch}/table").collect()} == want
