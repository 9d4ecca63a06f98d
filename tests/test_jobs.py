"""Job-level laws on the odd tables (NULLs, repeated rows and keys) and the small scales."""

import math
import os

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import catalogue, categories, features, quality, regression, reviewers
from shelfscope.sources import tables


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_dangling_and_matched_reviews_add_up(spark, odd):
    reviews = tables.reviews(spark, odd)
    flag = catalogue.has_dangling_reviews(spark, odd).first()
    matched = reviews.join(tables.products(spark, odd).select("asin").distinct(), "asin").count()
    assert flag["dangling_rows"] + matched == reviews.count()
    assert flag["has_dangling"] == int(flag["dangling_rows"] > 0)
    assert catalogue.dangling_review_rows(spark, odd).count() == flag["dangling_rows"]


def test_product_rating_stats_law(spark, odd):
    stats = catalogue.product_rating_stats(spark, odd)
    keys = tables.products(spark, odd).select("asin").distinct()
    assert stats.count() == keys.count()
    rated = tables.reviews(spark, odd).where(F.col("overall").isNotNull()).join(keys, "asin").count()
    assert (stats.agg(F.sum("countRating")).first()[0] or 0) == rated


def test_null_percent_counts_missing_words(spark):
    # Made-up rows: pandas' missing words count, look-alikes with spaces do not.
    df = spark.createDataFrame(
        [("NA", 1.0), ("", float("nan")), (" NA", None), ("unknown", 2.0)], "a string, b double"
    )
    got = {r["column_name"]: r["null_percent"] for r in quality.null_percent(df).collect()}
    assert got == {"a": 50.0, "b": 50.0}


def test_decode_outcomes_add_up(spark, odd):
    rows = tables.products(spark, odd).count()
    for r in catalogue.nested_decode_failures(spark, odd).collect():
        assert r["null_values"] + r["undecodable_values"] + r["decoded_values"] == rows
        assert r["empty_values"] <= r["decoded_values"]


def test_category_rating_summary_counts_every_product(spark, odd):
    summary = categories.category_rating_summary(spark, odd)
    distinct = tables.products(spark, odd).select("asin").distinct().count()
    assert summary.agg(F.sum("products")).first()[0] == distinct


def test_top_category_counts_order(spark, odd):
    rows = quality.top_category_counts(spark, odd).collect()
    keys = [(-r["count"], r["category"].encode("utf-8")) for r in rows]
    assert keys == sorted(keys)


def test_relation_summary_agrees_with_also_viewed(spark, odd):
    rel = {r["relation"]: r for r in catalogue.related_relation_summary(spark, odd).collect()}
    av = catalogue.also_viewed_summary(spark, odd).first()
    if "also_viewed" in rel:
        r = rel["also_viewed"]
        assert r["count_total"] == av["count_total"]
        assert r["numNulls_meanPrice"] == av["numNulls_meanPriceAlsoViewed"]
        for a, b in [(r["mean_meanPrice"], av["mean_meanPriceAlsoViewed"]),
                     (r["mean_count"], av["mean_countAlsoViewed"])]:
            assert (a is None and b is None) or a == pytest.approx(b)


def test_imputation_keeps_mean_and_uses_a_real_median(spark, odd):
    rows = catalogue.imputed_rows(tables.products(spark, odd))
    prices = [r["price"] for r in tables.products(spark, odd).select("price").collect()
              if r["price"] is not None and not math.isnan(r["price"])]
    if not prices:
        return
    mean = sum(prices) / len(prices)
    assert rows.agg(F.avg("meanImputedPrice")).first()[0] == pytest.approx(mean)
    fills = {r["medianImputedPrice"] for r in rows.where(F.col("price").isNull()).collect()}
    assert len(fills) <= 1
    if fills:
        median = fills.pop()
        ordered = sorted(prices)
        n = len(ordered)
        ranks = [i + 1 for i, x in enumerate(ordered) if x == median]
        assert any(math.floor(0.4999 * n) <= k <= math.ceil(0.5001 * n) for k in ranks)


def test_profiles_skip_null_reviewers(spark, odd):
    profiles = reviewers.reviewer_profiles_job(spark, odd)
    assert profiles.where(F.col("reviewerID").isNull()).count() == 0
    distinct = tables.reviews(spark, odd).where(F.col("reviewerID").isNotNull()).select(
        "reviewerID").distinct().count()
    assert profiles.count() == distinct
    cohorts = reviewers.reviewer_cohorts(spark, odd)
    assert cohorts.agg(F.sum("reviewers")).first()[0] == distinct


def test_holdout_is_keyed_and_balanced(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    a = regression.rating_holdout_split(spark, folder)
    b = regression.holdout(tables.rating_train(spark, folder).repartition(7)).select(
        "example_id", "side")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.where(F.col("side") == "fit").count() / n
    assert abs(share - 0.75) <= 4 * math.sqrt(0.1875 / n)


def test_depth_selection_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    train = tables.rating_train(spark, folder)
    test = tables.rating_test(spark, folder)
    r = regression.select_depth(train, test).first()
    valid = {d: r[f"valid_rmse_depth_{d}"] for d in (12, 9, 7, 5)}
    assert valid[r["chosen_depth"]] == min(valid.values())
    mean = train.agg(F.avg("overall")).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("overall") - F.lit(mean), 2)))).first()[0]
    model = regression.fit_tree(train)
    preds = regression.predict(model, test)
    assert regression.rmse_of(preds).first()["rmse"] < baseline
    stats = preds.agg(F.min("prediction"), F.max("prediction"),
                      F.count_distinct("prediction")).first()
    assert 1.0 <= stats[0] and stats[1] <= 5.0 and stats[2] <= 32


def test_vocabulary_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    vocab = features.title_vocabulary(spark, folder).collect()
    tokens = features.title_tokens(spark, folder).select(F.explode("tokens").alias("w"))
    counts = {r["w"]: r["c"] for r in tokens.groupBy("w").agg(F.count("*").alias("c")).collect()}
    assert {r["word"] for r in vocab} == {w for w, c in counts.items() if c >= 100}
    for r in vocab:
        assert r["occurrences"] == counts[r["word"]] and len(r["vector"]) == 16
    assert features.title_vocabulary(spark, os.path.join(data_dir, "sf0.001")).count() == 0


def test_category_index_and_encoding_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    index = features.category_index(spark, folder).orderBy("categoryIndex").collect()
    assert [r["categoryIndex"] for r in index] == list(range(len(index)))
    assert sum(r["share"] for r in index) == pytest.approx(1.0)
    summary = features.category_encoding_summary(spark, folder).first()
    assert summary["meanVector_categoryOneHot"] == pytest.approx([r["share"] for r in index])
    assert len(summary["meanVector_categoryPCA"]) == 15


def test_synonym_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    vocab = {r["word"] for r in features.title_vocabulary(spark, folder).collect()}
    size = len(vocab)
    query = sorted(vocab)[:2] + ["not-a-known-word"]
    rows = {r["query_word"]: r for r in features.title_synonyms(spark, folder, query).collect()}
    assert set(rows) == set(query)
    for word, r in rows.items():
        assert r["size_vocabulary"] == size
        sims = [s["similarity"] for s in r["synonyms"]]
        if word in vocab:
            assert len(sims) == min(10, size - 1)
            assert all(-1.0 - 1e-9 <= x <= 1.0 + 1e-9 for x in sims)
            assert sims == sorted(sims, reverse=True)
            assert {s["word"] for s in r["synonyms"]} <= vocab - {word}
        else:
            assert sims == []


def test_results_do_not_depend_on_partitioning(spark, odd):
    from shelfscope.operators.catalogue import neighbour_mean_prices, related_lists
    from shelfscope.operators.quantiles import exact_quantiles
    from shelfscope.operators.reviews import reviewer_profiles

    reviews = tables.reviews(spark, odd)
    products = tables.products(spark, odd)

    def same(a, b):
        rows = lambda df: sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                                  for r in df.collect()), key=repr)
        assert rows(a) == rows(b)

    same(reviewer_profiles(reviews), reviewer_profiles(reviews.repartition(13)))
    same(exact_quantiles(products, [], "price", [0.1, 0.5, 0.9]),
         exact_quantiles(products.repartition(5, "asin"), [], "price", [0.1, 0.5, 0.9]))
    apart = products.repartition(7)
    same(neighbour_mean_prices(related_lists(products), products), neighbour_mean_prices(related_lists(apart), apart))


def test_category_pca_matches_numpy(spark):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    # Made-up categories with distinct shares, so every principal component is unique up to sign.
    counts = list(range(1, 19))
    rows = [(f"p{c}-{i}", f"cat{c:02d}") for c in counts for i in range(c)]
    df = spark.createDataFrame(rows, "asin string, category string")
    encoded = features.encode_categories(df)
    got = encoded.select(vector_to_array("categoryPCA").alias("v")).collect()
    mean = np.mean([r["v"] for r in got], axis=0)

    n = sum(counts)
    order = sorted(range(len(counts)), key=lambda i: (-counts[i], f"cat{counts[i]:02d}"))
    share = np.array([counts[i] / n for i in order])
    onehot_cov = (np.diag(share) - np.outer(share, share)) * n / (n - 1)
    values, vectors = np.linalg.eigh(onehot_cov)
    top = vectors[:, np.argsort(values)[::-1][:15]]
    assert np.allclose(np.abs(mean), np.abs(top.T @ share), atol=1e-9)


def test_upsert_equals_latest_per_pair(spark, odd):
    from shelfscope.plans import history

    merged = history.reviews_upsert(spark, odd)
    latest = history.latest_review_per_pair(spark, odd)
    assert merged.exceptAll(latest).count() == 0 and latest.exceptAll(merged).count() == 0
    again = history.reviews_upsert(spark, odd)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
