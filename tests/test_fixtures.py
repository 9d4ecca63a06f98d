"""Five-row catalogue and review tables with answers worked out by hand."""

import os
from datetime import datetime

import pytest

from shelfscope.plans import catalogue, quality, reviewers
from shelfscope.sources import tables

# Made-up rows: nested columns as the export writes them (Python literal text).
PRODUCTS = [
    ("001", "Red Pen", 10.0, "[['Office', 'Pens']]", "{'Office': 9, 'Art': 1}",
     "{'also_viewed': ['002', '002', '003', '999']}"),
    ("002", "", 20.0, "[['Office']]", "{}", "{'also_viewed': []}"),
    ("003", None, 50.0, "[['']]", None, "{'also_bought': ['998']}"),
    ("004", "unknown", None, "[[]]", "{'Toys': 3}", None),
    ("005", " Blue  Cup", 0.0, '[["Kid\'s"]]', "{'Toys': 6}", "{'also_viewed': ['004']}"),
]
REVIEWS = [
    ("U1", "001", 5.0, "[2, 3]", "09 13, 2009"),
    ("U1", "001", 3.0, "[10, 12]", "01 2, 2007"),
    ("U2", "002", 2.0, "[0, 0]", "05 5, 2014"),
    ("U2", "003", None, "[1, 1]", "06 6, 2013"),
    ("U3", "999", 4.0, "[0, 4]", "07 7, 2012"),
]


@pytest.fixture(scope="module")
def folder(spark):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    products = [(a, t, p, "img", "brand", c, s, r, "d") for a, t, p, c, s, r in PRODUCTS]
    spark.createDataFrame(products, tables.PRODUCTS_SCHEMA).write.parquet(
        os.path.join(out, "products.parquet")
    )
    arrived = datetime(2015, 1, 1)
    reviews = [(u, a, "name", h, "text", o, "sum", 0, t, arrived) for u, a, o, h, t in REVIEWS]
    spark.createDataFrame(reviews, tables.REVIEWS_SCHEMA).write.parquet(
        os.path.join(out, "reviews.parquet")
    )
    return out


def test_reviewer_profiles(spark, folder):
    got = {r[0]: tuple(r[1:]) for r in reviewers.reviewer_profiles_job(spark, folder).collect()}
    assert got == {"U1": (2, 4.0, 2007, 12, 15), "U2": (2, 2.0, 2013, 1, 1), "U3": (1, 4.0, 2012, 0, 4)}


def test_null_percent(spark, folder):
    reviews = {r[0]: r[1] for r in quality.review_null_percent(spark, folder).collect()}
    assert reviews["overall"] == 20.0
    assert all(reviews[c] == 0.0 for c in ["reviewerID", "asin", "helpful", "reviewTime"])
    products = {r[0]: r[1] for r in quality.product_null_percent(spark, folder).collect()}
    # '' counts as missing, as the CSV reader's missing words do; 'unknown' does not.
    assert products["title"] == 40.0
    assert products["price"] == products["salesRank"] == products["related"] == 20.0
    assert products["asin"] == products["categories"] == 0.0


def test_correlation_and_price_stats(spark, folder):
    corr = quality.price_rating_correlation(spark, folder).first()
    assert (corr["correlation"], corr["n_pairs"]) == (-0.76, 3)
    stats = quality.price_stats(spark, folder).first().asDict()
    assert stats == {"mean": 20.0, "std": 21.6, "median": 15.0, "min": 0.0, "max": 50.0}


def test_top_categories_and_dangling(spark, folder):
    assert [tuple(r) for r in quality.top_category_counts(spark, folder).collect()] == [
        ("Office", 2), ("Kid's", 1)
    ]
    assert tuple(catalogue.has_dangling_reviews(spark, folder).first()) == (1, 1)
    assert tuple(catalogue.has_dangling_related(spark, folder).first()) == (1, 2, 0)


def test_product_ratings(spark, folder):
    got = {r[0]: (r[1], r[2]) for r in catalogue.product_rating_stats(spark, folder).collect()}
    assert got == {"001": (4.0, 2), "002": (2.0, 1), "003": (None, 0),
                   "004": (None, None), "005": (None, None)}


def test_category_rank_summary(spark, folder):
    r = catalogue.category_rank_summary(spark, folder).first()
    assert r["count_total"] == 5
    assert r["mean_bestSalesRank"] == pytest.approx(6.0)
    assert r["variance_bestSalesRank"] == pytest.approx(9.0)
    assert (r["numNulls_category"], r["countDistinct_category"]) == (2, 2)
    assert (r["numNulls_bestSalesCategory"], r["countDistinct_bestSalesCategory"]) == (2, 2)


def test_also_viewed(spark, folder):
    got = {r[0]: (r[1], r[2]) for r in catalogue.also_viewed_prices(spark, folder).collect()}
    assert got == {"001": (30.0, 4), "002": (None, 0), "003": (None, None),
                   "004": (None, None), "005": (None, 1)}


def test_imputation(spark, folder):
    rows = {r["asin"]: r for r in catalogue.imputed_rows(tables.products(spark, folder)).collect()}
    assert rows["004"]["meanImputedPrice"] == 20.0
    assert rows["004"]["medianImputedPrice"] == 10.0
    assert [a for a, r in sorted(rows.items()) if r["titleImputed"]] == ["002", "003"]
    summary = catalogue.imputation_summary(spark, folder).first()
    assert summary["numUnknowns_unknownImputedTitle"] == 2
    assert summary["mean_meanImputedPrice"] == pytest.approx(20.0)


def _json_docs(path):
    import json

    docs = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name)) as fh:
                docs += [json.loads(line) for line in fh if line.strip()]
    return docs


def test_data_quality_report_json(spark, folder):
    from shelfscope.sources.sinks import output_path

    row = quality.data_quality_report(spark, folder).first()
    assert (row["has_dangling_reviews"], row["has_dangling_related"]) == (1, 1)
    assert row["price_stats"]["median"] == 15.0
    (doc,) = _json_docs(output_path(spark, "data_quality_report", folder) + "/json")
    assert sorted(doc) == [f"q{i}" for i in range(1, 8)]
    assert doc["q3"] == -0.76 and doc["q6"] == 1 and doc["q7"] == 1
    assert doc["q5"] == {"Office": 2, "Kid's": 1}
    assert doc["q2"]["title"] == 40.0


def test_reviewer_summary_json(spark, folder):
    from shelfscope.sources.sinks import output_path

    table = {r["statistic"]: r for r in reviewers.reviewer_summary(spark, folder).collect()}
    assert table["count"]["number_products_rated"] == 3.0
    assert table["50%"]["reviewing_since"] == 2012.0
    (doc,) = _json_docs(output_path(spark, "reviewer_summary", folder) + "/json")
    assert doc["total_votes"]["max"] == 15.0 and doc["avg_ratings"]["min"] == 2.0
    assert set(doc["helpful_votes"]) == {"count", "mean", "std", "min", "25%", "50%", "75%", "max"}
