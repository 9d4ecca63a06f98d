"""Feature table, rating examples and current ratings over small made-up tables, with answers
worked out by hand."""

from datetime import datetime, timezone
from math import log

import pytest

from shelfscope.plans import catalogue, datasets
from shelfscope.sources import tables
from shelfscope.streaming import jobs

DAY = 86_400
ARRIVED = datetime(2014, 1, 1, tzinfo=timezone.utc)


def _review(reviewer, asin, rating, time, text="some text", helpful="[1, 2]", arrived=ARRIVED):
    return (reviewer, asin, None, helpful, text, rating, None, time, "01 1, 2014", arrived)


def _product(asin, price=None, title=None, categories=None, rank=None, related=None):
    return (asin, title, price, None, None, categories, rank, related, None)


def _write_reviews(spark, folder, rows, mode="append"):
    frame = spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).coalesce(1)
    frame.write.mode(mode).parquet(f"{folder}/reviews.parquet")


@pytest.fixture()
def folder(spark, scratch):
    products = [
        _product("p", 10.0, "Pen", "[['Office', 'Pens']]", "{'Office': 7}", "{'also_viewed': ['q', 'q', 'x']}"),
        _product("p", 20.0, "", None, None, None),
        _product("q", 3.0, None, "broken", None, "{'also_viewed': []}"),
        _product("r"),
    ]
    spark.createDataFrame(products, tables.PRODUCTS_SCHEMA).write.parquet(f"{scratch}/products.parquet")
    _write_reviews(spark, scratch, [
        _review("A", "p", 5.0, 10 * DAY),
        _review("A", "p", 5.0, 10 * DAY),
        _review("B", "p", 2.0, 10 * DAY + 5, None, "[0, 0]"),
        _review("A", "q", 1.0, 10 * DAY + 5, " two\twords ", None),
        _review("C", "p", 4.0, 12 * DAY),
        _review("C", "p", None, 13 * DAY),
        _review(None, "p", 1.0, 1),
        _review("C", "gone", float("nan"), 14 * DAY),
    ])
    return scratch


def _rows(df):
    return _sorted(df.collect())


def _sorted(rows):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows), key=repr)


def test_product_feature_table(spark, folder):
    mean = (10 + 20 + 3) / 3
    want = [
        ("p", 10.0, 3.4, 5, "Office", "Office", 7, 3.0, 3, 10.0, "Pen"),
        ("p", 20.0, 3.4, 5, None, None, None, 3.0, None, 20.0, "unknown"),
        ("q", 3.0, 1.0, 1, None, None, None, None, 0, 3.0, "unknown"),
        ("r", None, None, None, None, None, None, None, None, mean, "unknown"),
    ]
    features = datasets.product_feature_table(spark, folder)
    assert _rows(features) == _sorted(want)
    assert _rows(features.select("asin", "meanPriceAlsoViewed", "countAlsoViewed")) == _rows(
        catalogue.also_viewed_prices(spark, folder)
    )


def test_rating_examples_look_at_earlier_reviews_only(spark, folder):
    want = [
        ("A", "p", 10 * DAY, 5.0, None, None, log(3), 0.5, 15.0, 2014, 2),
        ("B", "p", 10 * DAY + 5, 2.0, 5.0, None, 0.0, None, 15.0, 2014, None),
        ("A", "q", 10 * DAY + 5, 1.0, None, 5.0, None, None, 3.0, 2014, 2),
        ("C", "p", 12 * DAY, 4.0, 3.5, None, log(3), 0.5, 15.0, 2014, 2),
    ]
    # The review without a reviewer is no example and counts in no mean.
    assert _rows(datasets.rating_examples_build(spark, folder)) == _sorted(want)
    _write_reviews(spark, folder, [_review("A", "p", 1.0, 20 * DAY)])
    again = _rows(datasets.rating_examples_build(spark, folder))
    assert len(again) == 5 and set(_sorted(want)) < set(again)


def test_current_ratings_follow_edits(spark, folder):
    assert _rows(jobs.current_product_ratings(spark, folder)) == [("gone", 1, 0, None), ("p", 3, 2, 3.5), ("q", 1, 1, 1.0)]
    # An edit, an older version that comes late, and a row delivered again.
    _write_reviews(spark, folder, [_review("C", "p", 2.0, 15 * DAY), _review("B", "p", 5.0, 9 * DAY), _review("A", "q", 1.0, 10 * DAY + 5)])
    want = [("gone", 1, 0, None), ("p", 3, 3, 3.0), ("q", 1, 1, 1.0)]
    assert _rows(jobs.current_product_ratings(spark, folder)) == want
    assert _rows(jobs.current_product_ratings(spark, folder)) == want
