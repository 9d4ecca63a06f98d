"""Trust signals and price gaps over small made-up tables with worked answers."""

from datetime import date, datetime

from shelfscope.plans.catalogue import price_gaps
from shelfscope.plans.trust import trust_signals
from shelfscope.sources import tables

DAY = 86_400


def test_trust_signals(spark):
    def review(reviewer, asin, text, day):
        seconds = None if day is None else day * DAY + 5
        return (reviewer, asin, None, None, text, 5.0, None, seconds, None, datetime(2016, 1, 1))

    rows = [
        review("r1", "a", "great", 10), review("r1", "a", "great", 10),  # delivered twice
        review("r2", "a", "great", 11), review("r2", "b", "fine", 11), review("r3", "a", "fine ", 10),
        review(None, "a", "fine", 11), review("r4", "b", "", 3), review("r5", "b", "", 3),
        review("r6", "c", None, None), review("r7", None, "fine", 1),
    ]
    got = {r["asin"]: tuple(r)[1:] for r in trust_signals(spark.createDataFrame(rows, tables.REVIEWS_SCHEMA)).collect()}
    assert got == {
        "a": (4, 2, 2, date(1970, 1, 11), 2),
        "b": (3, 0, 2, date(1970, 1, 4), 2),
        "c": (1, 0, 1, None, None),
    }


def test_reviews_that_differ_by_a_microsecond_are_no_repeats(spark):
    rows = [("r", "a", None, None, "x", 5.0, None, DAY, None, datetime(2016, 1, 1, 0, 0, 0, n)) for n in (1, 2, 2)]
    found = trust_signals(spark.createDataFrame(rows, tables.REVIEWS_SCHEMA)).head()
    assert (found["reviews"], found["busiest_day_reviews"]) == (2, 2)


def test_price_gaps(spark):
    def product(asin, price, related):
        return (asin, None, price, None, None, None, None, related, None)

    rows = [
        product("a", 10.0, "{'also_viewed': ['b', 'b', 'c'], 'bought_together': []}"),
        product("b", 4.0, "{'also_viewed': ['a']}"),
        product("c", 1.0, None), product("d", None, "{'also_viewed': ['a']}"), product("e", 1.0, "{'also_viewed': ['a'"),
    ]
    products = spark.createDataFrame(rows, tables.PRODUCTS_SCHEMA)
    got = {r["relation"]: (r["compared"], r["mean_gap"]) for r in price_gaps(products).collect()}
    assert got == {"also_viewed": (2, ((10 - 3) + (4 - 10)) / 2), "bought_together": (0, None)}
