"""Review jobs over four made-up reviews with worked answers."""

from datetime import date, datetime, timedelta, timezone

import pytest

from shelfscope.plans import history, reviewers
from shelfscope.sources import tables

DAY = 86_400
START = 1_251_936_000  # 2009-09-03, midnight UTC


@pytest.fixture()
def folder(spark, scratch):
    def review(reviewer, asin, helpful, rating, time, written, arrived):
        at = datetime.fromtimestamp(0, timezone.utc) + timedelta(seconds=arrived)
        return (reviewer, asin, None, helpful, "some text", rating, None, time, written, at)

    rows = [
        review("A1", "p", "[2, 3]", 5.0, START, "09 3, 2009", START + 60),
        review("A1", "q", "n/a", 5.0, None, "unknown", START + 60),
        review("A2", "p", "[1, 1]", 1.0, START - 2 * DAY, "09 1, 2009", START + 60),
        review(None, "p", "[4, 10]", None, START - 40 * DAY, "2009-07-25", START + DAY),
    ]
    spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).write.parquet(f"{scratch}/reviews.parquet")
    return scratch


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_helpfulness_by_rating(spark, folder):
    want = [(5.0, 2, 2, 3, 2 / 3), (1.0, 1, 1, 1, 1.0), (None, 1, 4, 10, 0.4)]
    assert _rows(reviewers.helpfulness_by_rating(spark, folder)) == sorted(want, key=repr)


def test_yearly_review_activity(spark, folder):
    want = [(2009, 3, 2, 2, 3.0), (None, 1, 1, 1, 5.0)]
    assert _rows(reviewers.yearly_review_activity(spark, folder)) == sorted(want, key=repr)


def test_late_review_report(spark, folder):
    want = [(date(2009, 9, 3), 3, 2, 1, 0, 2.0 * DAY + 60), (date(2009, 9, 4), 1, 1, 1, 1, 41.0 * DAY)]
    assert _rows(reviewers.late_review_report(spark, folder)) == want


def test_top_reviewers_by_helpful(spark, folder):
    assert _rows(reviewers.top_reviewers_by_helpful(spark, folder)) == [(1, "A1", 2, 3, 2), (2, "A2", 1, 1, 1)]


def test_reviewer_cohorts(spark, folder):
    assert _rows(reviewers.reviewer_cohorts(spark, folder)) == [(2009, 2, 3.0, 1.5)]


def test_reviews_load(spark, folder):
    loaded = history.reviews_load(spark, folder)
    columns = ["reviewerID", "asin", "overall", "helpful_votes", "total_votes", "review_year"]
    want = [("A1", "p", 5.0, 2, 3, 2009), ("A1", "q", 5.0, None, None, None), ("A2", "p", 1.0, 1, 1, 2009)]
    assert _rows(loaded.select(*columns)) == want
