"""Physical-plan properties the jobs rely on to scale: no pair-producing joins, pruned scans,
map-side partial aggregation before shuffles."""

import os

import pytest

from shelfscope.plans import catalogue, categories, quality, reviewers

JOBS = [
    reviewers.reviewer_profiles_job,
    reviewers.yearly_review_activity,
    quality.price_rating_correlation,
    quality.price_stats,
    quality.review_null_percent,
    catalogue.review_price_pairs,
    catalogue.has_dangling_reviews,
    catalogue.has_dangling_related,
    catalogue.related_in_degree,
    catalogue.also_viewed_prices,
    categories.category_rating_summary,
    categories.monthly_category_ratings,
    categories.category_price_rating_correlation,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pair_producing_join(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_profiles_prune_columns_and_aggregate_map_side(spark, data_dir):
    plan = _plan(reviewers.reviewer_profiles_job(spark, os.path.join(data_dir, "sf0.001")))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "reviewText" not in schema and "summary" not in schema
    assert "PushedFilters: [IsNotNull(reviewerID)]" in plan
    assert "partial_count" in plan and "partial_avg" in plan
