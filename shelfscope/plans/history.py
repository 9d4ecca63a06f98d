"""Loading, deduplicating and versioning review and product records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.history import (
    exact_copies,
    latest_reviews,
    merge_latest,
    one_per_key,
)
from shelfscope.operators.reviews import typed_reviews, unusable, usable
from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path, write_json, write_table


def load_reviews(spark: SparkSession, reviews: DataFrame, out: str) -> DataFrame:
    """Write the typed review table and the quarantine of rows lacking reviewerID or asin, and
    a report of rows in, out and quarantined. Returns the typed table as written."""
    typed = write_table(typed_reviews(usable(reviews)), f"{out}/reviews")
    quarantined = write_table(unusable(reviews), f"{out}/quarantine")
    report = spark.range(1).select(
        F.lit(reviews.count()).alias("rows_in"),
        F.lit(typed.count()).alias("rows_out"),
        F.lit(quarantined.count()).alias("rows_quarantined"),
    )
    write_json(report, f"{out}/report")
    return typed


def reviews_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review table with vote counts, year and review time; unusable rows quarantined."""
    out = output_path(spark, "reviews_load", folder)
    return load_reviews(spark, tables.reviews(spark, folder), out)


def duplicate_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Review records delivered more than once, with the number of copies."""
    return exact_copies(tables.reviews(spark, folder))


def latest_review_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each reviewer's review of each product."""
    return latest_reviews(tables.reviews(spark, folder))


def reviews_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the reviews into a table keyed by (reviewerID, asin), newer versions replacing
    older ones; rows lacking a key go to a quarantine table. A rerun adds what is new and changes
    nothing else."""
    out = output_path(spark, "reviews_upsert", folder)
    reviews = tables.reviews(spark, folder)
    write_table(unusable(reviews), f"{out}/quarantine")
    return merge_latest(spark, f"{out}/table", usable(reviews))


def product_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product key from a catalogue with repeated and re-crawled rows, written as a
    keyed table."""
    out = output_path(spark, "product_latest_snapshot", folder)
    return write_table(one_per_key(tables.products(spark, folder), "asin"), f"{out}/table")


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests. Timestamps are
# given as UTC without a zone, as Spark returns them.
REVIEW_COLUMNS_SQL = (
    "reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, "
    "reviewTime, timezone('UTC', ingested_at) AS ingested_at"
)

DUPLICATE_REVIEW_ROWS_SQL = f"""
SELECT {REVIEW_COLUMNS_SQL}, count(*) AS copies FROM reviews GROUP BY ALL HAVING count(*) >= 2
"""

DISTINCT_REVIEWS_SQL = f"""
SELECT DISTINCT {REVIEW_COLUMNS_SQL} FROM reviews
"""

REVIEWS_LOAD_SQL = """
SELECT reviewerID, asin,
  CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
  TRY_CAST(regexp_extract(helpful, '[0-9]+') AS BIGINT) AS helpful_votes,
  TRY_CAST(list_last(regexp_extract_all(helpful, '[0-9]+')) AS BIGINT) AS total_votes,
  TRY_CAST(regexp_extract(reviewTime, '[0-9]{4}') AS INTEGER) AS review_year,
  timezone('UTC', to_timestamp(unixReviewTime)) AS review_time,
  timezone('UTC', ingested_at) AS ingested_at
FROM reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
"""
