"""Per-review measures and per-reviewer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import (
    clean_double,
    first_year,
    helpful_votes,
    total_votes,
    unix_seconds_to_timestamp,
)


def with_review_measures(reviews: DataFrame) -> DataFrame:
    """Add ``helpful_votes``, ``total_votes`` and ``review_year`` parsed from the text fields,
    and turn a NaN rating into NULL."""
    return reviews.withColumns(
        {
            "overall": clean_double(F.col("overall")),
            "helpful_votes": helpful_votes(F.col("helpful")),
            "total_votes": total_votes(F.col("helpful")),
            "review_year": first_year(F.col("reviewTime")),
        }
    )


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """The typed review table: keys unchanged, vote counts, year and review timestamp."""
    r = with_review_measures(reviews)
    return r.select(
        "reviewerID",
        "asin",
        "overall",
        "helpful_votes",
        "total_votes",
        "review_year",
        unix_seconds_to_timestamp(F.col("unixReviewTime")).alias("review_time"),
        "ingested_at",
    )


def usable(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())


def unusable(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("reviewerID").isNull() | F.col("asin").isNull())


PROFILE_COLUMNS = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: rows with a product key (not distinct), mean rating, first review
    year and vote sums. Algebraic aggregates combine map-side, so a reviewer with a large share
    of all rows costs one partial row per task, not a hot reducer."""
    r = with_review_measures(reviews.where(F.col("reviewerID").isNotNull()))
    return r.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("review_year").alias("reviewing_since"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def reviewer_partials(reviews: DataFrame) -> DataFrame:
    """Mergeable per-reviewer parts of a profile for one slice of the reviews: rows with a
    product key, rating sum and count, first year and vote sums. Profiles of the union of
    slices are ``reviewer_profiles_from_partials`` of the union of their partials."""
    r = with_review_measures(reviews.where(F.col("reviewerID").isNotNull()))
    return r.groupBy("reviewerID").agg(
        F.count("asin").alias("products"),
        F.sum("overall").alias("rating_sum"),
        F.count("overall").alias("rated"),
        F.min("review_year").alias("reviewing_since"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def merge_reviewer_partials(partials: DataFrame) -> DataFrame:
    """Combine partial profiles into one partial row per reviewer (same columns)."""
    return partials.groupBy("reviewerID").agg(
        F.sum("products").cast("long").alias("products"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rated").cast("long").alias("rated"),
        F.min("reviewing_since").cast("int").alias("reviewing_since"),
        F.sum("helpful_votes").cast("long").alias("helpful_votes"),
        F.sum("total_votes").cast("long").alias("total_votes"),
    )


def reviewer_profiles_from_partials(partials: DataFrame) -> DataFrame:
    """Merge partial profiles into one profile per reviewer."""
    return partials.groupBy("reviewerID").agg(
        F.sum("products").cast("long").alias("number_products_rated"),
        (F.sum("rating_sum") / F.sum("rated")).alias("avg_ratings"),
        F.min("reviewing_since").cast("int").alias("reviewing_since"),
        F.sum("helpful_votes").cast("long").alias("helpful_votes"),
        F.sum("total_votes").cast("long").alias("total_votes"),
    )


# Reference SQL (DuckDB) for the per-review measures above, used by tests as an independent
# statement of what the jobs compute: the review rows with their parsed vote counts and year.
REVIEW_MEASURES_SQL = """
SELECT *,
  CASE WHEN isnan(overall) THEN NULL ELSE overall END AS rating,
  TRY_CAST(regexp_extract(helpful, '[0-9]+') AS BIGINT) AS helpful_n,
  TRY_CAST(list_last(regexp_extract_all(helpful, '[0-9]+')) AS BIGINT) AS total_n,
  TRY_CAST(regexp_extract(reviewTime, '[0-9]{4}') AS INTEGER) AS year_n
FROM reviews
"""

REVIEWER_PROFILES_SQL = f"""
WITH m AS ({REVIEW_MEASURES_SQL})
SELECT reviewerID,
  count(asin) AS number_products_rated,
  avg(rating) AS avg_ratings,
  min(year_n) AS reviewing_since,
  CAST(sum(helpful_n) AS BIGINT) AS helpful_votes,
  CAST(sum(total_n) AS BIGINT) AS total_votes
FROM m WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""


def describe_sql(source_sql: str, measures: list[str]) -> str:
    """DuckDB SQL for the eight-statistic table of ``measures`` over ``source_sql``, rounded
    half to even to 2 decimals, with interpolated quartiles."""
    unions = " UNION ALL ".join(
        f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM src" for m in measures
    )
    names = ", ".join(f"('{m}')" for m in measures)
    pivots = ",\n  ".join(
        f"round_even(max(val) FILTER (WHERE measure = '{m}') * 100, 0) / 100 AS {m}" for m in measures
    )
    return f"""
WITH src AS ({source_sql}),
long AS ({unions}),
measures(measure) AS (VALUES {names}),
s AS (
  SELECT measures.measure,
    CAST(count(v) AS DOUBLE) AS c, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
    max(v) AS mx
  FROM measures LEFT JOIN long ON long.measure = measures.measure AND long.v IS NOT NULL
    AND NOT isnan(long.v)
  GROUP BY measures.measure),
cells AS (
  SELECT measure,
    unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
    unnest([c, mean, std, mn, q1, q2, q3, mx]) AS val
  FROM s)
SELECT statistic,
  {pivots}
FROM cells GROUP BY statistic
"""


REVIEWER_SUMMARY_SQL = describe_sql(
    REVIEWER_PROFILES_SQL, list(PROFILE_COLUMNS)
)
