"""Reviewer and review-activity jobs over the ``reviews`` table.

Every job is a function of ``(spark, folder)`` that reads the tables in ``folder`` and returns a
DataFrame; jobs that must write something write under the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import utc_date_of_micros
from shelfscope.operators.describe import describe
from shelfscope.operators.reviews import (
    PROFILE_COLUMNS,
    REVIEW_MEASURES_SQL,
    describe_sql,
    reviewer_profiles,
    with_review_measures,
)
from shelfscope.sources import tables
from shelfscope.sources.sinks import nested_summary, output_path, write_json, write_table


def reviewer_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reviewer with review count, mean rating, first review year and vote sums."""
    return reviewer_profiles(tables.reviews(spark, folder))


def summarize_reviewers(reviews: DataFrame, exact: bool = True) -> DataFrame:
    """Describe the five profile columns with eight statistics each, rounded to 2 decimals."""
    return describe(reviewer_profiles(reviews), PROFILE_COLUMNS, exact=exact)


def reviewer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every reviewer, describe the profile columns, and write the summary as JSON
    ``{column: {statistic: value}}``. Returns the statistics table."""
    out = output_path(spark, "reviewer_summary", folder)
    stats = write_table(summarize_reviewers(tables.reviews(spark, folder)), f"{out}/table")
    write_json(nested_summary(stats, "statistic", list(PROFILE_COLUMNS)), f"{out}/json")
    return stats.orderBy(
        F.array_position(
            F.array(*[F.lit(s) for s in ("count", "mean", "std", "min", "25%", "50%", "75%", "max")]),
            F.col("statistic"),
        )
    )


def reviewer_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The reviewer summary with sketch quartiles (rank error 0.0001) for very large inputs."""
    return summarize_reviewers(tables.reviews(spark, folder), exact=False)


REVIEW_MEASURES = ("overall", "helpful_votes", "total_votes", "review_year", "unixReviewTime")


def review_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics of rating, votes, review year and review time over all review rows."""
    r = with_review_measures(tables.reviews(spark, folder))
    return describe(r, REVIEW_MEASURES, exact=True)


def reviewer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers grouped by the year of their first review: how many, mean of their mean
    ratings and mean number of rows."""
    r = with_review_measures(tables.reviews(spark, folder).where(F.col("reviewerID").isNotNull()))
    per = r.groupBy("reviewerID").agg(
        F.min("review_year").alias("reviewing_since"),
        F.avg("overall").alias("avg_ratings"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.groupBy("reviewing_since").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.avg("avg_ratings").alias("mean_avg_ratings"),
        F.avg("rows").alias("mean_rows"),
    )


def top_reviewers_by_helpful(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` reviewers with the most helpful votes (ties by reviewerID)."""
    r = with_review_measures(tables.reviews(spark, folder).where(F.col("reviewerID").isNotNull()))
    per = r.groupBy("reviewerID").agg(
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
        F.count(F.lit(1)).alias("reviews"),
    ).where(F.col("helpful_votes").isNotNull())
    # The top-k is the feature; Spark keeps k rows per task before the final merge.
    top = per.orderBy(F.desc("helpful_votes"), F.asc("reviewerID")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("helpful_votes"), F.asc("reviewerID"))).cast("int").alias("rank"),
        "reviewerID",
        "helpful_votes",
        "total_votes",
        "reviews",
    )


def helpfulness_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per star rating: rows, helpful and total votes, and the helpful share of votes."""
    r = with_review_measures(tables.reviews(spark, folder))
    per = r.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )
    return per.withColumn(
        "helpful_share",
        F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes")),
    )


def yearly_review_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per review year: rows, distinct reviewers, rated rows and mean rating."""
    r = with_review_measures(tables.reviews(spark, folder))
    return r.groupBy(F.col("review_year").alias("year")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewerID").alias("reviewers"),
        F.count("overall").alias("rated"),
        F.avg("overall").alias("mean_rating"),
    )


def late_review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, rows with a review time, and rows later than one and thirty days."""
    r = tables.reviews(spark, folder)
    lag = F.unix_micros(F.col("ingested_at")) / F.lit(1e6) - F.col("unixReviewTime").cast("double")
    per = r.select(utc_date_of_micros(F.unix_micros(F.col("ingested_at"))).alias("day"), lag.alias("lag"))
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("lag").alias("timed_rows"),
        F.count_if(F.col("lag") > 86400).alias("late_rows"),
        F.count_if(F.col("lag") > 2592000).alias("very_late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.


REVIEW_DESCRIBE_SQL = describe_sql(
    "SELECT rating AS overall, helpful_n AS helpful_votes, total_n AS total_votes, "
    f"year_n AS review_year, unixReviewTime FROM ({REVIEW_MEASURES_SQL})",
    list(REVIEW_MEASURES),
)

REVIEWER_COHORTS_SQL = f"""
WITH m AS ({REVIEW_MEASURES_SQL}),
per AS (SELECT reviewerID, min(year_n) AS reviewing_since, avg(rating) AS avg_ratings,
          count(*) AS n FROM m WHERE reviewerID IS NOT NULL GROUP BY reviewerID)
SELECT reviewing_since, count(*) AS reviewers, avg(avg_ratings) AS mean_avg_ratings,
  avg(n) AS mean_rows
FROM per GROUP BY reviewing_since
"""

YEARLY_REVIEW_ACTIVITY_SQL = f"""
WITH m AS ({REVIEW_MEASURES_SQL})
SELECT year_n AS year, count(*) AS reviews, count(DISTINCT reviewerID) AS reviewers,
  count(rating) AS rated, avg(rating) AS mean_rating
FROM m GROUP BY year_n
"""

HELPFULNESS_BY_RATING_SQL = f"""
WITH m AS ({REVIEW_MEASURES_SQL}),
per AS (SELECT rating AS overall, count(*) AS reviews, CAST(sum(helpful_n) AS BIGINT) AS h,
          CAST(sum(total_n) AS BIGINT) AS t FROM m GROUP BY rating)
SELECT overall, reviews, h AS helpful_votes, t AS total_votes,
  CASE WHEN t <> 0 THEN h / t END AS helpful_share
FROM per
"""

TOP_REVIEWERS_BY_HELPFUL_SQL = f"""
WITH m AS ({REVIEW_MEASURES_SQL}),
per AS (SELECT reviewerID, CAST(sum(helpful_n) AS BIGINT) AS helpful_votes,
          CAST(sum(total_n) AS BIGINT) AS total_votes, count(*) AS reviews
        FROM m WHERE reviewerID IS NOT NULL GROUP BY reviewerID),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY helpful_votes DESC, reviewerID) AS INTEGER) AS rank, *
           FROM per WHERE helpful_votes IS NOT NULL)
SELECT rank, reviewerID, helpful_votes, total_votes, reviews FROM ranked WHERE rank <= 100
"""

LATE_REVIEW_REPORT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
             epoch_us(ingested_at) / 1e6 - CAST(unixReviewTime AS DOUBLE) AS lag FROM reviews)
SELECT day, count(*) AS rows, count(lag) AS timed_rows,
  count(*) FILTER (WHERE lag > 86400) AS late_rows,
  count(*) FILTER (WHERE lag > 2592000) AS very_late_rows,
  max(lag) AS max_lag_seconds
FROM r GROUP BY day
"""


def word_count(text):
    """Words in a whole text: maximal runs of characters other than ASCII white space; NULL for
    NULL text."""
    return F.size(F.regexp_extract_all(text, F.lit(r"[^ \t\n\x0B\f\r]+"), F.lit(0)))


def review_length_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per star rating (NULL its own row): reviews, and the mean and largest word counts of the
    whole review text and of the summary over rows where each is present."""
    r = tables.reviews(spark, folder).select(
        F.when(~F.isnan("overall"), F.col("overall")).alias("overall"),
        F.when(F.col("reviewText").isNotNull(), word_count(F.col("reviewText"))).alias("_t"),
        F.when(F.col("summary").isNotNull(), word_count(F.col("summary"))).alias("_s"),
    )
    return r.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("_t").alias("mean_text_words"),
        F.max("_t").cast("long").alias("max_text_words"),
        F.avg("_s").alias("mean_summary_words"),
    )


REVIEW_LENGTH_BY_RATING_SQL = """
SELECT CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall, count(*) AS reviews,
  avg(len(regexp_extract_all(reviewText, '[^ \\t\\n\\x0B\\f\\r]+'))) AS mean_text_words,
  CAST(max(len(regexp_extract_all(reviewText, '[^ \\t\\n\\x0B\\f\\r]+'))) AS BIGINT) AS max_text_words,
  avg(len(regexp_extract_all(summary, '[^ \\t\\n\\x0B\\f\\r]+'))) AS mean_summary_words
FROM reviews GROUP BY 1
"""
