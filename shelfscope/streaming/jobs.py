"""Streaming jobs over the review table in a folder of tables.

Each job streams the review files (``reviews.parquet``) of the folder, keeps its table and
checkpoint under the shared folder (``spark.checkpoint.dir``) in a place fixed by the job and the
input, and returns its result table. Running a job again resumes from its checkpoint: files already read are not read
again, so the result stays the same until new review files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path
from shelfscope.streaming.reviews import (
    ingest_reviews,
    stream_current_ratings,
    stream_daily_product_ratings,
    stream_dangling_reviews,
    stream_hourly_ratings,
    stream_reviewer_profiles,
)

#: A stream's source must be a folder or a pattern; this one fits the table as one file and as a
#: folder of files.
REVIEW_FILES = "reviews.parque[t]"


def _places(spark: SparkSession, job: str, folder: str) -> tuple[str, str, str]:
    out = output_path(spark, job, folder)
    return f"{folder.rstrip('/')}/{REVIEW_FILES}", f"{out}/table", f"{out}/checkpoint"


def review_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream reviews into a review table holding each distinct row once."""
    source, table, checkpoint = _places(spark, "review_stream_ingest", folder)
    return ingest_reviews(spark, source, table, checkpoint)


def streaming_reviewer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer profiles kept current as reviews stream in."""
    source, table, checkpoint = _places(spark, "streaming_reviewer_profiles", folder)
    return stream_reviewer_profiles(spark, source, table, checkpoint)


def streaming_daily_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and review day, reviews and mean rating over the review stream."""
    source, table, checkpoint = _places(spark, "streaming_daily_product_ratings", folder)
    return stream_daily_product_ratings(spark, source, table, checkpoint)


def current_product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Product ratings that count the latest version of each reviewer's review, kept current as
    reviews stream in."""
    source, table, checkpoint = _places(spark, "current_product_ratings", folder)
    return stream_current_ratings(spark, source, table, checkpoint)


def streaming_dangling_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine streamed reviews whose product is missing from the catalogue."""
    source, table, checkpoint = _places(spark, "streaming_dangling_reviews", folder)
    return stream_dangling_reviews(
        spark, source, tables.products(spark, folder), table, checkpoint
    )


def watermarked_hourly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly review counts and mean rating, dropping rows older than a one-day watermark."""
    source, table, checkpoint = _places(spark, "watermarked_hourly_ratings", folder)
    return stream_hourly_ratings(spark, source, table, checkpoint)


# Reference SQL (DuckDB) for the daily ratings the stream maintains, used by the tests.
DAILY_PRODUCT_RATINGS_SQL = """
SELECT asin, CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS reviews, count(overall) AS rated, avg(overall) AS mean_rating
FROM reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
GROUP BY ALL
"""
