"""Declared schemas and readers for the catalogue and review tables.

Every reader takes the folder that holds the tables (``<folder>/<name>.parquet``) and applies a
declared schema, so that keys stay text and no reader infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEWS_SCHEMA = StructType(
    [
        StructField("reviewerID", StringType()),
        StructField("asin", StringType()),
        StructField("reviewerName", StringType()),
        StructField("helpful", StringType()),
        StructField("reviewText", StringType()),
        StructField("overall", DoubleType()),
        StructField("summary", StringType()),
        StructField("unixReviewTime", LongType()),
        StructField("reviewTime", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

PRODUCTS_SCHEMA = StructType(
    [
        StructField("asin", StringType()),
        StructField("title", StringType()),
        StructField("price", DoubleType()),
        StructField("imUrl", StringType()),
        StructField("brand", StringType()),
        StructField("categories", StringType()),
        StructField("salesRank", StringType()),
        StructField("related", StringType()),
        StructField("description", StringType()),
    ]
)

PRODUCT_PROCESSED_SCHEMA = StructType(
    [
        StructField("asin", StringType()),
        StructField("title", StringType()),
        StructField("category", StringType()),
    ]
)

PRODUCT_CRAWLS_SCHEMA = StructType(
    [
        StructField("asin", StringType()),
        StructField("crawled_at", TimestampType()),
        StructField("title", StringType()),
        StructField("price", DoubleType()),
        StructField("brand", StringType()),
    ]
)

RATING_EXAMPLES_SCHEMA = StructType(
    [
        StructField("example_id", LongType()),
        StructField("features", ArrayType(DoubleType())),
        StructField("overall", DoubleType()),
    ]
)

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_processed": PRODUCT_PROCESSED_SCHEMA,
    "product_crawls": PRODUCT_CRAWLS_SCHEMA,
    "rating_train": RATING_EXAMPLES_SCHEMA,
    "rating_test": RATING_EXAMPLES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; Catalyst prunes columns and pushes filters."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def product_processed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_processed")


def product_crawls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_crawls")


def rating_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_train")


def rating_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_test")
