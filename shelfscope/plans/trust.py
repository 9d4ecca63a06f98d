"""Signs of bought or copied reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import utc_date_of_seconds
from shelfscope.sources import tables


def trust_signals(reviews: DataFrame) -> DataFrame:
    """Per asin: reviews, copied_texts, single_product_reviewers, busiest_day and its reviews.

    Rows that repeat another in every column count once. A text is copied if reviewers of
    different names gave it, of whatever products. Texts and whole rows are compared by their
    SHA-256 digests, so that no text is shuffled.
    """
    # JSON has milliseconds, so times are compared as microseconds.
    exact = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in reviews.dtypes]
    whole = F.to_json(F.struct(*exact), {"ignoreNullFields": "false"})
    rows = (
        reviews.where(F.col("asin").isNotNull())
        .select(
            "asin",
            "reviewerID",
            F.when(F.col("reviewText") != "", F.unhex(F.sha2("reviewText", 256))).alias("text"),
            utc_date_of_seconds(F.col("unixReviewTime")).alias("day"),
            F.unhex(F.sha2(whole, 256)).alias("row"),
        )
        .distinct()
    )
    named = rows.where(F.col("reviewerID").isNotNull())
    copied = (
        named.where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min("reviewerID").alias("one"), F.max("reviewerID").alias("other"))
        .where("one != other")
        .select("text")
    )
    copies = named.join(copied, "text", "left_semi").groupBy("asin").agg(F.count(F.lit(1)).alias("copied_texts"))
    single = (
        named.groupBy("reviewerID")
        .agg(F.min("asin").alias("asin"), F.max("asin").alias("other"))
        .where("asin = other")
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("single_product_reviewers"))
    )
    days = rows.groupBy("asin", "day").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.max(F.when(F.col("day").isNotNull(), F.struct("n", (-F.unix_date("day")).alias("before"))))
    products = days.groupBy("asin").agg(F.sum("n").cast("long").alias("reviews"), busiest.alias("top"))
    return products.join(copies, "asin", "left").join(single, "asin", "left").select(
        "asin",
        "reviews",
        F.coalesce("copied_texts", F.lit(0)).cast("long").alias("copied_texts"),
        F.coalesce("single_product_reviewers", F.lit(0)).cast("long").alias("single_product_reviewers"),
        F.date_from_unix_date(-F.col("top.before")).alias("busiest_day"),
        F.col("top.n").alias("busiest_day_reviews"),
    )


def review_trust_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, signs of bought or copied reviews."""
    return trust_signals(tables.reviews(spark, folder))
