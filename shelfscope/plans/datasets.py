"""Tables that models learn from: product features and examples for rating prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.literals import decode_related
from shelfscope.functions.text import clean_double, first_year, helpful_votes, total_votes
from shelfscope.operators.catalogue import (
    neighbour_mean_prices,
    priced_products,
    with_best_sales_rank,
    with_top_category,
)
from shelfscope.operators.summaries import rating_partials
from shelfscope.sources import tables
from shelfscope.sources.sinks import ensure_checkpoint_dir, output_path, write_table

DAY_SECONDS = 86_400


def product_features(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per products row: price, ratings, categories, sales rank, also-viewed products, and
    price and title with their gaps filled. What a product doesn't have stays NULL."""
    ensure_checkpoint_dir(products.sparkSession)
    viewed = F.try_element_at(decode_related(F.col("related")), F.lit("also_viewed"))
    rows = (
        with_best_sales_rank(with_top_category(products))
        .select(
            "asin", "price", "title", "category", "bestSalesCategory", "bestSalesRank",
            F.lit("also_viewed").alias("relation"), viewed.alias("ids"),
        )
        .checkpoint()  # the nested columns are decoded once
    )
    ratings = rating_partials(reviews.select("asin", clean_double(F.col("overall")).alias("overall")))
    price = clean_double(F.col("price"))
    return (
        rows.join(ratings.select("asin", "rating_mean", "rated"), "asin", "left")
        .join(neighbour_mean_prices(rows, rows).drop("relation"), "asin", "left")
        .select(
            "asin",
            "price",
            F.col("rating_mean").alias("meanRating"),
            F.col("rated").alias("countRating"),
            "category",
            "bestSalesCategory",
            "bestSalesRank",
            F.col("meanPrice").alias("meanPriceAlsoViewed"),
            F.when(F.col("ids").isNotNull(), F.size("ids")).cast("int").alias("countAlsoViewed"),
            F.coalesce(price, rows.agg(F.avg(price)).scalar()).alias("meanImputedPrice"),
            F.coalesce(F.nullif("title", F.lit("")), F.lit("unknown")).alias("unknownImputedTitle"),
        )
    )


def product_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide feature table of the catalogue, and beside it the cleaned products (asin,
    title, category) that the title and category jobs read. Returns the feature table."""
    out = output_path(spark, "product_feature_table", folder)
    features = write_table(
        product_features(tables.reviews(spark, folder), tables.products(spark, folder)), f"{out}/features"
    )
    cleaned = features.select(
        "asin",
        F.col("unknownImputedTitle").alias("title"),
        F.coalesce("category", F.lit("unknown")).alias("category"),
    )
    write_table(cleaned, f"{out}/product_processed.parquet")
    return features


def earlier_means(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """For each ``key`` and review time, the mean rating of the key's reviews before that time.

    Ratings are summed by time, then by day. A running sum over a key's days and one over the
    times of a day replace one over all its reviews, so no task sorts a popular product's rows.
    """
    times = reviews.groupBy(key, "unixReviewTime").agg(F.sum("overall").alias("total"), F.count("overall").alias("n"))
    times = times.withColumn("day", F.floor(F.col("unixReviewTime") / DAY_SECONDS))

    def before(column: str, *groups: str, order: str) -> Column:
        earlier = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    days = times.groupBy(key, "day").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).select(
        key, "day",
        before("total", key, order="day").alias("day_total"),
        before("n", key, order="day").alias("day_n"),
    )
    total = F.col("day_total") + before("total", key, "day", order="unixReviewTime")
    n = F.col("day_n") + before("n", key, "day", order="unixReviewTime")
    return times.join(days, [key, "day"]).select(key, "unixReviewTime", F.try_divide(total, n).alias(name))


def rating_examples(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One example per distinct rated review with a reviewer, a product and a time.

    The averages of its product and its reviewer look at earlier reviews only, so later reviews
    change no example.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    texts = ["reviewerName", "helpful", "reviewText", "summary", "reviewTime"]
    rated = reviews.withColumn("overall", clean_double(F.col("overall"))).dropna(
        subset=["reviewerID", "asin", "overall", "unixReviewTime"]
    )
    total = total_votes(F.col("helpful"))
    # Repeats are found by a digest of the texts, which are not shuffled themselves.
    examples = (
        rated.select(
            "reviewerID", "asin", "unixReviewTime", "overall", "ingested_at",
            F.sha2(F.to_json(F.struct(*texts)), 256).alias("texts"),
            F.ln(total + 1).alias("log_votes"),
            F.try_divide(helpful_votes(F.col("helpful")), total).alias("helpful_share"),
            first_year(F.col("reviewTime")).alias("review_year"),
            F.regexp_count("reviewText", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("text_words"),
        )
        .dropDuplicates(["reviewerID", "asin", "unixReviewTime", "overall", "ingested_at", "texts"])
        .checkpoint()
    )
    prices = priced_products(products).select("asin", (F.col("price_sum") / F.col("priced")).alias("price"))
    by_product = earlier_means(examples, "asin", "product_mean").join(prices, "asin", "left")
    by_reviewer = earlier_means(examples, "reviewerID", "reviewer_mean")
    return (
        examples.join(by_product, ["asin", "unixReviewTime"])
        .join(by_reviewer, ["reviewerID", "unixReviewTime"])
        .select(
            "reviewerID", "asin", "unixReviewTime", "overall", "product_mean", "reviewer_mean", "log_votes",
            "helpful_share", "price", "review_year", "text_words",
        )
    )


def rating_examples_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the examples for rating prediction."""
    out = output_path(spark, "rating_examples_build", folder)
    return write_table(rating_examples(tables.reviews(spark, folder), tables.products(spark, folder)), f"{out}/table")
