"""Per-product and per-category views that combine reviews with the catalogue.

A product's category is the least non-NULL top category among its catalogue rows. Reviews are
always reduced per product key (or per product key and month) before they meet the catalogue,
so the joins see one row per key on both sides and hot products cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.functions.literals import DECODED_PRODUCTS_SQL
from shelfscope.functions.text import clean_double, utc_date_of_seconds
from shelfscope.operators.catalogue import product_categories, with_top_category
from shelfscope.operators.joins import distinct_keys
from shelfscope.operators.quantiles import exact_quantiles
from shelfscope.operators.reviews import REVIEW_MEASURES_SQL, with_review_measures
from shelfscope.operators.summaries import weighted_pearson
from shelfscope.plans.quality import price_rating_pairs
from shelfscope.sources import tables
from shelfscope.sources.sinks import ensure_checkpoint_dir


def product_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct catalogue asin: category, review and rating counts, mean rating, vote sums
    and first and last review year."""
    reviews = with_review_measures(tables.reviews(spark, folder))
    per = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.avg("overall").alias("mean_rating"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
        F.min("review_year").alias("first_year"),
        F.max("review_year").alias("last_year"),
    )
    cats = product_categories(tables.products(spark, folder))
    return cats.join(per, "asin", "left").select(
        "asin",
        "category",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("rated", F.lit(0)).cast("long").alias("rated"),
        "mean_rating",
        "helpful_votes",
        "total_votes",
        "first_year",
        "last_year",
    )


def category_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level category (NULL included): products, matched reviews, rated reviews and
    mean rating. Dangling reviews are left out."""
    reviews = tables.reviews(spark, folder).select("asin", clean_double(F.col("overall")).alias("overall"))
    per = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.sum("overall").alias("rating_sum"),
    )
    cats = product_categories(tables.products(spark, folder))
    joined = cats.join(per, "asin", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum("rated"), F.lit(0)).cast("long").alias("rated"),
        (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
    )


def monthly_category_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level category and UTC calendar month of review: reviews, rated reviews and mean
    rating, over reviews of catalogue products with a category."""
    reviews = tables.reviews(spark, folder)
    month = F.trunc(utc_date_of_seconds(F.col("unixReviewTime")), "month")
    per = (
        reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
        .select("asin", month.alias("month"), clean_double(F.col("overall")).alias("overall"))
        .groupBy("asin", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("overall").alias("rated"),
            F.sum("overall").alias("rating_sum"),
        )
    )
    cats = product_categories(tables.products(spark, folder)).where(F.col("category").isNotNull())
    return (
        per.join(cats, "asin")
        .groupBy("category", "month")
        .agg(
            F.sum("reviews").cast("long").alias("reviews"),
            F.sum("rated").cast("long").alias("rated"),
            (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
        )
    )


def top_products_by_reviews(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most reviewed product keys with count, mean rating and catalogue membership."""
    reviews = tables.reviews(spark, folder).select("asin", clean_double(F.col("overall")).alias("overall"))
    per = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("mean_rating")
    )
    order = [F.desc("reviews"), F.asc("asin")]
    top = per.orderBy(*order).limit(k)
    # The top list has at most k rows, so it is safe to broadcast against the catalogue keys.
    found = (
        distinct_keys(tables.products(spark, folder), "asin")
        .join(F.broadcast(top.select("asin")), "asin", "left_semi")
        .withColumn("in_catalogue", F.lit(True))
    )
    return top.join(found, "asin", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "asin",
        "reviews",
        "mean_rating",
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
    )


def category_price_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per top category: pairs of (products row price, review rating) and their Pearson r."""
    products = with_top_category(tables.products(spark, folder)).where(
        F.col("category").isNotNull()
    )
    pairs = price_rating_pairs(tables.reviews(spark, folder), products, ["category"])
    return weighted_pearson(pairs, ["category"])


def category_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per top category: rows, priced rows, and mean, std, exact median, min and max price."""
    ensure_checkpoint_dir(spark)
    rows = (
        with_top_category(tables.products(spark, folder).select("categories", "price"))
        .where(F.col("category").isNotNull())
        .select("category", clean_double(F.col("price")).alias("price"))
        .checkpoint()  # categories are decoded once, not in every pass over the prices
    )
    moments = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price").alias("priced"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    medians = exact_quantiles(rows, ["category"], "price", [0.5]).select(
        "category", F.col("quantile").alias("median")
    )
    return moments.join(medians, "category", "left").select(
        "category", "rows", "priced", "mean", "std", "median", "min", "max"
    )


def category_reviewer_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: matched review rows (exact) and an estimate of distinct reviewers.

    Reviewers are summarised per product as mergeable HyperLogLog sketches, which are unioned per
    category; the estimate's relative error is about 1.6 % at the sketch size used.
    """
    reviews = tables.reviews(spark, folder)
    per = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_agg(F.col("reviewerID"), 12).alias("sketch"),
    )
    cats = product_categories(tables.products(spark, folder)).where(F.col("category").isNotNull())
    return (
        per.join(cats, "asin")
        .groupBy("category")
        .agg(
            F.sum("reviews").cast("long").alias("reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers_approx"),
        )
    )


# Reference SQL (DuckDB) stating what the top-products job returns, used by the tests.
TOP_PRODUCTS_BY_REVIEWS_SQL = """
WITH per AS (
  SELECT asin, count(*) AS reviews,
    avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS mean_rating
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY reviews DESC, asin) AS INTEGER) AS rank, * FROM per)
SELECT rank, asin, reviews, mean_rating,
  EXISTS (SELECT 1 FROM products p WHERE p.asin = ranked.asin) AS in_catalogue
FROM ranked WHERE rank <= 100
"""


# A product's category: the least non-NULL top category among its catalogue rows.
_PRODUCT_CATEGORY_SQL = f"""
SELECT asin, min(category) AS category FROM ({DECODED_PRODUCTS_SQL}) GROUP BY asin
"""

PRODUCT_REVIEW_PROFILE_SQL = f"""
WITH m AS ({REVIEW_MEASURES_SQL}),
per AS (SELECT asin, count(*) AS reviews, count(rating) AS rated, avg(rating) AS mean_rating,
          CAST(sum(helpful_n) AS BIGINT) AS helpful_votes, CAST(sum(total_n) AS BIGINT) AS total_votes,
          min(year_n) AS first_year, max(year_n) AS last_year
        FROM m WHERE asin IS NOT NULL GROUP BY asin)
SELECT c.asin, c.category, coalesce(per.reviews, 0) AS reviews, coalesce(per.rated, 0) AS rated,
  per.mean_rating, per.helpful_votes, per.total_votes, per.first_year, per.last_year
FROM ({_PRODUCT_CATEGORY_SQL}) c LEFT JOIN per ON per.asin = c.asin
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
WITH c AS ({_PRODUCT_CATEGORY_SQL}),
r AS (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall FROM reviews)
SELECT c.category, count(DISTINCT c.asin) AS products, count(r.asin) AS reviews,
  count(r.overall) AS rated, avg(r.overall) AS mean_rating
FROM c LEFT JOIN r ON r.asin = c.asin GROUP BY c.category
"""

MONTHLY_CATEGORY_RATINGS_SQL = f"""
WITH c AS ({_PRODUCT_CATEGORY_SQL})
SELECT c.category, CAST(date_trunc('month', CAST(to_timestamp(r.unixReviewTime) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
  count(*) AS reviews, count(r.overall) AS rated, avg(r.overall) AS mean_rating
FROM reviews r JOIN c ON c.asin = r.asin
WHERE c.category IS NOT NULL AND r.unixReviewTime IS NOT NULL
GROUP BY ALL
"""

CATEGORY_PRICE_STATS_SQL = f"""
WITH d AS (SELECT category, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
           FROM ({DECODED_PRODUCTS_SQL}) WHERE category IS NOT NULL)
SELECT category, count(*) AS rows, count(price) AS priced, avg(price) AS mean,
  stddev_samp(price) AS std, quantile_cont(price, 0.5) AS median, min(price) AS min, max(price) AS max
FROM d GROUP BY category
"""

CATEGORY_PRICE_RATING_CORRELATION_SQL = f"""
WITH pairs AS (
  SELECT d.category, d.price AS x, r.overall AS y
  FROM ({DECODED_PRODUCTS_SQL}) d JOIN reviews r ON r.asin = d.asin
  WHERE d.category IS NOT NULL AND d.price IS NOT NULL AND NOT isnan(d.price)
    AND r.overall IS NOT NULL AND NOT isnan(r.overall)),
c AS (SELECT category, count(*) AS n, corr(x, y) AS r,
        min(x) = max(x) OR min(y) = max(y) AS flat FROM pairs GROUP BY category)
SELECT category, n AS n_pairs,
  CASE WHEN n >= 2 AND NOT flat AND NOT isnan(r) THEN r END AS correlation
FROM c
"""


def product_brands(products: DataFrame) -> DataFrame:
    """One row per distinct ``asin`` with the least non-NULL brand among its rows."""
    return products.groupBy("asin").agg(F.min("brand").alias("brand"))


def brand_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand (NULL included): distinct products, matched reviews, rated reviews and mean
    rating. A product's brand is the least non-NULL brand among its catalogue rows; reviews are
    reduced per product before they meet the catalogue, and dangling reviews are left out."""
    reviews = tables.reviews(spark, folder).select(
        "asin", clean_double(F.col("overall")).alias("overall")
    )
    per = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("overall").alias("rated"),
        F.sum("overall").alias("rating_sum"),
    )
    brands = product_brands(tables.products(spark, folder).select("asin", "brand"))
    return brands.join(per, "asin", "left").groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum("rated"), F.lit(0)).cast("long").alias("rated"),
        (F.sum("rating_sum") / F.sum("rated")).alias("mean_rating"),
    )


BRAND_RATING_SUMMARY_SQL = """
WITH b AS (SELECT asin, min(brand) AS brand FROM products GROUP BY asin),
r AS (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall FROM reviews)
SELECT b.brand, count(DISTINCT b.asin) AS products, count(r.asin) AS reviews,
  count(r.overall) AS rated, avg(r.overall) AS mean_rating
FROM b LEFT JOIN r ON r.asin = b.asin GROUP BY b.brand
"""
