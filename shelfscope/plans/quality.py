"""The data-quality job over reviews and products: missing values, price statistics, the
price-rating correlation, top categories and dangling references, and the combined report."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import DECODED_PRODUCTS_SQL
from shelfscope.functions.missing import MISSING_TOKENS, is_missing
from shelfscope.functions.text import clean_double, round_half_even
from shelfscope.operators.catalogue import with_top_category
from shelfscope.operators.joins import distinct_keys
from shelfscope.operators.ordering import with_total_before
from shelfscope.operators.quantiles import column_quantiles
from shelfscope.operators.summaries import rating_figures, rating_partials, weighted_pearson
from shelfscope.plans.catalogue import (
    HAS_DANGLING_RELATED_SQL,
    HAS_DANGLING_REVIEWS_SQL,
    dangling_related_count,
)
from shelfscope.sources import tables
from shelfscope.sources.sinks import ensure_checkpoint_dir, output_path, write_json, write_table


def null_percent(df: DataFrame) -> DataFrame:
    """Percentage of missing cells per column, in table order, rounded half to even.

    Missing means NULL, NaN, or one of pandas' missing-value words; one aggregate pass.
    """
    fields = df.schema.fields
    shares = df.agg(
        *[
            (F.avg(is_missing(f).cast("double")) * F.lit(100.0)).alias(f"c{i}")
            for i, f in enumerate(fields)
        ]
    )
    return _percent_rows(shares, [f.name for f in fields])


def _percent_rows(shares: DataFrame, names: list[str]) -> DataFrame:
    """One row per column of a table from the one row ``shares`` with their percentages c0, c1, ..."""
    return shares.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        round_half_even(F.col(f"c{i}")).alias("null_percent"),
                        F.lit(i).alias("position"),
                    )
                    for i, name in enumerate(names)
                ]
            )
        )
    ).orderBy("position").drop("position")


def review_null_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of missing values in every column of the reviews table."""
    return null_percent(tables.reviews(spark, folder))


def product_null_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of missing values in every column of the products table."""
    return null_percent(tables.products(spark, folder))


def price_rating_pairs(reviews: DataFrame, products: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pair groups for the price-rating correlation: one row per products row with a price and
    at least one rated review, carrying that product's rating partials (``n``, mean, centred
    sum of squares, min, max). Reviews are aggregated per key before the join."""
    per = rating_partials(reviews.select("asin", clean_double(F.col("overall")).alias("overall")))
    return _pairs(per, products, extra or [])


def _pairs(partials: DataFrame, products: DataFrame, extra: list[str]) -> DataFrame:
    per = partials.where(F.col("rated") > 0).select(
        "asin",
        F.col("rated").alias("n"),
        F.col("rating_mean").alias("y_mean"),
        F.col("rating_m2").alias("y_m2"),
        F.col("rating_min").alias("y_min"),
        F.col("rating_max").alias("y_max"),
    )
    p = products.select("asin", clean_double(F.col("price")).alias("x"), *extra).where(
        F.col("x").isNotNull()
    )
    return p.join(per, "asin")


def price_rating_correlation_value(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return _correlation(price_rating_pairs(reviews, products))


def _correlation(pairs: DataFrame) -> DataFrame:
    r = weighted_pearson(pairs, [])
    return r.select(
        round_half_even(F.col("correlation")).alias("correlation"),
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
    )


def price_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of product price and review rating, one observation per matched
    (review row, products row) pair, rounded to 2 decimals."""
    return price_rating_correlation_value(
        tables.reviews(spark, folder), tables.products(spark, folder)
    )


def price_statistics(products: DataFrame, digits: int | None = 2) -> DataFrame:
    """Mean, sample std, exact median, min and max of price (NULL and NaN skipped)."""
    price = products.select(clean_double(F.col("price")).alias("price"))
    moments = price.agg(
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    median = column_quantiles(price, ["price"], [0.5]).get("price", [None])[0]
    row = moments.withColumn("median", F.lit(median).cast("double"))
    cols = ["mean", "std", "median", "min", "max"]
    if digits is None:
        return row.select(*cols)
    return row.select(*[round_half_even(F.col(c), digits).alias(c) for c in cols])


def average_ranks(values: DataFrame, column: str, folder: str) -> DataFrame:
    """The rank of each value of ``column`` among all pairs of ``values`` (column, n), where equal
    values share the mean of the ranks they take up. Gives column and ``<column>_rank``."""
    counts = values.groupBy(column).agg(F.sum("n").alias("_pairs"))
    before = with_total_before(counts, [column], F.col("_pairs"), "_below", f"{folder}/{column}-ranks")
    return before.select(column, (F.col("_below") + (F.col("_pairs") + 1) / 2).alias(f"{column}_rank"))


def rank_correlation(reviews: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Spearman's correlation of price and rating over every pair of a review and a product row with
    one asin: rank_correlation and n_pairs.

    A rank depends only on how many pairs have smaller values, so pairs are counted for each price
    and rating and never written out.
    """
    rated = reviews.select("asin", clean_double(F.col("overall")).alias("rating")).where("rating is not null")
    priced = products.select("asin", clean_double(F.col("price")).alias("price")).where("price is not null")
    ratings = rated.groupBy("asin", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    prices = priced.groupBy("asin", "price").agg(F.count(F.lit(1)).alias("rows"))
    values = write_table(
        ratings.join(prices, "asin").groupBy("price", "rating").agg(F.sum(F.col("ratings") * F.col("rows")).alias("n")),
        f"{folder}/values",
    )
    ranked = values.join(average_ranks(values, "price", folder), "price").join(average_ranks(values, "rating", folder), "rating")
    y = F.col("rating_rank")
    pairs = ranked.select("n", F.col("price_rank").alias("x"), y.alias("y_mean"), F.lit(0.0).alias("y_m2"), y.alias("y_min"), y.alias("y_max"))
    return weighted_pearson(pairs, []).select(
        F.col("correlation").alias("rank_correlation"), F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs")
    )


def price_rating_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether dearer products are rated higher, by ranks, so that a few extreme prices don't decide."""
    run = f"{output_path(spark, 'price_rating_rank_correlation', folder)}/{uuid.uuid4().hex}"
    return rank_correlation(tables.reviews(spark, folder), tables.products(spark, folder), run)


def price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, standard deviation, median, minimum and maximum of product price, rounded."""
    return price_statistics(tables.products(spark, folder))


def top_category_counts_of(products: DataFrame) -> DataFrame:
    return _category_counts(with_top_category(products.select("categories")))


def _category_counts(categories: DataFrame) -> DataFrame:
    return (
        categories
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("category"))
    )


def top_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of product rows per top-level category, largest first."""
    return top_category_counts_of(tables.products(spark, folder))


def checked_flag(name: str) -> Column:
    """The flag ``name``, or an error if it is neither 0 nor 1."""
    wrong = F.raise_error(F.concat(F.lit(f"{name} is neither 0 nor 1: "), F.col(name).cast("string"))).cast("int")
    return F.when(F.col(name).isin(0, 1), F.col(name)).otherwise(wrong)


def _missing_counts(df: DataFrame) -> list[Column]:
    return [F.count_if(is_missing(f)).alias(f"missing{i}") for i, f in enumerate(df.schema.fields)]


def _null_percent_of_counts(counts: DataFrame, names: list[str]) -> DataFrame:
    """``null_percent`` of a table from partial counts of its ``rows`` and missing cells."""
    shares = [(F.sum(f"missing{i}") / F.sum("rows") * F.lit(100.0)).alias(f"c{i}") for i in range(len(names))]
    return _percent_rows(counts.agg(*shares), names)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-answer data-quality job as one row, also written as JSON with keys q1 to q7.

    Each table is read once: reviews into one row per product id (NULL being one) with all counts
    and rating figures, products into the decoded columns that the answers need. The report row
    reads each answer as a scalar subquery. A flag other than 0 and 1 fails the job.
    """
    ensure_checkpoint_dir(spark)
    reviews = tables.reviews(spark, folder)
    products = tables.products(spark, folder)

    def as_map(df: DataFrame, k: str, v: str, name: str) -> DataFrame:
        return df.agg(F.map_from_entries(F.collect_list(F.struct(F.col(k), F.col(v)))).alias(name))

    rating = clean_double(F.col("overall"))
    per_product = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("rows"), *_missing_counts(reviews), *rating_figures(rating)
    ).checkpoint()
    flags = [is_missing(f).cast("int").alias(f"missing{i}") for i, f in enumerate(products.schema.fields)]
    listed = with_top_category(products.withColumns({"rows": F.lit(1)})).select(
        "asin", "price", "related", "category", "rows", *flags
    ).checkpoint()

    q1 = as_map(_null_percent_of_counts(per_product, reviews.columns), "column_name", "null_percent", "reviews_null_percent")
    q2 = as_map(_null_percent_of_counts(listed, products.columns), "column_name", "null_percent", "products_null_percent")
    q3 = _correlation(_pairs(per_product, listed, [])).select(F.col("correlation").alias("price_rating_correlation"))
    stats = price_statistics(listed)
    q4 = stats.select(
        F.create_map(
            *[x for c in ["mean", "std", "median", "min", "max"] for x in (F.lit(c), F.col(c))]
        ).alias("price_stats")
    )
    q5 = as_map(_category_counts(listed), "category", "count", "top_category_counts")
    # An anti-join keeps the NULL id: reviews without a product dangle too.
    unmatched = per_product.join(distinct_keys(listed, "asin"), "asin", "left_anti")
    q6 = unmatched.agg((F.count(F.lit(1)) > 0).cast("int").alias("has_dangling_reviews"))
    q7 = dangling_related_count(listed).select(
        F.col("has_dangling").alias("has_dangling_related")
    )
    answers = [q1, q2, q3, q4, q5, q6, q7]
    report = spark.range(1).select(*[q.scalar().alias(q.columns[0]) for q in answers])
    report = report.withColumns({c: checked_flag(c) for c in ("has_dangling_reviews", "has_dangling_related")})
    out = output_path(spark, "data_quality_report", folder)
    report.write.mode("overwrite").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    write_json(
        written.select(
            F.col("reviews_null_percent").alias("q1"),
            F.col("products_null_percent").alias("q2"),
            F.col("price_rating_correlation").alias("q3"),
            F.col("price_stats").alias("q4"),
            F.col("top_category_counts").alias("q5"),
            F.col("has_dangling_reviews").alias("q6"),
            F.col("has_dangling_related").alias("q7"),
        ),
        f"{out}/json",
    )
    return written


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
def _null_percent_sql(table: str, schema) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    parts = []
    for i, f in enumerate(schema.fields):
        kind = f.dataType.simpleString()
        test = f"{f.name} IS NULL"
        if kind == "double":
            test += f" OR isnan({f.name})"
        elif kind == "string":
            test += f" OR {f.name} IN ({tokens})"
        parts.append(
            f"SELECT {i} AS pos, '{f.name}' AS column_name, "
            f"round_even(100.0 * avg(CASE WHEN {test} THEN 1.0 ELSE 0.0 END) * 100, 0) / 100 "
            f"AS null_percent FROM {table}"
        )
    return "SELECT column_name, null_percent FROM (" + " UNION ALL ".join(parts) + ") ORDER BY pos"


REVIEW_NULL_PERCENT_SQL = _null_percent_sql("reviews", tables.REVIEWS_SCHEMA)
PRODUCT_NULL_PERCENT_SQL = _null_percent_sql("products", tables.PRODUCTS_SCHEMA)

PRICE_STATS_SQL = """
WITH p AS (SELECT price FROM products WHERE price IS NOT NULL AND NOT isnan(price))
SELECT round_even(avg(price) * 100, 0) / 100 AS mean,
  round_even(stddev_samp(price) * 100, 0) / 100 AS std,
  round_even(quantile_cont(price, 0.5) * 100, 0) / 100 AS median,
  round_even(min(price) * 100, 0) / 100 AS min,
  round_even(max(price) * 100, 0) / 100 AS max
FROM p
"""

PRICE_RATING_CORRELATION_SQL = """
WITH pairs AS (
  SELECT p.price AS x, r.overall AS y FROM reviews r JOIN products p ON r.asin = p.asin
  WHERE r.overall IS NOT NULL AND NOT isnan(r.overall)
    AND p.price IS NOT NULL AND NOT isnan(p.price)),
c AS (SELECT count(*) AS n, corr(x, y) AS r, min(x) = max(x) OR min(y) = max(y) AS flat FROM pairs)
SELECT CASE WHEN n >= 2 AND NOT flat AND NOT isnan(r) THEN round_even(r * 100, 0) / 100 END
    AS correlation,
  n AS n_pairs
FROM c
"""

TOP_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(*) AS count FROM ({DECODED_PRODUCTS_SQL})
WHERE category IS NOT NULL GROUP BY category ORDER BY count DESC, category
"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT
  (SELECT map_from_entries(list(struct_pack(k := column_name, v := null_percent)))
   FROM ({REVIEW_NULL_PERCENT_SQL})) AS reviews_null_percent,
  (SELECT map_from_entries(list(struct_pack(k := column_name, v := null_percent)))
   FROM ({PRODUCT_NULL_PERCENT_SQL})) AS products_null_percent,
  (SELECT correlation FROM ({PRICE_RATING_CORRELATION_SQL})) AS price_rating_correlation,
  (SELECT MAP {{'mean': mean, 'std': std, 'median': median, 'min': min, 'max': max}}
   FROM ({PRICE_STATS_SQL})) AS price_stats,
  (SELECT map_from_entries(list(struct_pack(k := category, v := count)))
   FROM ({TOP_CATEGORY_COUNTS_SQL})) AS top_category_counts,
  (SELECT has_dangling FROM ({HAS_DANGLING_REVIEWS_SQL})) AS has_dangling_reviews,
  (SELECT has_dangling FROM ({HAS_DANGLING_RELATED_SQL})) AS has_dangling_related
"""
