"""Catalogue jobs: product ratings, sales ranks, related products and imputation.

Per-product rating figures are computed by aggregating reviews per product key first (a
map-side combined aggregate) and only then joining the one-row-per-key result to the catalogue,
so a product with a huge share of reviews never meets the join as a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import (
    DECODED_PRODUCTS_SQL,
    RELATED_EDGES_SQL,
    RELATED_LISTS_SQL,
    decode_related,
    sql_relation_length,
)
from shelfscope.functions.text import clean_double
from shelfscope.operators.catalogue import (
    decode_outcomes,
    decode_products,
    neighbour_mean_prices,
    related_edges,
    related_lists,
    relation_list,
    with_best_sales_rank,
    with_top_category,
)
from shelfscope.operators.joins import distinct_keys, key_counts, skew_join
from shelfscope.operators.quantiles import approx_quantiles
from shelfscope.operators.summaries import moment_columns, moments_summary, rating_partials
from shelfscope.sources import tables
from shelfscope.sources.sinks import ensure_checkpoint_dir, output_path, save_task, write_json, write_table


# ---------------------------------------------------------------- product ratings


def product_rating_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per products row (repeats kept): ``meanRating`` and ``countRating`` of its reviews;
    both NULL when no review matches."""
    per = rating_partials(reviews.select("asin", clean_double(F.col("overall")).alias("overall")))
    return products.select("asin").join(
        per.select(
            "asin",
            F.col("rating_mean").alias("meanRating"),
            F.col("rated").alias("countRating"),
        ),
        "asin",
        "left",
    )


def product_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct catalogue asin, mean and number of non-NULL review ratings."""
    rows = product_rating_rows(tables.reviews(spark, folder), tables.products(spark, folder))
    return rows.dropDuplicates(["asin"])


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product mean and count of ratings, summarised over all products rows."""
    rows = product_rating_rows(tables.reviews(spark, folder), tables.products(spark, folder))
    return save_task(spark, moments_summary(rows, ["meanRating", "countRating"]), folder, "task_1")


# ---------------------------------------------------------------- categories and ranks


def category_rank_rows(products: DataFrame) -> DataFrame:
    return with_best_sales_rank(with_top_category(products)).select(
        "asin", "category", "bestSalesCategory", "bestSalesRank"
    )


def product_category_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Per products row, its top category and the first sales-rank entry's category and rank."""
    return category_rank_rows(tables.products(spark, folder))


def category_rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of top categories and first sales-rank entries over all products rows."""
    t = category_rank_rows(tables.products(spark, folder))
    result = t.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )
    return save_task(spark, result, folder, "task_2")


def sales_rank_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per best-selling category: products rows naming it first and the spread of their ranks."""
    t = category_rank_rows(tables.products(spark, folder)).where(
        F.col("bestSalesCategory").isNotNull()
    )
    return t.groupBy("bestSalesCategory").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("bestSalesRank").alias("mean_rank"),
        F.min("bestSalesRank").alias("min_rank"),
        F.max("bestSalesRank").alias("max_rank"),
    )


# ---------------------------------------------------------------- also viewed


def also_viewed_rows(products: DataFrame) -> DataFrame:
    """Per products row: ``countAlsoViewed`` (list length, NULL without a list) and
    ``meanPriceAlsoViewed`` (pooled over the rows sharing the asin)."""
    ensure_checkpoint_dir(products.sparkSession)
    lists = relation_list(products, "also_viewed").checkpoint()  # decoded once
    means = neighbour_mean_prices(lists, products).select(
        "asin", F.col("meanPrice").alias("meanPriceAlsoViewed")
    )
    count = F.when(F.col("ids").isNotNull(), F.size("ids")).cast("int")
    return lists.select("asin", count.alias("countAlsoViewed")).join(means, "asin", "left").select(
        "asin", "meanPriceAlsoViewed", "countAlsoViewed"
    )


def also_viewed_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per products row, the number of also-viewed products and their mean price."""
    return also_viewed_rows(tables.products(spark, folder))


def also_viewed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Also-viewed counts and mean prices summarised over all products rows."""
    rows = also_viewed_rows(tables.products(spark, folder))
    result = moments_summary(rows, ["meanPriceAlsoViewed", "countAlsoViewed"])
    return save_task(spark, result, folder, "task_3")


def related_relation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """For every relation name: list lengths and neighbour mean prices over all products rows."""
    products = tables.products(spark, folder)
    total = products.agg(F.count(F.lit(1)).alias("count_total"))
    lists = related_lists(products)
    counts = lists.groupBy("relation").agg(
        F.count(F.lit(1)).alias("rows_with_list"),
        F.avg(F.size("ids")).alias("mean_count"),
        F.var_samp(F.size("ids")).alias("variance_count"),
    )
    per_row = products.select("asin").join(neighbour_mean_prices(lists, products), "asin")
    prices = per_row.groupBy("relation").agg(
        F.avg("meanPrice").alias("mean_meanPrice"),
        F.var_samp("meanPrice").alias("variance_meanPrice"),
        F.count("meanPrice").alias("_priced_rows"),
    )
    count_total = total.scalar()
    return counts.join(prices, "relation", "full").select(
        "relation",
        count_total.alias("count_total"),
        F.coalesce("rows_with_list", F.lit(0)).cast("long").alias("rows_with_list"),
        "mean_count",
        "variance_count",
        "mean_meanPrice",
        "variance_meanPrice",
        (count_total - F.coalesce("_priced_rows", F.lit(0))).alias("numNulls_meanPrice"),
    )


def related_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """For every relation name: the products rows that can be compared with their listed
    neighbours, and the mean of their price less the neighbours' mean price."""
    return price_gaps(tables.products(spark, folder))


def price_gaps(products: DataFrame) -> DataFrame:
    """Per relation name in ``related``: ``compared`` products rows and their ``mean_gap``."""
    lists = related_lists(products)
    relations = lists.select("relation").distinct()
    means = neighbour_mean_prices(lists, products)
    priced = products.select("asin", clean_double(F.col("price")).alias("price"))
    gaps = priced.join(means, "asin").groupBy("relation").agg(
        F.count(F.col("price") - F.col("meanPrice")).alias("compared"),
        F.avg(F.col("price") - F.col("meanPrice")).alias("mean_gap"),
    )
    return relations.join(gaps, "relation", "left").select(
        "relation", F.coalesce("compared", F.lit(0)).cast("long").alias("compared"), "mean_gap"
    )


# ---------------------------------------------------------------- related edges


def related_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's related-products dictionary flattened to one row per listed id."""
    return related_edges(tables.products(spark, folder))


def related_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per (listed id, relation): listings, distinct listing products and catalogue membership."""
    products = tables.products(spark, folder)
    degree = related_edges(products).groupBy("dst", "relation").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("src").alias("distinct_sources")
    )
    known = distinct_keys(products, "asin", "dst").withColumn("in_catalogue", F.lit(True))
    return degree.join(known, "dst", "left").select(
        "dst",
        "relation",
        "listings",
        "distinct_sources",
        F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
    )


def mutual_related_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that list each other under the same relation, each pair once.

    Each listing is keyed by its unordered pair and direction; a pair is mutual when both
    directions occur. One aggregation, no self-join.
    """
    e = related_edges(tables.products(spark, folder)).where(F.col("src") != F.col("dst"))
    keyed = e.select(
        "relation",
        F.least("src", "dst").alias("asin_a"),
        F.greatest("src", "dst").alias("asin_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        keyed.groupBy("relation", "asin_a", "asin_b")
        .agg(F.bool_or("forward").alias("_f"), F.bool_or(~F.col("forward")).alias("_b"))
        .where(F.col("_f") & F.col("_b"))
        .select("relation", "asin_a", "asin_b")
    )


def dangling_related_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose id names no catalogue product, with how often each occurs."""
    products = tables.products(spark, folder)
    counted = related_edges(products).groupBy("src", "relation", "dst").agg(
        F.count(F.lit(1)).alias("listings")
    )
    return counted.join(distinct_keys(products, "asin", "dst"), "dst", "left_anti").select(
        "src", "relation", "dst", "listings"
    )


def dangling_related_count(products: DataFrame) -> DataFrame:
    """``has_dangling``, ``dangling_edges`` and ``undecodable_rows`` for the related listings of
    ``products``. Listings are counted per listed id first (map-side combined), so a popular
    id is one row per task before the anti-join with the catalogue keys."""
    per_dst = related_edges(products).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    dangling = per_dst.join(distinct_keys(products, "asin", "dst"), "dst", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("dangling_edges")
    )
    bad = products.agg(
        F.count_if(
            F.col("related").isNotNull() & decode_related(F.col("related")).isNull()
        ).alias("undecodable_rows")
    )
    return dangling.select(
        (F.col("dangling_edges") > 0).cast("int").alias("has_dangling"),
        "dangling_edges",
        bad.scalar().alias("undecodable_rows"),
    )


def has_dangling_related(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any listed id under any relation names no catalogue product."""
    return dangling_related_count(tables.products(spark, folder))


# ---------------------------------------------------------------- decoding


def products_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed products table with decoded nested columns and the list of undecodable fields,
    written with a report of undecodable values per nested column."""
    out = output_path(spark, "products_decode", folder)
    products = tables.products(spark, folder)
    typed = write_table(decode_products(products), f"{out}/table")
    # Per nested column: how many rows could not be decoded, counted from the written table.
    nested = ["categories", "salesRank", "related"]
    counts = typed.agg(*[F.count_if(F.array_contains("bad_fields", c)).alias(c) for c in nested])
    report = counts.unpivot([], nested, "column_name", "undecodable_values")
    write_json(report, f"{out}/undecodable")
    return typed


def nested_decode_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per nested column: NULL, undecodable, empty and decoded cells."""
    return decode_outcomes(tables.products(spark, folder))


# ---------------------------------------------------------------- imputation


def imputed_rows(products: DataFrame) -> DataFrame:
    """Per products row: price filled with the mean and with the approximate median (rank
    error 1e-4, an actual price), title filled with 'unknown' when NULL or ''."""
    price = clean_double(F.col("price"))
    # One aggregate pass gives both fills; the scalar subquery runs once and every row reads
    # its result.
    fills = (
        products.select(price.alias("p"))
        .agg(F.struct(F.avg("p").alias("mean"), F.percentile_approx("p", 0.5, 20000).alias("median")))
        .scalar()
    )
    missing_title = F.col("title").isNull() | (F.col("title") == "")
    return products.select(
        "asin",
        price.alias("price"),
        F.coalesce(price, fills["mean"]).alias("meanImputedPrice"),
        F.coalesce(price, fills["median"]).alias("medianImputedPrice"),
        F.when(missing_title, F.lit("unknown")).otherwise(F.col("title")).alias("unknownImputedTitle"),
        missing_title.alias("titleImputed"),
    )


def imputed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the filled products table."""
    out = output_path(spark, "imputed_products", folder)
    return write_table(imputed_rows(tables.products(spark, folder)), f"{out}/table")


def imputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean- and median-filled prices and filled titles, summarised over all products rows."""
    rows = imputed_rows(tables.products(spark, folder))
    result = rows.agg(
        F.count(F.lit(1)).alias("count_total"),
        *moment_columns(["meanImputedPrice", "medianImputedPrice"]),
        F.count_if("titleImputed").alias("numUnknowns_unknownImputedTitle"),
    )
    return save_task(spark, result, folder, "task_4")


def price_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price (an actual price within rank error 1e-4) and the price count."""
    price = clean_double(F.col("price"))
    return tables.products(spark, folder).select(price.alias("p")).agg(
        F.percentile_approx("p", 0.5, 20000).alias("median_price"),
        F.count("p").alias("n_prices"),
    )


def price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price deciles, each an actual price within rank error 0.001."""
    q = approx_quantiles(
        tables.products(spark, folder), "price", [i / 10 for i in range(1, 10)], 1e-3
    )
    return q.select("quantile", F.col("value").alias("price"))


# ---------------------------------------------------------------- review-product pairs


def review_price_rows(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (review row, products row) with equal asin: reviewer, asin, rating, price.

    Reviews are the large, skewed side; hot product keys are salted by ``skew_join``.
    """
    r = reviews.select("reviewerID", "asin", "overall")
    p = products.select("asin", clean_double(F.col("price")).alias("price"))
    return skew_join(r, p, "asin", "inner").select("reviewerID", "asin", "overall", "price")


def review_price_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each review paired with the price of each products row of its asin."""
    return review_price_rows(tables.reviews(spark, folder), tables.products(spark, folder))


def dangling_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows whose asin is NULL or names no catalogue product, all columns unchanged."""
    matched = skew_join(reviews, distinct_keys(products, "asin"), "asin", "left_anti")
    return matched.select(*reviews.columns)


def dangling_review_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All review rows whose product is missing from the catalogue."""
    return dangling_reviews(tables.reviews(spark, folder), tables.products(spark, folder))


def dangling_review_count(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """``has_dangling`` and ``dangling_rows`` from per-key counts: no row-level join."""
    per_key = key_counts(reviews, "asin")
    unmatched = per_key.join(distinct_keys(products, "asin"), "asin", "left_anti").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("_n")
    )
    null_keys = reviews.agg(F.count_if(F.col("asin").isNull())).scalar()
    return unmatched.withColumn("_z", null_keys).select(
        ((F.col("_n") + F.col("_z")) > 0).cast("int").alias("has_dangling"),
        (F.col("_n") + F.col("_z")).cast("long").alias("dangling_rows"),
    )


def has_dangling_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any review names a product missing from the catalogue, and how many rows do."""
    return dangling_review_count(tables.reviews(spark, folder), tables.products(spark, folder))


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
DANGLING_REVIEW_ROWS_SQL = """
SELECT r.reviewerID, r.asin, r.reviewerName, r.helpful, r.reviewText, r.overall, r.summary,
  r.unixReviewTime, r.reviewTime, timezone('UTC', r.ingested_at) AS ingested_at
FROM reviews r
WHERE r.asin IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""

HAS_DANGLING_REVIEWS_SQL = f"""
SELECT CAST(count(*) > 0 AS INTEGER) AS has_dangling, count(*) AS dangling_rows
FROM ({DANGLING_REVIEW_ROWS_SQL})
"""

REVIEW_PRICE_PAIRS_SQL = """
SELECT r.reviewerID, r.asin, r.overall, p.price FROM reviews r JOIN products p ON r.asin = p.asin
"""

_PER_PRODUCT_RATINGS_SQL = """
SELECT p.asin, per.m AS meanRating, per.c AS countRating
FROM products p LEFT JOIN (
  SELECT asin, avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS m,
    count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS c
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin) per ON per.asin = p.asin
"""

PRODUCT_RATING_STATS_SQL = f"SELECT DISTINCT * FROM ({_PER_PRODUCT_RATINGS_SQL})"

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT count(*) AS count_total,
  avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
  count(*) FILTER (WHERE meanRating IS NULL) AS numNulls_meanRating,
  avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
  count(*) FILTER (WHERE countRating IS NULL) AS numNulls_countRating
FROM ({_PER_PRODUCT_RATINGS_SQL})
"""


PRODUCT_CATEGORY_RANK_SQL = f"""
SELECT asin, category, bestSalesCategory, bestSalesRank FROM ({DECODED_PRODUCTS_SQL})
"""

CATEGORY_RANK_SUMMARY_SQL = f"""
SELECT count(*) AS count_total, avg(bestSalesRank) AS mean_bestSalesRank,
  var_samp(bestSalesRank) AS variance_bestSalesRank,
  count(*) FILTER (WHERE category IS NULL) AS numNulls_category,
  count(DISTINCT category) AS countDistinct_category,
  count(*) FILTER (WHERE bestSalesCategory IS NULL) AS numNulls_bestSalesCategory,
  count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM ({DECODED_PRODUCTS_SQL})
"""

SALES_RANK_BY_CATEGORY_SQL = f"""
SELECT bestSalesCategory, count(*) AS rows, avg(bestSalesRank) AS mean_rank,
  min(bestSalesRank) AS min_rank, max(bestSalesRank) AS max_rank
FROM ({DECODED_PRODUCTS_SQL}) WHERE bestSalesCategory IS NOT NULL GROUP BY bestSalesCategory
"""

NESTED_DECODE_FAILURES_SQL = f"""
WITH d AS ({DECODED_PRODUCTS_SQL})
SELECT 'categories' AS column_name, count(*) FILTER (WHERE categories IS NULL) AS null_values,
  count(*) FILTER (WHERE categories IS NOT NULL AND NOT cat_ok) AS undecodable_values,
  count(*) FILTER (WHERE cat_empty) AS empty_values, count(*) FILTER (WHERE cat_ok) AS decoded_values
FROM d
UNION ALL
SELECT 'salesRank', count(*) FILTER (WHERE salesRank IS NULL),
  count(*) FILTER (WHERE salesRank IS NOT NULL AND NOT rank_ok),
  count(*) FILTER (WHERE rank_ok AND len(rank_keys) = 0), count(*) FILTER (WHERE rank_ok)
FROM d
UNION ALL
SELECT 'related', count(*) FILTER (WHERE related IS NULL),
  count(*) FILTER (WHERE related IS NOT NULL AND NOT rel_ok),
  count(*) FILTER (WHERE rel_ok AND NOT regexp_matches(related, '{{[\\t\\n\\x0B\\f\\r ]*[''"]')),
  count(*) FILTER (WHERE rel_ok)
FROM d
"""

RELATED_IN_DEGREE_SQL = f"""
SELECT dst, relation, count(*) AS listings, count(DISTINCT src) AS distinct_sources,
  dst IN (SELECT asin FROM products) AS in_catalogue
FROM ({RELATED_EDGES_SQL}) GROUP BY dst, relation
"""

MUTUAL_RELATED_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT src, relation, dst FROM ({RELATED_EDGES_SQL}) WHERE src <> dst)
SELECT a.relation, a.src AS asin_a, a.dst AS asin_b
FROM e a JOIN e b ON a.relation = b.relation AND a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

DANGLING_RELATED_EDGES_SQL = f"""
SELECT src, relation, dst, count(*) AS listings FROM ({RELATED_EDGES_SQL})
WHERE dst NOT IN (SELECT asin FROM products) GROUP BY src, relation, dst
"""

HAS_DANGLING_RELATED_SQL = f"""
SELECT CAST(count(*) > 0 AS INTEGER) AS has_dangling, count(*) AS dangling_edges,
  (SELECT count(*) FROM ({DECODED_PRODUCTS_SQL}) WHERE related IS NOT NULL AND NOT rel_ok)
    AS undecodable_rows
FROM ({RELATED_EDGES_SQL}) WHERE dst NOT IN (SELECT asin FROM products)
"""

_NEIGHBOUR_PRICES_SQL = f"""
SELECT e.src AS asin, e.relation, avg(p.price) AS meanPrice
FROM ({RELATED_EDGES_SQL}) e JOIN products p ON p.asin = e.dst
WHERE p.price IS NOT NULL AND NOT isnan(p.price)
GROUP BY e.src, e.relation
"""

ALSO_VIEWED_PRICES_SQL = f"""
WITH m AS ({_NEIGHBOUR_PRICES_SQL})
SELECT p.asin, m.meanPrice AS meanPriceAlsoViewed,
  CAST({sql_relation_length("p.related", "also_viewed")} AS INTEGER) AS countAlsoViewed
FROM products p LEFT JOIN m ON m.asin = p.asin AND m.relation = 'also_viewed'
"""

ALSO_VIEWED_SUMMARY_SQL = f"""
SELECT count(*) AS count_total,
  avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed,
  var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
  count(*) FILTER (WHERE meanPriceAlsoViewed IS NULL) AS numNulls_meanPriceAlsoViewed,
  avg(countAlsoViewed) AS mean_countAlsoViewed,
  var_samp(countAlsoViewed) AS variance_countAlsoViewed,
  count(*) FILTER (WHERE countAlsoViewed IS NULL) AS numNulls_countAlsoViewed
FROM ({ALSO_VIEWED_PRICES_SQL})
"""

RELATED_RELATION_SUMMARY_SQL = f"""
WITH lists AS ({RELATED_LISTS_SQL}),
means AS ({_NEIGHBOUR_PRICES_SQL}),
total AS (SELECT count(*) AS c FROM products),
rels AS (SELECT DISTINCT relation FROM lists),
counts AS (SELECT relation, count(*) AS rows_with_list, avg(n) AS mean_count,
             var_samp(n) AS variance_count FROM lists GROUP BY relation),
prices AS (SELECT m.relation, avg(m.meanPrice) AS mm, var_samp(m.meanPrice) AS vm,
             count(m.meanPrice) AS k
           FROM products p JOIN means m ON m.asin = p.asin GROUP BY m.relation)
SELECT r.relation, total.c AS count_total, coalesce(counts.rows_with_list, 0) AS rows_with_list,
  counts.mean_count, counts.variance_count, prices.mm AS mean_meanPrice,
  prices.vm AS variance_meanPrice, total.c - coalesce(prices.k, 0) AS numNulls_meanPrice
FROM rels r LEFT JOIN counts ON counts.relation = r.relation
  LEFT JOIN prices ON prices.relation = r.relation, total
"""
