"""The orders in which reviewers move from one product category to the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.literals import DECODED_PRODUCTS_SQL
from shelfscope.operators.catalogue import product_categories
from shelfscope.operators.joins import skew_join
from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path, write_table


def category_visits(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (reviewerID, category, time): when a reviewer first reviewed a product of a category."""
    known = reviews.where("reviewerID is not null and asin is not null and unixReviewTime is not null")
    firsts = known.groupBy("reviewerID", "asin").agg(F.min("unixReviewTime").alias("time"))
    categories = product_categories(products).where("category is not null")
    return skew_join(firsts, categories, "asin").select("reviewerID", "category", "time").distinct()


def category_sequences(visits: DataFrame, folder: str, percent: int = 1) -> DataFrame:
    """Lists of two or three categories that at least ``percent`` % of the reviewers in ``visits``
    show, one after another at rising times: pattern, reviewers and their share.

    Of a reviewer's visits to a category only the first and last matter, and the first one after
    another category's first. So a reviewer has one row for each pair of categories at most, however
    many reviews they wrote. A list of three is counted only if its neighbours are common as pairs.
    """
    visits = write_table(visits, f"{folder}/visits")
    spans = visits.groupBy("reviewerID", "category").agg(F.min("time").alias("first"), F.max("time").alias("last"))
    spans = spans.groupBy("reviewerID").agg(F.collect_list(F.struct("category", "first", "last")).alias("spans"))
    spans = write_table(spans, f"{folder}/spans")
    total = spans.count()

    def common(rows: DataFrame, *steps: str) -> DataFrame:
        counts = rows.groupBy(*steps).agg(F.count(F.lit(1)).alias("reviewers"))
        return counts.where(F.col("reviewers") * 100 >= percent * total)

    before = F.filter("spans", lambda span: span["first"] < F.col("time"))
    moves = skew_join(visits, spans, "reviewerID").select(
        "reviewerID", F.explode(before["category"]).alias("a"), F.col("category").alias("b"), "time"
    )
    moves = write_table(moves.groupBy("reviewerID", "a", "b").agg(F.min("time").alias("time")), f"{folder}/moves")
    pairs = write_table(common(moves, "a", "b"), f"{folder}/pairs")
    later = F.filter("spans", lambda span: span["last"] > F.col("time"))
    thirds = (
        moves.join(pairs.select("a", "b"), ["a", "b"])
        .join(spans, "reviewerID")
        .select("a", "b", F.explode(later["category"]).alias("c"))
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
    )
    found = pairs.select(F.array("a", "b").alias("pattern"), "reviewers").unionByName(
        common(thirds, "a", "b", "c").select(F.array("a", "b", "c").alias("pattern"), "reviewers")
    )
    return found.withColumn("share", F.col("reviewers") / F.lit(total))


def buying_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of two or three categories that at least 1 % of the reviewers went through."""
    run = f"{output_path(spark, 'buying_sequences', folder)}/{uuid.uuid4().hex}"
    return category_sequences(category_visits(tables.reviews(spark, folder), tables.products(spark, folder)), run)


# Reference SQL (DuckDB) stating what the job returns, used by the tests.
BUYING_SEQUENCES_SQL = f"""
WITH c AS (SELECT asin, min(category) AS category FROM ({DECODED_PRODUCTS_SQL}) GROUP BY asin),
f AS (SELECT reviewerID, asin, min(unixReviewTime) AS t FROM reviews
      WHERE reviewerID IS NOT NULL AND unixReviewTime IS NOT NULL GROUP BY ALL),
h AS (SELECT DISTINCT reviewerID, category, t FROM f JOIN c USING (asin) WHERE category IS NOT NULL),
p AS (SELECT DISTINCT x.reviewerID, [x.category, y.category] AS pattern
      FROM h x JOIN h y ON x.reviewerID = y.reviewerID AND x.t < y.t
      UNION ALL
      SELECT DISTINCT x.reviewerID, [x.category, y.category, z.category]
      FROM h x JOIN h y ON x.reviewerID = y.reviewerID AND x.t < y.t
      JOIN h z ON y.reviewerID = z.reviewerID AND y.t < z.t),
n AS (SELECT count(DISTINCT reviewerID) AS n FROM h)
SELECT pattern, count(*) AS reviewers, count(*) / any_value(n) AS share
FROM p, n GROUP BY pattern HAVING count(*) * 100 >= any_value(n)
"""
