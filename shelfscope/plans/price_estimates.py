"""Missing catalogue prices, estimated from what else is known of each product.

Prices are compared by ratio, as logarithms. A product's category, then its brand, moves the
estimate away from the mean of all prices, the less so the fewer prices it has. Prices seen when the
product's page was read then move it further, as far as they proved to tell known prices.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import clean_double
from shelfscope.operators.catalogue import with_top_category
from shelfscope.operators.joins import skew_join
from shelfscope.plans.text_ratings import in_fit_part
from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path, write_json, write_table

#: A group's mean counts as much as the mean of all once it has this many prices.
PRIOR_PRICES = 20


def _level(price: Column) -> Column:
    """A price as a logarithm; NULL if it is missing, negative or infinite."""
    price = clean_double(price)
    return F.when((price >= 0) & (price < float("inf")), F.log1p(price))


def _with_group(rows: DataFrame, group: str, folder: str) -> DataFrame:
    """``rows`` with ``base`` moved towards the known levels of their ``group``."""
    gap = F.col("known") - F.col("base")
    moves = rows.groupBy(group).agg((F.sum(gap) / (F.count(gap) + PRIOR_PRICES)).alias("_move")).where("_move is not null")
    moved = F.col("base") + F.coalesce("_move", F.lit(0.0))
    return write_table(skew_join(rows, moves, group, "left").withColumn("base", moved).drop("_move"), folder)


def estimate_prices(products: DataFrame, crawls: DataFrame, folder: str) -> DataFrame:
    """Each row of ``products`` as asin, brand, category, price, part and estimate.

    part is ``missing`` where there is no price (NaN is none). All priced rows of a product are in the
    same part, ``fit`` or ``held_out``, and only prices of ``fit`` are learned from. Without any the
    estimates are NULL. Products without category, brand or crawls are estimated from the rest.
    """
    price = clean_double(F.col("price"))
    part = F.when(price.isNull(), "missing").when(in_fit_part(F.col("asin")), "fit").otherwise("held_out")
    rows = with_top_category(products.select("asin", "price", "brand", "categories")).select(
        "asin", price.alias("price"), "brand", "category", part.alias("part")
    )
    rows = write_table(rows.withColumn("known", F.when(F.col("part") == "fit", _level(F.col("price")))), f"{folder}/rows")
    rows = rows.withColumn("base", rows.agg(F.avg("known")).scalar())
    rows = _with_group(rows, "category", f"{folder}/by-category")
    rows = _with_group(rows, "brand", f"{folder}/by-brand")
    seen = crawls.groupBy("asin").agg(F.avg(_level(F.col("price"))).alias("seen")).where("seen is not null")
    rows = write_table(skew_join(rows, seen, "asin", "left"), f"{folder}/with-crawls")
    gap = F.col("seen") - F.col("base")
    trust = rows.where("known is not null").agg(F.try_divide(F.sum(gap * (F.col("known") - F.col("base"))), F.sum(gap * gap)))
    level = F.col("base") + F.coalesce(gap * F.coalesce(trust.scalar(), F.lit(0.0)), F.lit(0.0))
    estimate = F.when(level.isNotNull(), F.greatest(F.expm1(level), F.lit(0.0)))
    return rows.select("asin", "brand", "category", "price", "part", estimate.alias("estimate"))


def held_out_errors(estimated: DataFrame) -> DataFrame:
    """Mean absolute errors on held-out prices: of the estimates, and of filling in the mean or the
    median (to a ten-thousandth of the ranks) of the prices learned from."""
    fit = estimated.where("part = 'fit'")
    mean, median = fit.agg(F.avg("price")).scalar(), fit.agg(F.percentile_approx("price", 0.5, 10_000)).scalar()
    fills = {"estimate": F.col("estimate"), "mean": mean, "median": median}
    errors = [F.avg(F.abs(F.col("price") - fill)).alias(f"{name}_error") for name, fill in fills.items()]
    return estimated.where("part = 'held_out'").agg(F.count(F.lit(1)).alias("held_out"), *errors)


def price_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """The estimated price of every catalogue row. Also writes the catalogue's prices with missing
    ones filled in, and a report of the errors on held-out prices."""
    run = f"{output_path(spark, 'price_imputation_model', folder)}/{uuid.uuid4().hex}"
    crawls = tables.product_crawls(spark, folder)
    estimated = write_table(estimate_prices(tables.products(spark, folder), crawls, run), f"{run}/estimated")
    filled = F.coalesce("price", "estimate").alias("price")
    write_table(estimated.select("asin", "brand", "category", filled, F.col("price").isNull().alias("estimated")), f"{run}/filled")
    write_json(held_out_errors(estimated), f"{run}/report")
    return estimated.select("asin", "price", "part", "estimate")
