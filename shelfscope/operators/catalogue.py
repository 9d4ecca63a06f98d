"""Catalogue operators: typed nested columns, categories, ranks and related-product edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.literals import (
    decode_categories,
    decode_related,
    decode_sales_rank,
    first_entry,
    top_category,
)
from shelfscope.functions.text import clean_double
from shelfscope.operators.joins import skew_join
from shelfscope.sources.sinks import ensure_checkpoint_dir

NESTED_COLUMNS = ("categories", "salesRank", "related")
_DECODERS = {
    "categories": decode_categories,
    "salesRank": decode_sales_rank,
    "related": decode_related,
}


def decode_products(products: DataFrame) -> DataFrame:
    """Typed products: nested text decoded, plus ``bad_fields`` naming, in column order, the
    nested columns whose non-NULL text did not decode."""
    staged = products.select(
        "asin",
        "title",
        "price",
        "brand",
        *[F.col(c).alias(f"_raw_{c}") for c in NESTED_COLUMNS],
        *[_DECODERS[c](F.col(c)).alias(f"_dec_{c}") for c in NESTED_COLUMNS],
    )
    flags = [
        F.when(F.col(f"_raw_{c}").isNotNull() & F.col(f"_dec_{c}").isNull(), F.lit(c))
        for c in NESTED_COLUMNS
    ]
    return staged.select(
        "asin",
        "title",
        "price",
        "brand",
        *[F.col(f"_dec_{c}").alias(c) for c in NESTED_COLUMNS],
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("bad_fields"),
    )


def decode_outcomes(products: DataFrame) -> DataFrame:
    """Per nested column: NULL, undecodable, empty and decoded cells, in one pass."""
    aggs = []
    for c in NESTED_COLUMNS:
        d = _DECODERS[c](F.col(c))
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & d.isNull()).alias(f"{c}__bad"),
            F.count_if(F.size(d) == 0).alias(f"{c}__empty"),
            F.count_if(d.isNotNull()).alias(f"{c}__ok"),
        ]
    wide = products.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("null_values"),
                        F.col(f"{c}__bad").alias("undecodable_values"),
                        F.col(f"{c}__empty").alias("empty_values"),
                        F.col(f"{c}__ok").alias("decoded_values"),
                    )
                    for c in NESTED_COLUMNS
                ]
            )
        ).alias("s")
    ).select("s.*")


def with_top_category(products: DataFrame, name: str = "category") -> DataFrame:
    return products.withColumn(name, top_category(decode_categories(F.col("categories"))))


def with_best_sales_rank(products: DataFrame) -> DataFrame:
    best = first_entry(decode_sales_rank(F.col("salesRank")))
    return products.withColumns(
        {"bestSalesCategory": best["key"], "bestSalesRank": best["value"]}
    )


def product_categories(products: DataFrame) -> DataFrame:
    """One row per distinct ``asin`` with the least non-NULL top category among its rows."""
    return (
        with_top_category(products.select("asin", "categories"))
        .groupBy("asin")
        .agg(F.min("category").alias("category"))
    )


def related_edges(products: DataFrame, relation: str | None = None) -> DataFrame:
    """One row per listed id: ``(src, relation, position, dst)``; repeats kept.

    The map is exploded first and then each list, so one NULL list cannot blank out the rest.
    """
    # The outer explodes keep NULL and empty values as one NULL row, dropped right after. An
    # inner explode would make the optimiser infer a not-empty filter on the decoded value and
    # push it below the projection, evaluating the decoder again for that filter.
    rel = products.select(
        F.col("asin").alias("src"), decode_related(F.col("related")).alias("_rel")
    )
    entries = rel.select("src", F.explode_outer("_rel").alias("relation", "_ids")).where(
        F.col("relation").isNotNull()
    )
    if relation is not None:
        entries = entries.where(F.col("relation") == relation)
    return (
        entries.select("src", "relation", F.posexplode_outer("_ids").alias("position", "dst"))
        .where(F.col("position").isNotNull())
        .select("src", "relation", F.col("position").cast("int"), "dst")
    )


def priced_products(products: DataFrame) -> DataFrame:
    """Per distinct asin: sum and number of non-NULL prices over its rows."""
    price = clean_double(F.col("price"))
    return (
        products.select("asin", price.alias("price"))
        .where(F.col("price").isNotNull())
        .groupBy("asin")
        .agg(F.sum("price").alias("price_sum"), F.count("price").alias("priced"))
    )


def related_lists(products: DataFrame) -> DataFrame:
    """Per products row and relation that it has: ``asin``, ``relation`` and the listed ``ids``.

    The table is checkpointed, so that jobs with several passes over it decode the text once.
    """
    ensure_checkpoint_dir(products.sparkSession)
    lists = products.select(
        "asin", F.explode_outer(decode_related(F.col("related"))).alias("relation", "ids")
    )
    return lists.where(F.col("relation").isNotNull()).checkpoint()


def neighbour_mean_prices(lists: DataFrame, products: DataFrame) -> DataFrame:
    """Per (asin, relation) of ``lists``: mean price over every (listed id, products row) pair whose
    asin equals the id, pooled over all rows of the listing asin. Repeated ids and repeated rows
    count each time; NULL prices are skipped. ``lists`` (asin, relation, ids) is read twice.

    Prices are summed per asin first, so each listing joins one row; a popular listed id is a
    hot key on the listings' side, which ``skew_join`` spreads over several tasks.
    """
    listed = lists.select("asin", "relation", F.explode_outer("ids").alias("_id")).where("_id is not null")
    priced = priced_products(products).withColumnRenamed("asin", "_id")
    return (
        skew_join(listed, priced, "_id", "inner")
        .groupBy("asin", "relation")
        .agg((F.sum("price_sum") / F.sum("priced")).alias("meanPrice"))
    )


def relation_list(products: DataFrame, relation: str) -> DataFrame:
    """Per products row: its asin, the name ``relation`` and the list under it (NULL when absent)."""
    ids = F.try_element_at(decode_related(F.col("related")), F.lit(relation))
    return products.select("asin", F.lit(relation).alias("relation"), ids.alias("ids"))
