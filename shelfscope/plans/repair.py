"""Product ids that name no product, and the ids that were probably meant."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.catalogue import related_edges
from shelfscope.operators.joins import distinct_keys
from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path, write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_id(key: Column) -> Column:
    """``key`` without spaces around it, A to Z in lower case."""
    return F.translate(F.trim(key), UPPER, LOWER)


def one_shorter(key: Column) -> Column:
    """Hashes of ``key`` and of all that is left when one of its characters is deleted."""
    cut = lambda at: F.concat(F.substring(key, F.lit(1), at - 1), F.substring(key, at + 1, F.length(key)))
    places = F.when(F.length(key) > 0, F.sequence(F.lit(1), F.length(key))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(F.array_append(places, F.length(key) + 1), lambda at: F.xxhash64(cut(at))))


def near_ids(ids: DataFrame, known: DataFrame, folder: str) -> DataFrame:
    """For each of the distinct ``ids`` (id), the nearest of the distinct ``known`` ids (known).

    Gives id, distance (0 or 1), candidates (how many known ids are that near) and only, the known id
    if there is one alone. Ids with none so near are left out. Two ids are one insertion, deletion or
    replacement apart only if they become equal when each loses a character or neither does, so an
    index of shortened ids finds them all, and few others, without comparing every pair.
    """
    plain = known.groupBy(plain_id(F.col("known")).alias("plain")).agg(
        F.count(F.lit(1)).alias("ids"), F.min("known").alias("first")
    )
    index = plain.select("*", F.explode(one_shorter(F.col("plain"))).alias("part"))
    asked = write_table(ids.select(plain_id(F.col("id")).alias("asked")).distinct(), f"{folder}/asked")
    pairs = asked.select("*", F.explode(one_shorter(F.col("asked"))).alias("part")).join(index, "part")
    near = pairs.select("asked", "plain", "ids", "first").distinct().withColumn("distance", F.levenshtein("asked", "plain", 1))
    best = (
        near.where("distance >= 0")
        .groupBy("asked", "distance")
        .agg(F.sum("ids").alias("candidates"), F.min("first").alias("first"))
        .groupBy("asked")
        .agg(F.min(F.struct("distance", "candidates", "first")).alias("best"))
    )
    return ids.withColumn("asked", plain_id(F.col("id"))).join(best, "asked").select(
        "id", "best.distance", "best.candidates", F.when(F.col("best.candidates") == 1, F.col("best.first")).alias("only")
    )


def dangling_ids(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct ids that reviews or related lists hold and the catalogue doesn't, and how often."""
    held = reviews.groupBy(F.col("asin").alias("id")).agg(F.count(F.lit(1)).alias("review_rows"))
    listed = related_edges(products).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("listings"))
    return (
        held.withColumn("listings", F.lit(0))
        .unionByName(listed.withColumn("review_rows", F.lit(0)))
        .where("id is not null")
        .groupBy("id")
        .agg(F.sum("review_rows").alias("review_rows"), F.sum("listings").alias("listings"))
        .join(distinct_keys(products, "asin", "id"), "id", "left_anti")
    )


def dangling_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """For every product id that names no product, the catalogue id that was probably meant."""
    products = tables.products(spark, folder)
    run = f"{output_path(spark, 'dangling_id_repair', folder)}/{uuid.uuid4().hex}"
    dangling = write_table(dangling_ids(tables.reviews(spark, folder), products), f"{run}/dangling")
    near = near_ids(dangling.select("id"), distinct_keys(products, "asin", "known"), run)
    return dangling.join(near, "id", "left").select(
        F.col("id").alias("dangling_id"), "review_rows", "listings", F.col("distance").cast("int"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.col("only").alias("suggested_asin"),
    )
