"""Registered streams and merges over a review table that is a folder of files and that grows."""

import os

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.joins import skew_join
from shelfscope.operators.reviews import reviewer_profiles
from shelfscope.functions.text import tokenize
from shelfscope.plans import history, quality
from shelfscope.sources import tables
from shelfscope.sources.csv import read_csv
from shelfscope.streaming import jobs


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def parts(spark, data_dir, scratch):
    """A folder whose review table has three files, and later reviews to add to it."""
    reviews = tables.reviews(spark, os.path.join(data_dir, "sf0.001"))
    later = F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(4)) == 0
    reviews.where(~later | later.isNull()).repartition(3).write.parquet(f"{scratch}/reviews.parquet")
    products = tables.products(spark, os.path.join(data_dir, "sf0.001"))
    products.write.parquet(f"{scratch}/products.parquet")
    return scratch, reviews.where(later)


def test_streams_read_every_file_and_later_ones(spark, parts):
    folder, later = parts
    for _ in range(2):
        delivered = tables.reviews(spark, folder)
        assert delivered.count() > 0
        _same(jobs.review_stream_ingest(spark, folder), delivered.distinct())
        _same(jobs.streaming_reviewer_profiles(spark, folder), reviewer_profiles(delivered))
        daily = jobs.streaming_daily_product_ratings(spark, folder)
        dated = delivered.where("asin is not null and unixReviewTime is not null")
        assert daily.agg(F.sum("reviews")).head()[0] == dated.count()
        assert jobs.streaming_dangling_reviews(spark, folder).count() > 0
        assert jobs.watermarked_hourly_ratings(spark, folder).count() > 0
        later.write.mode("append").parquet(f"{folder}/reviews.parquet")


def test_upsert_takes_rows_added_at_the_same_place(spark, parts):
    folder, later = parts
    for _ in range(2):
        merged = history.reviews_upsert(spark, folder)
        _same(merged, history.latest_review_per_pair(spark, folder))
        assert merged.groupBy("reviewerID", "asin").count().where("count > 1").isEmpty()
        later.write.mode("append").parquet(f"{folder}/reviews.parquet")


def test_ingest_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], tables.REVIEWS_SCHEMA).write.parquet(f"{scratch}/reviews.parquet")
    assert jobs.review_stream_ingest(spark, scratch).isEmpty()


def test_flags_are_checked(spark):
    good = spark.createDataFrame([(0,), (1,)], "flag int")
    assert [r[0] for r in good.select(quality.checked_flag("flag")).collect()] == [0, 1]
    with pytest.raises(Exception, match="neither 0 nor 1"):
        spark.createDataFrame([(2,)], "flag int").select(quality.checked_flag("flag")).collect()


def test_csv_columns_are_found_by_name(spark, scratch):
    with open(f"{scratch}/products.csv", "w") as f:
        f.write("title,extra,price,asin\nKettle,x,2.5,B1\nNA,y,,B2\n")
    schema = tables.PRODUCTS_SCHEMA
    rows = read_csv(spark, f"{scratch}/products.csv", schema).select("asin", "title", "price", "brand").collect()
    assert [tuple(r) for r in rows] == [("B1", "Kettle", 2.5, None), ("B2", None, None, None)]


def test_rows_without_key_are_spread(spark):
    large = spark.createDataFrame([(None, i) for i in range(400)] + [("a", 1), ("b", 2)], "k string, n int")
    small = spark.createDataFrame([("a",)], "k string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left = skew_join(large, small, "k", "left_anti")
        assert left.count() == 401
        assert left.where("k is null").select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tokens_map_single_characters(spark):
    df = spark.createDataFrame([("ΟΔΟΣ İZ Big",)], "t string")
    assert df.select(tokenize(F.col("t"))).head()[0] == ["οδοσ", "iz", "big"]
