"""Streaming jobs: restarts neither lose nor repeat rows, and results equal the batch jobs."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from shelfscope.operators.reviews import reviewer_profiles
from shelfscope.plans.catalogue import dangling_reviews
from shelfscope.sources import tables
from shelfscope.streaming.reviews import (
    ingest_reviews,
    stream_daily_product_ratings,
    stream_dangling_reviews,
    stream_hourly_ratings,
    stream_reviewer_profiles,
)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_into_files(spark, reviews, folder, parts):
    """Write the reviews as ``parts`` files, each later file also repeating some earlier rows."""
    with_id = reviews.withColumn("_k", F.monotonically_increasing_id() % parts)
    for i in range(parts):
        chunk = with_id.where(F.col("_k") == i).drop("_k")
        if i > 0:
            chunk = chunk.unionByName(with_id.where(F.col("_k") == i - 1).drop("_k").limit(5))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage(spark, files, source, upto):
    """Copy the first ``upto`` prepared files into the streamed folder, one parquet file each."""
    for i, path in enumerate(files[:upto]):
        target = f"{source}/f{i}.parquet"
        if not os.path.exists(target):
            name = [n for n in os.listdir(path) if n.endswith(".parquet")][0]
            os.link(f"{path}/{name}", target)


def test_streams_resume_and_equal_batch(spark, data_dir, scratch):
    reviews = tables.reviews(spark, os.path.join(data_dir, "sf0.001"))
    files = _split_into_files(spark, reviews, f"{scratch}/prepared", 4)
    source = f"{scratch}/source"
    os.makedirs(source)
    delivered = None
    for upto in (2, 4):  # a stop after two files, then a restart that finds two more
        _stage(spark, files, source, upto)
        ingested = ingest_reviews(spark, source, f"{scratch}/ingest", f"{scratch}/ck1", 1)
        # Compacting every two batches folds committed partials into snapshots in both runs.
        profiles = stream_reviewer_profiles(
            spark, source, f"{scratch}/prof", f"{scratch}/ck2", 1, compact_every=2
        )
        daily = stream_daily_product_ratings(
            spark, source, f"{scratch}/daily", f"{scratch}/ck3", 1, compact_every=2
        )
        flagged = stream_dangling_reviews(
            spark, source, tables.products(spark, os.path.join(data_dir, "sf0.001")),
            f"{scratch}/dangling", f"{scratch}/ck4", 1,
        )
        delivered = spark.read.schema(tables.REVIEWS_SCHEMA).parquet(source)
        _same(ingested, delivered.distinct())
        _same(profiles, reviewer_profiles(delivered))
        products = tables.products(spark, os.path.join(data_dir, "sf0.001"))
        _same(flagged, dangling_reviews(delivered, products))
        assert daily.agg(F.sum("reviews")).first()[0] == delivered.where(
            F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull()
        ).count()
    snapshots = sorted(os.listdir(f"{scratch}/prof_compact"))
    assert snapshots[-1] == "upto=3"
    same_daily = stream_daily_product_ratings(
        spark, source, f"{scratch}/daily", f"{scratch}/ck3", 1, compact_every=2
    )
    _same(same_daily, daily)
    # Running again with nothing new changes nothing.
    again = ingest_reviews(spark, source, f"{scratch}/ingest", f"{scratch}/ck1", 1)
    _same(again, delivered.distinct())


def test_large_batches_are_dealt_to_more_tasks(spark, scratch, monkeypatch):
    # Made-up reviews of 500 products, one of which the catalogue has.
    row = lambda i: tuple({"asin": f"p{i % 500}", "overall": float(i)}.get(f.name) for f in tables.REVIEWS_SCHEMA.fields[:-1])
    reviews = spark.createDataFrame([(*row(i), datetime(2016, 1, 1)) for i in range(2000)], tables.REVIEWS_SCHEMA)
    reviews.write.parquet(f"{scratch}/source")
    products = spark.createDataFrame([("p1",)], "asin string")
    dealt = []

    def noted(batch, keys):
        dealt.append(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return dangling_reviews(batch, keys)

    monkeypatch.setattr("shelfscope.streaming.reviews.dangling_reviews", noted)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = stream_dangling_reviews(spark, f"{scratch}/source", products, f"{scratch}/table", f"{scratch}/checkpoint", rows_per_task=50)
    _same(found, reviews.where("asin != 'p1'"))
    assert dealt == [40] and spark.conf.get("spark.sql.shuffle.partitions") == usual


def test_hourly_ratings_watermark(spark, scratch):
    """A row older than the watermark is dropped. Spark judges lateness against the watermark
    that the previous micro-batch ended with, so the late row comes in the third file."""
    # Made-up review rows, one per streamed file.
    from datetime import datetime

    base = 1_400_000_000
    files = [
        [("r1", "a", None, None, None, 4.0, None, base, None)],
        [("r3", "a", None, None, None, 5.0, None, base + 60, None)],
        [("r2", "a", None, None, None, 2.0, None, base - 3 * 86400, None)],
    ]
    now = datetime(2016, 1, 1)
    source = f"{scratch}/hourly"
    os.makedirs(source)
    for i, rows in enumerate(files):
        spark.createDataFrame([r + (now,) for r in rows], tables.REVIEWS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{scratch}/h{i}")
        name = [n for n in os.listdir(f"{scratch}/h{i}") if n.endswith(".parquet")][0]
        os.link(f"{scratch}/h{i}/{name}", f"{source}/f{i}.parquet")
    out = stream_hourly_ratings(spark, source, f"{scratch}/ht", f"{scratch}/hk", "1 day", 1)
    rows = [(r["reviews"], r["mean_rating"]) for r in out.collect()]
    assert rows == [(2, 4.5)]
