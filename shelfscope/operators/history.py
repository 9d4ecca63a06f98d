"""Repeated deliveries and later versions of the same record.

Reviews arrive more than once (exact copies) and are edited (same reviewer and product, later
times). Products are re-crawled. These operators pick one row per key with an aggregate over a
total order, so the choice is deterministic: a recomputed task after an executor loss, a rerun,
or a different split into batches picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.sinks import ensure_checkpoint_dir

#: Row hashes that may be sent to every executor.
BROADCAST_HASHES = 1_000_000


def exact_copies(df: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with ``copies``; NULL equals NULL.

    A count of 64-bit row hashes comes first. While the repeated ones are few enough for a
    broadcast, only rows that have one are shuffled whole.
    """
    ensure_checkpoint_dir(df.sparkSession)
    digest = F.xxhash64(*df.columns)
    repeated = df.groupBy(digest.alias("_digest")).count().where("count > 1").select("_digest").checkpoint()
    if repeated.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        df = df.join(F.broadcast(repeated), digest == repeated["_digest"], "left_semi")
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """One row per non-NULL key: the greatest by ``order`` (NULL lowest), ties broken by the
    remaining columns so the pick is deterministic. Exact copies collapse to one row."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in list(order) + rest])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    picked = (
        df.where(present)
        .groupBy(*keys)
        .agg(F.max(ranked).alias("_row"))
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest]).select(
        *df.columns
    )


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct key with all columns of one of its rows (the greatest row)."""
    rest = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


REVIEW_KEY = ("reviewerID", "asin")
REVIEW_ORDER = ("unixReviewTime", "ingested_at")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """The latest version of each (reviewerID, asin) review: greatest review time, then arrival."""
    return latest_per_key(reviews, REVIEW_KEY, REVIEW_ORDER)


def merge_latest(
    spark: SparkSession,
    table: str,
    updates: DataFrame,
    keys: Sequence[str] = REVIEW_KEY,
    order: Sequence[str] = REVIEW_ORDER,
) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``table``: per key, the later row by ``order``
    wins. Returns the table, which has one row per key.

    A merge that brings rows the table doesn't have writes them and the table's other rows as its
    next version; readers of an older version are not disturbed. Other merges write nothing. The
    latest row per key doesn't depend on grouping, so the table is the same however the rows
    were split into merges and in whatever order those ran.
    """
    latest = latest_per_key(updates, keys, order)
    number = last_version(spark, table)
    if number is not None:
        stored = spark.read.schema(updates.schema).parquet(f"{table}/version={number}")
        if latest.subtract(stored).isEmpty():
            return stored
        latest = latest_per_key(stored.unionByName(latest), keys, order)
    target = f"{table}/version={0 if number is None else number + 1}"
    latest.write.mode("overwrite").parquet(target)
    return spark.read.schema(updates.schema).parquet(target)


def last_version(spark: SparkSession, table: str) -> int | None:
    """The newest version of ``table`` whose write finished (its ``_SUCCESS`` marker exists)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(f.getPath().getParent().getName().partition("=")[2]) for f in found or []), default=None)
