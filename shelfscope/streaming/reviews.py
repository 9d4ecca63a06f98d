"""Review jobs kept current over a stream of review files.

Every job reads new review files with Structured Streaming and hands each micro-batch, a plain
DataFrame, to ``foreachBatch``. What a batch writes is keyed by the batch id (a
``batch_id=<n>`` folder overwritten as a whole) or made idempotent by an anti-join, so a batch
that is replayed after a crash or restart replaces its own output instead of adding to it; the
checkpoint records which files each batch read, so nothing is skipped either. Together that
gives exactly-once results whatever the batch sizes.

Aggregating jobs store mergeable partial aggregates per batch (counts, sums, minima) rather than
holding running totals in the streaming state store: the table is the state, it never has to
fit in executor memory, and rows that arrive years late still land in their group. Reading a
job's result merges the partials with one grouped aggregate; every so many batches the
committed partials are folded into a snapshot, so a read covers a snapshot and a few batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfscope.functions.text import clean_double, utc_date_of_micros, utc_date_of_seconds
from shelfscope.operators.history import last_version, merge_latest
from shelfscope.operators.joins import ROWS_PER_TASK, distinct_keys
from shelfscope.operators.reviews import (
    merge_reviewer_partials,
    reviewer_partials,
    reviewer_profiles_from_partials,
    usable,
)
from shelfscope.plans.catalogue import dangling_reviews
from shelfscope.sources.tables import REVIEWS_SCHEMA

REVIEW_COLUMNS = [f.name for f in REVIEWS_SCHEMA.fields]
_INGESTED_SCHEMA = StructType([*REVIEWS_SCHEMA.fields, StructField("ingest_month", DateType())])
BatchWriter = Callable[[DataFrame, int], None]
Combine = Callable[[DataFrame], DataFrame]


# ---------------------------------------------------------------- running a stream


def review_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of review rows from the Parquet files in the folder ``source``, or in what fits it
    as a pattern, with the declared review schema."""
    reader = spark.readStream.schema(REVIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(stream: DataFrame, write_batch: BatchWriter, checkpoint: str, mode: str = "append") -> None:
    """Process every file available now, batch by batch, then stop; resumes from
    ``checkpoint`` when it already holds progress."""
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _write_batch_folder(table: str) -> BatchWriter:
    """Write each batch's rows to ``<table>/batch_id=<n>``, replacing that folder on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch folders of ``table``; an empty table before the first batch."""
    if not _table_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table)


# ---------------------------------------------------------------- compacted partials


def _numbered_children(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the children ``<prefix>n`` of ``path`` whose write committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith(prefix) or not name[len(prefix):].isdigit():
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(name[len(prefix):]))
    return sorted(found)


def _partials(spark: SparkSession, table: str, schema: str, upto: int | None = None) -> DataFrame:
    """The newest committed snapshot with the batch folders after it (up to batch ``upto``
    when given). ``schema`` is the partial schema without ``batch_id``."""
    snapshots = _numbered_children(spark, f"{table}_compact", "upto=")
    start = snapshots[-1] if snapshots else -1
    parts = read_batches(spark, table, schema + ", batch_id int").where(
        F.col("batch_id") > start
    )
    if upto is not None:
        parts = parts.where(F.col("batch_id") <= upto)
    parts = parts.drop("batch_id")
    if start < 0:
        return parts
    return spark.read.parquet(f"{table}_compact/upto={start}").unionByName(parts)


def read_partials(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Every partial aggregate of a stream: the newest committed compacted snapshot (covering
    batches up to ``n``) together with the batch folders after ``n``."""
    return _partials(spark, table, schema)


def compact_partials(spark: SparkSession, table: str, schema: str, combine: Combine, every: int) -> None:
    """Merge the partials of all batches into a snapshot once ``every`` batches have come since the
    last one, so reading costs a snapshot plus a few batches.

    Call it when the stream has stopped without an error: all batches are committed then, and
    Spark never replays those, so results stay exactly-once. Batch folders are left in place;
    readers skip those that the newest snapshot covers.
    """
    batches = _numbered_children(spark, table, "batch_id=")
    snapshots = _numbered_children(spark, f"{table}_compact", "upto=")
    start = snapshots[-1] if snapshots else -1
    if sum(batch > start for batch in batches) >= every:
        merged = combine(_partials(spark, table, schema, upto=batches[-1]))
        merged.write.mode("overwrite").parquet(f"{table}_compact/upto={batches[-1]}")


# ---------------------------------------------------------------- ingest without repeats


def _ingested(spark: SparkSession, table: str) -> DataFrame:
    """The review table as far as it is written; a first write that was stopped left no rows."""
    if not _table_exists(spark, table):
        return spark.createDataFrame([], _INGESTED_SCHEMA)
    return spark.read.schema(_INGESTED_SCHEMA).parquet(table)


def _ingest_batch(table: str) -> BatchWriter:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (
            batch.dropDuplicates()
            .withColumn(
                "ingest_month",
                F.trunc(utc_date_of_micros(F.unix_micros(F.col("ingested_at"))), "month"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            if _table_exists(spark, table):
                # A batch spans a few arrival months (a list bounded by the calendar), and only
                # those partitions of the stored table can hold its repeats.
                months = [r[0] for r in rows.select("ingest_month").distinct().collect()]
                stored = _ingested(spark, table).where(F.col("ingest_month").isin(months))
                r, s = rows.alias("r"), stored.alias("s")
                # ingested_at is never NULL, so it and its month are ordinary equi-join keys.
                same = [F.col("r.ingest_month") == F.col("s.ingest_month")] + [
                    F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in REVIEW_COLUMNS
                ]
                new_rows = r.join(s, same, "left_anti").select("r.*")
            else:
                new_rows = rows
            new_rows.write.mode("append").partitionBy("ingest_month").parquet(table)
        finally:
            rows.unpersist()

    return write


def ingest_reviews(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each distinct review row under ``source`` to ``table`` once.

    Exact repeats are dropped within a batch and against what the table already holds, so a
    repeat arriving in a later batch, or a replayed batch, adds nothing. Edits and late rows are
    different rows and are kept. Returns the table.
    """
    run_available(review_stream(spark, source, max_files_per_trigger), _ingest_batch(table), checkpoint)
    return _ingested(spark, table).select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------- reviewer profiles


_PARTIAL_PROFILE_SCHEMA = (
    "reviewerID string, products bigint, rating_sum double, rated bigint, "
    "reviewing_since int, helpful_votes bigint, total_votes bigint"
)


def stream_reviewer_profiles(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 32,
) -> DataFrame:
    """Per-reviewer partial profiles for each batch, merged into the current profiles; equal to
    the batch profiles of every row read so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_folder(table)(reviewer_partials(batch), batch_id)

    run_available(review_stream(spark, source, max_files_per_trigger), write, checkpoint)
    compact_partials(spark, table, _PARTIAL_PROFILE_SCHEMA, merge_reviewer_partials, compact_every)
    return reviewer_profiles_from_partials(read_partials(spark, table, _PARTIAL_PROFILE_SCHEMA))


# ---------------------------------------------------------------- daily product ratings


_DAILY_SCHEMA = "asin string, day date, reviews bigint, rated bigint, rating_sum double"


def merge_daily_partials(parts: DataFrame) -> DataFrame:
    """Combine daily partials into one partial row per (asin, day)."""
    return parts.groupBy("asin", "day").agg(
        F.sum("reviews").cast("long").alias("reviews"),
        F.sum("rated").cast("long").alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def daily_partials(reviews: DataFrame) -> DataFrame:
    """Per (asin, UTC review day) of one batch: rows, rated rows and the rating sum."""
    r = reviews.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
    return (
        r.select(
            "asin",
            utc_date_of_seconds(F.col("unixReviewTime")).alias("day"),
            clean_double(F.col("overall")).alias("overall"),
        )
        .groupBy("asin", "day")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("overall").alias("rated"),
            F.sum("overall").alias("rating_sum"),
        )
    )


def stream_daily_product_ratings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = 32,
) -> DataFrame:
    """Per product and review day: reviews, rated reviews and mean rating, with late rows
    counted toward their own day however late they arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch_folder(table)(daily_partials(batch), batch_id)

    run_available(review_stream(spark, source, max_files_per_trigger), write, checkpoint)
    compact_partials(spark, table, _DAILY_SCHEMA, merge_daily_partials, compact_every)
    merged = merge_daily_partials(read_partials(spark, table, _DAILY_SCHEMA))
    return merged.select(
        "asin", "day", "reviews", "rated", (F.col("rating_sum") / F.col("rated")).alias("mean_rating")
    )


# ---------------------------------------------------------------- current product ratings


_CURRENT_SCHEMA = "asin string, reviewers bigint, rated bigint, mean_rating double"


def read_current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The ratings that ``stream_current_ratings`` last stored at ``table``."""
    version = last_version(spark, f"{table}/ratings")
    if version is None:
        return spark.createDataFrame([], _CURRENT_SCHEMA)
    return spark.read.schema(_CURRENT_SCHEMA).parquet(f"{table}/ratings/version={version}")


def stream_current_ratings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per product: its reviewers, those whose latest review has a rating, and the mean of these.

    ``table`` holds the latest review of each reviewer and product, and the ratings that follow
    from them after each batch. Repeats and older versions change neither, whatever the order in
    which they arrive, so a batch that is replayed is harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = usable(batch).select(
            "reviewerID", "asin", "unixReviewTime", "ingested_at", clean_double(F.col("overall")).alias("overall")
        )
        order = ("unixReviewTime", "ingested_at", "overall")
        latest = merge_latest(batch.sparkSession, f"{table}/latest", versions, order=order)
        ratings = latest.groupBy("asin").agg(
            F.count(F.lit(1)).alias("reviewers"), F.count("overall").alias("rated"), F.avg("overall").alias("mean_rating")
        )
        ratings.write.mode("overwrite").parquet(f"{table}/ratings/version={batch_id}")

    run_available(review_stream(spark, source, max_files_per_trigger), write, checkpoint)
    return read_current_ratings(spark, table)


# ---------------------------------------------------------------- dangling reviews


def stream_dangling_reviews(
    spark: SparkSession,
    source: str,
    products: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Quarantine, batch by batch, every review row whose asin is NULL or names no product in
    the fixed catalogue ``products``. Returns the quarantine table.

    Spark merges small tasks of a join but doesn't cut large ones, so a large batch is dealt to more
    tasks here: one for every ``rows_per_task`` reviews.
    """
    keys = distinct_keys(products, "asin")
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The stream has a session of its own, so other queries keep their setting.
        tasks = max(usual, -(-batch.count() // rows_per_task))
        batch.sparkSession.conf.set("spark.sql.shuffle.partitions", tasks)
        _write_batch_folder(table)(dangling_reviews(batch, keys), batch_id)

    run_available(review_stream(spark, source, max_files_per_trigger), write, checkpoint)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEWS_SCHEMA.fields)
    return read_batches(spark, table, schema + ", batch_id int").select(*REVIEW_COLUMNS)


# ---------------------------------------------------------------- watermarked hourly ratings


_HOURLY_SCHEMA = (
    "hour_start timestamp, hour_end timestamp, reviews bigint, rated bigint, "
    "mean_rating double, batch_id int"
)


def stream_hourly_ratings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    watermark: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly review counts and mean rating by review time. Rows whose review time is older
    than the watermark (the latest review time seen by the end of the previous micro-batch,
    less ``watermark``) are dropped, and the state of closed hours is released. Each batch writes the hours it changed; the latest
    version of each hour is the result."""
    stream = review_stream(spark, source, max_files_per_trigger)
    timed = stream.where(F.col("unixReviewTime").isNotNull()).select(
        F.timestamp_seconds(F.col("unixReviewTime")).alias("event_time"),
        clean_double(F.col("overall")).alias("overall"),
    )
    hourly = (
        timed.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("overall").alias("rated"),
            F.avg("overall").alias("mean_rating"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "reviews",
            "rated",
            "mean_rating",
        )
    )
    run_available(hourly, _write_batch_folder(table), checkpoint, mode="update")
    versions = read_batches(spark, table, _HOURLY_SCHEMA)
    latest = versions.groupBy("hour_start").agg(
        F.max_by(F.struct("hour_end", "reviews", "rated", "mean_rating"), F.col("batch_id")).alias("v")
    )
    return latest.select("hour_start", "v.hour_end", "v.reviews", "v.rated", "v.mean_rating")
