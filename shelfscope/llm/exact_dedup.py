"""Exact duplicates by a stream with keyed state on disk.

Documents pass through a streaming aggregate whose state (RocksDB, no expiry) holds, for every
text digest seen, the smallest document id, where that document's content lies (file and row)
and the number of copies. A digest that is seen again is only a hit: the texts of all hits are
then read at their places and compared in full, so unlike texts with one digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_folder, small, stored

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition has a store of its own; reserving disk for each one's logs adds up.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


#: Rows with digests and places that may be sent to every executor.
PLACED_ROWS = 200_000


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB; a stream copies the settings as it
    starts."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _with_places(docs: DataFrame) -> DataFrame:
    """``docs`` with _file and _row, where each row is read from. Rows that don't come from Parquet
    files are stored first."""
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select("*", place["file_path"].alias("_file"), place["row_index"].alias("_row"))
    except AnalysisException:
        return _with_places(stored(docs, new_folder(docs.sparkSession, "documents")))


def track_digests(arrivals: DataFrame, table: str, checkpoint: str) -> None:
    """Run the stream ``arrivals`` (digest, doc_id, file, row) over everything that is available.

    For each digest that a micro-batch touched, ``table`` gets a row with its first document and
    its copies so far. State lasts as long as ``checkpoint``: a later run goes on from there.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"))
    classes = arrivals.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={number}")

    with _state_on_disk(arrivals.sparkSession):
        query = (
            classes.writeStream.foreachBatch(write)
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): digest, keep_id, group_size and kept.

    Texts are equal when they are identical with each run of ASCII white space as one space.
    NULL texts count as empty and equal each other. Of equal texts the row with the smallest
    doc_id stays, a NULL doc_id coming last; of repeated rows with that id, one stays. Other
    columns are ignored. An empty table gives no rows.
    """
    found = _judged(_with_places(docs.select("doc_id", "text")), digest)
    return found.select("doc_id", "keep_id", "group_size", "kept", "digest")


def _judged(placed: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What ``exact_duplicates`` gives, with the file and row of each document."""
    spark = placed.sparkSession
    folder = new_folder(spark, "exact-dedup")
    content = placed.select(
        "doc_id", normal_text(F.col("text")).alias("text"), F.col("_file").alias("file"), F.col("_row").alias("row")
    )
    seen = stored(content.select("doc_id", "file", "row", digest(F.col("text")).alias("digest")), f"{folder}/seen")

    track_digests(spark.readStream.schema(seen.schema).parquet(f"{folder}/seen"), f"{folder}/classes", f"{folder}/state")
    classes = spark.read.schema(
        "digest binary, first struct<no_id: boolean, doc_id: bigint, file: string, row: bigint>, copies bigint"
    ).parquet(f"{folder}/classes/batch=*")
    latest = classes.groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))
    repeated = stored(latest.where("copies > 1"), f"{folder}/repeated")

    # Most documents have no copy and meet no other row: their class is the row itself.
    hits = stored(
        seen.join(small(repeated, PLACED_ROWS), "digest").select("file", "row", "digest", "doc_id"), f"{folder}/hits"
    )
    texts = content.select("file", "row", "text").join(small(hits, PLACED_ROWS), ["file", "row"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"))
    variants = texts.groupBy("digest", "text").agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
    unlike = stored(
        variants.withColumn("text", F.lit(1)).groupBy("digest").agg(F.count("text").alias("texts")).where("texts > 1"),
        f"{folder}/unlike",
    ).select("digest")
    if unlike.isEmpty():
        known = seen.join(small(repeated, PLACED_ROWS), "digest", "left")
    else:
        alike = seen.join(small(unlike), "digest", "left_anti").join(small(repeated, PLACED_ROWS), "digest", "left")
        apart = texts.join(small(unlike), "digest", "left_semi").join(variants, ["digest", "text"])
        known = alike.unionByName(apart.select(*alike.columns))
    own = F.col("first").isNull()
    return known.select(
        "doc_id",
        F.when(own, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (own | ((F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row")))).alias("kept"),
        "digest",
        "file",
        "row",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``exact_duplicates`` keeps.

    Each row counts by itself, whether or not others have its doc_id or it has none.
    """
    placed = _with_places(docs)
    copies = stored(
        _judged(placed).where(~F.col("kept")).select(F.col("file").alias("_file"), F.col("row").alias("_row")),
        new_folder(docs.sparkSession, "exact-dedup-dropped"),
    )
    return placed.join(small(copies, PLACED_ROWS), ["_file", "_row"], "left_anti").select(*docs.columns)
