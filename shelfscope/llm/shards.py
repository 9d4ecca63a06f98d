"""Contiguous shards of near equal bytes, cut from global prefix sums.

Rows are put in one global order, spread over ranges of it. Each range's total gives the position
where the next one begins, so a row's position in the whole needs only its own range. The order
is by text, so equal texts lie together, and a cut that falls into a small group of them moves
to the group's edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_folder, stored


def _cuts(placed: DataFrame, total: int, shards: int, slack: float) -> list[int]:
    """The byte positions where shards 1, 2, ... begin."""
    target = total / shards
    aims = [round(target * k) for k in range(1, shards)]
    crossed = F.floor((F.col("start") + F.col("size") - 1) / target) != F.floor((F.col("start") - 1) / target)
    groups = placed.where(crossed).select("text_hash").distinct()  # a row or two for each cut
    spans = (
        placed.join(F.broadcast(groups), "text_hash")
        .groupBy("text_hash")
        .agg(F.min("start").alias("first"), F.max(F.col("start") + F.col("size")).alias("last"))
        .orderBy("first")
        .collect()
    )
    cuts = []
    for aim in aims:
        edges = [edge for span in spans if span["first"] <= aim <= span["last"] for edge in (span["first"], span["last"])]
        edge = min(edges, key=lambda e: (abs(e - aim), e), default=aim)
        cuts.append(edge if abs(edge - aim) <= slack * target else aim)
    return cuts


def byte_shards(docs: DataFrame, shards: int, slack: float = 0.02) -> DataFrame:
    """Put each row of ``docs`` (doc_id, text) into one of ``shards`` shards of near equal bytes.

    Gives doc_id, size (UTF-8 bytes of the text, NULL having none, plus 1), text_crc32, shard and
    slot, the row's place in its shard, counted from 0 without gaps. Shards differ from the
    equal share by a document at most, or by ``slack`` of it where that keeps a group of equal
    texts in one shard. Repeated rows are rows of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    ranged = stored(
        sized.repartitionByRange("text_hash", "doc_id").withColumn("range", F.spark_partition_id()),
        f"{folder}/ranged",
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    starts = totals.select(  # a row for each range
        "range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("range").orderBy("text_hash", "doc_id", "size", "text_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = stored(
        ranged.withColumn("start", F.sum("size").over(within) - F.col("size"))
        .withColumn("number", F.count(F.lit(1)).over(within) - 1)
        .join(F.broadcast(starts), "range")
        .withColumn("start", F.col("start") + F.col("bytes_before"))
        .withColumn("number", F.col("number") + F.col("rows_before"))
        .drop("range", "bytes_before", "rows_before"),
        f"{folder}/placed",
    )
    total = placed.agg(F.sum("size")).head()[0] or 0
    cuts = _cuts(placed, total, shards, slack) if total else []
    shard = sum((F.when(F.col("start") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    in_shards = placed.withColumn("shard", shard)
    counts = {r["shard"]: r["rows"] for r in in_shards.groupBy("shard").agg(F.count(F.lit(1)).alias("rows")).collect()}
    first = F.array(*[F.lit(sum(n for s, n in counts.items() if s < k)).cast("long") for k in range(shards)])
    return in_shards.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.get(first, F.col("shard"))).alias("slot")
    )
