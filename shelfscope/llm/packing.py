"""Pack documents of like length into batches with little padding.

A batch is as wide as its longest sequence may be, so sequences are sorted into length buckets.
Dynamic programming over the histogram of all lengths finds the bucket limits with the least
padding, and each bucket is cut into batches of one token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.mixing import word_count
from shelfscope.llm.storage import new_folder, stored

#: Parts of a bucket that are numbered side by side.
PARTS = 1024


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper limits for the ascending ``lengths``, so that filling each of
    ``counts`` sequences up to its limit takes the fewest tokens."""
    if not len(lengths):
        return []
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(float)
    # width[k, j]: tokens of the first j lengths in k buckets; the last of them begins at `at`.
    width = np.concatenate([[0.0], np.full(len(lengths), np.inf)])
    begins = []
    for _ in range(min(buckets, len(lengths))):
        following, at = np.full(len(width), np.inf), np.zeros(len(width), dtype=int)
        for j in range(1, len(width)):
            cost = width[:j] + (before[j] - before[:j]) * lengths[j - 1]
            at[j] = cost.argmin()
            following[j] = cost[at[j]]
        width = following
        begins.append(at)
    limits, j = [], len(lengths)
    for at in reversed(begins):
        limits.append(int(lengths[j - 1]))
        j = at[j]
    return limits[::-1]


def pack(docs: DataFrame, longest: int = 2048, buckets: int = 12, budget: int = 32_768) -> DataFrame:
    """Assign every word of ``docs`` (doc_id, text) to a padded batch.

    A document of more than ``longest`` words becomes several sequences. Gives a row for each:
    doc_id, start and tokens (the words of the text that it holds), bucket, width (the length it
    is padded to), batch (counted in its bucket) and slot (in its batch). A batch has at most
    ``budget`` tokens with padding, one sequence at least, and only the last of a bucket isn't
    full. Texts without words hold nothing to pack and give no row. Repeated rows are packed as
    often as they occur; the seeded order of sequences depends on the doc_id alone.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "packing")
    words = docs.select("doc_id", word_count(F.col("text")).alias("words")).where("words > 0")
    pieces = words.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("words") - 1, F.lit(longest).cast("long"))))
    sequences = stored(
        pieces.select("doc_id", "start", F.least(F.col("words") - F.col("start"), F.lit(longest)).cast("int").alias("tokens"))
        .withColumn("draw", F.xxhash64("doc_id", "start"))
        .withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int")),
        f"{folder}/sequences",
    )
    histogram = sequences.groupBy("tokens").count().orderBy("tokens").collect()  # at most `longest` rows
    limits = best_limits(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    if not limits:
        limits = [longest]
    in_buckets = sequences.withColumn(
        "bucket", sum((F.when(F.col("tokens") > limit, 1).otherwise(0) for limit in limits[:-1]), F.lit(0)).cast("int")
    )
    before = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        in_buckets.groupBy("bucket", "part")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("bucket", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    width = F.get(F.array(*map(F.lit, limits)), F.col("bucket"))
    number = F.col("offset") + F.row_number().over(Window.partitionBy("bucket", "part").orderBy("draw", "doc_id", "start")) - 1
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("width")))
    return (
        in_buckets.join(F.broadcast(offsets), ["bucket", "part"])  # PARTS rows for each bucket at most
        .withColumn("width", width)
        .withColumn("number", number)
        .select(
            "doc_id", "start", "tokens", "bucket", "width",
            F.floor(F.col("number") / fits).alias("batch"),
            (F.col("number") % fits).cast("int").alias("slot"),
        )
    )
