"""Equi-joins that stay balanced when one key holds a large share of the rows.

Review tables are skewed: one product can hold a tenth (or a third) of all reviews. A plain
sort-merge join sends every row of that key to one task. ``skew_join`` counts rows per key on the
large side (a map-side combined aggregate of one column), marks as hot every key with more rows
than one task should take, and spreads each hot key over several salt buckets on the large side
while copying its few matching rows on the small side into every bucket. The hot-key table has at
most ``max_hot`` rows by construction, so broadcasting it is safe. Results are exact and the salt
is a hash of the row, so a recomputed task after an executor loss salts identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_SALTS = "_salts"
_NULL_SALTS = 10_000

#: Rows of one key that a task takes. Whole reviews have long texts, so that many can be 100 MB and more.
ROWS_PER_TASK = 100_000


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key; partial aggregation keeps a hot key to one row per task."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def hot_keys(
    counts: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK, max_hot: int = 10_000
) -> DataFrame:
    """Keys with more than ``max(rows_per_task, total / max_hot)`` rows and how many salt
    buckets each needs. At most ``max_hot`` keys can pass the threshold."""
    total = counts.agg(F.sum("rows")).scalar()
    threshold = F.greatest(F.lit(rows_per_task), total / F.lit(max_hot))
    return (
        counts.where(F.col("rows") > threshold)
        .select(key, F.ceil(F.col("rows") / threshold).cast("int").alias(_SALTS))
    )


def skew_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
    max_hot: int = 10_000,
) -> DataFrame:
    """Join ``large`` to ``small`` on ``key`` (``inner``, ``left``, ``left_semi`` or
    ``left_anti``), salting the keys of ``large`` that hold too many rows for one task.

    ``small`` may repeat keys; it is only "small" per key. Rows with a NULL key never match.
    """
    hot = F.broadcast(hot_keys(key_counts(large, key), key, rows_per_task, max_hot))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted_large = (
        large.join(hot, key, "left")
        .withColumn(
            _SALT,
            # Rows without a key match nothing wherever they are, so they are spread out.
            F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(_NULL_SALTS)))
            .when(F.col(_SALTS).isNull(), F.lit(0))
            .otherwise(F.pmod(row_hash, F.col(_SALTS))),
        )
        .drop(_SALTS)
    )
    copied_small = (
        small.join(hot, key, "left")
        .withColumn(
            _SALT,
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)),
        )
        .drop(_SALTS)
    )
    return salted_large.join(copied_small, [key, _SALT], how).drop(_SALT)


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """The distinct non-NULL values of ``key``."""
    out = df.select(key).where(F.col(key).isNotNull()).distinct()
    return out.withColumnRenamed(key, alias) if alias else out
