"""One-pass summaries: moments, null counts and correlation from grouped partial sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_columns(cols: Sequence[str]) -> list[Column]:
    """``mean_X``, ``variance_X`` (sample) and ``numNulls_X`` for each column, NULLs skipped."""
    out = []
    for c in cols:
        out += [
            F.avg(c).alias(f"mean_{c}"),
            F.var_samp(c).alias(f"variance_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"),
        ]
    return out


def moments_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``count_total`` and the moment columns of ``cols`` in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("count_total"), *moment_columns(cols))


def rating_figures(y: Column) -> list[Column]:
    """The aggregates of the rating ``y`` that ``rating_partials`` holds."""
    return [
        F.count(y).alias("rated"),
        F.sum(y).alias("rating_sum"),
        F.avg(y).alias("rating_mean"),
        (F.var_pop(y) * F.count(y)).alias("rating_m2"),
        F.min(y).alias("rating_min"),
        F.max(y).alias("rating_max"),
    ]


def rating_partials(reviews: DataFrame, key: str = "asin") -> DataFrame:
    """Per key: review rows, rated rows, rating sum, mean, centred sum of squares, min and max.

    These partials are what every per-product rating statistic needs; they combine map-side,
    so a product holding a third of all reviews is still one partial row per task.
    """
    return reviews.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"), *rating_figures(F.col("overall"))
    )


def weighted_pearson(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Pearson's r of (x, y) over pair groups, each a product row with one price ``x`` and
    ``n`` ratings summarised by ``y_mean``, ``y_m2``, ``y_min`` and ``y_max``.

    Uses the two-pass, centred form: group means first, then deviations, which stays accurate
    where the raw sum-of-squares formula cancels. Returns ``(*groups, n_pairs, correlation)``;
    the correlation is NULL below two pairs or when either side is constant. Without groups
    the result is exactly one row (``n_pairs`` NULL when there are no pairs).
    """
    g = list(groups)
    firsts = pairs.groupBy(*g).agg(
        F.sum("n").alias("n_pairs"),
        (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("_xbar"),
        (F.sum(F.col("n") * F.col("y_mean")) / F.sum("n")).alias("_ybar"),
        F.min("x").alias("_xmin"),
        F.max("x").alias("_xmax"),
        F.min("y_min").alias("_ymin"),
        F.max("y_max").alias("_ymax"),
    )
    if g:
        joined = pairs.join(firsts, g)
    else:
        # One group: its first-pass figures are one row, read by every pair as a scalar.
        first_row = firsts.select(F.struct(*firsts.columns)).scalar()
        joined = pairs.select("*", *[first_row[c].alias(c) for c in firsts.columns])
    dx = F.col("x") - F.col("_xbar")
    dy = F.col("y_mean") - F.col("_ybar")
    seconds = joined.groupBy(*g).agg(
        F.first("n_pairs").alias("n_pairs"),
        F.sum(F.col("n") * dx * dx).alias("_sxx"),
        F.sum(F.col("y_m2") + F.col("n") * dy * dy).alias("_syy"),
        F.sum(F.col("n") * dx * dy).alias("_sxy"),
        F.first(
            (F.col("_xmin") == F.col("_xmax")) | (F.col("_ymin") == F.col("_ymax"))
        ).alias("_constant"),
    )
    r = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    undefined = (F.col("n_pairs") < 2) | F.col("_constant") | (F.col("_sxx") <= 0) | (
        F.col("_syy") <= 0
    )
    return seconds.select(
        *g, F.col("n_pairs").cast("long"), F.when(~undefined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("correlation")
    )
