"""Exact and approximate quantiles that never gather a whole group in one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one buffer and merges
all of them in a single task, which does not survive a billion-row group. ``exact_quantiles``
finds the exact order statistics in three distributed passes instead:

1. one pass computes each group's count and, with the mergeable ``percentile_approx`` sketch,
   a narrow band of values around each wanted quantile (its rank error bounds the band);
2. one pass counts, per group, the rows below each band (codegen'd comparisons, map-side
   combined);
3. only the rows inside a band are reduced to ``(value, count)`` cells and ordered, so each
   task orders about ``8/accuracy`` of its group (a group of at most ``2·accuracy`` rows is
   its own band), and a heavily repeated value is one cell.

The result is exact whatever the data; the sketch only decides how small the bands are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _number(value: Column) -> Column:
    """``value`` as a double, NaN being NULL."""
    return F.nullif(value.cast("double"), F.lit(float("nan")))


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> dict[str, list[float]]:
    """Exact quantiles of several columns of ``df``, as ``exact_quantiles`` defines them.

    The columns stay side by side: one pass sketches all of them, and the band edges, a few numbers
    a column, go into the next pass as constants. Only rows inside a band become rows of their
    own. ``df`` is read three times. Columns without values are left out of the answer.
    """
    numbers = df.select(*[_number(F.col(c)).alias(f"v{k}") for k, c in enumerate(columns)])
    margin = 4.0 / accuracy
    edges = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    sketches = numbers.agg(
        *[F.struct(F.count(v), F.percentile_approx(v, edges, accuracy)) for v in numbers.columns]
    ).head()
    bands = []  # column number, quantile, rows of the column, and the lowest and highest value
    for k, (n, found) in enumerate(sketches):
        for i, p in enumerate(probs if n else ()):
            few = n <= 2 * accuracy
            low, high = (-math.inf, math.inf) if few else (found[i], found[len(probs) + i])
            bands.append((k, p, n, low, high))
    if not bands:
        return {}

    inside = [F.col(f"v{k}").between(low, high) for k, _, _, low, high in bands]
    below = numbers.agg(*[F.count_if(F.col(f"v{k}") < low) for k, _, _, low, _ in bands]).head()
    entries = [
        F.when(fits, F.struct(F.lit(i).alias("band"), F.col(f"v{band[0]}").alias("value")))
        for i, (fits, band) in enumerate(zip(inside, bands))
    ]
    cells = (
        numbers.where(reduce(or_, inside))
        .select(F.explode(F.array(*entries)).alias("entry"))
        .where(F.col("entry").isNotNull())
        .groupBy("entry.band", "entry.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    upto = F.sum("rows").over(Window.partitionBy("band").orderBy("value"))
    places = [p * (n - 1) for _, p, n, _, _ in bands]
    ranks = [(math.floor(h) + 1 - under, math.ceil(h) + 1 - under) for h, under in zip(places, below)]
    holds = [
        F.get(F.array(*[F.lit(pair[side]) for pair in ranks]), F.col("band")).between(
            F.col("upto") - F.col("rows") + 1, F.col("upto")
        )
        for side in (0, 1)
    ]
    ends: dict[tuple[int, int], float] = {}
    for row in cells.withColumn("upto", upto).where(holds[0] | holds[1]).select("band", "value", *holds).collect():
        for side in (0, 1):
            if row[2 + side]:
                ends[row["band"], side] = row["value"]
    answer: dict[str, list[float]] = {}
    for i, h in enumerate(places):
        low, high = ends[i, 0], ends[i, 1]
        between = low if low == high else low + (h - math.floor(h)) * (high - low)
        answer.setdefault(columns[bands[i][0]], []).append(between)
    return answer


def exact_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles by linear interpolation at position ``p·(n−1)`` of each group's sorted values.

    NULL and NaN values are skipped. Returns ``(*groups, p, quantile)``; groups without values
    give no rows. Equals Spark's ``percentile`` and DuckDB's ``quantile_cont``.

    The input is read twice after the sketch pass; callers whose input is expensive to
    recompute should materialise it first.
    """
    g = list(groups)
    if not g:
        found = column_quantiles(values, [value], probs, accuracy).get(value, [])
        return values.sparkSession.createDataFrame(
            [(float(p), q) for p, q in zip(probs, found)], "p double, quantile double"
        )
    v = values.select(*[F.col(c) for c in g], _number(F.col(value)).alias("_v")).where("_v is not null")
    for c in g:
        v = v.where(F.col(c).isNotNull())

    n_probs = len(probs)
    margin = 4.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    # Pass 1: count and band edges per group. The sketch's rank error is at most n/accuracy,
    # so the value at p−margin lies below rank p·n and the value at p+margin above it.
    sketch = v.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lows + highs, accuracy).alias("_q"),
    )
    # One row per group: AQE broadcasts it when small and shuffles it otherwise. A group of at
    # most 2·accuracy rows is its own band (the sketch's bound spans too few ranks there).
    edged = v.join(sketch.select(*g, "_q", "_n"), g).withColumn(
        "_whole", F.col("_n") <= F.lit(2 * accuracy)
    )

    def lo(i: int) -> Column:
        return F.col("_q")[i]

    def hi(i: int) -> Column:
        return F.col("_q")[n_probs + i]

    # Pass 2: rows strictly below each band, with partial aggregation.
    below = edged.groupBy(*g).agg(
        F.array(
            *[F.count_if(~F.col("_whole") & (F.col("_v") < lo(i))) for i in range(n_probs)]
        ).alias("_below")
    )
    # Pass 3: only the rows inside a band, reduced to (value, count) cells so that a value
    # repeated a billion times is one cell, then ordered within each (group, p) band.
    in_band = F.array(
        *[
            F.when(F.col("_whole") | ((F.col("_v") >= lo(i)) & (F.col("_v") <= hi(i))), F.lit(i))
            for i in range(n_probs)
        ]
    )
    cells = (
        edged.select(*g, "_v", F.explode(in_band).alias("_i"))
        .where(F.col("_i").isNotNull())
        .groupBy(*g, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = cells.withColumn(
        "_upto", F.sum("_c").over(Window.partitionBy(*g, "_i").orderBy("_v"))
    )

    h = F.col("p") * (F.col("_n") - 1)
    floor_h = F.floor(h)
    below_i = F.element_at(F.col("_below"), F.col("_i") + 1)
    wanted = (
        sketch.select(*g, "_n").join(below, g)
        .select(
            *g,
            "_n",
            "_below",
            F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "p"),
        )
        .select(
            *g,
            "_i",
            "p",
            (h - floor_h).alias("_frac"),
            (floor_h + 1 - below_i).cast("long").alias("_r_lo"),
            (F.least(floor_h + 2, F.col("_n")) - below_i).cast("long").alias("_r_hi"),
        )
    )
    ranks = wanted.select(
        *g,
        "_i",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.col("_r_lo").alias("_local")),
                F.struct(F.lit("hi").alias("side"), F.col("_r_hi").alias("_local")),
            )
        ).alias("_t"),
    ).select(*g, "_i", "_t.side", "_t._local")
    picked = ranks.join(ordered, g + ["_i"]).where(
        (F.col("_local") > F.col("_upto") - F.col("_c")) & (F.col("_local") <= F.col("_upto"))
    )
    ends = picked.groupBy(*g, "_i").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_hi"),
    )
    out = ends.join(wanted.select(*g, "_i", "p", "_frac"), g + ["_i"]).select(
        *g,
        "p",
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("quantile"),
    )
    return out


def approx_quantiles(
    values: DataFrame, value: str, probs: Sequence[float], rank_error: float
) -> DataFrame:
    """Approximate quantiles, each an actual value within ``rank_error·n`` ranks of the exact one.

    One pass with the mergeable Greenwald-Khanna sketch behind ``percentile_approx``; its
    accuracy parameter is set to twice ``1/rank_error`` for margin. Returns one row per ``p``.
    """
    accuracy = int(round(2.0 / rank_error))
    v = F.col(value).cast("double")
    clean = values.select(F.when(~F.isnan(v), v).alias("_v"))
    qs = clean.agg(F.percentile_approx("_v", list(probs), accuracy).alias("_q"), F.count("_v").alias("n"))
    return qs.select(
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "quantile"),
        "_q",
        "n",
    ).select(
        "quantile",
        F.when(F.col("n") > 0, F.element_at("_q", F.col("_i") + 1)).alias("value"),
        "n",
    )
