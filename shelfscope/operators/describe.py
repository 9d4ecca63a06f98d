"""Eight descriptive statistics per numeric column, as one small table.

The output has one row per statistic (count, mean, std, min, 25%, 50%, 75%, max) and one column
per described column, like a pandas ``describe()``. The work happens in a few distributed
aggregations over all columns side by side; only their results (a few numbers per described
column) reach the driver, where the 8-row table is laid out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import round_half_even
from shelfscope.operators.quantiles import column_quantiles

STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
_QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def _figures(numbers: DataFrame, columns: list[str], accuracy: int | None) -> dict[str, dict]:
    """For each column its statistics by name; quartiles by a sketch of ``accuracy`` if given."""
    probs = list(_QUARTILES.values())
    aggregates = {
        "count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max,
    }
    if accuracy:
        aggregates["quartiles"] = lambda c: F.percentile_approx(c, probs, accuracy)
    row = numbers.agg(
        *[F.struct(*[f(F.col(c)).alias(name) for name, f in aggregates.items()]).alias(c) for c in columns]
    ).head()
    exact = {} if accuracy else column_quantiles(numbers, columns, probs)
    found = {}
    for c in columns:
        figures = row[c].asDict()
        quartiles = figures.pop("quartiles", None) or exact.get(c) or [None] * len(probs)
        found[c] = figures | dict(zip(_QUARTILES, quartiles))
    return found


def describe(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    digits: int | None = 2,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column.

    With ``exact``, quartiles interpolate linearly at ``p·(n−1)`` of the sorted values; without,
    each quartile is an actual value within ``rank_error·n`` ranks (one sketch pass). Values are
    rounded half to even to ``digits`` decimals unless ``digits`` is None.
    """
    cols = list(columns)
    numbers = df.select(*[F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in cols])
    # The input is often an aggregate; it is kept while its few passes run.
    numbers = numbers.persist()
    try:
        found = _figures(numbers, cols, None if exact else round(2.0 / rank_error))
    finally:
        numbers.unpersist()
    rows = []
    for stat in STATISTICS:
        values = [found[c][stat] for c in cols]
        rows.append((stat, *[None if v is None else float(v) for v in values]))
    schema = ", ".join(["statistic string"] + [f"`{c}` double" for c in cols])
    out = df.sparkSession.createDataFrame(rows, schema)
    if digits is None:
        return out
    return out.select("statistic", *[round_half_even(F.col(c), digits).alias(c) for c in cols])
