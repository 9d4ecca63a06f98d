"""Positions in a global order, without sorting everything in one task.

Rows are dealt out by ranges of the order, so each task sorts its own range alone. The ranges'
totals, one row each, tell what lies before every range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.sources.sinks import write_table


def with_total_before(rows: DataFrame, order: list[str], amount: Column, name: str, folder: str) -> DataFrame:
    """Adds ``name`` to ``rows``: the sum of ``amount`` over all rows that come before in ``order``.

    ``order`` should tell all rows apart; equal ones follow each other in any order. With an amount
    of 1 the sum is the row's number, from 0 on. ``folder`` takes the rows while their ranges are
    counted.
    """
    ranged = write_table(
        rows.withColumn("_amount", amount).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), folder
    )
    totals = ranged.groupBy("_range").agg(F.sum("_amount").alias("_total"))  # a row for each range
    before = F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
    own = F.sum("_amount").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranged.withColumn(name, own - F.col("_amount"))
        .join(F.broadcast(totals.select("_range", before.alias("_before"))), "_range")
        .withColumn(name, F.col(name) + F.col("_before"))
        .select(*rows.columns, name)
    )
