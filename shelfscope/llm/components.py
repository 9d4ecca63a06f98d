"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_folder, small, stored


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), its component: the smallest node in it. Gives node and
    component.

    Each round merges every node into its smallest neighbour, which at least halves the nodes that
    still have links, and keeps the merges as a table. The rounds are then followed backwards.
    """
    folder = new_folder(links.sparkSession, "components")
    left = stored(links.where("a != b").select("a", "b").distinct(), f"{folder}/links-0")
    merges: list[DataFrame] = []
    while not left.isEmpty():
        n = len(merges)
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")),
            f"{folder}/merges-{n}",
        )
        merges.append(merged)
        to = small(merged)
        left = stored(
            left.join(to.withColumnsRenamed({"node": "a", "component": "x"}), "a")
            .join(to.withColumnsRenamed({"node": "b", "component": "y"}), "b")
            .where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            f"{folder}/links-{n + 1}",
        )
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merges.pop()
    while merges:
        n = len(merges)
        later = small(found).select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = stored(
            merges.pop().join(later, "component", "left").select("node", F.coalesce("last", "component").alias("component")),
            f"{folder}/found-{n}",
        )
    return found
