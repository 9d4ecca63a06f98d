"""Mix overlapping sources to target weights by a minimum-cost flow.

Documents that belong to the same set of sources are interchangeable, so they are summed into one
supply. A flow routes the supplies to the sources' quotas; reading a supply again costs more
each time, so repeats are spread evenly and only used where they are needed. What the flow
takes of a supply is then chosen among its documents in a seeded order.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_folder, stored

#: Slices of a supply's seeded order. Only the slice in which the choice ends is sorted.
SLICES = 4096


def word_count(text: Column) -> Column:
    """The number of words between runs of ASCII white space; NULL has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def fill_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` among the keys of ``sizes`` by weight. No share exceeds ``most`` times the
    key's size; what is above goes to the others by weight until none is above."""
    targets, left, open_keys = {}, min(total, most * sum(sizes.values())), set(sizes)
    while open_keys:
        unit = left / sum(weights[k] for k in open_keys)
        full = {k for k in open_keys if weights[k] * unit > most * sizes[k]}
        if not full:
            return targets | {k: weights[k] * unit for k in open_keys}
        targets |= {k: most * sizes[k] for k in full}
        left -= sum(targets[k] for k in full)
        open_keys -= full
    return targets


def route(supplies: dict[str, tuple[int, list]], quotas: dict, copies: int) -> dict[str, int]:
    """How much of each supply (its size and its sources) a cheapest largest flow takes.

    The n-th reading of a supply costs n - 1 a unit. The network has an edge for each reading, for
    each membership and for each quota; flow is added along cheapest paths until none is left.
    """
    edges: list[list[int]] = []  # to, capacity left, cost; edge i ^ 1 goes back
    out: dict = {}

    def join(a, b, capacity: int, cost: int) -> None:
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(edges))
            edges.append([y, room, price])

    for name, (size, sources) in supplies.items():
        for n in range(copies):
            join("start", ("supply", name), size, n)
        for source in sources:
            join(("supply", name), ("source", source), size * copies, 0)
    for source, quota in quotas.items():
        join(("source", source), "end", quota, 0)

    height = dict.fromkeys(out, 0)
    while True:
        cost, by, queue, tie = {"start": 0}, {}, [(0, 0, "start")], 0
        while queue:
            far, _, node = heapq.heappop(queue)
            if far > cost[node]:
                continue
            for i in out.get(node, ()):
                to, room, price = edges[i]
                there = far + price + height[node] - height[to]
                if room > 0 and there < cost.get(to, float("inf")):
                    tie += 1
                    cost[to], by[to] = there, i
                    heapq.heappush(queue, (there, tie, to))
        if "end" not in cost:
            break
        farthest = max(cost.values())
        height = {node: h + cost.get(node, farthest) for node, h in height.items()}
        path, node = [], "end"
        while node != "start":
            path.append(by[node])
            node = edges[by[node] ^ 1][0]
        amount = min(edges[i][1] for i in path)
        for i in path:
            edges[i][1] -= amount
            edges[i ^ 1][1] += amount
    taken = dict.fromkeys(supplies, 0)
    for i in out.get("start", ()):
        if i % 2 == 0:
            taken[edges[i][0][1]] += edges[i ^ 1][1]
    return taken


def mix(sized: DataFrame, quotas: dict, copies: int = 2, seed: int = 0) -> DataFrame:
    """Choose how often each document is read, so that each source comes near its quota.

    ``sized`` is a stored table of doc_id, size and sources (an array of names, NULL being a name);
    ``quotas`` are sizes by source. Adds ``copies``, from 0 to ``copies``. Documents of one set of
    sources are taken in an order that the seed and the doc_id decide, so reruns agree; the last
    one is chosen by its size, to come near the quota. Each of repeated rows is taken by itself.
    """
    spark = sized.sparkSession
    draw = F.xxhash64(F.lit(seed), "doc_id")
    drawn = sized.withColumn("supply", F.to_json(F.array_sort(F.array_distinct("sources")))).withColumn("draw", draw)
    drawn = drawn.withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int"))
    slices = stored(
        drawn.groupBy("supply", "slice").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")),
        new_folder(spark, "mix"),
    )
    # One row for each set of sources that occurs, whatever the number of documents.
    supplies = {
        r["supply"]: (r["size"], r["sources"])
        for r in slices.groupBy("supply").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()
    }
    taken = route(supplies, {k: round(v) for k, v in quotas.items()}, copies)
    plan = spark.createDataFrame(
        [(k, taken[k] // max(1, size), taken[k] % max(1, size)) for k, (size, _) in supplies.items()],
        "supply string, whole int, rest long",
    )
    earlier = Window.partitionBy("supply").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    marks = (
        slices.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(F.broadcast(plan), "supply")
        .select("supply", "slice", "whole", (F.col("rest") - F.col("before")).alias("left"), F.col("size").alias("slice_size"))
    )
    marked = drawn.join(F.broadcast(marks), ["supply", "slice"])  # at most SLICES rows for each supply
    split = (F.col("left") > 0) & (F.col("left") < F.col("slice_size"))
    in_slice = Window.partitionBy("supply", "slice").orderBy("draw", "doc_id", "size")
    sure = marked.where(~split).withColumn("more", F.when(F.col("left") > 0, 1).otherwise(0))
    so_far = F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = marked.where(split).withColumn("more", F.when(so_far <= F.col("left"), 1).otherwise(0))
    chosen = stored(
        sure.unionByName(last).select(*sized.columns, "supply", "draw", "whole", "more", "left", "slice_size"),
        new_folder(spark, "mix-chosen"),
    )
    # What is still missing is less than the next document; one of a fitting size comes nearer.
    gaps = chosen.where(split).groupBy("supply").agg((F.first("left") - F.sum(F.col("size") * F.col("more"))).alias("gap"))
    off = F.abs(F.col("size") - F.col("gap"))
    nearest = (
        chosen.where("more = 0")
        .join(F.broadcast(gaps), "supply")
        .where(off < F.col("gap"))
        .groupBy("supply")
        .agg(F.min(F.struct(off.alias("off"), "draw", "doc_id")).alias("nearest"))
        .select("supply", "nearest.draw", F.lit(1).alias("fill"))
    )
    filled = chosen.join(F.broadcast(nearest), ["supply", "draw"], "left")  # a row for each supply at most
    more = F.greatest(F.col("more"), F.coalesce("fill", F.lit(0)))
    return filled.select(*sized.columns, (F.col("whole") + more).alias("copies"))


def mix_by_rank(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple = (3, 1, 2)) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source) so that the sources, in the order of their names with
    NULL last, weigh ``weights``, repeated as often as needed.

    The mix has ``share`` times the words of ``docs``; no source is read more than ``most`` times
    over. Gives doc_id, size (words), source_size, target (of the source) and copies. NULL and
    empty texts have size 0 and are left out of the mix. Other columns are ignored.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select("doc_id", word_count(F.col("text")).alias("size"), F.array("source").alias("sources")),
        new_folder(spark, "mix-sizes"),
    )
    by_source = sized.groupBy(F.get("sources", F.lit(0)).alias("source")).agg(F.sum("size").alias("size")).collect()
    names = sorted((r["source"] for r in by_source), key=lambda name: (name is None, name or ""))
    sizes = {r["source"]: r["size"] for r in by_source}
    targets = fill_targets(
        sizes, {name: weights[i % len(weights)] for i, name in enumerate(names)}, share * sum(sizes.values()), most
    )
    mixed = mix(sized, targets, most)
    known = spark.createDataFrame(
        [(name, sizes[name], float(targets[name])) for name in names], "source string, source_size long, target double"
    )
    source = F.get("sources", F.lit(0))
    return mixed.join(F.broadcast(known), source.eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", "copies"
    )
