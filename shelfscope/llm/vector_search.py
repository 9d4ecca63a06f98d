"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are treated as documents whose terms are signed dimensions. They are put into ranges, and
within a range into small blocks of like vectors. A block keeps the largest weight of each
term; these bound what a query can score in it. For each query the blocks are scored in the order
of their bounds until the next bound is below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.storage import new_folder, stored

RANGE, QUERIES, BLOCK = 8192, 1024, 64


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vectors`` (vec_id, embedding) with each component x as floor(scale * x), in ``vector``.
    Leaves out rows without vec_id, NULL vectors and those with a NULL or non-finite component."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        "vec_id", F.transform(numbers, lambda x: F.floor(x * scale)).alias("vector")
    )


def _packs(vectors: DataFrame, size: int) -> DataFrame:
    """``vectors`` in rows of up to ``size`` vectors of one length: ids and values as bytes."""

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def row(length: int) -> pd.DataFrame:
            ids, values = zip(*waiting.pop(length))
            return pd.DataFrame({"length": [length], "ids": [np.array(ids).tobytes()], "values": [np.concatenate(values).tobytes()]})

        for part in parts:
            for vec_id, vector in zip(part["vec_id"], part["vector"]):
                waiting.setdefault(len(vector), []).append((vec_id, vector))
                if len(waiting[len(vector)]) == size:
                    yield row(len(vector))
        for length in list(waiting):
            yield row(length)

    return vectors.mapInPandas(pack, "length int, ids binary, values binary")


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """The ``k`` best of ``vectors`` for each query but its own row: places of queries and vectors,
    and scores. Equal scores go to the smaller id."""
    leaders = vectors[:: BLOCK]
    order = np.lexsort((ids, (vectors @ leaders.T).argmax(1)))
    vectors, ids = vectors[order], ids[order]
    begins = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(vectors, begins), np.minimum.reduceat(vectors, begins)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    found_queries, found_ids, found_scores = [], [], []
    for q, query in enumerate(queries):
        blocks = np.argsort(-bounds[q], kind="stable")
        best_ids, best, at, some = np.zeros(0, ids.dtype), np.zeros(0, vectors.dtype), 0, 2
        while at < len(blocks) and (len(best) < k or bounds[q, blocks[at]] >= best[-1]):
            rows = (begins[blocks[at : at + some], None] + np.arange(BLOCK)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != query_ids[q]]
            best_ids, best = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, vectors[rows] @ query])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best, at, some = best_ids[top], best[top], at + some, 2 * some
        found_queries.append(np.full(len(best), query_ids[q]))
        found_ids.append(best_ids)
        found_scores.append(best)
    return tuple(map(np.concatenate, (found_queries, found_ids, found_scores)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``, both
    (vec_id, vector) with whole numbers: query_id, rank, vec_id and score.

    All rows are searched but those with the query's own vec_id, and those of another length. Equal
    scores are ranked by vec_id. Fewer rows give fewer results. A repeated vector counts as often
    as it occurs, a repeated query once.
    """
    spark = vectors.sparkSession
    folder = new_folder(spark, "vector-search")
    ranges = stored(_packs(vectors.repartitionByRange("vec_id"), RANGE), f"{folder}/ranges")
    asked = stored(_packs(queries.dropDuplicates(["vec_id"]), QUERIES), f"{folder}/queries")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The stated queries meet every range: a copy of them goes to each task that has some. Copies are
    # shuffled there, as a broadcast would bring all of them together on the driver.
    there = ranges.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)))
    places = F.broadcast(there.select("task", "length").distinct())  # a row for each task and length
    here = asked.join(places, "length").select(
        "length", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"), "task"
    )

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                q, v = (np.frombuffer(x, np.int64).reshape(-1, row.length) for x in (row.query_values, row.values))
                if float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(1, row.length) < 2**53:
                    q, v = q.astype(np.float64), v.astype(np.float64)  # exact up to there, and fast
                ids = [np.frombuffer(x, np.int64) for x in (row.query_ids, row.ids)]
                query_id, vec_id, score = search(q, ids[0], v, ids[1], k)
                yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score.astype(np.int64)})

    found = there.join(here.hint("merge"), ["task", "length"]).select("length", "ids", "values", "query_ids", "query_values")
    scored = found.mapInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
