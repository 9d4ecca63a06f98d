"""Exact nearest neighbours by cosine similarity between two tables of vectors.

The work is inherently quadratic, so it is spread as a blocked matrix product: query vectors are
hashed into ``Bq`` blocks and candidate vectors into ``Bc`` blocks of about ``block_rows`` rows.
Each query row is sent to the ``Bc`` tasks of its block row, each candidate row to the ``Bq``
tasks of its block column, and every (query block, candidate block) task multiplies two
``block_rows × d`` matrices with NumPy and keeps only its local top ``k`` per query. No task
ever holds more than two blocks, and no row per pair is ever produced: the shuffle carries
``k·Bc`` rows per query word, and a final ranking per word keeps the overall top ``k``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOUR_SCHEMA = "word string, neighbor string, similarity double"


def _block_of(word_col: str, blocks: int):
    return F.pmod(F.xxhash64(F.col(word_col)), F.lit(blocks)).cast("int")


def _local_top_k(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_role"] == "q"]
        c = pdf[pdf["_role"] == "c"]
        if q.empty or c.empty:
            return pd.DataFrame({"word": [], "neighbor": [], "similarity": []})
        qv = np.stack(q["vector"].to_numpy()).astype(np.float64)
        cv = np.stack(c["vector"].to_numpy()).astype(np.float64)
        qn = np.linalg.norm(qv, axis=1, keepdims=True)
        cn = np.linalg.norm(cv, axis=1, keepdims=True)
        sims = (qv / np.where(qn == 0, 1, qn)) @ (cv / np.where(cn == 0, 1, cn)).T
        qw = q["word"].to_numpy()
        cw = c["word"].to_numpy()
        # A word is never its own neighbour.
        numbers = pd.factorize(np.concatenate([qw, cw]))[0]
        sims[numbers[: len(qw), None] == numbers[None, len(qw) :]] = -np.inf
        take = min(k, len(cw))
        idx = np.argpartition(-sims, take - 1, axis=1)[:, :take]
        rows_q = np.repeat(np.arange(len(qw)), take)
        cols_c = idx.reshape(-1)
        vals = sims[rows_q, cols_c]
        keep = np.isfinite(vals)
        return pd.DataFrame(
            {"word": qw[rows_q][keep], "neighbor": cw[cols_c][keep], "similarity": vals[keep]}
        )

    return run


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int = 2048,
) -> DataFrame:
    """For each ``(word, vector)`` row of ``queries``, the ``k`` rows of ``candidates`` with the
    highest cosine similarity, excluding the same word. Returns ``(word, rank, neighbor,
    similarity)`` with ranks 1..k (fewer when there are fewer candidates); ties in similarity
    are broken by neighbour name so the result is deterministic."""
    q_blocks = max(1, math.ceil(queries.count() / block_rows))
    c_blocks = max(1, math.ceil(candidates.count() / block_rows))
    q = queries.select(
        "word",
        F.col("vector").cast("array<double>").alias("vector"),
        _block_of("word", q_blocks).alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("_cb"),
        F.lit("q").alias("_role"),
    )
    c = candidates.select(
        "word",
        F.col("vector").cast("array<double>").alias("vector"),
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("_qb"),
        _block_of("word", c_blocks).alias("_cb"),
        F.lit("c").alias("_role"),
    )
    local = q.unionByName(c).groupBy("_qb", "_cb").applyInPandas(_local_top_k(k), NEIGHBOUR_SCHEMA)
    order = Window.partitionBy("word").orderBy(F.desc("similarity"), F.asc("neighbor"))
    return (
        local.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("word", "rank", "neighbor", "similarity")
    )
