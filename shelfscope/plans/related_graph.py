"""The catalogue as a graph: products are linked when one lists the other as related."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.catalogue import related_edges
from shelfscope.operators.joins import distinct_keys, skew_join
from shelfscope.operators.ordering import with_total_before
from shelfscope.sources import tables
from shelfscope.sources.sinks import output_path, write_table

#: Nodes whose scores are one array; a task works on a few such arrays.
NODES_PER_BLOCK = 1_000_000


def product_links(products: DataFrame) -> DataFrame:
    """The distinct pairs (src, dst) of different catalogue products of which src lists dst."""
    listed = related_edges(products).where("src != dst").select("src", "dst").distinct()
    return skew_join(listed, distinct_keys(products, "asin", "dst"), "dst", "left_semi").select("src", "dst")


def _sums(at: bytes, weights: np.ndarray | None, size: int) -> np.ndarray:
    return np.bincount(np.frombuffer(at, np.int32), weights, size).astype(float)


def _in_blocks(links: DataFrame, nodes: DataFrame, blocks: int) -> DataFrame:
    """``links`` (src, dst) by the blocks of their ends: block, to_block, and the places of all sources
    and destinations within them. Number n of ``nodes`` (asin, number) is in block n % ``blocks``."""
    end = lambda name: nodes.select(F.col("asin").alias(name), F.col("number").alias(f"{name}_number"))
    both = skew_join(links, end("dst"), "dst").join(end("src"), "src")
    place = lambda name: F.floor(F.col(f"{name}_number") / blocks).cast("int").alias(name)
    of = lambda name: (F.col(f"{name}_number") % blocks).alias("block" if name == "src" else "to_block")

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        src, dst = (rows[end].to_numpy(np.int32).tobytes() for end in ("src", "dst"))
        return pd.DataFrame({"block": [key[0]], "to_block": [key[1]], "src": [src], "dst": [dst]})

    placed = both.select(of("src"), of("dst"), place("src"), place("dst"))
    return placed.groupBy("block", "to_block").applyInPandas(pack, "block long, to_block long, src binary, dst binary")


def centrality(nodes: DataFrame, links: DataFrame, folder: str, damping: float = 0.85, precision: float = 5e-5) -> DataFrame:
    """The centrality score of each of ``nodes`` (asin), from distinct ``links`` (src, dst) between them.

    A node's score is a base score, the same for all, plus ``damping`` times what those give that
    link to it; each gives its score in equal parts. Nodes without links of their own give to all, and
    this only raises the base. So scores are first worked out for a base of 1 and then scaled to the
    sum of 1.

    Each round sends what the last one added one link further. Rounds end when they add less than
    ``precision`` of every node's score. Nodes are numbered and dealt into blocks, whose scores and links
    are arrays. Every few rounds are written to ``folder``, so plans stay short and a lost executor
    costs little.
    """
    spark = nodes.sparkSession
    numbered = write_table(with_total_before(nodes.select("asin"), ["asin"], F.lit(1), "number", f"{folder}/ranged"), f"{folder}/nodes")
    count = numbered.count()
    blocks = max(1, -(-count // NODES_PER_BLOCK), min(spark.sparkContext.defaultParallelism, -(-count // 1000)))
    size = lambda block: (count - int(block) + blocks - 1) // blocks
    linked = write_table(_in_blocks(write_table(links, f"{folder}/links"), numbered, blocks), f"{folder}/link-blocks")
    state = "block long, score binary, added binary, degree binary, open boolean"

    def begin(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        degree, ones = np.zeros(size(key[0])), np.ones(size(key[0])).tobytes()
        for src in rows["src"].dropna():
            degree += _sums(src, None, len(degree))
        return pd.DataFrame({"block": [key[0]], "score": [ones], "added": [ones], "degree": [degree.tobytes()], "open": [len(degree) > 0]})

    def send(scores: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        own = scores[["block", "score", "degree"]]
        given = damping * np.frombuffer(scores["added"][0]) / np.maximum(np.frombuffer(scores["degree"][0]), 1)
        sums = [
            _sums(dst, given[np.frombuffer(src, np.int32)], size(to)).tobytes()
            for to, src, dst in zip(links["to_block"], links["src"], links["dst"])
        ]
        return pd.concat([own.assign(sums=None), pd.DataFrame({"block": links["to_block"], "score": None, "degree": None, "sums": sums})])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows["score"].notna()].iloc[0]
        added = np.zeros(size(key[0]))
        for sums in rows["sums"].dropna():
            added += np.frombuffer(sums)
        score = np.frombuffer(own["score"]) + added
        more = bool((added > precision * score).any())
        return pd.DataFrame({"block": [key[0]], "score": [score.tobytes()], "added": [added.tobytes()], "degree": [own["degree"]], "open": [more]})

    every = spark.range(blocks).withColumnRenamed("id", "block")
    scores = write_table(every.join(linked, "block", "left").groupBy("block").applyInPandas(begin, state), f"{folder}/scores-0")
    step, rounds = 0, 5
    while not scores.where("open").isEmpty():
        step += 1
        for _ in range(rounds):
            sent = scores.groupBy("block").cogroup(linked.groupBy("block")).applyInPandas(send, "block long, score binary, degree binary, sums binary")
            scores = sent.groupBy("block").applyInPandas(add, state)
        scores = write_table(scores, f"{folder}/scores-{step}")

    def unpack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for block, score in zip(part["block"], part["score"]):
                values = np.frombuffer(score)
                for at in range(0, len(values), 100_000):
                    some = values[at : at + 100_000]
                    yield pd.DataFrame({"number": block + blocks * np.arange(at, at + len(some)), "score": some})

    found = write_table(scores.mapInPandas(unpack, "number long, score double"), f"{folder}/scores")
    return numbered.join(found, "number").select("asin", (F.col("score") / found.agg(F.sum("score")).scalar()).alias("score"))


def related_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """How central each catalogue product is among related products. Scores add up to 1."""
    products = tables.products(spark, folder)
    run = f"{output_path(spark, 'related_centrality', folder)}/{uuid.uuid4().hex}"
    return centrality(distinct_keys(products, "asin"), product_links(products), run)


def closed_triangles(links: DataFrame, folder: str) -> DataFrame:
    """Per node of distinct ``links`` (a, b), one row for each pair: asin, neighbours and triangles.

    Each link points from the node with fewer links to the one with more. However many links a hub
    has, few of them point away from it, so pairs of links with a common start stay few; a triangle
    is such a pair whose ends are linked.
    """
    ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = write_table(ends.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours")), f"{folder}/degrees")
    rank = lambda end: degrees.select(F.col("a").alias(end), F.struct("neighbours", F.col("a").alias("asin")).alias(f"{end}_rank"))
    ranked = links.join(rank("a"), "a").join(rank("b"), "b")
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    pointed = write_table(ranked.select(low["asin"].alias("low"), high.alias("high")), f"{folder}/pointed")
    one, other = pointed.withColumnRenamed("high", "x"), pointed.withColumnRenamed("high", "y")
    wedges = one.join(other, "low").where("x < y").select("low", F.col("x.asin").alias("x"), F.col("y.asin").alias("y"))
    closing = pointed.select(F.col("low").alias("x"), F.col("high.asin").alias("y"))
    corners = wedges.join(closing, ["x", "y"]).select(F.explode(F.array("low", "x", "y")).alias("a"))
    found = corners.groupBy("a").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(found, "a", "left").select(F.col("a").alias("asin"), "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def related_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue product: the products linked to it, and how many pairs of them are linked."""
    products = tables.products(spark, folder)
    run = f"{output_path(spark, 'related_triangles', folder)}/{uuid.uuid4().hex}"
    pairs = product_links(products).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    found = closed_triangles(write_table(pairs, f"{run}/pairs"), run)
    neighbours, triangles = (F.coalesce(c, F.lit(0)).cast("long") for c in ("neighbours", "triangles"))
    pairs_of = neighbours * (neighbours - 1) / 2
    return distinct_keys(products, "asin").join(found, "asin", "left").select(
        "asin",
        neighbours.alias("neighbours"),
        triangles.alias("triangles"),
        F.when(neighbours > 1, triangles / pairs_of).alias("clustering"),
    )
