"""Graph scores, id repair and rank correlation against direct solutions on small made-up tables."""

import random
from itertools import combinations

import numpy as np
import pytest

from shelfscope.operators.ordering import with_total_before
from shelfscope.plans.quality import rank_correlation
from shelfscope.plans.related_graph import centrality, closed_triangles, product_links
from shelfscope.plans.repair import near_ids
from pyspark.sql import functions as F


def test_totals_before_equal_running_sums(spark, scratch):
    draw = random.Random(1)
    rows = [(draw.randrange(50), n, draw.randrange(9)) for n in range(400)]
    found = with_total_before(spark.createDataFrame(rows, "a int, b int, w int"), ["a", "b"], F.col("w"), "before", scratch + "/x")
    total, want = 0, {}
    for a, b, w in sorted(rows):
        want[b] = total
        total += w
    assert {r["b"]: r["before"] for r in found.collect()} == want


def test_links_are_distinct_pairs_of_catalogue_products(spark):
    rows = [("a", "{'also_viewed': ['b', 'b', 'a', 'x'], 'also_bought': ['b']}"), ("a", "{'also_viewed': ['c']}"), ("b", None), ("c", "{'also_viewed': ['a'")]
    found = product_links(spark.createDataFrame(rows, "asin string, related string"))
    assert sorted(map(tuple, found.collect())) == [("a", "b"), ("a", "c")]


def test_centrality_equals_a_direct_solution(spark, scratch):
    # A hub that all list, chains, pairs that list each other, and nodes without links.
    draw = random.Random(2)
    n = 60
    links = {(i, 0) for i in range(1, 40)} | {(i, i + 1) for i in range(30)} | {(50, 51), (51, 50)}
    links |= {(draw.randrange(45), draw.randrange(n)) for _ in range(80)}
    links = sorted((a, b) for a, b in links if a != b)
    nodes = spark.createDataFrame([(str(i),) for i in range(n)], "asin string")
    found = centrality(nodes, spark.createDataFrame([(str(a), str(b)) for a, b in links], "src string, dst string"), scratch + "/x")
    moves = np.zeros((n, n))
    for a, b in links:
        moves[b, a] = 1
    degrees = moves.sum(0)
    moves = np.where(degrees > 0, moves / np.maximum(degrees, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    scores = {int(r["asin"]): r["score"] for r in found.collect()}
    assert len(scores) == n and sum(scores.values()) == pytest.approx(1)
    assert max(abs(scores[i] / want[i] - 1) for i in range(n)) < 1e-3


def test_centrality_keeps_scores_in_blocks(spark, scratch):
    # A ring of 3,000 nodes: all are alike, and rounds handle a few arrays, not a row for each node.
    nodes = spark.range(3000).select(F.col("id").cast("string").alias("asin"))
    ring = spark.range(3000).select(F.col("id").cast("string").alias("src"), ((F.col("id") + 1) % 3000).cast("string").alias("dst"))
    found = centrality(nodes, ring, scratch + "/x")
    assert [r["score"] for r in found.collect()] == pytest.approx([1 / 3000] * 3000)
    assert spark.read.parquet(scratch + "/x/scores-1").count() <= 3


def test_centrality_without_links_is_even(spark, scratch):
    nodes = spark.createDataFrame([("a",), ("b",)], "asin string")
    none = spark.createDataFrame([], "src string, dst string")
    assert {r["score"] for r in centrality(nodes, none, scratch + "/x").collect()} == {0.5}
    assert centrality(nodes.limit(0), none, scratch + "/y").isEmpty()


def test_triangles_equal_brute_force_with_a_hub(spark, scratch):
    draw = random.Random(3)
    links = {("hub", f"n{i}") for i in range(50)} | {tuple(sorted((f"n{draw.randrange(50)}", f"n{draw.randrange(50)}"))) for _ in range(150)}
    links = {(a, b) for a, b in links if a != b}
    beside = {}
    for a, b in links:
        beside.setdefault(a, set()).add(b)
        beside.setdefault(b, set()).add(a)
    want = {a: (len(x), sum(c in beside[b] for b, c in combinations(sorted(x), 2))) for a, x in beside.items()}
    found = closed_triangles(spark.createDataFrame(sorted(links), "a string, b string"), scratch)
    assert {r["asin"]: (r["neighbours"], r["triangles"]) for r in found.collect()} == want


def _distance(a, b):
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_ids_equal_brute_force(spark, scratch):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abAé ") for _ in range(draw.randrange(5)))
    ids, known = ({word() for _ in range(90)} for _ in range(2))
    ids |= {"", "zzzzzz"}
    plain = lambda x: "".join(c.lower() if "A" <= c <= "Z" else c for c in x.strip(" "))
    want = {}
    for i in ids:
        distances = {k: _distance(plain(i), plain(k)) for k in known}
        best = min(distances.values())
        if best <= 1:
            near = [k for k, d in distances.items() if d == best]
            want[i] = (best, len(near), near[0] if len(near) == 1 else None)
    frame = lambda values, name: spark.createDataFrame([(x,) for x in sorted(values)], f"{name} string")
    found = near_ids(frame(ids, "id"), frame(known, "known"), scratch)
    assert {r["id"]: tuple(r)[1:] for r in found.collect()} == want


def _ranks(values):
    ordered = sorted(values)
    return [ordered.index(x) + (ordered.count(x) + 1) / 2 for x in values]


def test_rank_correlation_equals_ranked_pairs(spark, scratch):
    draw = random.Random(5)
    reviews = [(draw.choice("abcde"), draw.choice([1.0, 2.0, 5.0, None, float("nan")])) for _ in range(120)] + [(None, 3.0)]
    products = [(draw.choice("abcdef"), draw.choice([1.5, 2.5, 9e9, None, float("nan")])) for _ in range(15)] + [(None, 1.0)]
    usable = lambda x: x is not None and x == x
    pairs = [(p, r) for a, r in reviews for b, p in products if a == b and a and usable(r) and usable(p)]
    want = np.corrcoef(_ranks([p for p, _ in pairs]), _ranks([r for _, r in pairs]))[0, 1]
    tables = spark.createDataFrame(reviews, "asin string, overall double"), spark.createDataFrame(products, "asin string, price double")
    found = rank_correlation(*tables, scratch + "/x").head()
    assert found["n_pairs"] == len(pairs) and found["rank_correlation"] == pytest.approx(want)
    # Any increasing change of prices leaves it as it is; without pairs there is none.
    cubes = tables[1].withColumn("price", F.pow("price", 3))
    assert rank_correlation(tables[0], cubes, scratch + "/y").head()[0] == pytest.approx(want)
    assert tuple(rank_correlation(tables[0].limit(0), tables[1], scratch + "/z").head()) == (None, 0)
