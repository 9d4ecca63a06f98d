"""Decoding nested columns written as Python literal text."""

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.literals import (
    decode_categories,
    decode_related,
    decode_sales_rank,
    first_entry,
    top_category,
)


def _one(spark, fn, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(fn(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[['Baby', 'Feeding'], ['Gifts']]", [["Baby", "Feeding"], ["Gifts"]]),
        ('[["Kid\'s Corner", \'Toys\']]', [["Kid's Corner", "Toys"]]),
        ("[['Caf\\xe9 Supplies']]", [["Café Supplies"]]),
        ("[['Tea \\u2615']]", [["Tea ☕"]]),
        ("[['a\\'b', 'c\\\\d']]", [["a'b", "c\\d"]]),
        ("[]", []),
        ("[[]]", [[]]),
        ("[['']]", [[""]]),
        ("  [ [ 'x' ,'y' ] ]  ", [["x", "y"]]),
    ],
)
def test_categories_decode(spark, text, expected):
    assert _one(spark, decode_categories, text) == expected


@pytest.mark.parametrize(
    "text",
    ["[['Baby', 'Feed", "[['a'], None]", "['a']", "[['a']] x", "{'a': 1}", "[['\\xZZ']]", ""],
)
def test_categories_malformed_is_null(spark, text):
    assert _one(spark, decode_categories, text) is None


def test_null_stays_null(spark):
    assert _one(spark, decode_categories, None) is None
    assert _one(spark, decode_sales_rank, None) is None
    assert _one(spark, decode_related, None) is None


def test_sales_rank_keeps_text_order_and_first_entry(spark):
    df = spark.createDataFrame([("{'Toys': 900, 'Baby': 12}",), ("{}",), ("{'A': 1",)], "t string")
    rows = df.select(
        decode_sales_rank(F.col("t")).alias("m"),
        F.map_keys(decode_sales_rank(F.col("t"))).alias("k"),
        first_entry(decode_sales_rank(F.col("t"))).alias("e"),
    ).collect()
    assert rows[0]["k"] == ["Toys", "Baby"]
    assert (rows[0]["e"]["key"], rows[0]["e"]["value"]) == ("Toys", 900)
    assert rows[1]["m"] == {} and rows[1]["e"] is None
    assert rows[2]["m"] is None


def test_sales_rank_rejects_ranks_outside_64_bits(spark):
    assert _one(spark, decode_sales_rank, "{'A': 99999999999999999999}") is None


def test_repeated_dict_key_keeps_first_position_last_value(spark):
    text = "{'A': 1, 'B': 2, 'A': 3}"
    entries = _one(spark, lambda c: F.map_entries(decode_sales_rank(c)), text)
    assert [(e["key"], e["value"]) for e in entries] == [("A", 3), ("B", 2)]


def test_related_lists(spark):
    text = "{'also_bought': ['B1', 'B2', 'B1'], 'also_viewed': [], 'bought_together': ['X']}"
    m = _one(spark, decode_related, text)
    assert m == {"also_bought": ["B1", "B2", "B1"], "also_viewed": [], "bought_together": ["X"]}
    keys = _one(spark, lambda c: F.map_keys(decode_related(c)), text)
    assert keys == ["also_bought", "also_viewed", "bought_together"]
    assert _one(spark, decode_related, "{'also_bought': ['B1', None]}") is None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("[['Baby', 'Feeding']]", "Baby"),
        ("[['', 'x']]", None),
        ("[[]]", None),
        ("[]", None),
        ("[['0']]", "0"),
        ("bad", None),
    ],
)
def test_top_category(spark, text, expected):
    assert _one(spark, lambda c: top_category(decode_categories(c)), text) == expected


def _random_text(rnd):
    alphabet = ["a", "Z", " ", "'", '"', "\\", "é", "ß", "☕", "😀", "\t", ",", "[", "]", "{", ":"]
    return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8)))


def test_round_trip_of_python_literals(spark):
    """Random values rendered the way Python prints them (``repr``, and ``ascii`` with
    ``\\xNN``/``\\uNNNN``/``\\UNNNNNNNN`` escapes) decode back to the same values."""
    import random

    rnd = random.Random(11)
    cats, rels = [], []
    for _ in range(150):
        c = [[_random_text(rnd) for _ in range(rnd.randint(0, 3))] for _ in range(rnd.randint(0, 3))]
        r = {_random_text(rnd): [_random_text(rnd) for _ in range(rnd.randint(0, 3))]
             for _ in range(rnd.randint(0, 3))}
        cats += [(repr(c), c), (ascii(c), c)]
        rels += [(repr(r), r), (ascii(r), r)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cats)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", decode_categories(F.col("t")).alias("v")).collect()}
    assert [got[i] for i in range(len(cats))] == [v for _, v in cats]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rels)], "i int, t string")
    rows = df.select(
        "i", decode_related(F.col("t")).alias("v"), F.map_keys(decode_related(F.col("t"))).alias("k")
    ).collect()
    got = {r["i"]: (r["v"], r["k"]) for r in rows}
    for i, (_, want) in enumerate(rels):
        assert got[i][0] == want and got[i][1] == list(want)
